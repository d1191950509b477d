import base64
import hashlib
import os
from collections import Counter
from functools import cache
from itertools import accumulate
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from songpost.llm import alignment, pair_bitmaps, queries, token_groups
from tests.builders import values
from tests.llm.corpus import (
    documents_from_texts,
    edge_case_documents,
    prose,
    read_rows,
    table,
    with_conflicting_columns,
)

FOLDER = Path(os.environ["TOKENIZER_DIR"])
TOKENIZER_FILES = str(FOLDER / queries.BYTE_TOKENIZER_NAME), str(
    FOLDER / queries.PIECE_MODEL_NAME
)
COUNT_COLUMNS = ("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")


@cache
def libraries() -> tuple:
    tokenizer = Tokenizer.from_file(TOKENIZER_FILES[0])
    tokenizer.encode_special_tokens = True
    ranks = map(
        bytes.split, (FOLDER / "byte_bpe_50k.tiktoken").read_bytes().splitlines()
    )
    return (
        tokenizer,
        {int(rank): base64.b64decode(token) for token, rank in ranks},
        SentencePieceProcessor(TOKENIZER_FILES[1]),
    )


def reference_alignment_groups(text: str | None) -> list[tuple[list[int], list[int]]]:
    if not text:
        return []
    tokenizer, a_bytes_by_id, sp_model = libraries()
    a_ids = tokenizer.encode(" " + text, add_special_tokens=False).ids
    b_ids = sp_model.encode(text)
    a_tokens = [a_bytes_by_id[token_id] for token_id in a_ids]
    b_tokens = []
    for token_id, piece in zip(b_ids, sp_model.id_to_piece(b_ids)):
        b_tokens.append(
            bytes.fromhex(piece[3:5])
            if sp_model.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )
    if not b"".join(a_tokens) == b"".join(b_tokens) == f" {text}".encode():
        return []
    offsets = (
        accumulate(map(len, tokens), initial=0) for tokens in (a_tokens, b_tokens)
    )
    a_index_by_offset, b_index_by_offset = (
        {end: index for index, end in enumerate(ends)} for ends in offsets
    )
    boundaries = sorted(a_index_by_offset.keys() & b_index_by_offset.keys())
    return [
        (
            a_ids[a_index_by_offset[start] : a_index_by_offset[end]],
            b_ids[b_index_by_offset[start] : b_index_by_offset[end]],
        )
        for start, end in zip(boundaries, boundaries[1:])
    ]


def written(groups: list) -> str:
    return ";".join(
        "|".join(",".join(map(str, token_ids)) for token_ids in group)
        for group in groups
    )


def plain_links(groups: list) -> Counter:
    links = Counter()
    for a_ids, b_ids in groups:
        b_counts = Counter(b_ids)
        for a_id in a_ids:
            for b_id, count in b_counts.items():
                links[a_id, b_id] += count
    return links


def brute_force_alignment_counts(rows: list[dict]) -> list[tuple]:
    groups_per_doc = [reference_alignment_groups(row["text"]) for row in rows]
    links_per_doc = list(map(plain_links, groups_per_doc))
    doc_freq = Counter(pair for links in links_per_doc for pair in links)
    max_doc_freq = Counter()
    for (a_id, _), count in doc_freq.items():
        max_doc_freq[a_id] = max(max_doc_freq[a_id], count)
    return [
        (
            row["doc_id"],
            *(sum(len(group[side]) for group in groups) for side in (0, 1)),
            len(groups),
            links.total(),
            sum(
                link_count
                for pair, link_count in links.items()
                if doc_freq[pair] == max_doc_freq[pair[0]]
            ),
            sum(link_count * doc_freq[pair] for pair, link_count in links.items()),
            written(groups),
        )
        for row, groups, links in zip(rows, groups_per_doc, links_per_doc)
    ]


@pytest.fixture(scope="module")
def aligner() -> token_groups.Aligner:
    return token_groups.Aligner(
        Path(TOKENIZER_FILES[0]).read_text("utf-8"),
        Path(TOKENIZER_FILES[1]).read_bytes(),
    )


TEXT_FRAGMENTS = [
    *"ab Z.,'s\n\r\t1é▁鳥🐦\x00\x1c\x85\xa0 　́”",
    "  ",
    " the",
    "<s>",
    "<|endoftext|>",
    "<0x41>",
    "हिंदी",
]
TEXT_FRAGMENTS += [*"。，？、かン"]
TEXT = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join) | st.text(
    max_size=20
)


@settings(deadline=None, max_examples=300)
@given(st.lists(TEXT, min_size=1, max_size=6))
def test_per_word_alignment_matches_full_text_alignment(aligner, texts):
    chunks = aligner.align([text.encode() for text in texts])
    assert aligner.by_words
    assert [
        serialized
        for _, groups in chunks
        for serialized in aligner.written(groups).to_pylist()
    ] == [written(reference_alignment_groups(text)) for text in texts]


def test_sample_corpus_scores_match_brute_force(spark, sample_tables):
    expected = brute_force_alignment_counts(read_rows(sample_tables))
    expected_hashed = sorted(
        (*counts, groups and hashlib.sha256(groups.encode()).hexdigest())
        for *counts, groups in expected
    )
    assert (
        values(
            queries.token_alignment(spark, sample_tables),
            *COUNT_COLUMNS,
            "groups_sha256",
        )
        == expected_hashed
    )


def test_handles_edge_case_rows_large_groups_and_multiple_blocks(
    spark, out, monkeypatch
):
    monkeypatch.setattr(pair_bitmaps, "BLOCK_WORDS", 1000)
    repetitive_texts = [
        "a" * 30_001,
        "=" * 9_000,
        " " * 5_000,
        "0" * 4_000,
        "er" * 9_000,
    ]
    rows = edge_case_documents() + documents_from_texts(
        [*repetitive_texts, "not▁spelt", *(prose(i % 900, 2) for i in range(9000))]
    )
    assert (
        max(
            len(a) * len(b)
            for row in rows[:20]
            for a, b in reference_alignment_groups(row["text"])
        )
        > 10**6
    )

    docs_df = (
        with_conflicting_columns(table(spark, rows))
        .withColumnRenamed("lang", "block")
        .coalesce(2)
    )
    scores_df = alignment.write_alignment_index(
        docs_df, out, *TOKENIZER_FILES
    ).document_scores()
    assert Counter(values(scores_df, *COUNT_COLUMNS, "groups")) == Counter(
        brute_force_alignment_counts(rows)
    )


def test_saved_index_sums_links_for_selected_pairs(spark, out):
    alignment.write_alignment_index(
        table(spark, documents_from_texts(["the the the owl", "owl", "the", None])),
        out,
        *TOKENIZER_FILES,
    )
    index = alignment.AlignmentIndex(spark, out)
    (pair,) = plain_links(reference_alignment_groups("the"))
    assert (*pair, 2, True) in values(
        index.pair_counts(), "a_id", "b_id", "count", "best"
    )
    pairs_df = spark.createDataFrame(
        [(*pair, 1), (0, 0, None)], "a_id int, b_id int, hits int"
    )
    assert values(index.sum_over_links(pairs_df), "doc_id", "hits") == [
        (0, 3),
        (1, 0),
        (2, 1),
        (3, 0),
    ]
    assert values(index.sum_over_links(pairs_df.filter("a_id = 0")), "hits") == [0] * 4


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_scores_are_zero_without_tokens(spark, out, texts):
    scores_df = alignment.write_alignment_index(
        table(spark, documents_from_texts(texts)), out, *TOKENIZER_FILES
    ).document_scores()
    assert values(scores_df, *COUNT_COLUMNS, "groups") == [
        (doc_id, 0, 0, 0, 0, 0, 0, "") for doc_id in range(len(texts))
    ]
