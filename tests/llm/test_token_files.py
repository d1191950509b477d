import json
import os
import zlib
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from songpost.llm import queries, simple8b, token_files, tokenizing
from tests.builders import values
from tests.llm.corpus import (
    documents_from_texts,
    edge_case_documents,
    prose,
    read_rows,
    table,
    with_conflicting_columns,
)

WORD_ENDS = "word_bpe_49k.json"
BYTE_LEVEL = "byte_bpe_50k.json"

RUNS = st.lists(st.tuples(st.integers(0, 64), st.integers(1, 700)), max_size=8)
TEXT_FRAGMENTS = [
    "a",
    "The",
    "I",
    "J",
    "'s",
    "'LL",
    "'",
    ".",
    ",",
    "!",
    "7",
    " ",
    "  ",
    "\n",
    "\r",
    "\t",
    "\x1c",
    "\x00",
]
TEXT_FRAGMENTS += [
    "é",
    "É",
    "\u0301",
    "\u030c",
    "\u0307",
    "\xa0",
    "\x85",
    "\u2003",
    "Σ",
    "ß",
    "鳥",
    "🐦",
    "<|endoftext|>",
]
TEXT_FRAGMENTS += [
    "हिंदी",
    "”",
    "\u3000",
    "\u200b",
    "\u200d",
    "\ufeff",
    "«",
    "。",
    "，",
    "？",
    "、",
    "か",
    "ン",
    "\u3099",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join)
    | st.text(max_size=20),
    max_size=5,
)


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def library(name: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    tokenizer.encode_special_tokens = True
    return tokenizer


@cache
def encoder(name: str) -> tokenizing.Encoder:
    return tokenizing.Encoder(library(name).to_str())


def reference_token_ids(text: str | None, name: str = WORD_ENDS) -> list[int]:
    return library(name).encode(text or "", add_special_tokens=False).ids


def encode_texts(text_encoder: tokenizing.Encoder, texts: list[str]) -> list[list[int]]:
    batches = text_encoder.encode([text.encode() for text in texts])
    return [
        part.tolist()
        for _, ids, end_offsets in batches
        for part in np.split(ids, end_offsets)[:-1]
    ]


@settings(deadline=None)
@given(RUNS, st.sampled_from([np.uint32, np.uint64]))
def test_simple8b_blocks_decode_independently(runs, dtype):
    rng = np.random.default_rng(0)
    parts = [rng.integers(0, 2**bits, count, np.uint64) for bits, count in runs]
    numbers = np.concatenate([np.zeros(0, np.uint64), *parts]).astype(dtype)
    words, block_starts = simple8b.encode(numbers)
    assert simple8b.decode(words, dtype).tolist() == numbers.tolist()
    blocks = [
        simple8b.decode(block).tolist() for block in np.split(words, block_starts)[1:]
    ]
    assert blocks == [
        numbers[start : start + 1024].tolist() for start in range(0, len(numbers), 1024)
    ]


def test_simple8b_encoding_matches_known_words():
    numbers = [0] * 120 + [1] * 60 + [0x7FFF, 1, 2, 3] + [0x8000, 5, 6] + [2**63 + 9]
    words, _ = simple8b.encode(np.array(numbers, np.uint64))
    assert words.tolist() == [
        1 << 60,
        2 << 60 | 2**60 - 1,
        12 << 60 | 3 << 45 | 2 << 30 | 1 << 15 | 0x7FFF,
        13 << 60 | 6 << 40 | 5 << 20 | 0x8000,
        15 << 60 | 9,
        0 << 60 | 8,
    ]


@pytest.mark.parametrize("name", [WORD_ENDS, BYTE_LEVEL])
@settings(deadline=None, max_examples=400)
@given(texts=TEXTS)
def test_per_word_encoding_matches_full_text_encoding(name, texts):
    assert encoder(name).by_words
    assert encode_texts(encoder(name), texts) == [
        reference_token_ids(text, name) for text in texts
    ]


def test_batches_with_empty_texts_stay_aligned_with_input(monkeypatch):
    monkeypatch.setattr(tokenizing, "BATCH_BYTES", 20)
    texts = ["", prose(0, 9), "a", "", prose(1, 9), prose(0, 12), "", ""]
    assert encode_texts(encoder(WORD_ENDS), texts) == [
        reference_token_ids(text) for text in texts
    ]


def test_full_cache_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokenizing, "CACHE_BYTES", 3000)
    for seed in (0, 0, 1, 2, 0):
        assert encode_texts(encoder(WORD_ENDS), [prose(seed)]) == [
            reference_token_ids(prose(seed))
        ]


@pytest.mark.parametrize("letters", ["abcéßя", "abcq"])
def test_recovers_word_boundaries_even_when_tokenizer_splits_words(letters):
    config = json.loads(library(WORD_ENDS).to_str())
    config["normalizer"]["normalizers"].append(
        {"type": "Replace", "pattern": {"String": "q"}, "content": " q "}
    )
    splitting_encoder = tokenizing.Encoder(json.dumps(config))
    texts = [prose(seed, 300, letters) for seed in range(3)]
    assert splitting_encoder.by_words
    assert encode_texts(splitting_encoder, texts) == [
        reference_token_ids(text.replace("q", " q ")) for text in texts
    ]


def test_long_text_of_three_byte_characters_is_tokenized_per_word(monkeypatch):
    text = prose("long", 20_000, "कखगचजतदनमािु")
    captured_texts = []
    original_library_ids = tokenizing.library_ids
    monkeypatch.setattr(
        tokenizing,
        "library_ids",
        lambda encode, texts: captured_texts.extend(texts)
        or original_library_ids(encode, texts),
    )
    assert encode_texts(encoder(WORD_ENDS), [text]) == [reference_token_ids(text)]
    assert max(map(len, captured_texts)) < 200


@pytest.mark.parametrize("name", [WORD_ENDS, BYTE_LEVEL])
def test_long_text_without_spaces_is_tokenized_per_clause(name, monkeypatch):
    clauses = prose("long", 20_000, "鳥山水木空のがとカラス").split()
    captured_texts = []
    original_library_ids = tokenizing.library_ids
    text = "".join(
        clause + "，、。？"[index % 4] for index, clause in enumerate(clauses)
    )
    monkeypatch.setattr(
        tokenizing,
        "library_ids",
        lambda encode, texts: captured_texts.extend(texts)
        or original_library_ids(encode, texts),
    )
    assert encode_texts(encoder(name), [text]) == [reference_token_ids(text, name)]
    assert max(map(len, captured_texts)) < 200


def test_character_split_across_texts_is_not_a_clause_boundary():
    # Deliberately split inside multibyte characters.
    utf8_bytes = "鳥鳥。鳥".encode()
    for offset in range(len(utf8_bytes)):
        texts = [utf8_bytes[:offset], utf8_bytes[offset:]]
        ((_, ids, _),) = encoder(WORD_ENDS).encode(texts)
        assert ids.tolist() == [
            token_id
            for text in texts
            for token_id in reference_token_ids(text.decode(errors="replace"))
        ]


def test_invalid_utf8_is_encoded_as_replacement_characters():
    # Deliberately malformed input.
    invalid_utf8 = b"some caf\xc3 and \xff\xfe words \xe9t\xe9"
    ((_, ids, _),) = encoder(WORD_ENDS).encode([invalid_utf8])
    assert ids.tolist() == reference_token_ids(invalid_utf8.decode(errors="replace"))


def test_falls_back_to_full_text_when_per_word_encoding_differs():
    config = json.loads(library(BYTE_LEVEL).to_str())
    config["normalizer"] = {"type": "Prepend", "prepend": "# "}
    full_text_encoder = tokenizing.Encoder(json.dumps(config))
    assert not full_text_encoder.by_words
    assert encode_texts(full_text_encoder, ["two words", "more"]) == [
        reference_token_ids("# two words", BYTE_LEVEL),
        reference_token_ids("# more", BYTE_LEVEL),
    ]


def test_sample_documents_round_trip_through_token_files(spark, sample_tables):
    expected, start = [], 0
    for row in sorted(read_rows(sample_tables), key=lambda row: row["doc_id"]):
        ids = np.array([*reference_token_ids(row["text"]), 2], "<u4")
        expected.append((row["doc_id"], start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert (
        values(
            queries.packed_tokens(spark, sample_tables),
            "doc_id",
            "start",
            "n_tokens",
            "ids_crc32",
        )
        == expected
    )


def test_edge_case_documents_round_trip_in_doc_id_order(spark, out):
    rows = edge_case_documents()
    token_files.write_token_files(
        with_conflicting_columns(table(spark, rows)),
        out,
        tokenizer_file(WORD_ENDS),
        49407,
    )
    actual = values(token_files.read_token_files(spark, out), "start", "doc_id", "ids")
    assert [row[1] for row in actual] == [
        None,
        *sorted(row["doc_id"] for row in rows if row["doc_id"]),
    ]
    assert [row[0] for row in actual] == np.cumsum(
        [0, *(len(row[2]) // 4 for row in actual[:-1])]
    ).tolist()
    expected = [
        (
            row["doc_id"],
            np.array([*reference_token_ids(row["text"]), 49407], "<u4").tobytes(),
        )
        for row in rows
    ]
    assert sorted((row[1:] for row in actual), key=repr) == sorted(expected, key=repr)


def test_skewed_doc_id_is_split_across_files_preserving_order(
    spark, tmp_path, monkeypatch
):
    docs = spark.range(0, 800, numPartitions=40).selectExpr(
        "IF(id % 2 = 0, 7, id) AS doc_id", "string(id % 4) AS text"
    )

    def write_and_read(name: str) -> tuple[list, int]:
        token_files.write_token_files(
            docs, str(tmp_path / name), tokenizer_file(WORD_ENDS), 2
        )
        files = json.loads((tmp_path / name / "index.json").read_text())["files"]
        tokens_df = token_files.read_token_files(spark, str(tmp_path / name))
        return values(tokens_df, "start", "doc_id", "ids"), max(
            file["documents"] for file in files
        )

    baseline_rows, baseline_max_docs = write_and_read("together")
    monkeypatch.setattr("songpost.operators.relational.HOT_GROUP_ROWS", 100)
    split_rows, split_max_docs = write_and_read("spread")
    assert split_rows == baseline_rows and split_max_docs < 200 < baseline_max_docs


def test_supports_custom_sort_order(spark, out):
    docs = table(spark, documents_from_texts(map(prose, range(30))))
    token_files.write_token_files(
        docs, out, tokenizer_file(BYTE_LEVEL), 0, order=-col("doc_id")
    )
    assert [
        row[1]
        for row in values(token_files.read_token_files(spark, out), "start", "doc_id")
    ] == [*range(30)][::-1]


def test_reads_arbitrary_ranges_and_rejects_truncated_file():
    ids = np.random.default_rng(0).zipf(1.3, 5000).astype(np.uint32)
    file = pa.BufferOutputStream()
    batches = [
        (pa.array([7, None]), np.array([700, 800]), ids[:1500]),
        (pa.array([-1]), np.array([3500]), ids[1500:]),
    ]
    assert token_files.write_token_file(file, batches) == (3, 5000)

    buffer = file.getvalue()
    token_file = token_files.TokenFile(pa.BufferReader(buffer))
    assert token_file.doc_ids.to_pylist() == [
        7,
        None,
        -1,
    ] and token_file.bounds.tolist() == [0, 700, 1500, 5000]
    for start, end in [(0, 0), (0, 5000), (1023, 1025), (1024, 2048), (4999, 5000)]:
        assert token_file.ids(start, end).tolist() == ids[start:end].tolist()
    with pytest.raises(ValueError, match="not a whole"):
        token_files.TokenFile(pa.BufferReader(buffer[:-8]))


def test_long_texts_with_adjacent_ids_are_balanced_across_files(spark, tmp_path):
    docs = spark.range(4000).selectExpr(
        "id AS doc_id", "repeat('word ', IF(id < 400, 1000, 10)) AS text"
    )
    token_files.write_token_files(
        docs, str(tmp_path / "tokens"), tokenizer_file(WORD_ENDS), end_id=2
    )
    token_counts = [
        file["ids"]
        for file in json.loads((tmp_path / "tokens/index.json").read_text())["files"]
    ]
    assert (
        sum(token_counts) == 400 * 1001 + 3600 * 11
        and max(token_counts) < 1.6 * sum(token_counts) / 8
    )
