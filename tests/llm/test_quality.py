import math
import random
import string
import zlib

import numpy as np
import pytest

from songpost.llm import quality, queries
from songpost.llm.quality_features import extract_text_features
from tests.builders import values
from tests.llm.corpus import (
    documents_from_texts,
    edge_case_documents,
    prose,
    read_rows,
    table,
    with_conflicting_columns,
    write_corpus,
)


def junk(seed: int, share: float = 1.0) -> str:
    """Return synthetic prose with the fraction `share` of its words deliberately corrupted."""
    return " ".join(
        f"{word}###" if i < 100 * share else word
        for i, word in enumerate(prose(seed).split())
    )


def test_scores_held_out_samples_without_label_leakage(spark, sample_tables, tmp_path):
    scores = values(
        queries.quality_scores(spark, sample_tables),
        "doc_id",
        "held_out",
        "score",
        "predicted",
    )
    assert all(
        held_out == (zlib.crc32(b"%d" % doc_id) % 5 == 0)
        for doc_id, held_out, _, _ in scores
    )
    assert all(
        0 <= score <= 1 and pred == (score >= 0.3) for _, _, score, pred in scores
    )
    labels = read_rows(sample_tables, "labels")
    predictions = {doc_id: pred for doc_id, held_out, _, pred in scores if held_out}
    for label in (0, 1):
        class_predictions = [
            predictions[row["doc_id"]]
            for row in labels
            if row["doc_id"] in predictions and row["quality"] == label
        ]
        assert class_predictions.count(label) >= 0.9 * len(class_predictions) > 0

    flipped_labels = [
        row | {"quality": 1 - row["quality"]} if row["doc_id"] in predictions else row
        for row in labels
    ]
    rerun_df = queries.quality_scores(
        spark,
        write_corpus(
            tmp_path, documents=read_rows(sample_tables), labels=flipped_labels
        ),
    )
    assert values(rerun_df, "doc_id", "held_out", "score", "predicted") == scores


def test_bradley_terry_recovers_weights_from_noisy_preferences():
    rng = np.random.default_rng(0)
    true_weights = np.array([2.0, -1.0, 0.0])
    differences = rng.normal(size=(50_000, 3))
    first_wins = rng.random(50_000) < 1 / (1 + np.exp(-differences @ true_weights))
    # Compare every row against an extra all-zero baseline row.
    pair_indices = np.where([first_wins, ~first_wins], np.arange(50_000), 50_000)
    fitted_weights = quality.fit_bradley_terry(
        np.vstack([differences, np.zeros(3)]), *pair_indices, penalty=0.1
    )
    assert fitted_weights == pytest.approx(true_weights, abs=0.05)


def test_ranks_unseen_texts_from_preferences_and_filters_by_quantile(spark):
    train_df = table(spark, documents_from_texts(junk(i, i / 20) for i in range(20)))
    pairs = [
        (better, worse) for better in range(20) for worse in range(better + 3, 20)
    ] + [(0, 99), (None, 1)]
    ranker = quality.fit_ranker(
        train_df, spark.createDataFrame(pairs, "better_id long, worse_id long")
    )

    docs = table(
        spark,
        documents_from_texts(
            [junk(50, 0), junk(51, 0.3), junk(52, 0.6), junk(52, 0.6), junk(53, 1)]
        ),
    )
    expected = {
        0: [0, 1, 2, 3, 4],
        0.2: [0, 1, 2, 3],
        0.5: [0, 1, 2, 3],
        0.6: [0, 1],
        1: [],
    }
    for reject_share, accepted_ids in expected.items():
        ranking = quality.rank_corpus(docs, ranker, reject_share=reject_share)
        assert (
            values(ranking.accepted(docs), "doc_id")
            == values(ranking.kept(), "doc_id")
            == accepted_ids
        )
        assert values(ranking.scores().filter("accepted"), "doc_id") == accepted_ids
        assert ranking.rejected_share == pytest.approx(1 - len(accepted_ids) / 5)


def test_handles_edge_case_documents_and_labels(spark):
    rows = (
        documents_from_texts([*map(prose, range(30)), *map(junk, range(30, 40))])
        + edge_case_documents()
    )
    labels = [
        {"doc_id": doc_id, "quality": int(doc_id < 30)} for doc_id in range(0, 40, 2)
    ] * 2
    edge_case_labels = [(None, 1), (1, None), (2, 0), (3, 0), (3, 1), (777, 0)]
    labels += [
        {"doc_id": doc_id, "quality": label} for doc_id, label in edge_case_labels
    ]
    docs = with_conflicting_columns(table(spark, rows))
    ranking = quality.rank_by_labels(
        docs, with_conflicting_columns(table(spark, labels, "labels"))
    )

    scores = values(ranking.scores(), "score")
    assert len(scores) == len(rows) and 0 <= scores[0] <= scores[-1] <= 1
    assert ranking.accepted(docs).columns == ranking.kept().columns == docs.columns
    assert values(ranking.kept(), "doc_id", "text") == values(
        ranking.accepted(docs), "doc_id", "text"
    )
    assert values(
        ranking.accepted(docs).filter("doc_id BETWEEN 0 AND 39"), "doc_id"
    ) == list(range(30))


@pytest.mark.parametrize("labels", [[], [{"doc_id": 0, "quality": 0}]])
def test_accepts_all_documents_when_a_label_class_is_missing(spark, labels):
    docs = table(spark, documents_from_texts([junk(0), prose(1), None]))
    assert values(
        quality.rank_by_labels(docs, table(spark, labels, "labels")).accepted(docs),
        "doc_id",
    ) == [0, 1, 2]


def test_letter_substituted_text_ranks_below_prose(spark, sample_tables):
    def substitute_letters(text: str) -> str:
        """Deliberately corrupt the text with an alphabet permutation unique to that text."""
        letters = "".join(random.Random(text).sample(string.ascii_lowercase, 26))
        return text.translate(
            str.maketrans(string.ascii_letters, letters + letters.upper())
        )

    positive_ids = {
        row["doc_id"]
        for row in read_rows(sample_tables, "labels")
        if row["quality"] == 1
    }
    texts = list(
        {
            row["text"]: 0
            for row in read_rows(sample_tables)
            if row["doc_id"] in positive_ids and row["n_chars"] > 200
        }
    )
    num_texts, num_train = len(texts), len(texts) // 2
    docs = table(spark, documents_from_texts([*texts, *map(substitute_letters, texts)]))
    pairs = [
        (doc_id, num_texts + (doc_id + shift) % num_train)
        for doc_id in range(num_train)
        for shift in range(8)
    ]
    ranker = quality.fit_ranker(
        docs, spark.createDataFrame(pairs, "better_id long, worse_id long")
    )
    held_out_df = docs.filter(f"doc_id % {num_texts} >= {num_train}")
    accepted_ids = values(
        quality.rank_corpus(held_out_df, ranker, reject_share=0.5).kept(), "doc_id"
    )
    assert (
        sum(doc_id < num_texts for doc_id in accepted_ids)
        >= 0.97 * len(accepted_ids)
        > 0
    )


def test_weights_and_cutoff_match_reference_with_broadcast_disabled(spark, monkeypatch):
    monkeypatch.setattr("songpost.llm.tables.MAX_BROADCAST_BYTES", -1)
    rng = random.Random(0)
    texts = [junk(i, i / 40) for i in range(40)]
    pairs = [
        sorted(rng.sample(range(40), 2), reverse=rng.random() < 0.2) for _ in range(200)
    ]
    docs = table(spark, documents_from_texts(texts))
    ranker = quality.fit_ranker(
        docs, spark.createDataFrame(pairs, "better_id long, worse_id long"), penalty=1.0
    )

    features = [
        row.astype(float)
        for row in extract_text_features([text.encode() for text in texts])
    ]
    differences, weights = [features[a] - features[b] for a, b in pairs], np.zeros(
        len(features[0])
    )
    for _ in range(300):
        weights += (
            sum(row / (1 + math.exp(row @ weights)) for row in differences) - weights
        ) / 20
    assert ranker.weights == pytest.approx(weights, abs=2e-3)
    top_ids = sorted(range(40), key=lambda doc_id: features[doc_id] @ weights)[10:]
    assert values(
        quality.rank_corpus(docs, ranker, reject_share=0.25).kept(), "doc_id"
    ) == sorted(top_ids)


def test_features_are_independent_of_chunk_size(monkeypatch):
    texts = [prose("long", 500).encode(), b"a"]
    expected = list(extract_text_features(texts))
    monkeypatch.setattr("songpost.llm.quality_features._BYTES_AT_ONCE", 7)
    assert np.array_equal(list(extract_text_features(texts)), expected)
