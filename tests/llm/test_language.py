import zlib
from collections import Counter

import numpy as np
import pytest

from songpost.llm import language, queries
from tests.builders import records, values
from tests.llm.corpus import (
    document,
    documents_from_texts,
    edge_case_documents,
    prose,
    read_rows,
    table,
    with_conflicting_columns,
    write_corpus,
)

# Synthetic languages: three closely related ones that differ by one letter, one unrelated, and one with no family.
ALPHABETS = {
    "da": "aeiklnrstø",
    "sv": "aeiklnrstö",
    "nb": "aeiklnrstå",
    "ru": "аеиклнрстя",
    "xx": "qwxyzuo",
}


def test_classifies_held_out_samples_without_label_leakage(
    spark, sample_tables, tmp_path
):
    rows = read_rows(sample_tables)
    predictions = sorted(
        records(queries.language_predictions(spark, sample_tables)),
        key=lambda row: row["doc_id"],
    )
    assert [row["held_out"] for row in predictions] == [
        zlib.crc32(b"%d" % row["doc_id"]) % 4 == 2 for row in rows
    ]
    correct = [
        pred["lang_pred"] == row["lang"]
        for pred, row in zip(predictions, rows)
        if pred["held_out"]
    ]
    assert np.mean(correct) >= 0.97 and all(
        0 <= pred["score"] <= 1 for pred in predictions
    )

    masked_fields = {"lang": "xx", "source": None}
    masked_rows = [
        row | masked_fields if pred["held_out"] else row
        for pred, row in zip(predictions, rows)
    ]
    rerun_df = queries.language_predictions(
        spark, write_corpus(tmp_path, documents=masked_rows[::-1])
    )
    assert sorted(records(rerun_df), key=lambda row: row["doc_id"]) == predictions


def test_pairwise_classifiers_distinguish_related_languages(spark):
    def make_corpus(seed: str, count: int) -> list[dict]:
        cases = [
            (lang, alphabet, doc_id)
            for lang, alphabet in ALPHABETS.items()
            for doc_id in range(count)
        ]
        return [
            document(doc_id, prose((seed, doc_id), 30, alphabet), lang=lang)
            for lang, alphabet, doc_id in cases
        ]

    duplicates = [document(0, prose("copy", 30, ALPHABETS["ru"]), lang="ru")] * 100
    model = language.train_language_model(
        table(spark, make_corpus("train", 60) + duplicates), sample_size=250
    )
    assert [(family.languages, len(family.duels)) for family in model.families] == [
        (["da", "nb", "sv"], 3),
        (["ru"], 0),
        (["xx"], 0),
    ]
    predictions = values(
        language.identify_languages(table(spark, make_corpus("test", 20)), model),
        "lang",
        "lang_pred",
        "score",
    )
    assert all(label == pred and score > 0.5 for label, pred, score in predictions)


def test_learns_language_from_heavily_duplicated_texts(spark):
    distinct_rows = documents_from_texts(
        (prose(seed, 30, ALPHABETS["da"]) for seed in range(10)), lang="da"
    )
    duplicate_rows = documents_from_texts(
        [prose("copy", 30, ALPHABETS["ru"])] * 5000, lang="ru"
    )
    model = language.train_language_model(
        table(spark, distinct_rows + duplicate_rows), sample_size=20
    )
    assert model.predict(prose("unseen", 30, ALPHABETS["ru"]).encode())[0] == "ru"


def test_texts_without_letters_are_undetermined_and_other_columns_are_preserved(spark):
    rows = (
        documents_from_texts(["12 + 3 = 15 🐦", "鳥"], lang="ja")
        + edge_case_documents()
    )
    docs = with_conflicting_columns(table(spark, rows))
    predictions_df = language.identify_languages(
        docs, language.train_language_model(docs)
    )
    assert (
        predictions_df.count() == len(rows)
        and predictions_df.columns.count("score") == 1
    )
    assert values(
        predictions_df.filter("lang_pred = 'und'"), "doc_id", "score", "row"
    ) == [(doc_id, 0.0, "mine") for doc_id in (0, 901, 902, 903)]


def test_model_handles_zero_or_one_training_language(spark):
    docs = table(spark, documents_from_texts(["some words"]))
    for train_df, expected in ((docs.limit(0), ("und", 0.0)), (docs, ("en", 1.0))):
        predictions_df = language.identify_languages(
            docs, language.train_language_model(train_df)
        )
        assert values(predictions_df, "lang_pred", "score") == [expected]


def test_svm_minimises_squared_hinge_loss():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(60, 5)) + np.repeat([[0.5], [-0.5]], 30, axis=0)
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    examples = [(np.arange(5), point) for point in points]
    weights = language.fit_svm(examples[:30], examples[30:], cost=1.0)[:5]

    def loss(w: np.ndarray) -> float:
        return (
            w @ w / 2
            + (np.maximum(0, 1 - np.repeat([1, -1], 30) * (points @ w)) ** 2).sum()
        )

    assert all(
        loss(weights) < loss(weights + delta)
        for delta in rng.normal(scale=0.1, size=(200, 5))
    )


def test_groups_tags_with_subtags_into_families_and_enforces_max_languages(spark):
    tags = {"dan_Latn": "da", "sv-SE": "sv", "rus_Cyrl": "ru"}
    docs = table(
        spark,
        [
            document(0, prose(tag, 30, ALPHABETS[code]), lang=tag)
            for tag, code in tags.items()
        ],
    )
    model = language.train_language_model(docs, max_languages=3)
    assert [family.languages for family in model.families] == [
        ["dan_Latn", "sv-SE"],
        ["rus_Cyrl"],
    ]
    with pytest.raises(ValueError, match="more than 2"):
        language.train_language_model(docs, max_languages=2)


def test_ties_resolve_to_first_label():
    zero_weights = np.zeros((2**language._FEATURE_BITS, 2), np.float32)
    families = [
        language.Family(pair, np.array([[0, 1]]), zero_weights[:, :1])
        for pair in (["da", "sv"], ["es", "fr"])
    ]
    assert language.LanguageModel(families, zero_weights).predict(b"word") == (
        "da",
        0.25,
    )


def test_predictions_match_brute_force_ngram_counts_and_pairwise_voting(spark):
    def brute_force_predict(text: str) -> str:
        data = f" {text}  ".encode()
        ngrams = [
            int.from_bytes(data[i : i + length])
            for length in (2, 3, 4)
            for i in range(len(data) - length + 1)
        ]
        bucket_counts = Counter(
            ngram * 0x9E3779B1 % 2**32 * len(model.weights) >> 32 for ngram in ngrams
        )

        def compute_margins(weights: np.ndarray) -> np.ndarray:
            return sum(
                weights[bucket] * (count / len(ngrams)) ** 0.5
                for bucket, count in bucket_counts.items()
            )

        family = model.families[compute_margins(model.weights).argmax()]
        votes = Counter()
        margin_sums = Counter()
        for (left, right), margin in zip(family.duels, compute_margins(family.weights)):
            votes[left if margin > 0 else right] += 1
            margin_sums.update({left: margin, right: -margin})
        return family.languages[
            max(range(len(family.languages)), key=lambda i: (votes[i], margin_sums[i]))
        ]

    train_rows = [
        document(n, prose(n, 30, alphabet), lang=lang)
        for lang, alphabet in ALPHABETS.items()
        for n in range(30)
    ]
    model = language.train_language_model(table(spark, train_rows))
    # Mix two languages per text so that the pairwise margins are small.
    texts = [
        prose((a, b, n), 8, a + b)
        for a in ALPHABETS.values()
        for b in ALPHABETS.values()
        for n in range(4)
    ]
    predictions_df = language.identify_languages(
        table(spark, documents_from_texts(texts)), model
    )
    assert values(predictions_df, "doc_id", "lang_pred") == list(
        enumerate(map(brute_force_predict, texts))
    )
