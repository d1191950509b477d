"""Tests for benchmark decontamination. The benchmark items are synthetic test data."""

import random

import pytest
from pyspark.sql.functions import col, inline

from songpost.llm import decontamination, queries, queries_sql
from tests.builders import values
from tests.compare import assert_tables_equal
from tests.llm.corpus import (
    replace_words,
    documents_from_texts,
    edge_case_documents,
    prose,
    run_sql,
    table,
    with_conflicting_columns,
    write_corpus,
)


def benchmark(texts) -> list[dict]:
    return [{"item_id": item_id, "text": text} for item_id, text in enumerate(texts)]


def matches(flags_df):
    return flags_df.select("doc_id", inline("matches"))


def test_sample_corpus_contamination_matches_reference_sql(spark, sample_tables):
    flags_df = queries.benchmark_contamination(spark, sample_tables)
    expected = run_sql(queries_sql.BENCHMARK_MATCHES, sample_tables)
    assert assert_tables_equal(matches(flags_df), expected) > 0
    assert values(flags_df.filter("contaminated"), "doc_id") == sorted(
        set(expected["doc_id"].to_pylist())
    )
    assert set(values(flags_df.filter("NOT contaminated"), "containment")) == {0}


@pytest.mark.parametrize("filter_bits", [2**20, 64])
def test_no_false_negatives_near_threshold_for_any_item_size(
    spark, tmp_path, monkeypatch, filter_bits
):
    monkeypatch.setattr(decontamination, "MAX_FILTER_BITS", filter_bits)
    rng = random.Random(0)
    items = [
        f"which of the following is {prose(size, size)}"
        for size in (0, 1, 4, 9, 14, 15, 16, 40, 130, 500, 900)
    ]
    texts = []
    for doc_id in range(300):
        words = rng.choice(items[1:]).split()
        passage = " ".join(words[: round(len(words) * rng.uniform(0.75, 1))])
        passage = replace_words(
            passage, rng.sample(range(len(passage.split())), len(words) // 100)
        )
        texts.append(
            f"{prose((doc_id, 'a'), rng.choice([0, 30, 3000]))} {passage} {prose((doc_id, 'b'), 3)}"
        )

    input_dir = write_corpus(
        tmp_path, documents=documents_from_texts(texts), benchmark=benchmark(items)
    )
    expected = run_sql(queries_sql.BENCHMARK_MATCHES, input_dir)
    assert_tables_equal(
        matches(queries.benchmark_contamination(spark, input_dir)), expected
    )
    assert 0.8 in expected["containment"].to_pylist()


def test_ignores_case_and_punctuation_and_skips_items_below_min_words(spark):
    items = (
        benchmark(
            ["Wie groß ist l’été, and why?", "name three birds", "yes", "?!", "", None]
        )
        * 2
    )
    items.append({"item_id": None, "text": prose("no id", 20)})
    texts = [
        "WIE!! GROSS!! IST\nL'ÉTÉ — AND WHY",
        "Yes: name three birds.",
        "name three other birds",
        "yes",
    ]
    docs_df = with_conflicting_columns(
        table(spark, documents_from_texts(texts) + edge_case_documents())
    )
    items = with_conflicting_columns(table(spark, items, "benchmark"))
    flags_df = decontamination.flag_contaminated(docs_df, items, min_item_words=3)
    assert flags_df.count() == docs_df.count()
    assert values(matches(flags_df), "doc_id", "item_id", "containment") == [
        (0, 0, 1.0),
        (1, 1, 1.0),
        (None, None, 1.0),
    ]


def test_matches_short_items_and_scripts_without_spaces(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "_ITEMS_PER_ROW", 1)
    items_df = table(
        spark,
        benchmark(["barn owl", "nightjar", "哪一种鸟在夜里唱歌？", "นกอะไรร้องเพลง"]),
        "benchmark",
    )
    texts = [
        "A barn owl, a nightjar.",
        "an owl barn",
        "请问哪一种鸟在夜里唱歌呢",
        "哪一种鸟在白天唱歌",
        "ถามว่านกอะไรร้องเพลงได้",
    ]
    flags_df = decontamination.flag_contaminated(
        table(spark, documents_from_texts(texts)), items_df
    )
    assert values(matches(flags_df), "doc_id", "item_id") == [
        (0, 0),
        (0, 1),
        (2, 2),
        (4, 3),
    ]


def test_drops_only_contaminated_rows_when_ids_are_duplicated(spark):
    docs_df = with_conflicting_columns(table(spark, edge_case_documents()))
    long_text_suffix = " ".join(prose("long", 120_000).split()[-15:])
    items_df = table(
        spark,
        benchmark(
            [prose("first of an id", 15), prose("repeated", 15), long_text_suffix]
        ),
        "benchmark",
    )
    is_contaminated = col("doc_id").isin(906, 908) | (
        col("text") == prose("first of an id")
    )
    assert_tables_equal(
        decontamination.drop_contaminated(docs_df, items_df),
        docs_df.filter(~is_contaminated.eqNullSafe(True)),
    )
    assert_tables_equal(
        decontamination.drop_contaminated(docs_df, items_df.limit(0)), docs_df
    )
