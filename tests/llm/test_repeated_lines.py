from functools import partial

import numpy as np
import pytest

from songpost.llm import queries, queries_sql, repeated_lines
from songpost.llm.perfect_hash import CountTable, PerfectHash
from tests.builders import values
from tests.compare import assert_tables_equal
from tests.llm.corpus import (
    documents_from_texts,
    edge_case_documents,
    run_sql,
    table,
    with_conflicting_columns,
)


@pytest.fixture(
    params=[2**20, 600], ids=["all shards stay open", "most are opened again"]
)
def either_way(request, monkeypatch) -> None:
    monkeypatch.setattr(repeated_lines, "LINES_PER_SHARD", 5)
    drop_with_cache_size = partial(
        repeated_lines.drop_repeated_lines, cache_bytes=request.param
    )
    monkeypatch.setattr(repeated_lines, "drop_repeated_lines", drop_with_cache_size)


def random_keys(count: int, seed: int = 0) -> np.ndarray:
    return np.random.default_rng(seed).integers(0, 2**64, (count, 2), np.uint64)


@pytest.mark.parametrize("count", [1, 2, 64, 1000, 50_000])
def test_perfect_hash_is_minimal_and_compact(count):
    keys = random_keys(count)
    keys[: count // 2, 0] = 7
    perfect_hash = PerfectHash.of(keys)
    assert sorted(perfect_hash.places(keys)) == list(range(count))
    assert 8 * len(perfect_hash.bits) <= 3.6 * count + 256


@pytest.mark.parametrize(("largest", "width"), [(255, 1), (256, 2), (2**40, 8)])
def test_count_table_returns_stored_counts_and_zero_for_unknown_keys(largest, width):
    keys = random_keys(200)
    counts = np.array([largest, *range(1, 200)])
    count_table = CountTable(CountTable.encode(keys, counts))
    assert count_table.count_bytes == width
    assert count_table.counts(keys).tolist() == counts.tolist()
    assert not count_table.counts(random_keys(100_000, seed=1)).any()


def test_sample_line_removal_matches_sql(spark, sample_tables, either_way):
    result = queries.repeated_line_removal(spark, sample_tables).toArrow()
    assert_tables_equal(
        result, run_sql(queries_sql.REPEATED_LINE_REMOVAL, sample_tables)
    )
    assert any(result["n_dropped"].to_pylist())


def test_line_normalisation_and_counting_rules(spark, either_way):
    cases = {
        "Menu\nfirst\n\nMENU": ("first\n", 4, 2),
        "\t menu\r\n \nsecond": (" \nsecond", 3, 1),
        "menu": ("", 1, 1),
        "menu\xa0\nme nu": ("menu\xa0\nme nu", 2, 0),
        "twice\ntwice\ntwice\nÉté": ("twice\ntwice\ntwice\nÉté", 4, 0),
        "twice\nété": ("twice\nété", 2, 0),
        "été\n": ("été\n", 2, 0),
        None: ("", 1, 0),
    }
    edge_cases = edge_case_documents()
    cleaned_df = repeated_lines.drop_repeated_lines(
        with_conflicting_columns(
            table(spark, documents_from_texts(cases) + edge_cases)
        ),
        3,
    )
    actual = values(cleaned_df, "doc_id", "text", "n_lines", "n_dropped", "cleaned")

    expected = [
        (doc_id, *result, "mine") for doc_id, result in enumerate(cases.values())
    ]
    expected += [
        (
            row["doc_id"],
            row["text"] or "",
            (row["text"] or "").count("\n") + 1,
            0,
            "mine",
        )
        for row in edge_cases
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_index_is_reusable_across_thresholds_and_documents(spark):
    index = repeated_lines.index_lines(
        table(spark, documents_from_texts(["a\nb\nc", "a\nb", "a"]))
    )
    new_docs = table(spark, documents_from_texts(["a\nb\nc\nd"]))
    texts = [
        values(repeated_lines.drop_repeated_lines(new_docs, threshold, index), "text")
        for threshold in (2, 3, 4)
    ]
    assert texts == [["c\nd"], ["b\nc\nd"], ["a\nb\nc\nd"]]
    with pytest.raises(ValueError, match="at least 2"):
        repeated_lines.drop_repeated_lines(new_docs, 1, index)


def test_duplicate_rows_are_counted_separately(spark):
    cleaned_df = repeated_lines.drop_repeated_lines(
        table(spark, documents_from_texts(["a"]) * 2), 2
    )
    assert values(cleaned_df, "n_dropped") == [1, 1]
