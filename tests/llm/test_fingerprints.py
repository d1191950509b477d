import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from songpost.llm import fingerprints
from tests.builders import records, values
from tests.llm.corpus import (
    edge_case_documents,
    prose,
    table,
    with_conflicting_columns,
    word_shingles,
)


def compare_text_pairs(spark, pairs: list[tuple], sketch_size: int) -> list[dict]:
    return records(
        fingerprints.compare_texts(
            spark.createDataFrame(pairs, "text string, other string"),
            ["other"],
            sketch_size,
        )
    )


def compute_exact_metrics(
    text: str | None, other: str | None
) -> tuple[float, float, int]:
    a = word_shingles(text, 5)
    b = word_shingles(other, 5)
    return (
        len(a & b) / len(a | b) if a | b else 1.0,
        len(a & b) / len(a) if a else 1.0,
        len(a),
    )


def get_estimated_metrics(row: dict) -> tuple[float, float, float]:
    return row["other_resemblance"], row["other_containment"], row["distinct_shingles"]


def test_short_texts_are_compared_exactly(spark):
    texts = [
        prose(0, 30),
        prose(0, 50),
        prose(1, 30),
        "two words",
        "Two\tWORDS",
        " ",
        None,
    ]
    pairs = [(text, other) for text in texts for other in texts]
    assert [
        get_estimated_metrics(row) for row in compare_text_pairs(spark, pairs, 64)
    ] == [compute_exact_metrics(*pair) for pair in pairs]


def test_long_text_estimates_are_unbiased_and_within_sketch_error_bound(spark):
    suffixes = [(prose((n, "a"), 400), prose((n, "b"), 1400)) for n in range(60)]
    pairs = [
        (f"{prose(n, 1200)} {suffix_a}", f"{prose(n, 1200)} {suffix_b}")
        for n, (suffix_a, suffix_b) in enumerate(suffixes)
    ]
    ratios = np.array(
        [get_estimated_metrics(row) for row in compare_text_pairs(spark, pairs, 256)]
    ) / [compute_exact_metrics(*pair) for pair in pairs]
    assert ratios.mean(axis=0) == pytest.approx(1, abs=0.025)
    assert (ratios.std(axis=0) < 1.5 / 256**0.5).all()


def test_containment_is_null_when_other_text_is_much_larger(spark):
    (row,) = compare_text_pairs(spark, [(prose(0, 6), prose(0, 50_000))], 8)
    assert row["other_containment"] is None and row["other_resemblance"] == 0


def test_merged_sketches_of_overlapping_chunks_match_full_text_sketch(spark):
    words = prose("book", 1000).split()
    chunks = [
        (None, " ".join(words[start : start + 104])) for start in range(0, 1000, 100)
    ] * 2
    chunk_sketches_df = spark.createDataFrame(
        [*chunks, ("blank", None)], "hash string, text string"
    ).select("hash", fingerprints.sketch("text").alias("sketch"))
    texts = [" ".join(words), " ".join(words[:504]), " ".join(words[500:])]
    text_sketches_df = (
        spark.range(1)
        .select(*(fingerprints.sketch(lit(text)) for text in texts))
        .toDF("whole", "head", "tail")
    )
    ((full_sketch, merged_sketch),) = text_sketches_df.select(
        "whole", fingerprints.merge(col("head"), col("tail"))
    ).collect()

    assert len(full_sketch) == fingerprints.SKETCH_SIZE and merged_sketch == full_sketch
    assert values(
        fingerprints.merge_sketches_by_group(chunk_sketches_df, ["hash"]),
        "hash",
        "sketch",
    ) == [("blank", []), (None, full_sketch)]


def test_edge_case_fingerprints_round_trip_through_hex(spark):
    docs_df = with_conflicting_columns(table(spark, edge_case_documents())).withColumn(
        "own", col("text")
    )
    result_df = fingerprints.compare_texts(docs_df, ["own"])
    result_df = result_df.withColumn(
        "same", fingerprints.from_hex(col("fingerprint")) == fingerprints.sketch("text")
    )
    assert values(result_df, "same", "own_resemblance", "row") == [
        (True, 1.0, "mine")
    ] * len(edge_case_documents())
    assert values(result_df.filter("fingerprint = ''"), "doc_id") == [901, 902, 903]
    assert fingerprints.compare_texts(docs_df.limit(0), ["own"]).isEmpty()
