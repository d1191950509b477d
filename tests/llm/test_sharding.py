import zlib
from bisect import bisect_left, bisect_right
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import array, col, lit, spark_partition_id

from songpost.llm import queries, sharding
from songpost.llm.ordering import RangePartitioner
from tests.builders import values
from tests.compare import assert_tables_equal
from tests.llm.corpus import (
    edge_case_documents,
    read_rows,
    table,
    with_conflicting_columns,
)


def assert_shards_in_curve_order(sharded_df, num_shards: int) -> list[int]:
    """Assert that slots are contiguous and the curve index is non-decreasing, and return the row count per shard."""
    rows = values(sharded_df, "shard", "slot", "curve_index")
    counts = np.bincount([row[0] for row in rows], minlength=num_shards).tolist()
    assert [row[:2] for row in rows] == [
        (shard, slot) for shard in range(num_shards) for slot in range(counts[shard])
    ]
    assert [row[2] for row in rows] == sorted(row[2] for row in rows)
    return counts


@pytest.mark.parametrize(
    ("dimensions", "bits"), [(1, 3), (2, 1), (2, 4), (3, 3), (4, 2)]
)
def test_hilbert_curve_visits_every_cell_once_in_unit_steps(spark, dimensions, bits):
    axes = [f"axis_{i}" for i in range(dimensions)]
    grid = spark.createDataFrame(list(product(range(2**bits), repeat=dimensions)), axes)
    grid = grid.withColumn("cell", array(axes))
    indexes, cells = zip(
        *values(sharding.with_hilbert_index(grid, axes, bits), "curve_index", "cell")
    )
    assert list(indexes) == list(range(2 ** (bits * dimensions)))
    assert (np.abs(np.diff(cells, axis=0)).sum(axis=1) == 1).all()


def test_samples_round_trip_through_sixteen_balanced_shards(spark, sample_tables):
    sharded_df = queries.hilbert_shards(spark, sample_tables)
    counts = assert_shards_in_curve_order(sharded_df, 16)
    assert max(counts) - min(counts) <= 1
    texts = {row["doc_id"]: row["text"].encode() for row in read_rows(sample_tables)}
    assert values(sharded_df, "doc_id", "size", "text_crc32", "law", "grown_shard") == [
        (doc_id, len(text) + 1, zlib.crc32(text), "rows", None)
        for doc_id, text in sorted(texts.items())
    ]


def test_filter_on_either_dimension_skips_most_files(spark, out):
    df = spark.range(4096).selectExpr(
        "id", "pow(id % 64, 3) AS x", "format_string('%02d', id DIV 64) AS y"
    )
    sharding.write_shards(
        sharding.assign_shards(df, ["x", "y"], 64, identity=["id"]), out, ["x", "y"]
    )
    total_files = len(sharding.read_shards(spark, out).inputFiles())
    for bounds, expected_count, max_fraction in [
        ({"x": (0, 343)}, 512, 0.2),
        ({"y": ("40", "47")}, 512, 0.2),
        ({"x": (-2, -1)}, 0, 0),
    ]:
        filtered_df = sharding.read_shards(spark, out, **bounds)
        assert (
            filtered_df.count() == expected_count
            and len(filtered_df.inputFiles()) <= max_fraction * total_files
        )


def test_balances_shard_weights_and_splits_skewed_cell_across_partitions(
    spark, settings
):
    df = spark.range(6000).selectExpr(
        "id", "IF(id % 2 = 0, 0, id) AS x", "pmod(hash(id), 100) AS bytes"
    )

    def assign_weighted_shards():
        return sharding.assign_shards(
            df, ["x"], 7, weight=col("bytes"), identity=["id"]
        )

    sharded_df = assign_weighted_shards()
    assert_shards_in_curve_order(sharded_df, 7)
    weights = values(sharded_df.groupBy("shard").sum("bytes"), "sum(bytes)")
    assert max(abs(weight - np.mean(weights)) for weight in weights) <= 99
    assert (
        max(values(sharded_df.groupBy(spark_partition_id()).count(), "count"))
        < 1.5 * 6000 / 8
    )

    original_assignments = values(sharded_df, "id", "shard", "slot")
    settings({"spark.sql.shuffle.partitions": "3"})
    assert (
        values(assign_weighted_shards(), "id", "shard", "slot") == original_assignments
    )


def test_duplicate_rows_are_spread_across_partitions(spark):
    df = spark.range(6000).selectExpr("IF(id % 2 = 0, NULL, id) AS id")
    sharded_df = sharding.assign_shards(df, ["id"], 6, identity=["id"])
    assert assert_shards_in_curve_order(sharded_df, 6) == [1000] * 6
    assert (
        max(values(sharded_df.groupBy(spark_partition_id()).count(), "count"))
        < 1.5 * 6000 / 8
    )


def test_assigns_all_edge_case_rows_when_shards_outnumber_rows(spark):
    docs = with_conflicting_columns(table(spark, edge_case_documents()))
    sharded_df = sharding.assign_shards(docs, queries.SHARD_DIMENSIONS, 20)
    assert sorted(assert_shards_in_curve_order(sharded_df, 20)) == [0] * 6 + [1] * 14
    assert values(sharded_df, "doc_id", "text", "key") == values(
        docs, "doc_id", "text", "key"
    )


def test_all_null_dimensions_map_every_row_to_first_cell(spark):
    df = spark.createDataFrame(
        [(i, None, None) for i in range(6)], "id long, x string, y long"
    )
    df = df.withColumn("z", lit(None).cast("long"))
    sharded_df = sharding.assign_shards(df, ["z", "x", "y"], 2, identity=["id"])
    assert values(sharded_df, "shard", "curve_index") == [(0, 0)] * 3 + [(1, 0)] * 3


def test_range_partitioner_orders_ranges_by_key_with_one_partition_each(spark):
    df = spark.range(5000).selectExpr(
        "IF(id < 10, NULL, id * id * id - 1000000) AS key"
    )
    partitioned_df = (
        RangePartitioner(df, "key", 5)
        .deal(df)
        .withColumn("partition", spark_partition_id())
    )
    range_ids = [
        range_id for _, range_id in values(partitioned_df.dropna(), "key", "range_no")
    ]
    assert range_ids == sorted(range_ids) and max(np.bincount(range_ids)) < 1400
    assert partitioned_df.filter(
        "partition != range_no OR key IS NULL AND range_no > 0"
    ).isEmpty()


def test_sharding_of_null_ids_is_independent_of_input_partitioning(spark):
    docs = spark.range(60_000).selectExpr(
        "CAST(NULL AS long) AS doc_id", "string(id % 700) AS text", "id % 3 AS kind"
    )
    baseline_df, repartitioned_df = (
        sharding.assign_shards(df, ["kind"], 7) for df in (docs, docs.repartition(3))
    )
    assert values(baseline_df, "shard", "slot", "text") == values(
        repartitioned_df, "shard", "slot", "text"
    )


def test_edge_cases_and_conflicting_columns_round_trip_through_shard_files(spark, out):
    docs = with_conflicting_columns(table(spark, edge_case_documents()))
    sharding.write_shards(sharding.assign_shards(docs, ["source"], 3), out, ["source"])
    assert_tables_equal(
        sharding.read_shards(spark, out).drop("curve_index", "shard", "slot"),
        docs.drop("shard"),
    )


def test_sample_shards_match_recursive_hilbert_reference(spark, sample_tables):
    def build_hilbert_curve(side: int) -> list[tuple[int, int]]:
        if side == 1:
            return [(0, 0)]
        half = side // 2
        quadrant = build_hilbert_curve(side // 2)
        upper = [(x + shift, y + half) for shift in (0, half) for x, y in quadrant]
        return [
            *((y, x) for x, y in quadrant),
            *upper,
            *((side - 1 - y, half - 1 - x) for x, y in quadrant),
        ]

    def bucket_by_rank(column: str) -> list[int]:
        sorted_values = sorted(row[column] for row in rows)
        return [
            8
            * (
                bisect_left(sorted_values, row[column])
                + bisect_right(sorted_values, row[column])
            )
            // len(rows)
            for row in rows
        ]

    rows = read_rows(sample_tables)
    indexes = list(
        map(
            build_hilbert_curve(16).index,
            zip(bucket_by_rank("source"), bucket_by_rank("n_chars")),
        )
    )
    sharded_df = sharding.assign_shards(
        table(spark, rows), ["source", "n_chars"], 7, bits=4
    )
    assert values(sharded_df, "doc_id", "curve_index") == sorted(
        zip((row["doc_id"] for row in rows), indexes)
    )
    expected_shards = [
        (int((rank + 0.5) * 7 / len(rows)), index)
        for rank, index in enumerate(sorted(indexes))
    ]
    assert values(sharded_df, "shard", "curve_index") == expected_shards
