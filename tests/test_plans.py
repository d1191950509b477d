"""Check the physical plan properties that let queries scale to large, skewed datasets."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, spark_partition_id

from songpost.cli import discover_commands
from songpost.jobs import responses
from songpost.operators.relational import join_lookup
from songpost.operators.species import roll_up
from songpost.plans import activity, species
from songpost.sources import decode
from songpost.sources.inputs import InputTables
from songpost.sources.responses import parse_pages, parse_stored_pages

READ_ONLY_QUERIES = {
    name: query
    for name, query in discover_commands().items()
    if query.__module__.startswith("songpost.plans.")
}

# These queries pass bounded-size groups to NumPy, or individual pages to the JSON parser.
PYTHON_UDF_QUERIES = {"count_trend_fit", "occurrence_patches", "feed_field_audit"}


def plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", READ_ONLY_QUERIES)
def test_queries_avoid_cross_joins_and_unexpected_broadcasts(
    spark, odd_tables, settings, name
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    physical_plan = plan(READ_ONLY_QUERIES[name](spark, odd_tables))
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|EvalPython", physical_plan
    )
    assert ("InArrow" in physical_plan) == (name in PYTHON_UDF_QUERIES)
    # The allowed broadcasts are bounded: one row per histogram measure, and keys that are counted beforehand.
    assert ("BroadcastExchange" in physical_plan) == (
        name in {"sensor_histograms", "incremental_cut_audit"}
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(
    spark, sample_tables, settings
):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    physical_plan = plan(activity.daily_activity(spark, sample_tables))
    assert re.search(
        r"PushedFilters: \[[^]]*GreaterThanOrEqual\(detected_at", physical_plan
    )
    assert (
        "ReadSchema: struct<station_id:bigint,detected_at:timestamp,species_id:string>"
        in physical_plan
    )


def test_top_n_limit_is_applied_before_shuffle(spark, sample_tables):
    assert re.search(
        r"Exchange .*\n.*WindowGroupLimit .*100, Partial",
        plan(species.top_species(spark, sample_tables)),
    )


def test_roll_up_uses_hash_aggregate_without_sort(spark, sample_tables):
    physical_plan = plan(
        roll_up(InputTables(spark, sample_tables)["detections"], "station_id")
    )
    assert "HashAggregate" in physical_plan and "Sort" not in physical_plan


def test_optimizer_does_not_duplicate_json_parsing(spark, sample_tables):
    # Expect one typed parse and one fallback for bodies that fail it. A job's result reads already parsed pages.
    for parse in (parse_pages, parse_stored_pages):
        pages = parse(InputTables(spark, sample_tables)["raw_pages"], "time_of_day")
        assert plan(decode.time_of_day(pages)).count("from_json") == 2
    assert "from_json" not in plan(responses.decode_time_of_day(spark, sample_tables))


def test_skew_join_splits_hot_key_when_lookup_is_grouped_by_join_key(spark, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.shuffle.partitions": "32",
        }
    )
    ids = spark.range(0, 90_000, numPartitions=8)
    df = ids.selectExpr("nullif(IF(id % 3 = 0, 0, id), 1) AS key", "uuid() AS wide")
    joined = join_lookup(df, df.groupBy("key").count(), ["key"])
    partition_stats = joined.groupBy(spark_partition_id()).agg(
        expr("count_if(key = 0) AS hot_rows"), F.max("wide")
    )

    assert max(row.hot_rows for row in partition_stats.collect()) < 10_000
    assert "skew=true" in plan(partition_stats)
