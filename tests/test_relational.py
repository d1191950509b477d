import random
from datetime import timedelta

import pytest
from pyspark.sql.functions import asc, desc_nulls_last

from songpost.defaults import AS_OF
from songpost.operators import relational
from songpost.operators.environment import with_latest_reading
from songpost.operators.ranking import paginate, rank_large_groups
from songpost.plans.environment_sql import DETECTION_CONDITIONS
from songpost.plans.shared_sql import LATEST_DETECTIONS
from songpost.schemas import DETECTION_KEY, DETECTIONS
from songpost.sources.inputs import InputTables
from tests.builders import ago, detection, create_dataframe, reading, values
from tests.compare import assert_tables_equal, run_sql


def test_trailing_window_has_inclusive_start_and_no_upper_bound(spark):
    times = {
        "edge": ago(days=7),
        "before": ago(days=7, microseconds=1),
        "future": ago(days=-3),
    }
    df = create_dataframe(
        spark, "detections", [detection(name, time) for name, time in times.items()]
    )

    actual = {
        days: values(relational.filter_trailing_window(df, AS_OF, days), "species_id")
        for days in (7, 0, None)
    }
    assert actual == {
        7: ["edge", "future"],
        0: ["future"],
        None: ["before", "edge", "future"],
    }


def test_conform_to_schema_reorders_casts_adds_and_drops_columns(spark):
    conformed = relational.conform_to_schema(
        spark.sql("SELECT '7' AS station_id, 12 AS detection_id, 0 AS extra"),
        DETECTIONS,
    )
    assert conformed.dtypes == create_dataframe(spark, "detections", []).dtypes
    assert values(conformed, "detection_id", "station_id", "score") == [("12", 7, None)]


@pytest.mark.parametrize(
    "limit", [relational.MAX_BROADCAST_KEYS, 0], ids=["broadcast", "shuffle"]
)
def test_dedup_and_semi_join_match_sql_with_either_join_strategy(
    spark, odd_tables, monkeypatch, limit
):
    monkeypatch.setattr(relational, "MAX_BROADCAST_KEYS", limit)
    inputs = InputTables(spark, odd_tables)

    latest = relational.deduplicate_latest_wide(
        inputs["detections"], DETECTION_KEY, ["ingested_at"]
    )
    assert_tables_equal(latest, run_sql(LATEST_DETECTIONS, odd_tables))
    matched = relational.semi_join(
        inputs["detections"], inputs["legacy_detections"], DETECTION_KEY
    )
    expected = run_sql(
        "FROM detections SEMI JOIN legacy_detections USING (station_id, detection_id)",
        odd_tables,
    )
    assert assert_tables_equal(matched, expected) > 0


def test_ranks_are_consecutive_across_partitions(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(0)
    kinds = [None, "a", "b", "b", "b"]
    scores = [None, 1, 1, 1, 2]
    rows = [(rng.choice(kinds), rng.choice(scores), row_id) for row_id in range(900)]
    order = [desc_nulls_last("score"), asc("id")]

    ranked = paginate(
        rank_large_groups(
            spark.createDataFrame(rows, "kind string, score int, id int"),
            ["kind"],
            order,
        )
    )

    expected = []
    for kind in (None, "a", "b"):
        group_rows = sorted(
            (row for row in rows if row[0] == kind),
            key=lambda row: (-(row[1] or 0), row[2]),
        )
        expected += [
            (row[2], index + 1, index // 10 + 1) for index, row in enumerate(group_rows)
        ]
    assert values(ranked, "id", "rank_no", "page_no") == sorted(expected)


def test_asof_join_uses_inclusive_one_hour_lookback(spark):
    start = ago(minutes=90)
    correction = reading(start, None, humidity=2.0, ingested_at=AS_OF)
    readings = [reading(start, 1.0), correction, reading(AS_OF, station_id=2)]
    delays = {
        "before": -1e-6,
        "at": 0,
        "hour later": 3600,
        "too late": 3600.000001,
        "other station's": 5400,
    }
    detections = [
        detection(name, start + timedelta(seconds=delay))
        for name, delay in delays.items()
    ]

    matched = with_latest_reading(
        create_dataframe(spark, "detections", detections),
        create_dataframe(spark, "sensor_readings", readings),
    )
    assert values(
        matched.filter("read_at IS NOT NULL"), "species_id", "temperature", "humidity"
    ) == [
        ("at", None, 2.0),
        ("hour later", None, 2.0),
    ]


def test_asof_join_matches_sql_with_skew_handling(spark, odd_tables, monkeypatch):
    monkeypatch.setattr(relational, "HOT_GROUP_ROWS", 0)
    inputs = InputTables(spark, odd_tables)
    matched = with_latest_reading(inputs["detections"], inputs["sensor_readings"])
    assert_tables_equal(matched, run_sql(DETECTION_CONDITIONS, odd_tables))


def test_is_skewed_requires_hot_key_and_large_row_count(spark):
    df = spark.range(200_000).selectExpr("id", "IF(id % 3 = 0, 0, id) AS hot")
    assert relational.is_skewed(df, ["hot"])
    assert not relational.is_skewed(df, ["id"])
    assert not relational.is_skewed(df.limit(300), ["hot"])


def test_splits_unique_keys_when_duplicate_keys_exceed_broadcast_limit(
    spark, monkeypatch
):
    monkeypatch.setattr(relational, "MAX_BROADCAST_KEYS", 100)
    df = spark.range(10_000).union(spark.range(500)).selectExpr("nullif(id, 0) AS key")
    unique_keys, remaining_keys = (
        values(split, "key")
        for split in relational.split_by_key_uniqueness(df, ["key"])
    )

    assert len(unique_keys) > 9_000 and min(unique_keys) >= 500
    assert sorted(unique_keys + remaining_keys, key=str) == sorted(
        values(df, "key"), key=str
    )
