"""Test that streaming jobs produce the same table regardless of row order, batching and restarts."""

import random
import shutil
import time
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from songpost.defaults import AS_OF
from songpost.sources.stored import read_stored_table
from songpost.streaming import (
    progress,
    progress_sql,
    rollups,
    rollups_sql,
    species,
    species_sql,
    sync,
    sync_sql,
)
from tests.builders import (
    ago,
    detection,
    append_input_file,
    records,
    make_days_unreadable,
    values,
    write_inputs,
)
from tests.compare import assert_tables_equal, run_sql

# Each entry is (job, reference SQL, output table, streaming input tables).
STREAMS = [
    (
        sync.stream_sync_detections,
        sync_sql.STREAM_SYNC_DETECTIONS,
        "detections",
        ["raw_pages"],
    ),
    (
        sync.stream_sync_environment,
        sync_sql.STREAM_SYNC_ENVIRONMENT,
        "sensor_readings",
        ["raw_pages"],
    ),
    (
        rollups.stream_daily_counts,
        rollups_sql.STREAM_DAILY_COUNTS,
        "live_daily_counts",
        ["detections"],
    ),
    (
        rollups.stream_environment_hourly,
        rollups_sql.STREAM_ENVIRONMENT_HOURLY,
        "live_environment_hourly",
        ["sensor_readings"],
    ),
    (
        rollups.stream_environment_activity,
        rollups_sql.STREAM_ENVIRONMENT_ACTIVITY,
        "live_environment_activity",
        ["detections", "sensor_readings"],
    ),
    (
        species.stream_top_species,
        species_sql.STREAM_TOP_SPECIES,
        "leaderboard",
        ["detections"],
    ),
    (
        species.stream_first_sightings,
        species_sql.STREAM_FIRST_SIGHTINGS,
        "first_sightings",
        ["detections"],
    ),
    (
        progress.stream_window_closure,
        progress_sql.STREAM_WINDOW_CLOSURE,
        "windows",
        ["detections", "sensor_readings"],
    ),
]


def shuffled_rows(input_dir: str, table: str) -> list[dict]:
    rows = pq.read_table(f"{input_dir}/{table}.parquet").to_pylist()
    return random.Random(0).sample(rows, len(rows))


@pytest.mark.parametrize(
    ("job", "sql", "kept", "streamed"),
    STREAMS,
    ids=[job.__name__ for job, *_ in STREAMS],
)
def test_batch_replay_after_failure_is_idempotent(
    spark, odd_tables, tmp_path, out, break_commit, job, sql, kept, streamed
):
    static_tables = {"detections", "sensor_readings", "species_meta"} - set(streamed)
    input_dir = write_inputs(
        tmp_path, **{table: shuffled_rows(odd_tables, table) for table in static_tables}
    )
    for table in streamed:
        append_input_file(tmp_path, table, shuffled_rows(odd_tables, table)[::2])

    # Fail after the batch is committed to the table but before the checkpoint records the commit.
    break_commit(f"out/{kept}", after=True)
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        job(spark, input_dir, out)

    for table in streamed:
        append_input_file(tmp_path, table, shuffled_rows(odd_tables, table)[1::2])
    assert_tables_equal(job(spark, input_dir, out), run_sql(sql, odd_tables))


def test_file_replay_is_idempotent_and_rejects_modified_input(spark, tmp_path, out):
    input_dir = write_inputs(tmp_path, detections=[detection()])
    for _ in range(2):
        assert values(
            rollups.stream_daily_counts(spark, input_dir, out), "detection_count"
        ) == [1]
    with pytest.raises(ValueError, match="has changed"):
        rollups.stream_daily_counts(
            spark, write_inputs(tmp_path, detections=[detection(), detection()]), out
        )


def test_rollup_rejects_writes_from_different_checkpoint(spark, tmp_path, out):
    input_dir = write_inputs(tmp_path, detections=[detection()])
    rollups.stream_daily_counts(spark, input_dir, out)
    shutil.copytree(
        f"{out}/live_daily_counts", tmp_path / "restored" / "live_daily_counts"
    )
    with pytest.raises(StreamingQueryException, match="another checkpoint"):
        rollups.stream_daily_counts(spark, input_dir, str(tmp_path / "restored"))


@pytest.mark.parametrize(
    "job", [species.stream_top_species, species.stream_first_sightings]
)
def test_single_row_batch_rewrites_only_its_station_bucket(spark, tmp_path, out, job):
    before = job(
        spark,
        append_input_file(
            tmp_path,
            "detections",
            [detection(station_id=station) for station in range(12)],
        ),
        out,
    )
    after = job(
        spark,
        append_input_file(tmp_path, "detections", [detection("new", station_id=5)]),
        out,
    )
    assert after.count() == 13 and len(before.inputFiles()) > 5
    assert len(set(before.inputFiles()) ^ set(after.inputFiles())) == 2


def test_detections_join_late_arriving_sensor_readings(
    spark, odd_tables, tmp_path, out
):
    input_dir = append_input_file(
        tmp_path, "detections", shuffled_rows(odd_tables, "detections")
    )
    (tmp_path / "sensor_readings.parquet").mkdir()
    assert rollups.stream_environment_activity(spark, input_dir, out).isEmpty()

    append_input_file(
        tmp_path, "sensor_readings", shuffled_rows(odd_tables, "sensor_readings")
    )
    daily_activity = rollups.stream_environment_activity(spark, input_dir, out)
    assert_tables_equal(
        daily_activity, run_sql(rollups_sql.STREAM_ENVIRONMENT_ACTIVITY, odd_tables)
    )


def test_leaderboard_evicts_outranked_species(spark, tmp_path, out):
    for name, count in (("first", 1), ("second", 2)):
        input_dir = append_input_file(tmp_path, "detections", [detection(name)] * count)
        assert values(
            species.stream_top_species(spark, input_dir, out, limit=1), "species_id"
        ) == [name]


def test_dedup_emits_each_on_time_detection_once(spark, tables):
    deduplicated = records(sync.stream_dedup(spark, tables))
    rows = pq.read_table(
        f"{tables}/detections.parquet", columns=list(deduplicated[0])
    ).to_pylist()
    on_time = {
        tuple(row.values())
        for row in rows
        if row["ingested_at"] - row["detected_at"] <= timedelta(hours=48)
    }

    assert sorted(tuple(row.values())[:2] for row in deduplicated) == sorted(
        {row[:2] for row in on_time}
    )
    assert {tuple(row.values()) for row in deduplicated} <= on_time


def test_dedup_state_survives_restart_without_reading_unrelated_partitions(
    spark, tmp_path, out, break_commit
):
    late = detection("late", ago(hours=48, microseconds=1), ingested_at=AS_OF)
    input_dir = append_input_file(
        tmp_path,
        "detections",
        [detection("first", detection_id="a"), detection("old", ago(days=30)), late],
    )
    break_commit("unique_detections", after=True)
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        sync.stream_dedup(spark, input_dir, out)
    assert values(sync.stream_dedup(spark, input_dir, out), "species_id") == [
        "first",
        "old",
    ]

    lagging = detection("lagging", ago(days=300), station_id=2)
    append_input_file(
        tmp_path,
        "detections",
        [detection("correction", ago(days=-1), detection_id="a"), lagging],
    )
    with make_days_unreadable(f"{out}/unique_detections", "2025-04-10", "2025-05-10"):
        deduplicated = sync.stream_dedup(spark, input_dir, out)
    assert values(deduplicated, "species_id") == ["first", "lagging", "old"]


def test_late_batch_backdates_window_closure_only_for_its_station(spark, tmp_path, out):
    def make_row(
        detected_days_ago: int, ingested_days_ago: int, station_id: int = 1
    ) -> dict:
        return detection(
            time=ago(days=detected_days_ago),
            ingested_at=ago(days=ingested_days_ago),
            station_id=station_id,
        )

    def run_batch(*rows: dict) -> list:
        windows = progress.stream_window_closure(
            spark, append_input_file(tmp_path, "detections", list(rows)), out
        )
        return [
            row[2:]
            for row in values(
                windows,
                "station_id",
                "window_start",
                "row_count",
                "closed_at",
                "late_rows",
            )
        ]

    closed_window = (1, ago(days=60), 0)
    lagging_window = (1, None, 0)
    first_batch = (
        make_row(90, 90),
        make_row(60, 60),
        make_row(60, 5),
        make_row(60, 1),
        make_row(1, 1),
        make_row(200, 0, 2),
    )
    assert run_batch(*first_batch) == [
        closed_window,
        (3, ago(days=1), 0),
        (1, None, 0),
        lagging_window,
    ]
    files_before = set(read_stored_table(spark, f"{out}/windows").inputFiles())

    assert run_batch(make_row(30, 30)) == [
        closed_window,
        (3, ago(days=30), 2),
        (1, ago(days=1), 0),
        (1, None, 0),
        lagging_window,
    ]
    assert (
        len(files_before - set(read_stored_table(spark, f"{out}/windows").inputFiles()))
        == 1
    )
    station_progress = values(
        read_stored_table(spark, f"{out}/station_progress"), "station_id", "latest_at"
    )
    assert station_progress == [(1, ago(days=1)), (2, ago(days=200))]
