import os
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import raise_error

from songpost.schemas import DETECTION_KEY, DETECTIONS, TABLE_SCHEMAS
from songpost.session import SHUFFLE_SETTING, get_shared_folder, tune_shuffle_partitions
from songpost.sources.imports import read_response_files, read_station_caches
from songpost.sources.inputs import InputTables
from songpost.sources.stored import StoredTable
from songpost.sources.versions import VersionedFolder, publish, read_published
from tests.builders import at, detection, create_dataframe, values

HISTORY = [
    detection("january", at("2025-01-31T23:59:59.999999")),
    detection("early february", at("2025-02-01T00:00")),
    detection("late february", at("2025-02-20T12:00")),
    detection("march", at("2025-03-05T06:00")),
]


@pytest.fixture
def table(spark, out) -> StoredTable:
    stored_table = StoredTable(spark, out, DETECTIONS, "detected_at")
    stored_table.replace(create_dataframe(spark, "detections", HISTORY), load="first")
    return stored_table


def test_missing_table_is_empty_but_missing_directory_raises(spark, tmp_path):
    for df in (
        InputTables(spark, str(tmp_path))["detections"],
        StoredTable(spark, str(tmp_path), DETECTIONS).read(),
    ):
        assert df.schema == DETECTIONS and df.isEmpty()
    with pytest.raises(FileNotFoundError):
        InputTables(spark, str(tmp_path / "mistyped"))["detections"]


def test_replace_with_empty_dataframe_is_noop(spark, table):
    table.replace(create_dataframe(spark, "detections", []), load="second")
    assert table.read().count() == len(HISTORY) and table.last_load() == "first"


def test_read_since_prunes_older_partitions(table):
    recent = table.read_since(at("2025-02-20T12:00"))
    assert values(recent, "species_id") == ["late february", "march"]
    assert len(recent.inputFiles()) == 2


def test_update_rewrites_only_affected_partitions_and_drops_empty_ones(spark, table):
    before = table.read()
    table.update(
        create_dataframe(spark, "detections", HISTORY[-1:]), lambda df: df.limit(0)
    )

    assert values(table.read(), "species_id") == [
        "early february",
        "january",
        "late february",
    ]
    assert set(table.read().inputFiles()) < set(before.inputFiles())
    assert before.count() == len(HISTORY)
    assert table.folder.superseded() == []
    assert [
        "day=2025-03-05" in path for path in table.folder.superseded(keep_versions=1)
    ] == [True]


def test_update_does_not_overwrite_unread_partitions(spark, table):
    table.update(
        create_dataframe(spark, "detections", HISTORY[-1:]),
        lambda _: create_dataframe(spark, "detections", HISTORY[:1]),
    )
    assert values(table.read(), "species_id") == [
        "early february",
        "january",
        "january",
        "late february",
    ]


def test_append_compacts_partition_only_when_write_limit_is_exceeded(
    spark, table, monkeypatch
):
    monkeypatch.setattr("songpost.sources.stored.MAX_WRITES_PER_PARTITION", 3)
    initial_files = set(table.read().inputFiles())
    files_preserved = []
    for _ in range(3):
        table.append(create_dataframe(spark, "detections", HISTORY[-1:]))
        files_preserved.append(initial_files <= set(table.read().inputFiles()))

    assert files_preserved == [True, True, False]
    assert table.read().count() == len(HISTORY) + 3
    assert len(table.read().inputFiles()) == len(initial_files)


def test_failure_before_commit_leaves_table_unchanged(spark, table, break_commit):
    break_commit("out")
    with pytest.raises(OSError):
        table.replace(create_dataframe(spark, "detections", HISTORY[:1]))
    assert table.read().count() == len(HISTORY)


def test_versions_are_sequential_and_conflicting_commit_is_rejected(spark, out):
    folder = VersionedFolder(spark, out)
    for version_no in range(10):
        base = folder.current()
        assert base.number == version_no
        folder.commit(base, {})
    with pytest.raises(FileExistsError):
        folder.commit(base, {})


def test_publish_is_atomic(spark, out):
    with publish(spark, out) as release:
        release.write("numbers", spark.range(1))
    with pytest.raises(Exception, match="second table"), publish(spark, out) as release:
        release.write("numbers", spark.range(2))
        release.write(
            "broken",
            spark.range(1).select(
                raise_error("second table").cast("int").alias("value")
            ),
        )
    assert read_published(spark, out, "numbers").count() == 1


def test_log_is_committed_atomically_with_data_and_compacted(
    spark, table, monkeypatch, break_commit
):
    monkeypatch.setattr("songpost.sources.stored.MAX_WRITES_PER_PARTITION", 2)
    break_commit("out")
    with pytest.raises(OSError):
        table.rewrite((), lambda df: df, logs={"seen": spark.range(9, 10)})
    assert table.log("seen") is None

    for entry_id in range(3):
        table.rewrite(
            (), lambda df: df, logs={"seen": spark.range(entry_id, entry_id + 1)}
        )
    assert (
        values(table.log("seen"), "id") == [0, 1, 2]
        and len(table.folder.current().logs["seen"]) == 1
    )


def test_shuffle_partitions_scale_with_input_size_unless_configured(spark, settings):
    settings({SHUFFLE_SETTING: "5"})
    tune_shuffle_partitions(spark, lambda: 2**40)
    assert spark.conf.get(SHUFFLE_SETTING) == "5"
    spark.conf.unset(SHUFFLE_SETTING)
    tune_shuffle_partitions(spark, lambda: 2**40)
    assert spark.conf.get(SHUFFLE_SETTING) == "32768"


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    def make_fake_session(master: str, **conf):
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        get_shared_folder(
            make_fake_session("yarn", **{"spark.checkpoint.dir": "hdfs:///shared/"})
        )
        == "hdfs:///shared"
    )
    assert Path(get_shared_folder(make_fake_session("local[2]"))).is_dir()
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_fake_session("yarn"))


def test_reads_response_files_as_raw_pages(spark, tmp_path):
    fetch_dir = tmp_path / "station_id=7" / "kind=detections" / "fetch_id=12"
    fetch_dir.mkdir(parents=True)
    for name, body in {
        "1.json": '{"data":\n {"name": "é"}}',
        "2.json": "<html>",
        "notes.txt": "no page",
    }.items():
        (fetch_dir / name).write_text(body, encoding="utf-8")
        os.utime(fetch_dir / name, (0, at("2025-05-09T10:00").timestamp()))

    assert values(
        read_response_files(spark, str(tmp_path)), *TABLE_SCHEMAS["raw_pages"].names
    ) == [
        (12, 1, 7, "detections", at("2025-05-09T10:00"), '{"data":\n {"name": "é"}}'),
        (12, 2, 7, "detections", at("2025-05-09T10:00"), "<html>"),
    ]


def test_reads_station_caches_with_stored_table_schemas(spark, tmp_path):
    noon = at("2025-05-09T12:00")
    caches = {
        "station_id=1/detections.parquet": {
            "id": ["a"],
            "timestamp": [noon],
            "commonName": ["Wren"],
        },
        "station_id=2/detections.parquet": {
            "id": ["b"],
            "timestamp": [noon],
            "ebirdUrl": ["link"],
        },
        "station_id=1/environment.parquet": {
            "timestamp": [datetime(2025, 5, 9, 12)],
            "barometricPressure": [1000.0],
        },
        "station_id=1/species_meta.parquet": {"speciesId": ["5", "6"]},
        "station_id=2/species_meta.parquet": {"speciesId": ["5"]},
    }
    for name, columns in caches.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        pq.write_table(pa.table(columns), tmp_path / name)

    def read_cache(table: str, *columns: str) -> list:
        return values(read_station_caches(spark, str(tmp_path), table), *columns)

    assert read_cache(
        "detections",
        "station_id",
        "detection_id",
        "detected_at",
        "common_name",
        "ebird_url",
    ) == [
        (1, "a", noon, "Wren", None),
        (2, "b", noon, None, "link"),
    ]
    assert read_cache(
        "sensor_readings", "station_id", "read_at", "barometric_pressure"
    ) == [(1, noon, 1000.0)]
    assert read_cache("species_meta", "species_id") == ["5", "6"]
