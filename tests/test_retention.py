"""Test that expiry deletes only the files referenced exclusively by expired versions."""

import shutil
from pathlib import Path

import pytest
from songpost.jobs.retention import expire_table_versions
from songpost.jobs.upkeep import incremental_daily_counts
from songpost.schemas import DETECTIONS
from songpost.sources import versions
from songpost.sources.files import Location
from songpost.sources.stored import StoredTable
from songpost.sources.versions import (
    VersionedFolder,
    expire_output,
    publish,
    read_published,
)
from songpost.streaming.rollups import stream_daily_counts
from tests.builders import ago, at, detection, create_dataframe, values, write_inputs


def files(directory: Path | str) -> set[Path]:
    return {path for path in Path(directory).rglob("*") if path.is_file()}


@pytest.fixture
def table(spark, out) -> StoredTable:
    """Create a table whose four versions share the oldest day partition; each update overwrites the newest."""
    table = StoredTable(spark, f"{out}/table", DETECTIONS, "detected_at")
    table.replace(
        create_dataframe(
            spark, "detections", [detection("lasting", ago(days=9)), detection("v1")]
        )
    )
    for species in ("v2", "v3", "v4"):
        replace_today(table, species)
    return table


def replace_today(table: StoredTable, species: str) -> None:
    df = create_dataframe(table.spark, "detections", [detection(species)])
    table.update(df, lambda _: df)


def test_versions_use_exclusive_cutoffs_and_share_unchanged_partitions(
    spark, tmp_path, out
):
    first_day = at("2025-05-01")
    second_day = at("2025-05-02")
    cutoff = at("2025-05-08T12:00")
    rows = [
        detection(time=first_day),
        detection(time=first_day, detection_id="moved", ingested_at=at("2025-05-07")),
    ]
    rows.append(detection(time=second_day, detection_id="moved", ingested_at=cutoff))
    input_dir = write_inputs(tmp_path, detections=rows)
    for _ in range(2):
        retained = expire_table_versions(spark, input_dir, out)
        assert values(
            retained, "version_no", "activity_date", "row_count", "latest_ingested_at"
        ) == [
            (3, first_day.date(), 2, at("2025-05-07")),
            (4, first_day.date(), 1, first_day),
            (4, second_day.date(), 1, cutoff),
        ]
    # Version 3 references a partition directory from each expired version, and version 4 has two of its own.
    assert len(list(Path(out).glob("history/detections/*/stored_day=*"))) == 4
    assert [
        version.number
        for version in VersionedFolder(spark, f"{out}/history/sensor_readings").newest(
            9
        )
    ] == [3, 4]


def test_expiry_after_restart_reports_paths_it_cannot_delete(
    spark, tmp_path, out, monkeypatch
):
    rows = [
        detection(time=ago(days=days), detection_id="moving") for days in (5, 4, 3, 2)
    ]
    input_dir = write_inputs(tmp_path, detections=rows)
    expire_table_versions(spark, input_dir, out, keep_versions=4)
    assert read_published(spark, f"{out}/expiry", "leftovers").isEmpty()

    monkeypatch.setattr(versions, "_OWN_OUTPUT", {})
    expire_table_versions(spark, input_dir, out)
    leftovers = read_published(spark, f"{out}/expiry", "leftovers").filter(
        "table_name = 'detections' AND bytes > 0"
    )
    history = VersionedFolder(spark, f"{out}/history/detections")
    expired = {
        "0000000001.json",
        "0000000002.json",
        *history.version(1).writes(),
        *history.version(2).writes(),
    }
    assert {Path(path).name for path in values(leftovers, "path")} == expired


def test_expiry_preserves_retained_versions_and_deletes_unreferenced_files(
    spark, table, out
):
    table.folder.expire(2)
    retained = table.folder.newest(9)
    assert [values(table.read(version), "species_id") for version in retained] == [
        ["lasting", "v3"],
        ["lasting", "v4"],
    ]
    assert table.folder.superseded(2) == []
    assert sum(path.suffix == ".parquet" for path in files(out)) == 3

    files_before = files(out)
    table.folder.expire(2)
    table.folder.expire(3)
    with pytest.raises(ValueError):
        table.folder.expire(0)
    assert files(out) == files_before

    replace_today(table, "v5")
    assert table.folder.current().number == 5


def test_expiry_deletes_only_files_written_by_current_process(
    spark, table, out, monkeypatch
):
    shutil.copytree(table.folder.path, f"{out}/copy")
    copied_files = files(f"{out}/copy")
    VersionedFolder(spark, f"{out}/copy").expire(1)
    assert files(f"{out}/copy") == copied_files

    monkeypatch.setattr(versions, "_OWN_OUTPUT", {})
    Path(f"{out}/table/write-up.txt").write_text("a colleague's file")
    files_before = files(out)
    for species in ("v5", "v6"):
        replace_today(table, species)
    expire_output(spark, f"{out}/tab", 1)
    assert sum(path.suffix == ".parquet" for path in files(out) - files_before) == 2

    expire_output(spark, out, 1)
    assert files_before < files(out)
    assert sum(path.suffix == ".parquet" for path in files(out) - files_before) == 1
    assert values(table.read(), "species_id") == ["lasting", "v6"]


def test_interrupted_expiry_leaves_table_readable(table, monkeypatch):
    original_remove = Location.remove

    def remove_then_fail(location: Location) -> None:
        original_remove(location)
        raise OSError("stopped by the test")

    monkeypatch.setattr(Location, "remove", remove_then_fail)
    while len(table.folder.newest(9)) > 1:
        with pytest.raises(OSError):
            table.folder.expire(1)
        assert values(table.read(), "species_id") == ["lasting", "v4"]
    assert table.folder.superseded(1) == []


def test_expiry_skips_uncommitted_release(spark, out):
    for row_count in (1, 2, 3):
        with publish(spark, f"{out}/report") as release:
            release.write("numbers", spark.range(row_count))
            expire_output(spark, out, 1)
    assert read_published(spark, f"{out}/report", "numbers").count() == 3
    assert len(list(Path(out).glob("report/write-*"))) == 2
