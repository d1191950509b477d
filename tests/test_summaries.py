"""Reports built from stored summaries match a full rebuild without reading unchanged partitions, files or pages."""

from datetime import timedelta
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from songpost.defaults import AS_OF
from songpost.jobs import report
from songpost.jobs.incremental_report import incremental_station_report
from songpost.jobs.incremental_report_sql import rewrite_query_as_of
from songpost.jobs.report_sql import REPORT_TABLES
from songpost.session import run_concurrently
from songpost.sources.versions import VersionedFolder, read_published
from tests.builders import (
    ago,
    blanked,
    detection,
    append_input_file,
    node,
    page,
    paginated_page,
    reading,
    make_days_unreadable,
    values,
    write_inputs,
)
from tests.compare import assert_tables_equal, run_sql


def read_published_tables(spark, output_dir: str) -> dict:
    def read_table(name: str):
        return read_published(spark, f"{output_dir}/report", name).toArrow()

    return dict(
        zip(
            REPORT_TABLES,
            run_concurrently(
                spark, *(partial(read_table, name) for name in REPORT_TABLES)
            ),
        )
    )


def test_second_daily_refresh_skips_unchanged_partitions_and_matches_full_rebuild(
    spark, tmp_path, out
):
    # Detections straddle the 7-, 30- and 365-day window boundaries, and each species initially has two names.
    day_offsets = (400, 365, 30, 7)
    timestamps = [
        ago(days=days, minutes=minutes) for days in day_offsets for minutes in (1, 0)
    ]
    history = [
        detection(str(ts.year), ts, common_name=name, probability=0.5)
        for ts in timestamps
        for name in "ba"
    ]
    history.append(detection("misheard", ago(days=20), detection_id="corrected"))
    readings = [reading(ago(days=days), float(days)) for days in day_offsets]
    input_dir = write_inputs(
        tmp_path,
        detections=history,
        sensor_readings=readings,
        station_overviews=[{"station_id": 1}],
    )
    report.daily_refresh(spark, input_dir, out, ago(days=1), attempts=1)

    sensor_page = paginated_page(
        [{"timestamp": AS_OF.isoformat(), "temperature": 3}], kind="environment"
    )
    species_page = page(
        "species", [{"id": species_id} for species_id in ("2024", "misheard", "right")]
    )
    append_input_file(
        tmp_path,
        "raw_pages",
        [
            paginated_page([node("corrected", AS_OF, "right")]),
            sensor_page,
            species_page,
        ],
    )
    unchanged_days = [str(ago(days=days).date()) for days in day_offsets]
    with make_days_unreadable(
        f"{out}/detections", *unchanged_days
    ), make_days_unreadable(f"{out}/sensor_readings", *unchanged_days):
        state_df = report.daily_refresh(spark, input_dir, out, attempts=1)
        counts = values(
            state_df,
            "total_detections",
            "total_species",
            "week_detections",
            "species_without_meta",
        )
    assert counts == [(17, 3, 3, 1)]

    report.station_report(
        spark,
        write_inputs(Path(out), station_overviews=[{"station_id": 1}]),
        f"{out}/rebuilt",
    )
    for incremental, rebuilt in zip(
        *(
            read_published_tables(spark, path).values()
            for path in (out, f"{out}/rebuilt")
        )
    ):
        assert_tables_equal(incremental, rebuilt)


def test_rows_appended_between_runs_are_counted_once_after_failed_commit(
    spark, odd_tables, tmp_path, out, break_commit
):
    def read_rows(name: str) -> list[dict]:
        return pq.read_table(f"{odd_tables}/{name}.parquet").to_pylist()

    static_tables = ("species_meta", "species_probabilities", "station_overviews")
    event_tables = ("detections", "sensor_readings")
    input_dir = write_inputs(
        tmp_path, **{name: read_rows(name) for name in static_tables}
    )
    for name in event_tables:
        append_input_file(tmp_path, name, read_rows(name)[::2])
    first_as_of = ago(days=3)
    second_as_of = AS_OF + timedelta(microseconds=1)
    incremental_station_report(spark, input_dir, out, [first_as_of])

    processed_files = list(tmp_path.glob("*.parquet/*.parquet"))
    for name in event_tables:
        append_input_file(tmp_path, name, read_rows(name)[1::2])
    with blanked(processed_files):
        break_commit("summaries/species_days")
        with pytest.raises(OSError, match="stopped by the test"):
            incremental_station_report(
                spark, input_dir, out, [first_as_of, second_as_of]
            )
        for _ in range(2):
            runs_df = incremental_station_report(
                spark, input_dir, out, [first_as_of, second_as_of]
            )

    assert set(values(runs_df, "run_date")) == {first_as_of.date(), second_as_of.date()}
    assert VersionedFolder(spark, f"{out}/report").current().number == 2
    for name, table in read_published_tables(spark, out).items():
        assert (
            assert_tables_equal(
                table,
                run_sql(
                    rewrite_query_as_of(
                        REPORT_TABLES[name], second_as_of, sees_all=True
                    ),
                    odd_tables,
                ),
            )
            > 0
        )
    species_counts_sql = "SELECT species_id, count(*) AS detection_count FROM detections WHERE species_id IS NOT NULL GROUP BY ALL"
    published_df = read_published(
        spark, f"{out}/report_runs/{second_as_of:%Y%m%dT%H%M%SZ}", "detected_species"
    )
    assert_tables_equal(
        published_df,
        run_sql(
            rewrite_query_as_of(species_counts_sql, second_as_of, sees_all=True),
            odd_tables,
        ),
    )


def test_old_months_are_reaggregated_only_after_correction(
    spark, tmp_path, out, break_commit
):
    # The months containing the dates 500 and 430 days ago precede every report window.
    day_offsets = (501, 500, 430, 3)
    history = [
        detection(species_id, ago(days=days), probability=0.5)
        for days in day_offsets
        for species_id in ("a", None)
    ]
    history += [
        detection("gone", ago(days=days), common_name=name)
        for days in day_offsets[:2]
        for name in "ba"
    ]
    history.append(
        detection(
            "misheard",
            ago(days=430),
            detection_id="corrected",
            ingested_at=ago(days=400),
        )
    )
    readings = [reading(ago(days=days), float(days)) for days in day_offsets]
    input_dir = write_inputs(
        tmp_path, sensor_readings=readings, station_overviews=[{"station_id": 1}]
    )
    append_input_file(tmp_path, "detections", history)
    incremental_station_report(spark, input_dir, out, [ago(days=1)])

    correction = detection(
        "right", ago(days=3), detection_id="corrected", ingested_at=AS_OF
    )
    append_input_file(tmp_path, "detections", [correction])
    with make_days_unreadable(
        f"{out}/summaries/species_days", f"{ago(days=500):%Y-%m}-01"
    ):
        break_commit("summaries/daily_richness")
        with pytest.raises(OSError, match="stopped by the test"):
            incremental_station_report(spark, input_dir, out, [AS_OF])
        incremental_station_report(spark, input_dir, out, [AS_OF])

    incremental_tables = read_published_tables(spark, out)
    assert incremental_tables["environment_activity"].sort_by("activity_date")[
        "species_richness"
    ].to_pylist() == [3, 3, 2, 3]
    (tmp_path / "whole").mkdir()
    corrected_inputs = {
        "detections": [*history[:-1], correction],
        "sensor_readings": readings,
    }
    rebuild_input_dir = write_inputs(
        tmp_path / "whole", station_overviews=[{"station_id": 1}], **corrected_inputs
    )
    report.station_report(spark, rebuild_input_dir, f"{out}/rebuilt")
    for name, rebuilt in read_published_tables(spark, f"{out}/rebuilt").items():
        assert_tables_equal(incremental_tables[name], rebuilt)
