"""Incrementally refresh the report, processing only data that changed since the previous run."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit

from songpost.defaults import AS_OF
from songpost.jobs import report, summaries
from songpost.operators.activity import sum_tallies
from songpost.operators.relational import union_by_name
from songpost.session import resolve_output_folder, run_concurrently
from songpost.sources.current import CurrentRows, current_rows
from songpost.sources.inputs import InputTables
from songpost.sources.versions import VersionedFolder, publish, read_published

RUN_TIMES = tuple(AS_OF - timedelta(days=days_ago) for days_ago in (4, 3, 0))

# Control totals for validating a run's tables, each mapped to its candidate source columns.
CHECKSUMS = {
    "detection_sum": ("detection_count", "total_detections"),
    "species_sum": ("species_richness", "total_species"),
}


def incremental_station_report(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of_times: Sequence[datetime] = RUN_TIMES,
) -> DataFrame:
    """Publish the report from stored aggregates at each as-of time; return each run's row counts and checksums.

    Each run includes the detections and readings ingested by its as-of time; the last run includes all of them. Rows
    are deduplicated to their latest version. Only unprocessed rows and the daily partitions they affect are read.
    Completed runs are recorded in `<output_dir>/report_runs` and skipped on restart; late-arriving data is picked up
    by the next run. Each run record also stores `detected_species` with counts, for validating the species table.
    """
    run_times = report.normalize_run_times(as_of_times)
    inputs, output_dir = InputTables(spark, input_dir), resolve_output_folder(
        spark, output_dir
    )
    run_paths = {
        as_of: f"{output_dir}/report_runs/{as_of:%Y%m%dT%H%M%SZ}" for as_of in run_times
    }
    for as_of, run_path in run_paths.items():
        if not VersionedFolder(spark, run_path).exists():
            _run_incremental_report(
                inputs,
                output_dir,
                run_path,
                as_of,
                until=None if as_of == run_times[-1] else as_of,
            )
    return union_by_name(
        *(read_published(spark, run_path, "tables") for run_path in run_paths.values())
    )


def _run_incremental_report(
    inputs: InputTables,
    output_dir: str,
    run_path: str,
    as_of: datetime,
    until: datetime | None,
) -> None:
    data = _build_station_data(inputs, output_dir, as_of, until)
    tables = report.publish_report(data, f"{output_dir}/report", as_of)
    with publish(inputs.spark, run_path) as release:
        release.write_all(
            tables=lambda: _compute_checksums(tables).select(
                lit(as_of.date()).alias("run_date"), "*"
            ),
            detected_species=lambda: sum_tallies(
                data.days.filter("species_id IS NOT NULL"), "species_id"
            ),
        )


def _build_station_data(
    inputs: InputTables, output_dir: str, as_of: datetime, until: datetime | None
) -> report.StationData:
    def load_current_rows(name: str) -> CurrentRows:
        return current_rows(
            inputs,
            name,
            summaries.SUMMARISED[name],
            f"{output_dir}/ledgers/{name}",
            until,
        )

    detection_aggregates, hourly_readings = run_concurrently(
        inputs.spark,
        lambda: report.refresh_report_aggregates(
            load_current_rows("detections"), output_dir, as_of
        ),
        lambda: summaries.sensor_hours(
            load_current_rows("sensor_readings"), output_dir
        ),
    )
    reference_tables = inputs["species_meta"], inputs["species_probabilities"]
    return report.StationData(
        inputs["station_overviews"],
        *detection_aggregates,
        hourly_readings,
        *reference_tables,
    )


def _compute_checksums(tables: dict[str, DataFrame]) -> DataFrame:
    def build_checksum_column(df: DataFrame, checksum: str) -> Column:
        source_columns = (name for name in CHECKSUMS[checksum] if name in df.columns)
        return coalesce(*source_columns, lit(None)).cast("long").alias(checksum)

    projections = (
        df.select(
            lit(name).alias("table_name"),
            "station_id",
            *(build_checksum_column(df, checksum) for checksum in CHECKSUMS),
        )
        for name, df in tables.items()
    )
    sums = (F.sum(checksum).alias(checksum) for checksum in CHECKSUMS)
    return (
        union_by_name(*projections)
        .groupBy("table_name", "station_id")
        .agg(count("*").alias("row_count"), *sums)
    )
