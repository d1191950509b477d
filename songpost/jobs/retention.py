"""Store point-in-time snapshots of detections and readings, expiring old versions to bound storage."""

import logging
from collections.abc import Sequence
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from songpost import schemas
from songpost.defaults import AS_OF
from songpost.functions.times import in_utc, utc_date
from songpost.jobs.series import DETECTIONS, READINGS, Series
from songpost.operators.relational import union_by_name
from songpost.session import resolve_output_folder, run_concurrently
from songpost.sources.files import Location
from songpost.sources.inputs import InputTables
from songpost.sources.keyed import KeyedTable
from songpost.sources.merging import last_versions
from songpost.sources.stored import WriteContent
from songpost.sources.versions import publish

log = logging.getLogger(__name__)

CUTOFFS = tuple(AS_OF - timedelta(days=days_ago) for days_ago in (4, 3, 2))

LEFTOVERS = schemas.build_schema(
    table_name=schemas.STRING, path=schemas.STRING, bytes=schemas.LONG
)


def expire_table_versions(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    cutoffs: Sequence[datetime] = CUTOFFS,
    keep_versions: int = 2,
) -> DataFrame:
    """Write versions of detections and readings, retain the latest `keep_versions`, and return their row counts.

    Each of the `cutoffs` gets a version with the rows ingested before it, and a final version covers all rows. Each
    version holds the latest row per key and shares unchanged daily partitions with the previous one. A restart resumes
    after the existing versions in `<output_dir>/history`.

    Files written by an earlier process are never deleted. Every run therefore publishes a `leftovers` table at
    `<output_dir>/expiry` with the `table_name`, `path` and `bytes` of remaining data used only by expired versions.
    """
    if keep_versions < 1:
        raise ValueError("keep_versions must be at least 1")
    inputs, output_dir, orphans = (
        InputTables(spark, input_dir),
        resolve_output_folder(spark, output_dir),
        [],
    )

    def store_and_expire(series: Series) -> DataFrame:
        name = series.table
        table = KeyedTable(
            spark,
            f"{output_dir}/history/{name}",
            schemas.TABLE_SCHEMAS[name],
            series.time_column,
            series.key,
        )
        _write_versions(table, series, inputs[name], cutoffs)
        table.folder.expire(keep_versions)
        orphans.extend(
            (name, path, Location(spark, path).size())
            for path in table.folder.leftovers(keep_versions)
        )
        retained = table.folder.newest(keep_versions)
        rows = union_by_name(
            *(
                table.read(version).withColumn("version_no", lit(version.number))
                for version in retained
            )
        )
        day = utc_date(series.time_column).alias("activity_date")
        return rows.groupBy(
            lit(name).alias("table_name"), "version_no", "station_id", day
        ).agg(
            count("*").alias("row_count"),
            F.max("ingested_at").alias("latest_ingested_at"),
        )

    version_stats = run_concurrently(
        spark, *(partial(store_and_expire, series) for series in (DETECTIONS, READINGS))
    )
    with publish(spark, f"{output_dir}/expiry") as release:
        release.write(
            "leftovers", spark.createDataFrame(orphans, LEFTOVERS).coalesce(1)
        )
    if orphans:
        log.warning(
            "%d bytes of earlier runs stay; see %s/expiry",
            sum(size for *_, size in orphans),
            output_dir,
        )
    return union_by_name(*version_stats)


def _write_versions(
    table: KeyedTable, series: Series, rows: DataFrame, cutoffs: Sequence[datetime]
) -> None:
    """Upsert each ingestion period's rows in order, creating one version per period even if it is empty."""
    cutoff_reached = [
        col("ingested_at") >= cutoff for cutoff in sorted(map(in_utc, cutoffs))
    ]
    period_filters = [
        started & ~ended
        for started, ended in zip(
            [lit(True), *cutoff_reached], [*cutoff_reached, lit(False)]
        )
    ]

    def upsert(incoming: DataFrame, stored: DataFrame) -> WriteContent:
        return last_versions(stored, incoming, series.key, ["ingested_at"])

    for period_filter in period_filters[table.folder.current().number :]:
        incoming = rows.filter(period_filter)
        table.rewrite(
            table.parts_holding(incoming) if table.exists() else (),
            partial(upsert, incoming),
        )
