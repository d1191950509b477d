"""Maintenance jobs for the detection history and its derived tables."""

from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit, max_by, struct
from pyspark.sql.types import StructType

from songpost.defaults import AS_OF, MONTH_DAYS, WEEK_DAYS
from songpost.functions.times import in_utc, utc_date
from songpost.jobs import counting
from songpost.operators import metadata, sketches
from songpost.operators.relational import (
    conform_to_schema,
    deduplicate_latest_wide,
    split_by_key_uniqueness,
    union_by_name,
)
from songpost.schemas import DETECTION_KEY, DETECTIONS, LONG, build_schema
from songpost.session import resolve_output_folder
from songpost.sources.current import current_rows
from songpost.sources.inputs import InputTables
from songpost.sources.stored import StoredTable
from songpost.sources.versions import publish


def _table(
    inputs: InputTables,
    output_dir: str | None,
    name: str,
    schema: StructType = DETECTIONS,
) -> StoredTable:
    return StoredTable(
        inputs.spark,
        f"{resolve_output_folder(inputs.spark, output_dir)}/{name}",
        schema,
        "detected_at",
    )


def compact_detections(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the deduplicated history: the latest row per key, with the key's original row count in `copies`."""
    inputs = InputTables(spark, input_dir)
    unique, duplicates = split_by_key_uniqueness(inputs["detections"], DETECTION_KEY)
    latest = duplicates.groupBy(*DETECTION_KEY).agg(
        max_by(struct(*DETECTIONS.names), "ingested_at").alias("row"),
        count("*").alias("copies"),
    )
    table = _table(
        inputs,
        output_dir,
        "compacted_detections",
        build_schema(DETECTIONS, copies=LONG),
    )
    table.replace(
        unique.withColumn("copies", lit(1)).unionByName(
            latest.select("row.*", "copies")
        )
    )
    return table.read()


def migrate_legacy_detections(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge legacy and current detections into one table. Legacy rows lack `ingested_at`, so others take precedence."""
    inputs = InputTables(spark, input_dir)
    table = _table(inputs, output_dir, "migrated_detections")
    combined_df = conform_to_schema(
        union_by_name(inputs["detections"], inputs["legacy_detections"]), DETECTIONS
    )
    table.replace(deduplicate_latest_wide(combined_df, DETECTION_KEY, ["ingested_at"]))
    return table.read()


def store_and_scan_recent(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: datetime = AS_OF,
    days: int = MONTH_DAYS,
) -> DataFrame:
    """Store the history partitioned by time, then read the most recent days using partition pruning."""
    inputs = InputTables(spark, input_dir)
    table = _table(inputs, output_dir, "detection_history")
    table.replace(inputs["detections"])
    return table.read_since(in_utc(as_of) - timedelta(days=days)).withColumn(
        "activity_date", utc_date("detected_at")
    )


def incremental_daily_counts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Incrementally update daily species counts, counting only the latest version of each detection.

    The first run on landed files counts rows ingested more than a week before `as_of`, then applies the rest as an
    incremental update. Later runs process newly landed files and the days changed by syncs.
    """
    inputs = InputTables(spark, input_dir)
    output_dir = resolve_output_folder(spark, output_dir)
    counts = StoredTable(
        spark,
        f"{output_dir}/daily_species_counts",
        counting.DAILY_COUNTS_SCHEMA,
        "activity_date",
    )
    get_current_rows = partial(
        current_rows,
        inputs,
        "detections",
        counting.COUNTED_DETECTIONS_SCHEMA,
        f"{output_dir}/counted_detections",
    )
    if not (counts.exists() or inputs.synced("detections").exists()):
        counting.refresh_counts(
            counts,
            get_current_rows(
                until=in_utc(as_of) - timedelta(days=WEEK_DAYS, microseconds=1)
            ),
        )
    counting.refresh_counts(counts, get_current_rows())
    return counts.read()


def batch_missing_ids(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a table of lookup requests for detected species that lack metadata, in batches of up to 100 IDs."""
    inputs = InputTables(spark, input_dir)
    missing = metadata.missing_species(
        metadata.detected_species(inputs["detections"]), inputs["species_meta"]
    )
    with publish(
        spark, f"{resolve_output_folder(spark, output_dir)}/species_lookups"
    ) as release:
        return release.write("batches", metadata.lookup_batches(missing))


def approx_rolling_richness(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write daily sketches and estimate network-wide rolling 30-day species, station and detection counts from them."""
    detections = InputTables(spark, input_dir)["detections"]
    with publish(
        spark, f"{resolve_output_folder(spark, output_dir)}/sketches"
    ) as release:
        return sketches.estimate_rolling_richness(
            release.write("daily", sketches.build_daily_sketches(detections))
        )
