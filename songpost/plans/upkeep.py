"""Maintenance queries for auditing stored tables and planning incremental syncs."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from songpost.defaults import AS_OF
from songpost.operators import audits, fields, increments, metadata
from songpost.sources import decode
from songpost.sources.inputs import InputTables
from songpost.sources.responses import (
    validate_pages,
    deduplicate_pages,
    get_latest_pages,
    parse_pages,
)


def high_water_mark(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each station's high-water marks for stored detections and sensor readings."""
    inputs = InputTables(spark, input_dir)

    def get_table_marks(table: str, time_column: str) -> DataFrame:
        return increments.high_water_marks(inputs[table], time_column).select(
            lit(table).alias("table_name"), "*"
        )

    return get_table_marks("detections", "detected_at").unionByName(
        get_table_marks("sensor_readings", "read_at")
    )


def next_fetch_period(
    spark: SparkSession, input_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute the time range of each station's next request for sensor readings."""
    inputs = InputTables(spark, input_dir)
    return increments.next_fetch_periods(
        inputs["sensor_readings"], inputs["station_overviews"], as_of
    )


def incremental_cut_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the raw detections per station that the high-water mark filter loads, skips or permanently misses."""
    inputs = InputTables(spark, input_dir)
    raw_detections = decode.detections(parse_pages(inputs["raw_pages"], "detections"))
    return increments.cut_audit(
        raw_detections, inputs["detections"], inputs["station_overviews"]
    )


def stale_species(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the species whose metadata needs fetching, with their detection counts."""
    inputs = InputTables(spark, input_dir)
    return metadata.stale_species(
        metadata.detected_species(inputs["detections"]), inputs["species_meta"]
    )


def backfill_species_details(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return detections with missing species links, images, colour and summary backfilled on older rows."""
    inputs = InputTables(spark, input_dir)
    return metadata.backfill_details(inputs["detections"], inputs["species_meta"])


def reconcile_daily_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Reconcile the API's latest daily totals with stored detections to find out-of-sync days."""
    inputs = InputTables(spark, input_dir)
    reported_counts = decode.decode_daily_summaries(
        get_latest_pages(inputs["raw_pages"], "daily_counts")
    )
    return audits.reconcile_daily_counts(reported_counts, inputs["detections"])


def top_species_feed_coverage(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count each station's species that are missing from the API's latest top-species feed."""
    inputs = InputTables(spark, input_dir)
    feed = decode.top_species(get_latest_pages(inputs["raw_pages"], "top_species"))
    return audits.compute_feed_coverage(
        feed, inputs["detections"], inputs["species_meta"]
    )


def feed_field_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Profile fields and types in valid responses to detect schema drift (added, removed, null or retyped fields)."""
    pages = validate_pages(
        deduplicate_pages(InputTables(spark, input_dir)["raw_pages"])
    )
    return fields.audit_json_fields(pages.filter("page_status = 'ok'"))


def species_name_conflicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find species with multiple names and names shared by multiple species."""
    return audits.find_name_conflicts(InputTables(spark, input_dir)["detections"])


def ingestion_lag(spark: SparkSession, input_dir: str) -> DataFrame:
    """Measure each station's detection ingestion lag and correction frequency, to help choose a sync strategy."""
    return audits.ingestion_lag(InputTables(spark, input_dir)["detections"])


def sensor_faults(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find hours with stuck or spiking sensor readings, which distort daily means and trend lines."""
    return audits.detect_sensor_faults(InputTables(spark, input_dir)["sensor_readings"])
