"""Data quality checks on the stored tables, and reconciliation against the service's summaries."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    lit,
    min_by,
    struct,
    unix_micros,
    unix_seconds,
    when,
)

from songpost.defaults import PER_STATION
from songpost.functions.labels import map_values
from songpost.functions.times import DAY_SECONDS, HOUR_SECONDS, hour_start, utc_date
from songpost.operators.relational import join_lookup
from songpost.schemas import DETECTION_KEY

# Maximum plausible change within an hour, in degrees Celsius, % and hPa.
MAX_HOURLY_SWING = {"temperature": 15.0, "humidity": 50.0, "barometric_pressure": 15.0}

# A working sensor's reading is expected to change within this interval.
STUCK_SECONDS = 300


def reconcile_daily_counts(
    daily_summaries: DataFrame, detections: DataFrame
) -> DataFrame:
    """Compare each daily total reported by the service with the number of distinct stored detections."""
    keys = ["station_id", "activity_date"]
    valid_summaries = daily_summaries.filter("activity_date IS NOT NULL")
    reported = valid_summaries.groupBy(keys).agg(
        F.sum("daily_total").alias("reported_count")
    )

    # Filter to reported days first, since an exact distinct count is expensive.
    dated_detections = detections.select(
        "station_id", utc_date("detected_at").alias("activity_date"), "detection_id"
    )
    matched_detections = join_lookup(dated_detections, reported, keys, "left_semi")
    stored = matched_detections.groupBy(keys).agg(
        count_distinct("detection_id").alias("stored_count")
    )
    joined = join_lookup(reported, stored, keys).fillna(0)
    return joined.withColumn("difference", col("stored_count") - col("reported_count"))


def compute_feed_coverage(
    feed: DataFrame, detections: DataFrame, species_meta: DataFrame
) -> DataFrame:
    """Measure how well `feed`, the service's top-species list, covers each station's detections."""
    keys = ["station_id", "species_id"]
    species_counts = (
        detections.filter("species_id IS NOT NULL")
        .groupBy(keys)
        .count()
        .join(
            feed.select(keys).distinct().withColumn("listed", lit(True)), keys, "left"
        )
        .join(
            species_meta.select("species_id", lit(True).alias("known")),
            "species_id",
            "left",
        )
    )
    is_listed = isnotnull("listed")
    return species_counts.groupBy("station_id").agg(
        count("*").alias("detected_species"),
        count_if(is_listed).alias("listed_species"),
        count_if(~is_listed).alias("unlisted_species"),
        count_if(~is_listed & isnull("known")).alias("unlisted_without_meta"),
        (F.sum(when(is_listed, col("count")).otherwise(0)) / F.sum("count")).alias(
            "listed_share"
        ),
    )


def find_name_conflicts(detections: DataFrame) -> DataFrame:
    """Find pairs of species ID and common name that do not map one-to-one.

    These species are split in the daily counts or merged in the heatmaps grouped by name.
    """
    pairs = (
        detections.dropna(subset=["species_id", "common_name"])
        .groupBy("species_id", "common_name")
        .agg(
            count("*").alias("detection_count"),
            F.min("detected_at").alias("first_detected_at"),
            F.max("detected_at").alias("latest_detected_at"),
        )
    )
    cardinality_cols = {
        "names_of_id": count("*").over(Window.partitionBy("species_id")),
        "ids_of_name": count("*").over(Window.partitionBy("common_name")),
    }
    return pairs.withColumns(cardinality_cols).filter(
        "names_of_id > 1 OR ids_of_name > 1"
    )


def ingestion_lag(
    detections: DataFrame, threshold_days: Sequence[int] = (1, 3, 7)
) -> DataFrame:
    """Count each station's corrected detections and those whose initial ingestion lag exceeds each threshold."""
    lag_micros = unix_micros("ingested_at") - unix_micros("detected_at")
    deduplicated = detections.groupBy(*DETECTION_KEY).agg(
        min_by(lag_micros, "ingested_at").alias("lag"),
        (F.min("ingested_at") < F.max("ingested_at")).alias("corrected"),
    )
    late_counts = (
        count_if(col("lag") > days * DAY_SECONDS * 10**6).alias(f"later_than_{days}d")
        for days in threshold_days
    )
    return deduplicated.groupBy("station_id").agg(
        count("*").alias("detections"),
        count_if("corrected").alias("corrected"),
        *late_counts,
        (F.max("lag") / (HOUR_SECONDS * 10**6)).alias("max_lag_hours"),
    )


def detect_sensor_faults(
    readings: DataFrame, by: Sequence[str] = PER_STATION
) -> DataFrame:
    """Find the hours in which a measure was `stuck` at one value or had an implausible `spike`.

    Both checks use only hourly min/max aggregates, so duplicate readings do not affect the result.
    """

    def aggregate_range(measure: str) -> Column:
        measured_at = when(isnotnull(measure), unix_seconds("read_at"))
        span_seconds = F.max(measured_at) - F.min(measured_at)
        return struct(
            F.min(measure).alias("low"),
            F.max(measure).alias("high"),
            span_seconds.alias("seconds"),
        )

    by_hour = readings.groupBy(*by, hour_start("read_at").alias("hour_start"))
    hourly_stats = by_hour.agg(
        *(aggregate_range(measure).alias(measure) for measure in MAX_HOURLY_SWING)
    )
    unpivoted = hourly_stats.unpivot(
        [*by, "hour_start"], list(MAX_HOURLY_SWING), "measure_name", "hour"
    )

    value_range = col("hour.high") - col("hour.low")
    is_stuck = (value_range == 0) & (col("hour.seconds") >= STUCK_SECONDS)
    fault = when(is_stuck, "stuck").when(
        value_range > map_values(col("measure_name"), MAX_HOURLY_SWING), "spike"
    )
    faults = unpivoted.select(
        *by, "hour_start", "measure_name", fault.alias("fault"), "hour.low", "hour.high"
    )
    return faults.filter("fault IS NOT NULL")
