"""Sessionize detections into visits and compute hourly species co-occurrence."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    explode,
    lag,
    posexplode,
    size,
    sort_array,
    unix_micros,
    zeroifnull,
)

from songpost.functions.times import HOUR_SECONDS, time_bucket
from songpost.operators.relational import spread
from songpost.session import checkpoint


def sessionize_visits(detections: DataFrame, pause_seconds: int) -> DataFrame:
    """Return one row per visit: consecutive detections of a species at a station at most `pause_seconds` apart.

    Null is treated as one species. Detections in the same `pause_seconds` time bucket always share a visit, so they
    are pre-aggregated. This bounds each window partition by the time range, regardless of detection volume.
    """
    if pause_seconds < 1:
        raise ValueError("pause_seconds must be at least 1")
    keys = ("station_id", "species_id")
    buckets = detections.groupBy(
        *keys, time_bucket("detected_at", pause_seconds).alias("slot")
    ).agg(
        F.min("detected_at").alias("first"),
        F.max("detected_at").alias("last"),
        count("*").alias("heard"),
        F.max("confidence").alias("confidence"),
    )
    window_spec = Window.partitionBy(*keys).orderBy("slot")
    gap_micros = unix_micros("first") - unix_micros(lag("last").over(window_spec))
    with_boundaries = buckets.withColumn(
        "returns", gap_micros > pause_seconds * 1_000_000
    )
    with_visit_ids = with_boundaries.withColumn(
        "visit", count_if("returns").over(window_spec)
    )
    visits = with_visit_ids.groupBy(*keys, "visit").agg(
        F.min("first").alias("visit_start"),
        F.max("last").alias("visit_end"),
        F.sum("heard").alias("detection_count"),
        F.max("confidence").alias("best_confidence"),
    )
    return visits.drop("visit")


def compute_cooccurrence(detections: DataFrame) -> DataFrame:
    """Compute counts and `lift` for each species pair detected in the same station-hour, excluding null species.

    To avoid a self-join, each station-hour is reduced to its species set, and identical sets are grouped per
    station. The number of pairs per hour is therefore bounded by the species count, regardless of detection volume.
    """
    identified = detections.filter("species_id IS NOT NULL")
    station_hours = identified.groupBy(
        "station_id", time_bucket("detected_at", HOUR_SECONDS)
    ).agg(sort_array(collect_set("species_id")).alias("chorus"))
    keys = ("station_id", "chorus")
    species_sets = checkpoint(
        spread(station_hours, keys).groupBy(*keys).agg(count("*").alias("hours"))
    )

    exploded = species_sets.select(
        "*", posexplode("chorus").alias("place", "species_a")
    )
    species_b = explode(F.slice("chorus", col("place") + 2, size("chorus"))).alias(
        "species_b"
    )
    pairs = exploded.select("station_id", "hours", "species_a", species_b)
    per_station = pairs.groupBy("species_a", "species_b", "station_id").agg(
        F.sum("hours").alias("hours")
    )
    pair_counts = per_station.groupBy("species_a", "species_b").agg(
        F.sum("hours").alias("hours_together"), count("*").alias("stations")
    )

    species_totals = exploded.groupBy("species_a").agg(F.sum("hours").alias("hours_a"))
    joined = pair_counts.join(species_totals, "species_a").join(
        species_totals.toDF("species_b", "hours_b"), "species_b"
    )
    (total_hours,) = species_sets.agg(zeroifnull(F.sum("hours"))).first()
    lift = (
        col("hours_together")
        * float(total_hours)
        / (col("hours_a").cast("double") * col("hours_b"))
    )
    return joined.select(*pair_counts.columns, "hours_a", "hours_b", lift.alias("lift"))
