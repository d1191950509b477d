"""Network-wide approximate aggregates computed from fixed-size sketches."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    lit,
    sequence,
    trunc,
    when,
    xxhash64,
)

from songpost.defaults import MONTH_DAYS
from songpost.functions.times import utc_date, year_month

# 2^14 HyperLogLog buckets give a standard error of 0.8% using at most 16 kB per sketch.
SKETCH_BITS = 14

# Maps each daily sketch to the column whose distinct values it counts.
SKETCH_COLUMNS = {
    "species": "species_id",
    "stations": "station_id",
    "ids": "detection_id",
}


def build_daily_sketches(detections: DataFrame) -> DataFrame:
    """Return one row per UTC day with its exact detection count and HLL sketches that can be merged across days."""
    # Sketches ignore nulls and empty strings, so hash the values first to include them.
    sketches = (
        hll_sketch_agg(xxhash64(column), SKETCH_BITS).alias(name)
        for name, column in SKETCH_COLUMNS.items()
    )
    grouped_by_day = detections.groupBy(utc_date("detected_at").alias("activity_date"))
    return grouped_by_day.agg(count("*").alias("detection_count"), *sketches)


def _estimate_cardinality(sketch: Column) -> Column:
    # A self-union makes the estimate independent of insertion order, so equal sets give equal estimates.
    return hll_sketch_estimate(hll_union(sketch, sketch))


def _estimate_merged_cardinality(sketch_column: str) -> Column:
    return _estimate_cardinality(hll_union_agg(sketch_column))


def estimate_distinct_in_range(
    sketches: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Estimate distinct species, stations and detection ids from `start_date` to `end_date`, inclusive."""
    in_range = sketches.filter(col("activity_date").between(start_date, end_date))
    return in_range.agg(
        *(_estimate_merged_cardinality(name).alias(name) for name in SKETCH_COLUMNS)
    )


def estimate_rolling_richness(sketches: DataFrame, days: int = MONTH_DAYS) -> DataFrame:
    """For each day with detections, estimate its species richness and distinct counts over the trailing `days` days."""
    exploded = sketches.withColumn(
        "days_later", explode(sequence(lit(0), lit(days - 1)))
    )
    is_current_day = col("days_later") == 0
    windows = exploded.groupBy(
        date_add("activity_date", "days_later").alias("activity_date")
    ).agg(
        F.max(when(is_current_day, col("detection_count"))).alias("detection_count"),
        F.max(when(is_current_day, _estimate_cardinality(col("species")))).alias(
            "species_day"
        ),
        *(
            _estimate_merged_cardinality(name).alias(f"{name}_{days}d")
            for name in SKETCH_COLUMNS
        ),
    )
    return windows.filter("detection_count IS NOT NULL")


def estimate_frequent_species(
    detections: DataFrame, min_share: float = 0.02
) -> DataFrame:
    """Return every species with at least `min_share` of a month's detections, and none below half that share.

    A frequent-items sketch tracking k species has an error below 3/k of the total. With k = 20/`min_share`,
    that is 0.15 * `min_share`, so a threshold of 0.75 * `min_share` satisfies both guarantees.
    """
    top_k = int(2 / min_share)
    max_items_tracked = int(20 / min_share)
    identified = detections.filter("species_id IS NOT NULL")
    monthly_top_k = identified.groupBy(
        trunc(utc_date("detected_at"), "month").alias("month")
    ).agg(
        count("*").alias("month_total"),
        call_function(
            "approx_top_k", col("species_id"), lit(top_k), lit(max_items_tracked)
        ).alias("frequent"),
    )
    estimates = monthly_top_k.select(
        year_month("month").alias("year_month"),
        inline("frequent").alias("species_id", "estimated_detections"),
        "month_total",
    )
    return estimates.filter(
        col("estimated_detections") >= 0.75 * min_share * col("month_total")
    )
