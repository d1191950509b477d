"""Sensor time series: rollups, coverage, gap detection and joins with detections."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    count_if,
    explode,
    expr,
    lag,
    lit,
    sequence,
    unix_micros,
    when,
)

from songpost.defaults import PER_STATION, YEAR_DAYS
from songpost.functions.times import (
    DAY_SECONDS,
    date_range,
    hour_start,
    time_bucket,
    utc_date,
)
from songpost.functions.units import celsius_to_fahrenheit
from songpost.operators.activity import (
    sum_tallies,
    daily_activity,
    to_tallies,
    aggregate_count_and_richness,
)
from songpost.operators.asof import asof_join
from songpost.operators.relational import join_lookup, within_days

# Two points always fit a line exactly, so a trend needs at least three.
MIN_TREND_DAYS = 3

# Maps each mean output column to its source measure.
MEAN_COLUMNS = {
    "avg_temperature": "temperature",
    "avg_humidity": "humidity",
    "avg_pressure": "barometric_pressure",
    "avg_sound_level": "sound_pressure_level",
}

_ACTIVITY_COLUMNS = ("detection_count", "species_richness")


def roll_up(readings: DataFrame, *key: Column | str) -> DataFrame:
    """Aggregate by `key` to the `readings` count, the latest `read_at`, and each measure's sum and count.

    The output can be re-aggregated, so an hourly rollup can replace the raw readings wherever only means are needed.
    """
    aggregates = {"readings": count("*")}
    for measure in MEAN_COLUMNS.values():
        aggregates |= {
            f"{measure}_sum": F.sum(measure),
            f"{measure}_count": count(measure),
        }
    if aggregates.keys() <= set(readings.columns):
        aggregates = {name: F.sum(name) for name in aggregates}
    aggregates["read_at"] = F.max("read_at")
    return readings.groupBy(*key).agg(
        *(aggregate.alias(name) for name, aggregate in aggregates.items())
    )


def _compute_means(readings: DataFrame, *key: Column | str) -> DataFrame:
    totals = roll_up(readings, *key)
    mean_exprs = (
        f"try_divide({measure}_sum, {measure}_count) AS {name}"
        for name, measure in MEAN_COLUMNS.items()
    )
    means = totals.selectExpr(*totals.columns[: len(key)], "readings", *mean_exprs)
    return means.withColumn("avg_temp_f", celsius_to_fahrenheit(col("avg_temperature")))


def compute_daily_means(
    readings: DataFrame, by: Sequence[str] = PER_STATION
) -> DataFrame:
    """Return the reading count and means per UTC day. Nulls are ignored independently for each measure."""
    return _compute_means(
        readings, *by, utc_date("read_at").alias("activity_date")
    ).drop("avg_temp_f")


def compute_hourly_means(
    readings: DataFrame, by: Sequence[str] = PER_STATION
) -> DataFrame:
    """Downsample readings to hourly mean temperature and humidity. Hours without readings are omitted."""
    return _compute_means(
        readings, *by, hour_start("read_at").alias("hour_start")
    ).select(*by, "hour_start", "readings", "avg_temp_f", "avg_humidity")


def get_sensor_days(readings: DataFrame, by: Sequence[str] = PER_STATION) -> DataFrame:
    """Return daily means for days with a temperature reading. These are the data points for all weather trends."""
    daily_means = _compute_means(
        readings, *by, utc_date("read_at").alias("activity_date")
    )
    return daily_means.filter("avg_temperature IS NOT NULL").drop("readings")


def with_daily_count(
    days: DataFrame, detections: DataFrame, by: Sequence[str] = PER_STATION
) -> DataFrame:
    """Add each day's `detection_count`, defaulting to 0 for days without detections."""
    join_key = [*by, "activity_date"]
    return days.join(
        sum_tallies(to_tallies(detections), *join_key), join_key, "left"
    ).fillna(0, ["detection_count"])


def join_daily_conditions_and_activity(
    readings: DataFrame,
    tallies: DataFrame,
    as_of: datetime,
    count_days: int | None = YEAR_DAYS,
    by: Sequence[str] = PER_STATION,
    earlier_richness: DataFrame | None = None,
) -> DataFrame:
    """Join each sensor day to its detection count and species richness, both 0 for days without detections.

    `detection_count` covers only the last `count_days` days, to match the daily counts it is charted
    with; pass `None` for no limit. `species_richness` covers the full history. Days before that window
    may be omitted from `tallies` if `earlier_richness` provides their `species_richness`.
    """
    if count_days is not None:
        windowed_count = when(
            within_days("detected_at", as_of, count_days), col("detection_count")
        ).otherwise(0)
        tallies = tallies.withColumn("detection_count", windowed_count)
    join_key = [*by, "activity_date"]
    activity = daily_activity(tallies, by)
    if earlier_richness is not None:
        activity = activity.unionByName(
            earlier_richness.select(*join_key, "species_richness"),
            allowMissingColumns=True,
        )
    return (
        get_sensor_days(readings, by)
        .join(activity, join_key, "left")
        .fillna(0, _ACTIVITY_COLUMNS)
    )


def join_hourly_conditions_and_activity(
    readings: DataFrame, detections: DataFrame, by: Sequence[str] = PER_STATION
) -> DataFrame:
    """Join each hour with a temperature reading to its detection count and species richness, both defaulting to 0."""
    join_key = [*by, "hour_start"]
    hourly_means = _compute_means(
        readings, *by, hour_start("read_at").alias("hour_start")
    ).filter("avg_temp_f IS NOT NULL")
    activity = aggregate_count_and_richness(
        to_tallies(detections).withColumn("hour_start", hour_start("detected_at")),
        join_key,
    )
    conditions = hourly_means.select(
        *join_key, "avg_temp_f", "avg_humidity", "avg_sound_level"
    )
    return conditions.join(activity, join_key, "left").fillna(0, _ACTIVITY_COLUMNS)


def summarise_coverage(
    sensor_days: DataFrame, by: Sequence[str] = PER_STATION
) -> DataFrame:
    """Return the date range of the sensor days and whether there are enough of them to fit trend lines."""
    first_date = F.min("activity_date")
    last_date = F.max("activity_date")
    day_count = count("*")
    pressure_days = count("avg_pressure")
    return sensor_days.groupBy(*by).agg(
        first_date.alias("first_date"),
        last_date.alias("last_date"),
        day_count.alias("day_count"),
        pressure_days.alias("pressure_days"),
        (day_count >= MIN_TREND_DAYS).alias("ready"),
        (pressure_days >= MIN_TREND_DAYS).alias("pressure_ready"),
        date_range(first_date, last_date).alias("date_range"),
    )


def with_latest_reading(
    detections: DataFrame, readings: DataFrame, max_age: timedelta = timedelta(hours=1)
) -> DataFrame:
    """As-of join each detection to its station's latest sensor reading, if that reading is at most `max_age` old."""
    return asof_join(
        detections.select("detection_id", "station_id", "detected_at", "species_id"),
        readings.select(
            "station_id",
            "read_at",
            "ingested_at",
            "temperature",
            "humidity",
            "barometric_pressure",
        ),
        by=PER_STATION,
        event_time="detected_at",
        state_time="read_at",
        state_version="ingested_at",
        max_age=max_age,
    )


def find_sensor_gaps(
    readings: DataFrame, detections: DataFrame, threshold_seconds: int = DAY_SECONDS
) -> DataFrame:
    """Find gaps between readings longer than `threshold_seconds` and count the detections strictly inside each.

    Such a gap cannot fit inside a time bucket of that length, so only each bucket's first and last readings
    are needed and the raw series is never sorted.
    """
    bucket_bounds = readings.groupBy(
        "station_id", time_bucket("read_at", threshold_seconds)
    ).agg(F.min("read_at").alias("gap_end"), F.max("read_at").alias("last_read"))
    gap_start = lag("last_read").over(
        Window.partitionBy("station_id").orderBy("gap_end")
    )
    gap_micros = unix_micros("gap_end") - unix_micros("gap_start")
    gaps = bucket_bounds.select(
        "station_id", gap_start.alias("gap_start"), "gap_end"
    ).filter(gap_micros > threshold_seconds * 10**6)

    # Binned range join: gaps are disjoint, so a bin of four buckets overlaps at most five of them. Joining
    # on the bin compares a detection with only those gaps instead of every gap at its station.
    bin_seconds = 4 * threshold_seconds
    gap_bins = sequence(
        time_bucket("gap_start", bin_seconds), time_bucket("gap_end", bin_seconds)
    )
    binned_gaps = gaps.withColumn("stretch", explode(gap_bins))
    binned_detections = detections.select(
        "station_id",
        "detected_at",
        time_bucket("detected_at", bin_seconds).alias("stretch"),
    )
    count_in_gap = count_if(
        expr("gap_start < detected_at AND detected_at < gap_end")
    ).alias("detection_count")
    counts = (
        join_lookup(binned_detections, binned_gaps, ["station_id", "stretch"])
        .groupBy("station_id", "gap_start")
        .agg(count_in_gap)
    )

    gaps_with_duration = gaps.withColumn(
        "gap_seconds", call_function("div", gap_micros, lit(10**6))
    )
    return join_lookup(gaps_with_duration, counts, ["station_id", "gap_start"]).fillna(
        0, ["detection_count"]
    )
