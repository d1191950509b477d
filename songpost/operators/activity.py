"""Station detection activity by hour, day, week and month.

These operators work on *tallies*: rows with a `detection_count`. `to_tallies` gives each detection a
count of 1, and daily or hourly aggregates are also tallies. The same operator therefore works on raw
detections, stored rollups and incrementally updated streaming rollups.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_from_unix_date,
    datediff,
    dayofyear,
    dense_rank,
    explode,
    from_utc_timestamp,
    greatest,
    lag,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    trunc,
    unix_date,
)

from songpost.defaults import MONTH_DAYS, PER_STATION, WEEK_DAYS
from songpost.functions.labels import hour_label
from songpost.functions.times import utc_date, utc_hour, year_month
from songpost.operators.ranking import descending_order
from songpost.operators.relational import spread, with_group_total

_BLOCK_DAYS = 32


def to_tallies(
    detections: DataFrame, timezone: Column | str | None = None
) -> DataFrame:
    """Add a `detection_count` of 1, plus `activity_date` and `hour_of_day` in `timezone` (UTC by default)."""
    ts = (
        col("detected_at")
        if timezone is None
        else from_utc_timestamp("detected_at", timezone)
    )
    return detections.withColumns(
        {
            "activity_date": utc_date(ts),
            "hour_of_day": utc_hour(ts),
            "detection_count": lit(1).cast("long"),
        }
    )


def sum_tallies(tallies: DataFrame, *keys: Column | str) -> DataFrame:
    """Sum `detection_count` by the given keys."""
    return tallies.groupBy(*keys).agg(F.sum("detection_count").alias("detection_count"))


def aggregate_count_and_richness(tallies: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute `detection_count` and exact `species_richness` for each group.

    Pre-aggregating by species reduces skew from hot keys and counts null as one species.
    """
    per_species = sum_tallies(tallies, *keys, "species_id").groupBy(*keys)
    return per_species.agg(
        F.sum("detection_count").alias("detection_count"),
        count("*").alias("species_richness"),
    )


def daily_counts(tallies: DataFrame, by: Sequence[str] = PER_STATION) -> DataFrame:
    """Count detections per day, species and name, with the daily total. A renamed species has one row per name."""
    keys = (*by, "activity_date", "species_id", "common_name")
    counts = with_group_total(
        sum_tallies(tallies, *keys),
        (*by, "activity_date"),
        "detection_count",
        "daily_total",
    )
    day_of_year = dayofyear("activity_date").cast("long").alias("day_of_year")
    return counts.select(*keys, day_of_year, "daily_total", "detection_count")


def daily_activity(tallies: DataFrame, by: Sequence[str] = PER_STATION) -> DataFrame:
    """Count detections and distinct species per day. Days without detections are omitted."""
    return aggregate_count_and_richness(tallies, (*by, "activity_date"))


def monthly_volume(tallies: DataFrame, by: Sequence[str] = PER_STATION) -> DataFrame:
    """Count detections and distinct species per month."""
    with_month = tallies.withColumn("year_month", trunc("activity_date", "month"))
    return aggregate_count_and_richness(with_month, (*by, "year_month")).withColumn(
        "year_month", year_month("year_month")
    )


def time_of_day_counts(
    tallies: DataFrame, by: Sequence[str] = PER_STATION
) -> DataFrame:
    """Count detections per species, name and hour of day, with the species total across all its names."""
    keys = (*by, "species_id", "common_name", "hour_of_day")
    counts = with_group_total(
        sum_tallies(tallies, *keys),
        (*by, "species_id"),
        "detection_count",
        "total_count",
    )
    return counts.select(*keys, "total_count", "detection_count")


def hourly_activity(tallies: DataFrame, by: Sequence[str] = PER_STATION) -> DataFrame:
    """Count detections per hour of day across all species and days."""
    label = hour_label(col("hour_of_day")).alias("hour_label")
    return sum_tallies(tallies, *by, "hour_of_day").select(
        *by, "hour_of_day", label, "detection_count"
    )


def top_species_by_hour(
    tallies: DataFrame, limit: int = 15, by: Sequence[str] = PER_STATION
) -> DataFrame:
    """Return hourly counts for the most detected common names. A null name occupies a rank but is filtered out."""
    keys = (*by, "common_name", "species_id", "hour_of_day")
    counts = with_group_total(
        sum_tallies(tallies, *keys),
        (*by, "common_name"),
        "detection_count",
        "name_total",
    )
    rank_no = dense_rank().over(
        Window.partitionBy(*by).orderBy(*descending_order("name_total", "common_name"))
    )
    ranked = counts.select(*keys, rank_no.alias("rank_no"), "detection_count")
    return ranked.filter((col("rank_no") <= limit) & col("common_name").isNotNull())


def count_species_by_local_hour(local_tallies: DataFrame) -> DataFrame:
    """Count detections and contributing `stations` per species and local hour across the network."""
    per_station = sum_tallies(
        local_tallies,
        "species_id",
        col("hour_of_day").alias("local_hour"),
        "station_id",
    )
    return per_station.groupBy("species_id", "local_hour").agg(
        hour_label(col("local_hour")).alias("hour_label"),
        F.sum("detection_count").alias("detection_count"),
        count("*").alias("stations"),
    )


def build_arrival_history(
    tallies: DataFrame, away_days: int = MONTH_DAYS, by: Sequence[str] = PER_STATION
) -> DataFrame:
    """Return the dates on which a species is first detected or reappears after more than `away_days` days."""
    daily = sum_tallies(
        tallies, *by, "species_id", col("activity_date").alias("arrival_date")
    )
    previous_date = lag("arrival_date").over(
        Window.partitionBy(*by, "species_id").orderBy("arrival_date")
    )
    return daily.select(
        *by,
        "species_id",
        "arrival_date",
        previous_date.alias("previous_date"),
        datediff("arrival_date", previous_date).alias("days_away"),
        "detection_count",
    ).filter(col("previous_date").isNull() | (col("days_away") > away_days))


def weekly_top_history(
    tallies: DataFrame, limit: int = 10, by: Sequence[str] = PER_STATION
) -> DataFrame:
    """Return the top species over a trailing seven-day window for each day with detections.

    Daily counts are shuffled once into blocks of days, with each block's last six days replicated to the next.
    Each count is then exploded into the seven windows that contain it, so the exploded rows are never shuffled.
    """
    first_week_end = col("day")
    last_week_end = col("day") + (WEEK_DAYS - 1)
    block_starts = sequence(
        first_week_end - pmod(first_week_end, _BLOCK_DAYS),
        last_week_end,
        lit(_BLOCK_DAYS),
    )
    daily = sum_tallies(
        tallies, *by, unix_date("activity_date").alias("day"), "species_id"
    )
    blocks = spread(daily.withColumn("block", explode(block_starts)), (*by, "block"))

    week_ends = sequence(
        greatest(first_week_end, "block"),
        least(last_week_end, col("block") + (_BLOCK_DAYS - 1)),
    )
    counts = (
        blocks.withColumn("week_end", explode(week_ends))
        .groupBy("week_end", *by, "block", "species_id")
        .agg(
            F.sum("detection_count").alias("detection_count"),
            F.max("day").alias("last_day"),
        )
    )
    rank_window = Window.partitionBy("week_end", *by, "block").orderBy(
        *descending_order("detection_count", "species_id")
    )
    week_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = counts.select(
        *by,
        date_from_unix_date("week_end").alias("report_date"),
        row_number().over(rank_window).alias("rank_no"),
        "species_id",
        "detection_count",
        F.sum("detection_count").over(week_window).alias("week_total"),
        (F.max("last_day").over(week_window) == col("week_end")).alias(
            "ends_on_active_day"
        ),
    )
    return ranked.filter(col("ends_on_active_day") & (col("rank_no") <= limit)).drop(
        "ends_on_active_day"
    )
