"""Queries for station detection volume and activity over time."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from songpost.defaults import AS_OF, MONTH_DAYS, YEAR_DAYS
from songpost.operators import activity, encounters, neighbours, sketches, stations
from songpost.operators.relational import deduplicate_latest
from songpost.schemas import DETECTION_KEY
from songpost.sources.inputs import InputTables


def _read_tallies(
    spark: SparkSession,
    input_dir: str,
    as_of: datetime = AS_OF,
    days: int | None = None,
) -> DataFrame:
    return activity.to_tallies(
        InputTables(spark, input_dir).recent("detections", as_of, days)
    )


def _read_latest_detections(spark: SparkSession, input_dir: str) -> DataFrame:
    return deduplicate_latest(
        InputTables(spark, input_dir)["detections"], DETECTION_KEY, ["ingested_at"]
    )


def station_totals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each station's detection count, species count, and first and latest detection dates."""
    inputs = InputTables(spark, input_dir)
    return stations.station_totals(
        inputs["station_overviews"], activity.to_tallies(inputs["detections"])
    )


def daily_detection_counts(
    spark: SparkSession, input_dir: str, as_of: datetime = AS_OF, days: int = YEAR_DAYS
) -> DataFrame:
    """Count detections per station, day and species, with daily totals, over the last year by default."""
    return activity.daily_counts(_read_tallies(spark, input_dir, as_of, days))


def daily_activity(
    spark: SparkSession, input_dir: str, as_of: datetime = AS_OF, days: int = MONTH_DAYS
) -> DataFrame:
    """Compute daily detection counts and species richness per station, over the last 30 days by default."""
    return activity.daily_activity(_read_tallies(spark, input_dir, as_of, days))


def monthly_volume(
    spark: SparkSession, input_dir: str, as_of: datetime = AS_OF, days: int = YEAR_DAYS
) -> DataFrame:
    """Compute monthly detection counts and species richness per station, over the last year by default."""
    return activity.monthly_volume(_read_tallies(spark, input_dir, as_of, days))


def time_of_day_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count detections per station, species and UTC hour of day, with per-species totals."""
    return activity.time_of_day_counts(_read_tallies(spark, input_dir))


def hourly_activity(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count detections per station and UTC hour of day."""
    return activity.hourly_activity(_read_tallies(spark, input_dir))


def top_species_by_hour(
    spark: SparkSession, input_dir: str, limit: int = 15
) -> DataFrame:
    """Return hourly counts of each station's most detected species by common name, for a heatmap."""
    return activity.top_species_by_hour(_read_tallies(spark, input_dir), limit)


def local_hourly_activity(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count network-wide detections per species and local hour, so daily patterns align across time zones."""
    inputs = InputTables(spark, input_dir)
    return activity.count_species_by_local_hour(
        stations.local_tally(inputs["detections"], inputs["station_overviews"])
    )


def new_arrivals_history(
    spark: SparkSession, input_dir: str, days: int = MONTH_DAYS
) -> DataFrame:
    """Return the dates a station detected a species for the first time or after a gap of more than `days` days."""
    return activity.build_arrival_history(
        _read_tallies(spark, input_dir), away_days=days
    )


def weekly_top_history(
    spark: SparkSession, input_dir: str, limit: int = 10
) -> DataFrame:
    """Return each station's top species over a trailing 7-day window for every date with detections."""
    return activity.weekly_top_history(_read_tallies(spark, input_dir), limit)


def species_visits(
    spark: SparkSession, input_dir: str, pause_seconds: int = 300
) -> DataFrame:
    """Sessionize detections per station and species, so a bird singing continuously counts as one visit."""
    return encounters.sessionize_visits(
        _read_latest_detections(spark, input_dir), pause_seconds
    )


def species_cooccurrence(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute co-occurrence counts and lift for species pairs detected at the same station in the same hour."""
    return encounters.compute_cooccurrence(_read_latest_detections(spark, input_dir))


def nearest_confirming_station(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find the nearest other station that detected the same species that day, to identify isolated sightings."""
    overviews = InputTables(spark, input_dir)["station_overviews"]
    return neighbours.find_confirming_stations(
        _read_latest_detections(spark, input_dir), overviews
    )


def approx_frequent_species(spark: SparkSession, input_dir: str) -> DataFrame:
    """Use a sketch to estimate which species account for at least 2% of the network's detections in a month."""
    return sketches.estimate_frequent_species(
        InputTables(spark, input_dir)["detections"]
    )
