"""Queries for station weather conditions and their relationship to bird activity."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from songpost.defaults import AS_OF
from songpost.models.count_trend import fit_count_trends
from songpost.operators import distributions, environment, stations, trends
from songpost.operators.activity import to_tallies
from songpost.schemas import MEASURE_COLUMNS
from songpost.sources.inputs import InputTables


def current_conditions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Format each station's weather summary, falling back to its sensor when the weather feed has no data."""
    return stations.current_conditions(
        InputTables(spark, input_dir)["station_overviews"]
    )


def environment_daily(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each station's daily mean temperature, humidity, pressure and sound level."""
    return environment.compute_daily_means(
        InputTables(spark, input_dir)["sensor_readings"]
    )


def environment_hourly(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each station's hourly mean temperature (Fahrenheit) and humidity."""
    return environment.compute_hourly_means(
        InputTables(spark, input_dir)["sensor_readings"]
    )


def environment_activity(
    spark: SparkSession, input_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Join each station's daily weather with its detection counts and species richness."""
    inputs = InputTables(spark, input_dir)
    return environment.join_daily_conditions_and_activity(
        inputs["sensor_readings"], to_tallies(inputs["detections"]), as_of
    )


def hourly_conditions_activity(spark: SparkSession, input_dir: str) -> DataFrame:
    """Join each station's hourly weather and sound level with its detection counts and species richness."""
    inputs = InputTables(spark, input_dir)
    return environment.join_hourly_conditions_and_activity(
        inputs["sensor_readings"], inputs["detections"]
    )


def environment_trends(
    spark: SparkSession, input_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Fit per-station linear regressions of detections and richness on each of temperature, humidity and pressure."""
    return trends.weather_trends(environment_activity(spark, input_dir, as_of))


def species_temperature_trends(spark: SparkSession, input_dir: str) -> DataFrame:
    """Fit a linear regression of daily detection counts on temperature per station and species."""
    inputs = InputTables(spark, input_dir)
    sensor_days = environment.get_sensor_days(inputs["sensor_readings"])
    return trends.species_temperature_trends(
        sensor_days, to_tallies(inputs["detections"])
    )


def count_trend_fit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Fit a per-station Poisson regression of daily detections on temperature, so predictions are non-negative."""
    inputs = InputTables(spark, input_dir)
    sensor_days = environment.get_sensor_days(inputs["sensor_readings"])
    return fit_count_trends(
        environment.with_daily_count(sensor_days, inputs["detections"])
    )


def coverage_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Summarise each station's sensor date coverage and whether it is sufficient to fit trend lines."""
    return environment.summarise_coverage(
        environment.get_sensor_days(InputTables(spark, input_dir)["sensor_readings"])
    )


def detection_conditions(spark: SparkSession, input_dir: str) -> DataFrame:
    """As-of join each detection to its station's latest sensor reading within the preceding hour."""
    inputs = InputTables(spark, input_dir)
    return environment.with_latest_reading(
        inputs["detections"], inputs["sensor_readings"]
    )


def sensor_gaps(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find gaps of more than a day between sensor readings and count the detections in each gap."""
    inputs = InputTables(spark, input_dir)
    return environment.find_sensor_gaps(inputs["sensor_readings"], inputs["detections"])


def sensor_histograms(spark: SparkSession, input_dir: str, bins: int = 20) -> DataFrame:
    """Compute a histogram of the positive values of each sensor measure across all stations."""
    return distributions.compute_histograms(
        InputTables(spark, input_dir)["sensor_readings"], MEASURE_COLUMNS, bins
    )


def approx_sensor_quantiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate monthly temperature, humidity and pressure quantiles per station, for ranges robust to outliers."""
    return distributions.estimate_monthly_quantiles(
        InputTables(spark, input_dir)["sensor_readings"]
    )
