"""Predict a station's daily detection count from its base rate, the day's weather and the season.

A single Poisson regression is fitted for the whole network. It scales each station's base rate by the weather's
deviation from that station's mean, which pools information across low- and high-activity stations.
"""

import math

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    cos,
    count,
    dayofyear,
    exp,
    isnotnull,
    lit,
    log,
    log1p,
    sin,
    tanh,
    unix_date,
    when,
    zeroifnull,
)
from pyspark.sql.window import WindowSpec

from songpost.models.holdout import is_held_out
from songpost.operators.environment import get_sensor_days, with_daily_count

# Weather columns, each mapped to the deviation from a station's mean that counts as one unit.
WEATHER_SCALES = {"avg_temperature": 10.0, "avg_humidity": 20.0, "avg_pressure": 10.0}

# Anomalies are soft-clipped to this many units, since extreme values indicate a sensor fault.
ANOMALY_SCALE = 3.0

# A station's base rate is a rolling mean of its training days within this many days on either side.
NEARBY_DAYS = 15

# Weight, in days, of the station's overall mean as the prior for that rolling mean.
PRIOR_DAYS = 10

# Training uses actual counts with Cauchy weights: a day with this many times the station's typical count gets half
# weight. Otherwise, repeated duplicate uploads would inflate the base rate of all the surrounding days.
BURST_SCALE = 20


def examples(readings: DataFrame, detections: DataFrame) -> DataFrame:
    """Return each sensor day with its mean weather and its `detection_count`.

    `known_count` equals that count on training days and is null on held-out days. Features use only
    `known_count`, so held-out detections cannot leak into the model.
    """
    daily_counts = with_daily_count(
        get_sensor_days(readings).select(
            "station_id", "activity_date", *WEATHER_SCALES
        ),
        detections,
    )
    return daily_counts.withColumn(
        "known_count", when(~is_held_out("activity_date"), col("detection_count"))
    )


def _leave_one_out_mean(window: WindowSpec, prior: Column, prior_days: float) -> Column:
    """Return the weighted mean label over the window, excluding the current row and shrunk towards `prior`."""
    weighted_sum, total_weight = (
        zeroifnull(F.sum(term).over(window)) - zeroifnull(term)
        for term in (col("weight") * col("label"), col("weight"))
    )
    return (weighted_sum + prior * prior_days) / (total_weight + prior_days)


def with_features(examples: DataFrame) -> DataFrame:
    """Add the `baseline` prediction, the `label` and its `weight`, the log base rate as `offset`, and `features`."""
    (network_mean,) = examples.agg(avg("known_count")).first()
    station_window = Window.partitionBy("station_id")
    burst_ratio = col("known_count") / (
        BURST_SCALE * exp(avg(log1p("known_count")).over(station_window))
    )
    days = examples.withColumns(
        {"label": col("known_count"), "weight": 1 / (1 + burst_ratio**2)}
    )

    rolling_window = station_window.orderBy(unix_date("activity_date")).rangeBetween(
        -NEARBY_DAYS, NEARBY_DAYS
    )
    station_mean = _leave_one_out_mean(station_window, lit(network_mean or 1.0), 0.5)
    base_rate = _leave_one_out_mean(rolling_window, station_mean, PRIOR_DAYS)

    def compute_anomaly(name: str, window: WindowSpec) -> Column:
        training_mean = avg(when(isnotnull("label"), col(name))).over(window)
        scaled_deviation = zeroifnull(
            (col(name) - training_mean) / WEATHER_SCALES[name]
        )
        return ANOMALY_SCALE * tanh(scaled_deviation / ANOMALY_SCALE)

    season_angle = dayofyear("activity_date") * (2 * math.pi / 365.25)
    anomalies = (
        compute_anomaly(name, window)
        for name in WEATHER_SCALES
        for window in (station_window, rolling_window)
    )
    return days.withColumns(
        {
            "baseline": coalesce(
                avg("known_count").over(station_window), lit(network_mean)
            ),
            "offset": log(base_rate),
            "features": array_to_vector(
                array(
                    *anomalies,
                    sin(season_angle),
                    cos(season_angle),
                    log(base_rate / station_mean)
                )
            ),
        }
    )


def fit(days: DataFrame) -> GeneralizedLinearRegressionModel | None:
    """Fit the Poisson regression, or return `None` if no training day has a detection."""
    if days.filter("label > 0").isEmpty():
        return None
    regression = GeneralizedLinearRegression(
        family="poisson",
        offsetCol="offset",
        weightCol="weight",
        regParam=0.01,
        tol=1e-3,
    )
    return regression.fit(days.filter("label IS NOT NULL"))


def predict(
    model: GeneralizedLinearRegressionModel | None, days: DataFrame
) -> DataFrame:
    """Return the `predicted` detection count for each held-out day."""
    held_out = days.filter("known_count IS NULL")
    scored = (
        model.transform(held_out)
        if model
        else held_out.withColumn("prediction", lit(0.0))
    )
    return scored.selectExpr(
        "station_id",
        "activity_date",
        "detection_count",
        "baseline",
        "prediction AS predicted",
    )


def evaluate(predictions: DataFrame) -> DataFrame:
    """Compute the sum of squared errors of the model and of the baseline over the held-out days."""
    metric_columns = {"model_error": "predicted", "baseline_error": "baseline"}
    error_sums = (
        F.sum((col(prediction_col) - col("detection_count")) ** 2).alias(name)
        for name, prediction_col in metric_columns.items()
    )
    return predictions.agg(count("*").alias("held_out_days"), *error_sums)
