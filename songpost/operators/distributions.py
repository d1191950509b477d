"""Distributions of sensor values: histograms and quantiles."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    get,
    lit,
    map_from_entries,
    percentile_approx,
    posexplode,
    sequence,
    struct,
    trunc,
    try_element_at,
    when,
)

from songpost.defaults import PER_STATION
from songpost.functions.times import utc_date, year_month

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000

QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}


def compute_histograms(
    df: DataFrame, measures: Sequence[str], bins: int = 20
) -> DataFrame:
    """Compute a histogram of each measure's finite, positive values, including empty bins.

    Bins are right-closed, with the first and last centred on the minimum and maximum. A measure with
    only one distinct value gets a single zero-width bin.
    """
    if bins < 2:
        raise ValueError("a histogram needs at least two bins")
    value = col("value")
    low = col("low")
    width = col("width")
    values = df.select(posexplode(array(*measures)).alias("measure_no", "value"))
    values = values.filter((value > 0) & (value < float("inf")))
    bin_specs = values.groupBy("measure_no").agg(
        F.min(value).alias("low"),
        ((F.max(value) - F.min(value)) / (bins - 1)).alias("width"),
    )

    # Safe to broadcast: one row per measure.
    joined = values.join(broadcast(bin_specs), "measure_no")
    bin_no = when(width > 0, ceil((value - low) / width - 0.5)).otherwise(0).cast("int")
    bin_counts = joined.groupBy(
        "measure_no", "low", "width", bin_no.alias("bin_no")
    ).count()
    per_measure = bin_counts.groupBy("measure_no", "low", "width").agg(
        map_from_entries(collect_list(struct("bin_no", "count"))).alias("counts")
    )

    all_bins = sequence(lit(0), when(width > 0, bins - 1).otherwise(0))
    centre = low + col("bin_no") * width
    return per_measure.withColumn("bin_no", explode(all_bins)).select(
        get(lit(list(measures)), "measure_no").alias("measure_name"),
        "bin_no",
        (centre - width / 2).alias("bin_start"),
        centre.alias("bin_centre"),
        (centre + width / 2).alias("bin_end"),
        coalesce(try_element_at("counts", "bin_no"), lit(0)).alias("readings"),
    )


def estimate_monthly_quantiles(
    readings: DataFrame,
    measures: Sequence[str] = ("temperature", "humidity", "barometric_pressure"),
    quantiles: Mapping[str, float] = QUANTILES,
    by: Sequence[str] = PER_STATION,
) -> DataFrame:
    """Compute approximate quantiles per month and measure, shuffling compact sketches instead of raw readings."""
    summary_aggs = (
        struct(
            count(measure).alias("readings"),
            percentile_approx(
                measure, list(quantiles.values()), QUANTILE_ACCURACY
            ).alias("values"),
        ).alias(measure)
        for measure in measures
    )
    monthly_stats = readings.groupBy(
        *by, trunc(utc_date("read_at"), "month").alias("month")
    ).agg(*summary_aggs)
    return (
        monthly_stats.unpivot([*by, "month"], list(measures), "measure_name", "summary")
        .filter("summary.readings > 0")
        .select(
            *by,
            year_month("month").alias("year_month"),
            "measure_name",
            "summary.readings",
            *(
                get("summary.values", index).alias(name)
                for index, name in enumerate(quantiles)
            ),
        )
    )
