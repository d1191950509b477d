"""Streaming jobs that maintain hourly and daily rollups.

Late rows can arrive for any past hour, so a state store would grow without bound. The output table
serves as the state instead: each micro-batch is merged into only the partitions it affects.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count_if,
    expr,
    posexplode_outer,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from songpost.functions.times import hour_start, utc_date
from songpost.functions.units import celsius_to_fahrenheit
from songpost.operators import activity
from songpost.operators.relational import union_by_name
from songpost.session import cached
from songpost.streaming.run import StreamRun, is_new


def _maintain_aggregate(
    run: StreamRun,
    stream_df: DataFrame,
    aggregate: Callable[[DataFrame], DataFrame],
    name: str,
    time_column: str,
) -> DataFrame:
    """Incrementally aggregate the stream into a table. `aggregate` must also accept its own output as input."""
    table = run.table(name, aggregate(stream_df).schema, time_column=time_column)

    def merge_batch(batch_df: DataFrame, load_id: str) -> None:
        if is_new(load_id, table):
            with cached(aggregate(batch_df)) as changes_df:
                table.update(
                    changes_df,
                    lambda existing_df: aggregate(existing_df.union(changes_df)),
                    load_id,
                )

    run.for_each_batch(stream_df, merge_batch)
    return table.read()


def _sum_and_count_columns(**measures: Column) -> list[Column]:
    """Return weighted sum and count columns per measure. Unlike a mean, these support additions and retractions."""
    return [
        (col("weight") * term).alias(f"{name}_{suffix}")
        for name, value in measures.items()
        for suffix, term in (("sum", value), ("count", value.isNotNull().cast("long")))
    ]


def _merge_means(names: Sequence[str]) -> list[Column]:
    """Return aggregates that merge each measure's partial sums and counts and compute its mean."""
    aggregates = []
    for name in names:
        total = F.sum(f"{name}_sum")
        count = F.sum(f"{name}_count")
        aggregates += [
            try_divide(total, count).alias(name),
            total.alias(f"{name}_sum"),
            count.alias(f"{name}_count"),
        ]
    return aggregates


def stream_daily_counts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain detection counts per station, day and species, along with daily totals."""
    run = StreamRun(spark, "daily_counts", input_dir, output_dir, every)
    columns = (
        "station_id",
        "activity_date",
        "species_id",
        "common_name",
        "detection_count",
    )
    detections_df = run.follow(
        "detections", "station_id", "detected_at", "species_id", "common_name"
    )
    counts_df = activity.to_tallies(detections_df).withColumn(
        "detection_count", col("weight")
    )

    def aggregate(df: DataFrame) -> DataFrame:
        return (
            activity.daily_counts(df)
            .filter("detection_count != 0")
            .select(*columns, "daily_total")
        )

    return _maintain_aggregate(
        run, counts_df.select(*columns), aggregate, "live_daily_counts", "activity_date"
    )


def stream_environment_hourly(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain hourly mean temperature (°F) and humidity per station."""
    run = StreamRun(spark, "environment_hourly", input_dir, output_dir, every)
    group_keys = ("station_id", "hour_start")
    measures = {
        "avg_temp_f": celsius_to_fahrenheit(col("temperature")),
        "avg_humidity": col("humidity"),
    }
    partials_df = run.follow(
        "sensor_readings", "station_id", "read_at", "temperature", "humidity"
    ).select(
        "station_id",
        hour_start("read_at").alias("hour_start"),
        expr("weight AS readings"),
        *_sum_and_count_columns(**measures),
    )

    def aggregate(df: DataFrame) -> DataFrame:
        return df.groupBy(*group_keys).agg(
            F.sum("readings").alias("readings"), *_merge_means(measures)
        )

    hourly_df = _maintain_aggregate(
        run, partials_df, aggregate, "live_environment_hourly", "hour_start"
    )
    return hourly_df.filter("readings > 0").select(*group_keys, "readings", *measures)


def stream_environment_activity(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain daily weather, detection counts and species richness per station from two streams.

    The streams are unioned rather than joined, so either may lag. Per-species detection counts are
    stored in each day's row, which is only returned once that day has a temperature reading.
    """
    run = StreamRun(spark, "environment_activity", input_dir, output_dir, every)
    group_keys = ("station_id", "activity_date")
    measures = {
        "avg_temp_f": celsius_to_fahrenheit(col("temperature")),
        "avg_humidity": col("humidity"),
        "avg_pressure": col("barometric_pressure"),
    }
    readings_df = run.follow(
        "sensor_readings",
        "station_id",
        "read_at",
        "temperature",
        "humidity",
        "barometric_pressure",
    )
    weather_df = readings_df.select(
        "station_id",
        utc_date("read_at").alias("activity_date"),
        *_sum_and_count_columns(**measures),
    )
    counts_df = activity.to_tallies(
        run.follow("detections", "station_id", "detected_at", "species_id")
    )
    species_df = counts_df.select(
        *group_keys, array(struct("species_id", "weight")).alias("species")
    )

    def aggregate(df: DataFrame) -> DataFrame:
        # Explode by species. Take the weather sums and counts from the first row only to avoid double counting.
        exploded_df = df.select(
            "*", posexplode_outer("species").alias("place", "entry")
        )
        weather_aggs = (
            F.sum(when(zeroifnull("place") == 0, col(name))).alias(name)
            for name in weather_df.columns[2:]
        )
        per_species_df = exploded_df.groupBy(*group_keys, "entry.species_id").agg(
            F.sum("entry.weight").alias("weight"), *weather_aggs
        )
        return per_species_df.groupBy(*group_keys).agg(
            *_merge_means(measures),
            zeroifnull(F.sum("weight")).alias("detection_count"),
            count_if(col("weight") > 0).alias("species_richness"),
            collect_list(
                when(col("weight") != 0, struct("species_id", "weight"))
            ).alias("species"),
        )

    daily_df = _maintain_aggregate(
        run,
        union_by_name(weather_df, species_df),
        aggregate,
        "live_environment_activity",
        "activity_date",
    )
    return daily_df.filter("avg_temp_f IS NOT NULL").select(
        *group_keys, *measures, "detection_count", "species_richness"
    )
