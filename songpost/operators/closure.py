"""Determine when event-time windows close, based on each station's ingestion progress.

A window closes when the first row of any later window is ingested. Rows that arrive after that are late but are still
counted. These operators work on *arrivals*: the row count (`rows`) and maximum event time (`latest_at`) for each
`window_start` and `ingested_at`.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, when

from songpost.operators.relational import join_lookup

SERIES_KEY = ("table_name", "station_id")
WINDOW_KEY = (*SERIES_KEY, "window_start")
ARRIVAL_KEY = (*WINDOW_KEY, "ingested_at")


def aggregate_windows(arrivals: DataFrame, **extra_aggs: Column) -> DataFrame:
    """Compute each window's `row_count`, first ingestion time, latest event time and any `extra_aggs`."""
    return arrivals.groupBy(*WINDOW_KEY).agg(
        F.sum("rows").alias("row_count"),
        F.min("ingested_at").alias("opened_at"),
        F.max("latest_at").alias("latest_at"),
        *(aggregate.alias(name) for name, aggregate in extra_aggs.items()),
    )


def with_closing_times(windows: DataFrame) -> DataFrame:
    """Add `closed_at`, null for a station's newest window. Input may start anywhere but must include all later windows."""
    newest_first = Window.partitionBy(*SERIES_KEY).orderBy(desc("window_start"))
    later_windows = newest_first.rowsBetween(Window.unboundedPreceding, -1)
    return windows.withColumn("closed_at", F.min("opened_at").over(later_windows))


def with_late_rows(windows: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Add `late_rows`, the number of rows ingested strictly after `closed_at`. Windows without arrivals are dropped."""
    joined = join_lookup(
        arrivals.select(*ARRIVAL_KEY, "rows"), windows, WINDOW_KEY, "inner"
    )
    late_row_count = when(col("ingested_at") > col("closed_at"), col("rows")).otherwise(
        0
    )
    return joined.groupBy(*windows.columns).agg(
        F.sum(late_row_count).alias("late_rows")
    )
