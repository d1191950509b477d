"""Streaming job that tracks event-time progress per station.

It acts as a per-station watermark that never drops late data: a lagging station's windows simply close later.
Join its windows to the live daily counts or hourly means to distinguish closed windows from open ones.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    isnull,
    lit,
    timestamp_micros,
    timestamp_seconds,
    trunc,
    unix_micros,
    when,
)

from songpost.functions.times import DAY_SECONDS, HOUR_SECONDS, time_bucket, utc_date
from songpost.operators import closure
from songpost.operators.closure import ARRIVAL_KEY, SERIES_KEY, WINDOW_KEY
from songpost.operators.relational import join_lookup, deduplicate_latest, union_by_name
from songpost.schemas import DATE, LONG, STRING, TIME_COLUMNS, TIMESTAMP, build_schema
from songpost.session import run_concurrently
from songpost.sources.files import temporary_folder
from songpost.sources.stored import day_part
from songpost.sources.versions import Release
from songpost.streaming.run import StreamRun

WINDOW_SECONDS = {"detections": DAY_SECONDS, "sensor_readings": HOUR_SECONDS}

_PROGRESS = build_schema(
    table_name=STRING, station_id=LONG, window_start=TIMESTAMP, latest_at=TIMESTAMP
)
_ARRIVALS = build_schema(_PROGRESS, ingested_at=TIMESTAMP, rows=LONG, week=DATE)
_WINDOWS = build_schema(
    _PROGRESS,
    row_count=LONG,
    opened_at=TIMESTAMP,
    closed_at=TIMESTAMP,
    late_rows=LONG,
    week=DATE,
)


def stream_window_closure(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Track closing times and late rows for each station's daily detection and hourly reading windows.

    After each batch, the `windows` table holds every window, and `station_progress` holds each station's open window
    with its `latest_at`. A correction from a sync can empty or reopen a window.
    """
    run = StreamRun(spark, "window_closure", input_dir, output_dir, every)

    def read_windowed_stream(table: str) -> DataFrame:
        time_col = TIME_COLUMNS[table]
        window_seconds = WINDOW_SECONDS[table]
        return run.follow(table, "station_id", time_col, "ingested_at").select(
            lit(table).alias("table_name"),
            timestamp_seconds(
                time_bucket(time_col, window_seconds) * window_seconds
            ).alias("window_start"),
            when(col("weight") > 0, col(time_col)).alias("time"),
            *("station_id", "ingested_at", "weight"),
        )

    events = union_by_name(*map(read_windowed_stream, WINDOW_SECONDS))
    tables = _ClosureTables(run)
    arrival_totals = events.groupBy(*ARRIVAL_KEY).agg(
        F.sum("weight").alias("rows"), F.max("time").alias("latest_at")
    )
    run.for_each_batch(arrival_totals, tables.take, mode="update")
    return tables.windows.read().select(
        *WINDOW_KEY, "row_count", "closed_at", "late_rows"
    )


class _ClosureTables:
    """Maintain the arrivals, windows and progress tables from the updated arrival totals the state store emits.

    Writing totals is idempotent, so the job can safely stop between any two of the three table writes.

    DataFrames reused within a batch are materialized in a temporary directory. Caching is not enough: Spark misses
    the cache when a batch is self-joined, and then recomputes the stateful aggregation and everything downstream.
    """

    def __init__(self, run: StreamRun):
        self.spark = run.spark
        self._output_dir = run.output_dir
        self.arrivals = run.table("window_arrivals", _ARRIVALS, time_column="week")
        self.windows = run.table("windows", _WINDOWS, time_column="week")
        self.progress = run.table("station_progress", _PROGRESS)

    def take(self, batch_df: DataFrame, load: str) -> None:
        with temporary_folder(self.spark, self._output_dir) as temp_dir:
            staging = Release(self.spark, temp_dir)
            updates = staging.write("changed", _with_week(batch_df))
            weeks = self.arrivals.parts_of(updates)
            if not weeks:
                return
            self.arrivals.rewrite(
                weeks,
                lambda existing: _upsert(existing, updates, ARRIVAL_KEY).filter(
                    "rows > 0"
                ),
                load,
            )
            is_open = expr("closed_at IS NULL AND row_count > 0")
            has_changed = expr("touched OR closed_at IS DISTINCT FROM was_closed_at")
            recent = staging.write(
                "recent",
                self._closed_again(updates, weeks).filter(is_open | has_changed),
            )
            run_concurrently(
                self.spark,
                lambda: self._write_windows(recent.filter(has_changed), load),
                lambda: self.progress.rewrite_all(
                    lambda existing: _upsert(
                        existing, recent.filter(is_open), SERIES_KEY
                    )
                ),
            )

    def _closed_again(self, updates: DataFrame, weeks: set[str]) -> DataFrame:
        """Recompute `closed_at` for the windows of the batch's stations, starting at the earliest it can affect.

        A window that closed before any row of the batch was ingested keeps its closing time. This usually applies to
        all but the latest window.
        """
        affected_keys = updates.select(*WINDOW_KEY, lit(True).alias("touched"))
        arrivals = union_by_name(self.arrivals.read_parts(weeks), affected_keys)
        totals = closure.aggregate_windows(arrivals, touched=F.max("touched"))
        updated_totals = _with_week(totals.filter("touched"))

        stations = updates.select(*SERIES_KEY).distinct()
        min_ingested_micros, min_batch_week = updates.agg(
            unix_micros(F.min("ingested_at")), F.min("week")
        ).first()
        is_pending = isnull("closed_at") | (
            col("closed_at") >= timestamp_micros(lit(min_ingested_micros).cast("long"))
        )
        (min_pending_week,) = (
            join_lookup(
                self.windows.read().filter(is_pending),
                stations,
                SERIES_KEY,
                "left_semi",
            )
            .agg(F.min("week"))
            .first()
        )
        start_partition = day_part(
            min(min_batch_week, min_pending_week or min_batch_week)
        )
        existing = self.windows.read_parts(
            {
                part
                for part in self.windows.folder.current().parts
                if part >= start_partition
            }
        )
        existing = join_lookup(
            existing, stations, SERIES_KEY, "left_semi"
        ).withColumnRenamed("closed_at", "was_closed_at")
        # Repartition once so deduplication and the closing-time calculation share a shuffle.
        versions = union_by_name(
            existing.drop("late_rows"), updated_totals
        ).repartition(*SERIES_KEY)
        return closure.with_closing_times(
            deduplicate_latest(versions, WINDOW_KEY, ["touched"])
        )

    def _write_windows(self, updates: DataFrame, load: str) -> None:
        weeks = self.windows.parts_of(updates)
        with_late_counts = closure.with_late_rows(
            updates, self.arrivals.read_parts(weeks)
        )
        self.windows.rewrite(
            weeks,
            lambda existing: union_by_name(
                join_lookup(existing, updates, WINDOW_KEY, "left_anti"),
                with_late_counts,
            ),
            load,
        )


def _with_week(rows: DataFrame) -> DataFrame:
    return rows.withColumn("week", trunc(utc_date("window_start"), "week"))


def _upsert(existing: DataFrame, rows: DataFrame, key: tuple[str, ...]) -> DataFrame:
    return union_by_name(join_lookup(existing, rows, key, "left_anti"), rows)
