"""Streaming jobs that maintain the stored time series tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, min_by, struct, unix_micros

from songpost.functions.times import HOUR_SECONDS
from songpost.jobs.series import DETECTIONS, READINGS, Series, SeriesStore
from songpost.schemas import DETECTION_KEY, RAW_PAGES
from songpost.sources.landed import create_empty_df
from songpost.streaming.run import StreamRun, is_new


def _stream_sync(run: StreamRun, series: Series) -> DataFrame:
    """Upsert all valid nodes from successfully fetched pages.

    Rows are not filtered by the high-water mark: a fetch lands its newest page first, so the filter
    would drop the older pages that arrive in the next micro-batch.
    """
    store = SeriesStore(series, run.inputs, run.output_dir)
    store.absorb()
    run.for_each_batch(
        run.read("raw_pages", *RAW_PAGES.names, where=f"kind = '{series.page_kind}'"),
        store.take,
    )
    if not store.table.exists():
        store.merge(create_empty_df(run.spark, store.table.schema))
    return store.read()


def stream_sync_detections(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Merge detection pages into the stored table as they land, including late and corrected detections."""
    return _stream_sync(
        StreamRun(spark, "sync_detections", input_dir, output_dir, every), DETECTIONS
    )


def stream_sync_environment(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Merge sensor pages into the stored table as they land."""
    return _stream_sync(
        StreamRun(spark, "sync_environment", input_dir, output_dir, every), READINGS
    )


def stream_dedup(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
    late_hours: int = 48,
) -> DataFrame:
    """Append deduplicated detections to a table, dropping rows ingested more than `late_hours` after detection.

    A correction can resend an ID at any time, so Spark's state store retains every ID, with no watermark.
    Each micro-batch looks up only its own IDs in the state store and never scans the output table.
    """
    run = StreamRun(spark, "dedup", input_dir, output_dir, every)
    ingested_micros = unix_micros("ingested_at")
    stream_df = run.follow(
        "detections",
        *DETECTION_KEY,
        "detected_at",
        "species_id",
        "confidence",
        "ingested_at",
    )
    is_on_time = (
        ingested_micros - unix_micros("detected_at")
        <= late_hours * HOUR_SECONDS * 10**6
    )
    stream_df = stream_df.filter(is_on_time & (col("weight") > 0)).drop("weight")
    table = run.table("unique_detections", stream_df.schema, time_column="ingested_at")

    def append_batch(batch_df: DataFrame, load_id: str) -> None:
        if is_new(load_id, table):
            table.append(batch_df, load_id)
        else:
            # The state store only commits a batch once all of its rows have been consumed.
            batch_df.write.format("noop").mode("append").save()

    run.for_each_batch(_deduplicate_stream(stream_df), append_batch, mode="update")
    return table.read()


def _deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each detection once, using the earliest ingested row of the first micro-batch that contains it.

    `dropDuplicates` would shuffle all duplicates of a row to one task, whereas an aggregate combines them map-side.
    Each batch has a unique timestamp that is stable across replays, so a key is new while it has only one batch time.
    """
    grouped = stream_df.withColumn("batch_time", current_timestamp()).groupBy(
        *DETECTION_KEY
    )
    earliest_row = min_by(
        struct(*stream_df.drop(*DETECTION_KEY).columns), "ingested_at"
    ).alias("first")
    state_df = grouped.agg(
        earliest_row, (F.min("batch_time") == F.max("batch_time")).alias("is_new")
    )
    return state_df.filter("is_new").select(*DETECTION_KEY, "first.*")
