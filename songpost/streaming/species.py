"""Streaming jobs that maintain one aggregate row per station and species.

This state does not grow with time, so it is kept in Spark's state store. Each micro-batch emits only the
updated rows, and only the affected station buckets are rewritten.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, lit, when

from songpost.operators.relational import deduplicate_latest
from songpost.operators.species import earliest_detection, rank_by_detection_count
from songpost.session import cached
from songpost.streaming.run import StreamRun

STATION_BUCKETS = 32

_KEY = ("station_id", "species_id")


def _upsert(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    versions_df = existing_df.select(*updates_df.columns, lit(0).alias("is_new")).union(
        updates_df.withColumn("is_new", lit(1))
    )
    return deduplicate_latest(versions_df, _KEY, ["is_new"]).drop("is_new")


def stream_top_species(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
    limit: int = 10,
    buckets: int = STATION_BUCKETS,
) -> DataFrame:
    """Maintain a leaderboard of each station's most detected species, along with station totals.

    When a sync corrects a detection, the old species' count is decremented, but its `latest_detected_at`
    is not rolled back.
    """
    run = StreamRun(spark, "top_species", input_dir, output_dir, every)
    latest_detected_at = F.max(when(col("weight") > 0, col("detected_at")))
    species_totals_df = (
        run.follow("detections", *_KEY, "detected_at")
        .groupBy(*_KEY)
        .agg(
            F.sum("weight").alias("detection_count"),
            latest_detected_at.alias("latest_detected_at"),
        )
    )

    def build_leaderboard(species_df: DataFrame) -> DataFrame:
        station_window = Window.partitionBy("station_id")
        station_totals = {
            "total_detections": F.sum("detection_count").over(station_window),
            "total_species": count("*").over(station_window),
        }
        return rank_by_detection_count(
            species_df.filter("detection_count > 0").withColumns(station_totals), limit
        ).select(
            "station_id",
            "rank_no",
            "species_id",
            "detection_count",
            "latest_detected_at",
            *station_totals
        )

    totals_table = run.table(
        "species_totals", species_totals_df.schema, station_buckets=buckets
    )
    leaderboard_table = run.table(
        "leaderboard",
        build_leaderboard(species_totals_df).schema,
        station_buckets=buckets,
    )

    def update_leaderboard(batch_df: DataFrame, load_id: str) -> None:
        with cached(batch_df):
            affected_partitions = totals_table.parts_of(batch_df)
            totals_table.rewrite(
                affected_partitions,
                lambda existing_df: _upsert(existing_df, batch_df),
                load_id,
            )
        # If the bucket count has changed, the leaderboard is still missing all of the new buckets.
        affected_partitions |= (
            totals_table.folder.current().parts.keys()
            - leaderboard_table.folder.current().parts.keys()
        )
        leaderboard_table.rewrite(
            affected_partitions,
            lambda _: build_leaderboard(totals_table.read_parts(affected_partitions)),
            load_id,
        )

    run.for_each_batch(species_totals_df, update_leaderboard, mode="update")
    return leaderboard_table.read()


def stream_first_sightings(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
    buckets: int = STATION_BUCKETS,
) -> DataFrame:
    """Maintain the first detection per station and species, flagging species that need metadata.

    Later corrections do not retract a sighting.
    """
    run = StreamRun(spark, "first_sightings", input_dir, output_dir, every)
    metadata_df = run.inputs["species_meta"].select(
        "species_id", isnull("ebird_url").alias("needs_meta")
    )
    first_sightings_df = (
        run.follow(
            "detections",
            *_KEY,
            "detected_at",
            "detection_id",
            "ingested_at",
            "common_name"
        )
        .filter("species_id IS NOT NULL AND weight > 0")
        .groupBy(*_KEY)
        .agg(earliest_detection("common_name").alias("first"))
        .selectExpr(
            *_KEY,
            "first.detected_at AS first_detected_at",
            "first.detection_id",
            "first.common_name"
        )
    )

    def flag_missing_metadata(sightings_df: DataFrame) -> DataFrame:
        needs_meta = coalesce("needs_meta", lit(True)).alias("needs_meta")
        return sightings_df.join(metadata_df, "species_id", "left").select(
            *sightings_df.columns, needs_meta
        )

    table = run.table(
        "first_sightings",
        flag_missing_metadata(first_sightings_df).schema,
        station_buckets=buckets,
    )

    def upsert_batch(batch_df: DataFrame, load_id: str) -> None:
        # Repartition first: Spark cannot cache the batch while it has the aggregation's sort order.
        with cached(batch_df.repartition("station_id")) as updates_df:
            table.update(
                updates_df,
                lambda existing_df: flag_missing_metadata(
                    _upsert(existing_df, updates_df)
                ),
                load_id,
            )

    run.for_each_batch(first_sightings_df, upsert_batch, mode="update")
    return table.read()
