"""Incrementally maintain daily species counts as the detection history changes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from songpost.operators.activity import sum_tallies, to_tallies
from songpost.schemas import DATE, LONG, STRING, TIMESTAMP, build_schema
from songpost.session import cached
from songpost.sources.current import CurrentRows
from songpost.sources.stored import StoredTable

COUNT_KEY = ("station_id", "activity_date", "species_id")
DAILY_COUNTS_SCHEMA = build_schema(
    station_id=LONG, activity_date=DATE, species_id=STRING, detection_count=LONG
)
COUNTED_DETECTIONS_SCHEMA = build_schema(
    station_id=LONG,
    detection_id=STRING,
    detected_at=TIMESTAMP,
    species_id=STRING,
    ingested_at=TIMESTAMP,
)


def refresh_counts(counts: StoredTable, source: CurrentRows) -> None:
    """Update `counts` to match `source`, rewriting only the daily partitions whose counts changed."""
    changed_days, load = source.changed_days(counts)
    if changed_days:
        retractions = counts.read_parts(changed_days).withColumn(
            "detection_count", -col("detection_count")
        )
        with cached(
            _sum_count_deltas(to_tallies(source.read_parts(changed_days)), retractions)
        ) as deltas:
            counts.update(
                deltas,
                lambda existing_counts: _sum_count_deltas(existing_counts, deltas),
                load,
            )


def _sum_count_deltas(counts: DataFrame, deltas: DataFrame) -> DataFrame:
    return sum_tallies(
        counts.select(DAILY_COUNTS_SCHEMA.names).union(deltas), *COUNT_KEY
    ).filter("detection_count != 0")
