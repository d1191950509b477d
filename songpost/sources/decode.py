"""Flatten parsed pages into typed rows, with one function per response kind.

Each function takes pages with a `payload` column and records every row's source page and position
within it. Null filtering and deduplication are left to the sync jobs.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnotnull,
    lit,
    posexplode,
    struct,
    when,
)

from songpost.functions.text import parse_number
from songpost.functions.times import parse_date, parse_instant
from songpost.schemas import SPECIES_DETAIL_COLUMNS, SPECIES_NAME_COLUMNS
from songpost.sources.responses import GRADE_FIELDS, MEASURE_FIELDS, SPECIES_FIELDS

PAGE_COLUMNS = ("fetch_id", "page_no", "station_id", "fetched_at")

_STATION_FIELDS = {
    "station_name": "name",
    "location_name": "location",
    "time_zone": "timezone",
    "station_type": "type",
}
_DETECTION_SPAN_FIELDS = {
    "earliest_detection_at": "earliestDetectionAt",
    "latest_detection_at": "latestDetectionAt",
}


def detections(pages: DataFrame) -> DataFrame:
    """Return one row per detection node, with its species fields; `detected_at` is null if unparseable."""
    return pages.select(
        *PAGE_COLUMNS, posexplode("payload.nodes").alias("node_no", "node")
    ).select(
        *PAGE_COLUMNS,
        "node_no",
        col("node.id").alias("detection_id"),
        parse_instant(col("node.timestamp")).alias("detected_at"),
        col("node.speciesId").alias("species_id"),
        *_extract_fields("node.species", **SPECIES_FIELDS),
        "node.confidence",
        "node.probability",
        "node.score",
        "node.certainty",
    )


def environment(pages: DataFrame) -> DataFrame:
    """Return one row per sensor reading node, with its raw measures; `read_at` is null if unparseable."""
    return pages.select(
        *PAGE_COLUMNS, posexplode("payload.nodes").alias("node_no", "node")
    ).select(
        *PAGE_COLUMNS,
        "node_no",
        parse_instant(col("node.timestamp")).alias("read_at"),
        *_extract_fields("node", **MEASURE_FIELDS),
    )


def species(pages: DataFrame) -> DataFrame:
    """Return one row per species lookup result. `species_id` is a string even if the API sent a number."""
    return pages.select(
        *PAGE_COLUMNS, posexplode("payload").alias("node_no", "node")
    ).select(
        *PAGE_COLUMNS,
        "node_no",
        col("node.id").alias("species_id"),
        *_extract_species_metadata("node"),
    )


def top_species(pages: DataFrame) -> DataFrame:
    """Return one row per ranked species. Missing certainty grade counts default to 0."""
    grade_counts = (
        coalesce(f"entry.breakdown.{field}", lit(0)).alias(name)
        for name, field in GRADE_FIELDS.items()
    )
    return pages.select(
        *PAGE_COLUMNS, posexplode("payload").alias("entry_no", "entry")
    ).select(
        *PAGE_COLUMNS,
        (col("entry_no") + 1).alias("rank_no"),
        col("entry.speciesId").alias("species_id"),
        *_extract_species_metadata("entry.species"),
        col("entry.count").alias("detection_count"),
        *grade_counts,
        col("entry.averageProbability").alias("average_probability"),
    )


def decode_daily_summaries(pages: DataFrame) -> DataFrame:
    """Return one row per day of a daily summary, leaving the per-species entries nested in `counts`."""
    return pages.select(
        *PAGE_COLUMNS, posexplode("payload").alias("day_no", "day")
    ).select(
        *PAGE_COLUMNS,
        "day_no",
        parse_date(col("day.date")).alias("activity_date"),
        *_extract_fields(
            "day", day_of_year="dayOfYear", daily_total="total", counts="counts"
        ),
    )


def daily_counts(pages: DataFrame) -> DataFrame:
    """Return one row per day and species, with the daily total. Days with no species produce no rows."""
    entries_df = decode_daily_summaries(pages).select(
        "*", posexplode("counts").alias("entry_no", "entry")
    )
    return entries_df.select(
        *PAGE_COLUMNS,
        "day_no",
        "entry_no",
        "activity_date",
        "day_of_year",
        "daily_total",
        *_extract_fields(
            "entry",
            species_id="speciesId",
            common_name="species.commonName",
            detection_count="count",
        ),
    )


def time_of_day(pages: DataFrame) -> DataFrame:
    """Return one row per species and time-of-day bin; `bin_hour` is null if the bin key is not numeric."""
    entries_df = pages.select(
        *PAGE_COLUMNS, posexplode("payload").alias("entry_no", "entry")
    )
    return entries_df.select(
        "*", posexplode("entry.bins").alias("bin_no", "bin")
    ).select(
        *PAGE_COLUMNS,
        "entry_no",
        "bin_no",
        *_extract_fields(
            "entry",
            species_id="speciesId",
            common_name="species.commonName",
            total_count="count",
        ),
        parse_number(col("bin.key")).alias("bin_hour"),
        col("bin.count").alias("detection_count"),
    )


def probabilities(pages: DataFrame) -> DataFrame:
    """Return one row per species and week; `week_no` is the zero-based index into the species' `weeks` array."""
    entries_df = pages.select(
        *PAGE_COLUMNS, posexplode("payload").alias("entry_no", "entry")
    )
    return entries_df.select(
        "*", posexplode("entry.weeks").alias("week_no", "probability")
    ).select(
        *PAGE_COLUMNS,
        "entry_no",
        *_extract_fields(
            "entry", species_id="speciesId", common_name="species.commonName"
        ),
        col("week_no").cast("long"),
        "probability",
    )


def overview(pages: DataFrame) -> DataFrame:
    """Flatten station overviews. Weather temperatures stay in kelvin; the sensor temperature is in degrees Celsius."""
    return pages.filter("payload IS NOT NULL").select(
        *PAGE_COLUMNS,
        *_extract_fields("payload", **_STATION_FIELDS),
        *_extract_fields("payload.coords", lat="lat", lon="lon"),
        *_extract_fields(
            "payload.counts",
            reported_detections="detections",
            reported_species="species",
        ),
        *_parse_timestamp_fields("payload", **_DETECTION_SPAN_FIELDS),
        *_extract_fields(
            "payload.weather",
            weather_temp="temp",
            weather_feels_like="feelsLike",
            weather_humidity="humidity",
            weather_pressure="pressure",
            weather_description="description",
            weather_wind_speed="windSpeed",
            weather_cloudiness="cloudiness",
        ),
        *_parse_timestamp_fields(
            "payload.weather", weather_sunrise="sunrise", weather_sunset="sunset"
        ),
        *_extract_fields("payload.sensors.environment", **MEASURE_FIELDS),
        *_parse_timestamp_fields("payload.sensors.environment", read_at="timestamp"),
    )


def station_overviews(pages: DataFrame) -> DataFrame:
    """Return overviews in the input table's nested schema. Timestamps stay strings so reports keep their UTC offsets."""
    weather_columns = _extract_fields(
        "payload.weather",
        temp_k="temp",
        feels_like_k="feelsLike",
        humidity="humidity",
        pressure="pressure",
        description="description",
        wind_speed="windSpeed",
        cloudiness="cloudiness",
        sunrise="sunrise",
        sunset="sunset",
    )
    sensor_columns = _extract_fields(
        "payload.sensors.environment", **MEASURE_FIELDS, read_at="timestamp"
    )
    return pages.filter("payload IS NOT NULL").select(
        *PAGE_COLUMNS,
        *_extract_fields(
            "payload",
            **_STATION_FIELDS,
            coords="coords",
            counts="counts",
            **_DETECTION_SPAN_FIELDS,
        ),
        when(isnotnull("payload.weather"), struct(*weather_columns)).alias("weather"),
        when(isnotnull("payload.sensors.environment"), struct(*sensor_columns)).alias(
            "sensor"
        ),
    )


def _extract_fields(struct_path: str, **fields: str) -> Iterable[Column]:
    return (expr(f"{struct_path}.{field} AS {name}") for name, field in fields.items())


def _parse_timestamp_fields(struct_path: str, **fields: str) -> Iterable[Column]:
    return (
        parse_instant(col(f"{struct_path}.{field}")).alias(name)
        for name, field in fields.items()
    )


def _extract_species_metadata(struct_path: str) -> Iterable[Column]:
    return _extract_fields(
        struct_path,
        **{
            name: SPECIES_FIELDS[name]
            for name in (*SPECIES_NAME_COLUMNS, *SPECIES_DETAIL_COLUMNS)
        },
    )
