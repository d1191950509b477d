"""Flatten landed API responses into typed rows.

Each `decode_` job returns the rows from the valid pages of one response kind, deduplicating pages that landed
more than once. Invalid pages are quarantined in `<output_dir>/set_aside/<kind>` with their body and rejection
reason. The parsed pages are persisted there too, so decoding and quarantining do not each parse the same body.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from songpost.session import resolve_output_folder
from songpost.sources import decode
from songpost.sources.inputs import InputTables
from songpost.sources.quarantine import get_page_rejects
from songpost.sources.responses import parse_stored_pages
from songpost.sources.versions import publish


def _decode_pages(
    inputs: InputTables,
    kind: str,
    flatten: Callable[[DataFrame], DataFrame],
    output_dir: str | None,
) -> DataFrame:
    with publish(
        inputs.spark,
        f"{resolve_output_folder(inputs.spark, output_dir)}/set_aside/{kind}",
    ) as release:
        parsed = release.write("parsed", parse_stored_pages(inputs["raw_pages"], kind))
        release.write("pages", get_page_rejects(parsed.filter("page_status != 'ok'")))
    return flatten(parsed).drop("fetched_at")


def decode_detections(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Decode landed detection pages into one row per node, including its species fields."""
    return _decode_pages(
        InputTables(spark, input_dir), "detections", decode.detections, output_dir
    )


def decode_environment(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Decode landed sensor pages into one row per reading, with its timestamp and seven measurements."""
    return _decode_pages(
        InputTables(spark, input_dir), "environment", decode.environment, output_dir
    )


def decode_species(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Decode landed species lookups into one row per species. Lookups are not station-specific."""
    return _decode_pages(
        InputTables(spark, input_dir), "species", decode.species, output_dir
    ).drop("station_id")


def decode_top_species(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Decode the API's species rankings, including certainty breakdowns and species metadata."""
    return _decode_pages(
        InputTables(spark, input_dir), "top_species", decode.top_species, output_dir
    )


def decode_daily_counts(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Decode the API's daily summaries into one row per day and species."""
    return _decode_pages(
        InputTables(spark, input_dir), "daily_counts", decode.daily_counts, output_dir
    )


def decode_time_of_day(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Decode the API's time-of-day summaries into one row per species and bin."""
    return _decode_pages(
        InputTables(spark, input_dir), "time_of_day", decode.time_of_day, output_dir
    )


def decode_probabilities(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Decode the API's seasonal probabilities into one row per species and week."""
    return _decode_pages(
        InputTables(spark, input_dir), "probabilities", decode.probabilities, output_dir
    )


def decode_overview(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Decode each landed overview into a row with the station's metadata, counts, weather and latest reading."""
    return _decode_pages(
        InputTables(spark, input_dir), "overview", decode.overview, output_dir
    )
