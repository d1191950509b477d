"""Queries for detected and expected species at each station."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from songpost.defaults import AS_OF, MONTH_DAYS
from songpost.operators import seasons, species
from songpost.operators.activity import to_tallies
from songpost.sources.inputs import InputTables


def top_species(spark: SparkSession, input_dir: str, limit: int = 100) -> DataFrame:
    """Return each station's all-time most detected species, with certainty counts, mean probability and metadata."""
    inputs = InputTables(spark, input_dir)
    return species.top_species(
        species.summarise_species(inputs["detections"]), inputs["species_meta"], limit
    )


def top_species_recent(
    spark: SparkSession, input_dir: str, as_of: datetime = AS_OF, limit: int = 50
) -> DataFrame:
    """Return each station's most detected species over the last 7 and 30 days."""
    inputs = InputTables(spark, input_dir)
    summaries = species.summarise_recent(
        inputs.recent("detections", as_of, MONTH_DAYS), as_of
    )
    return species.rank_recent_top_species(summaries, inputs["species_meta"], limit)


def network_species_ranking(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rank all species by network-wide detection count, with the number of stations that detected each."""
    inputs = InputTables(spark, input_dir)
    return species.rank_network_species(inputs["detections"], inputs["species_meta"])


def certainty_stack(spark: SparkSession, input_dir: str, limit: int = 15) -> DataFrame:
    """Build stacked bar chart data for each station's top species, with one segment per certainty grade."""
    return species.certainty_stack(
        species.summarise_species(InputTables(spark, input_dir)["detections"]), limit
    )


def rare_species(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the species that each station has detected exactly once."""
    inputs = InputTables(spark, input_dir)
    return species.rare_species(
        species.summarise_species(inputs["detections"]), inputs["species_meta"]
    )


def rare_species_search(
    spark: SparkSession, input_dir: str, term: str = "warbler"
) -> DataFrame:
    """Return each station's rare species whose common or scientific name contains `term`, ten per page."""
    return species.search_rare_species(
        species.summarise_species(InputTables(spark, input_dir)["detections"]), term
    )


def _summarise_last_month(inputs: InputTables, as_of: datetime) -> DataFrame:
    return species.summarise_species(inputs.recent("detections", as_of, MONTH_DAYS))


def new_arrivals(
    spark: SparkSession, input_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the species that each station detected in the last 7 days but not in the preceding 23."""
    return species.find_new_arrivals(
        _summarise_last_month(InputTables(spark, input_dir), as_of), as_of
    )


def arrival_digest(
    spark: SparkSession, input_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Format the new arrivals among each station's top 50 species as a Markdown list."""
    return species.arrival_digest(
        _summarise_last_month(InputTables(spark, input_dir), as_of), as_of
    )


def species_gallery(spark: SparkSession, input_dir: str, limit: int = 20) -> DataFrame:
    """Build image gallery cards for each station's most detected species."""
    inputs = InputTables(spark, input_dir)
    return species.build_gallery(
        species.summarise_species(inputs["detections"]), inputs["species_meta"], limit
    )


def peak_probability(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rank each station's expected species by peak weekly probability."""
    return seasons.peak_probability(
        InputTables(spark, input_dir)["species_probabilities"]
    )


def seasonal_top_species(
    spark: SparkSession, input_dir: str, limit: int = 20
) -> DataFrame:
    """Return the weekly probabilities of each station's top species by peak probability, for a heatmap."""
    return seasons.seasonal_top_species(
        InputTables(spark, input_dir)["species_probabilities"], limit
    )


def expected_versus_observed(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare weekly probabilities with observed detections to identify unexpected and missing species."""
    inputs = InputTables(spark, input_dir)
    return seasons.expected_versus_observed(
        inputs["species_probabilities"], to_tallies(inputs["detections"])
    )
