"""Queries for website maps and catalog listings."""

from pyspark.sql import DataFrame, SparkSession

from songpost.operators import catalog, geo
from songpost.sources.inputs import InputTables


def occurrence_points(
    spark: SparkSession,
    input_dir: str,
    genus: str | None = None,
    limit: int | None = None,
) -> DataFrame:
    """Return occurrences with coordinates as WGS84 points, optionally filtered by genus and limited in ID order."""
    return geo.filter_points(
        geo.points(InputTables(spark, input_dir)["occurrences"]), genus, limit
    )


def occurrence_bounds(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the map bounding box for each genus."""
    return geo.bounds(geo.points(InputTables(spark, input_dir)["occurrences"]))


def species_legend(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build the map legend for each genus, with each species' colour ramp position and point count."""
    return geo.build_legend(geo.points(InputTables(spark, input_dir)["occurrences"]))


def occurrence_patches(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cluster each genus' points into patches (connected components) that represent separate populations."""
    return geo.merge_cells_into_patches(
        geo.points(InputTables(spark, input_dir)["occurrences"])
    )


def category_facets(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count entries per listing and category for the sidebar facets."""
    return catalog.count_category_facets(
        InputTables(spark, input_dir)["catalog_entries"]
    )


def catalog_by_category(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return sorted, paginated entries for each listing and category."""
    return catalog.build_category_views(
        InputTables(spark, input_dir)["catalog_entries"]
    )


def catalog_search(spark: SparkSession, input_dir: str, term: str = "map") -> DataFrame:
    """Return sorted, paginated entries whose title, author or description contains `term`."""
    return catalog.search_entries(
        InputTables(spark, input_dir)["catalog_entries"], term
    )


def alias_redirects(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build redirects from each page's aliases to its current path."""
    return catalog.build_alias_redirects(
        InputTables(spark, input_dir)["catalog_entries"]
    )


def redirect_conflicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find short URLs and aliases that redirect to more than one page."""
    return catalog.find_redirect_conflicts(
        InputTables(spark, input_dir)["catalog_entries"]
    )
