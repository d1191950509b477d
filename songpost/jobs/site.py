"""Publish a site's map layers, listings and redirects."""

from pyspark.sql import DataFrame, SparkSession

from songpost.operators import catalog, geo
from songpost.session import cached, resolve_output_folder
from songpost.sources.inputs import InputTables
from songpost.sources.versions import publish


def occurrence_map_layer(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish a map for each genus: points with popups and colours, the legend and the extent."""
    points = geo.points(InputTables(spark, input_dir)["occurrences"])
    with cached(points), publish(
        spark, f"{resolve_output_folder(spark, output_dir)}/maps"
    ) as release:
        tables = release.write_all(
            legends=lambda: geo.build_legend(points), extents=lambda: geo.bounds(points)
        )
        return release.write("points", geo.build_map_layer(points, tables["legends"]))


def catalog_listing(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the listings of posts, projects and presentations, with each entry's rank and page."""
    entries = InputTables(spark, input_dir)["catalog_entries"]
    with publish(
        spark, f"{resolve_output_folder(spark, output_dir)}/listings"
    ) as release:
        return release.write("entries", catalog.listing(entries))


def course_listing(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish one row per course and semester, with a details line and links."""
    courses = InputTables(spark, input_dir)["courses"]
    with publish(
        spark, f"{resolve_output_folder(spark, output_dir)}/course_listing"
    ) as release:
        return release.write("semesters", catalog.explode_course_semesters(courses))


def slug_redirects(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish a short-URL redirect for each post as plain text, one per line."""
    redirects = catalog.build_short_redirects(
        InputTables(spark, input_dir)["catalog_entries"]
    )
    with publish(
        spark, f"{resolve_output_folder(spark, output_dir)}/redirects"
    ) as release:
        redirects.select("redirect_line").write.text(release.path("lines"))
    return redirects
