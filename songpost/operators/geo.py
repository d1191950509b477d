"""Per-genus maps of archive occurrences: points, legends, bounding boxes and patches."""

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    floor,
    greatest,
    isnotnull,
    lit,
    row_number,
    when,
)

from songpost.functions.labels import format_occurrence_popup
from songpost.operators import grid
from songpost.operators.relational import join_lookup

WGS84 = 4326

# Half-degree cells: a genus occupies at most 721 by 361 of them, regardless of its point count.
CELLS_PER_DEGREE = 2


def points(occurrences: DataFrame) -> DataFrame:
    """Return the distinct occurrences with valid coordinates as WGS84 points."""
    lon = col("decimal_longitude")
    lat = col("decimal_latitude")
    valid_points = occurrences.filter(
        lon.between(-180, 180) & lat.between(-90, 90)
    ).select(
        "occurrence_id",
        "genus_name",
        "species_name",
        "family_name",
        "event_date",
        lon.alias("lon"),
        lat.alias("lat"),
    )
    return valid_points.distinct().withColumn("srid", lit(WGS84))


def filter_points(
    points: DataFrame, genus: str | None = None, limit: int | None = None
) -> DataFrame:
    """Filter points to `genus`, if given. With a `limit`, keep only those with the smallest occurrence ids."""
    filtered = points if genus is None else points.filter(col("genus_name") == genus)
    return filtered if limit is None else filtered.orderBy("occurrence_id").limit(limit)


def _extent_aggregates() -> list[Column]:
    return [
        count("*").alias("points"),
        F.min("lon").alias("min_lon"),
        F.max("lon").alias("max_lon"),
        F.min("lat").alias("min_lat"),
        F.max("lat").alias("max_lat"),
    ]


def bounds(points: DataFrame) -> DataFrame:
    """Return the map bounding box for each genus. The box never wraps around the antimeridian."""
    return points.groupBy("genus_name").agg(*_extent_aggregates())


def build_legend(points: DataFrame) -> DataFrame:
    """Number each genus' species in name order and space them evenly over a colour ramp from 0 to 1.

    Points with a null species are counted in a separate row with a null ramp position.
    """
    genus_window = Window.partitionBy("genus_name")
    name_window = genus_window.orderBy(asc_nulls_last("species_name"))
    legend_no = when(isnotnull("species_name"), row_number().over(name_window))
    ramp_steps = greatest(count("species_name").over(genus_window) - 1, lit(1))
    species_counts = points.groupBy("genus_name", "species_name").agg(
        count("*").alias("points")
    )
    return species_counts.select(
        "genus_name",
        "species_name",
        legend_no.alias("legend_no"),
        ((legend_no - 1) / ramp_steps).alias("ramp_position"),
        "points",
    )


def build_map_layer(points: DataFrame, legend: DataFrame) -> DataFrame:
    """Add the popup text and the species' legend position to each point."""
    labelled = points.withColumn(
        "popup", format_occurrence_popup("family_name", "species_name", "event_date")
    )
    return join_lookup(labelled, legend.drop("points"), ("genus_name", "species_name"))


def merge_cells_into_patches(points: DataFrame) -> DataFrame:
    """Merge each genus' occupied grid cells that share an edge or corner into patches (connected components).

    Points are first aggregated to cells. The grid bounds the number of cells per genus, so one task can
    label them in a single pass, whereas a join-based search would need a shuffle per iteration.
    """
    column, row = (floor(col(axis) * CELLS_PER_DEGREE) for axis in ("lon", "lat"))
    cells = points.groupBy("genus_name", column.alias("column"), row.alias("row")).agg(
        F.min("occurrence_id").alias("patch_id"), *_extent_aggregates()
    )

    def propagate_min_patch_id(table: pa.Table) -> pa.Table:
        table = table.sort_by("patch_id")
        roots = grid.label_connected_components(
            table["column"].to_numpy(), table["row"].to_numpy()
        )
        return table.set_column(
            table.column_names.index("patch_id"),
            "patch_id",
            table["patch_id"].take(roots),
        )

    # Pickle the module by value so that executors don't need the package installed.
    cloudpickle.register_pickle_by_value(grid)
    labelled = cells.groupBy("genus_name").applyInArrow(
        propagate_min_patch_id, cells.schema
    )
    return labelled.groupBy("patch_id", "genus_name").agg(
        count("*").alias("cells"),
        F.sum("points").alias("points"),
        F.min("min_lon").alias("min_lon"),
        F.max("max_lon").alias("max_lon"),
        F.min("min_lat").alias("min_lat"),
        F.max("max_lat").alias("max_lat"),
    )
