"""Nearest-neighbour search over stations that detected the same species on the same day, without an all-pairs join.

Locations are mapped to points on the unit sphere, so the poles and the antimeridian need no special handling. Points
adjacent on a Z-order curve are usually close, and their distance is an upper bound on the nearest-neighbour distance.
Each point is therefore joined only to points in the eight surrounding cells of a cubic grid whose cell size is about
twice that bound.
"""

from collections.abc import Iterable, Sequence
from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_set,
    count,
    expr,
    lag,
    lead,
    row_number,
    struct,
)

from songpost.operators.activity import sum_tallies, to_tallies
from songpost.operators.relational import join_lookup

EARTH_RADIUS_KM = 6371

_AXES = ("x", "y", "z")
_SIGHTING_KEY = ("species_id", "activity_date")

# Shifts and masks for Morton encoding: they insert two zeros between adjacent bits of a 21-bit value.
_BIT_SPREAD_STEPS = (
    (32, 0x1F00000000FFFF),
    (16, 0x1F0000FF0000FF),
    (8, 0x100F00F00F00F00F),
    (4, 0x10C30C30C30C30C3),
    (2, 0x1249249249249249),
)

# Search radius tolerance: well above floating-point error, but under a millimetre on the ground.
_MARGIN = 1e-10


def find_confirming_stations(detections: DataFrame, overviews: DataFrame) -> DataFrame:
    """Count daily detections per station and species, and find the nearest station that also detected it that day.

    `other_stations` is the number of such stations. Detections without a species are skipped. The nearest station and
    its `distance_km` are null unless both stations have valid coordinates. Ties are broken by the smallest station id.
    """
    sightings = sum_tallies(
        to_tallies(detections.filter("species_id IS NOT NULL")),
        "station_id",
        *_SIGHTING_KEY,
    )
    other_counts = sightings.groupBy(*_SIGHTING_KEY).agg(
        (count("*") - 1).alias("other_stations")
    )
    locations = overviews.select("station_id", "coords.*").filter(
        "lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180"
    )
    nearest = find_nearest_stations(
        join_lookup(sightings, locations, ["station_id"], "inner"), _SIGHTING_KEY
    )
    return join_lookup(
        join_lookup(sightings, other_counts, _SIGHTING_KEY),
        nearest,
        ["station_id", *_SIGHTING_KEY],
    )


def find_nearest_stations(stations: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the exact `nearest_station_id` and `distance_km` for each station within its group.

    `stations` must have `lat`, `lon` and a `station_id` that is unique per group. Groups with a single station
    produce no rows. Co-located stations are searched as one location.
    """
    points = stations.selectExpr(
        *by,
        "station_id",
        "struct(cos(radians(lat)) * cos(radians(lon)) AS x, cos(radians(lat)) * sin(radians(lon)) AS y,"
        " sin(radians(lat)) AS z) AS place",
    )
    location_window = Window.partitionBy(*by, "place").orderBy("station_id")
    group_window = Window.partitionBy(*by)
    z_order_window = group_window.orderBy("curve", "place", "station_id")
    adjacent_points = {
        "before": lag("place").over(z_order_window),
        "after": lead("place").over(z_order_window),
    }
    radius_sql = f"least({_chord_distance_sql('place', 'before')}, {_chord_distance_sql('place', 'after')}) + {_MARGIN} AS reach"
    probes = (
        _with_z_order_index(points)
        .withColumns(adjacent_points)
        .selectExpr(*points.columns, radius_sql)
        .dropna(subset="reach")
    )
    probes = probes.withColumn("edge", expr("pow(2, ceil(log2(2 * reach)))"))

    # Index only the two smallest ids per location: the smallest wins ties, and the second is its nearest neighbour.
    grid_index = probes.select(
        "*",
        collect_set("edge").over(group_window).alias("edges"),
        row_number().over(location_window).alias("nth"),
    )
    grid_index = grid_index.filter("nth <= 2")
    grid_index = grid_index.selectExpr(
        *by, "station_id AS other_id", "place AS other", "explode(edges) AS edge"
    )
    grid_index = grid_index.withColumn(
        "cube", expr(_grid_cell_hash_sql(f"other.{axis}" for axis in _AXES))
    )
    corners = product(
        *((f"place.{axis} - reach", f"place.{axis} + reach") for axis in _AXES)
    )
    probes = probes.withColumn(
        "cube",
        expr(
            f"explode(array_distinct(array({', '.join(map(_grid_cell_hash_sql, corners))})))"
        ),
    )

    candidates = join_lookup(probes, grid_index, [*by, "edge", "cube"], "inner").filter(
        "other_id != station_id"
    )
    nearest_agg = F.min(
        struct(expr(_chord_distance_sql("place", "other")).alias("chord"), "other_id")
    )
    nearest = candidates.groupBy(*by, "station_id").agg(nearest_agg.alias("it"))
    distance_sql = (
        f"{2 * EARTH_RADIUS_KM} * asin(least(it.chord / 2, 1)) AS distance_km"
    )
    return nearest.selectExpr(
        *by, "station_id", "it.other_id AS nearest_station_id", distance_sql
    )


def _chord_distance_sql(left: str, right: str) -> str:
    return f"sqrt({' + '.join(f'pow({left}.{axis} - {right}.{axis}, 2)' for axis in _AXES)})"


def _grid_cell_hash_sql(coordinates: Iterable[str]) -> str:
    return f"xxhash64({', '.join(f'floor(({value}) / edge)' for value in coordinates)})"


def _with_z_order_index(points: DataFrame) -> DataFrame:
    encoded = points.selectExpr(
        "*", *(f"floor((place.{axis} + 1) * {2**20 - 1}) AS {axis}" for axis in _AXES)
    )
    for shift, mask in _BIT_SPREAD_STEPS:
        spread_exprs = (
            f"({axis} | {axis} << {shift}) & {mask} AS {axis}" for axis in _AXES
        )
        encoded = encoded.selectExpr(*points.columns, *spread_exprs)
    return encoded.selectExpr(*points.columns, "x << 2 | y << 1 | z AS curve")
