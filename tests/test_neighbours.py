import math
import random

import numpy as np
import pyarrow as pa
import pytest

from songpost.operators.neighbours import EARTH_RADIUS_KM, find_nearest_stations
from songpost.plans.activity import nearest_confirming_station
from tests.builders import ago, detection, values, write_inputs

KM_PER_DEGREE = EARTH_RADIUS_KM * math.pi / 180


def test_nearest_station_handles_antimeridian_and_identical_or_invalid_coordinates(
    spark, tmp_path
):
    coords = {
        1: (0, 179.5),
        2: (0, -179.5),
        3: (0, 170),
        4: (0, 170),
        5: (91, 0),
        6: (0, None),
    }
    overviews = [
        {"station_id": station, "coords": {"lat": lat, "lon": lon}}
        for station, (lat, lon) in coords.items()
    ]
    rows = [
        detection("owl", station_id=station) for station in (1, 1, 2, 3, 4, 5, 6, 7)
    ] + [detection(None)]
    rows += [
        detection("lark"),
        detection(
            "lark", station_id=2, detection_id="corrected", ingested_at=ago(days=1)
        ),
    ]
    rows += [detection(None, station_id=2, detection_id="corrected")]

    result = nearest_confirming_station(
        spark, write_inputs(tmp_path, detections=rows * 2, station_overviews=overviews)
    )
    assert values(result, *result.drop("activity_date").columns) == [
        (1, "lark", 1, 0, None, None),
        (1, "owl", 2, 6, 2, pytest.approx(KM_PER_DEGREE)),
        (2, "owl", 1, 6, 1, pytest.approx(KM_PER_DEGREE)),
        (3, "owl", 1, 6, 4, 0.0),
        (4, "owl", 1, 6, 3, 0.0),
        *((station, "owl", 1, 6, None, None) for station in (5, 6, 7)),
    ]


def test_nearest_stations_match_brute_force_search(spark):
    rng = random.Random(0)
    scattered = [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(600)]
    clustered = [
        (rng.gauss(lat, sigma), rng.gauss(0, sigma))
        for lat, sigma in [(0, 1e-7), (0, 0.01), (50, 2)] * 400
    ]
    colocated = [(7.0, 7.0)] * 300
    pole = [(90.0, 0.0), (90.0, 99.0)]
    antipodes = [(0.0, 0.0), (0.0, 180.0)]
    groups = [scattered + clustered + colocated + pole, antipodes, scattered[:5]]
    rows = [
        {"set": group_id, "station_id": station, "lat": lat, "lon": lon}
        for group_id, coords in enumerate(groups)
        for station, (lat, lon) in enumerate(coords)
    ]

    nearest = find_nearest_stations(
        spark.createDataFrame(pa.Table.from_pylist(rows)), ["set"]
    )
    actual = values(nearest, *nearest.columns)
    coords_rad = [np.radians(coords).T for coords in groups]
    assert len(actual) == len(rows)
    for group_id, station, neighbour, distance in actual:
        lat, lon = coords_rad[group_id]
        lon_term = (
            np.cos(lat) * np.cos(lat[station]) * np.sin((lon - lon[station]) / 2) ** 2
        )
        distances_km = (
            2
            * EARTH_RADIUS_KM
            * np.arcsin(np.sqrt(np.sin((lat - lat[station]) / 2) ** 2 + lon_term))
        )
        distances_km[station] = np.inf
        assert [distance, distances_km[neighbour]] == pytest.approx(
            [distances_km.min()] * 2, abs=1e-8
        )
