"""Tests for visit sessionization and hourly species co-occurrence, with hand-computed expected results."""

import pytest

from songpost.plans.activity import species_cooccurrence, species_visits
from tests.builders import at, detection, values, write_inputs


def test_visit_ends_only_when_gap_exceeds_five_minutes(spark, tmp_path):
    start = at("2025-05-01T23:58")
    at_limit = at("2025-05-02T00:03")
    past_limit = at("2025-05-02T00:08:00.000001")
    rows = [
        *[detection("owl", start, confidence=0.4)] * 2,
        detection("owl", start, confidence=0.7),
        detection(None, at("2025-05-02T00:00")),
        detection("owl", at_limit),
        detection("owl", past_limit),
        # This record would merge the two owl visits if the correction below did not supersede it.
        detection("owl", at("2025-05-02T00:05"), detection_id="moved", confidence=0.9),
        detection(
            None,
            at("2025-05-02T00:01"),
            detection_id="moved",
            ingested_at=at("2025-05-03"),
        ),
    ]
    visits = species_visits(spark, write_inputs(tmp_path, detections=rows))
    assert values(visits, *visits.columns[1:]) == [
        ("owl", start, at_limit, 3, 0.7),
        ("owl", past_limit, past_limit, 1, None),
        (None, at("2025-05-02T00:00"), at("2025-05-02T00:01"), 2, None),
    ]


def test_cooccurrence_is_counted_once_per_station_and_hour(spark, tmp_path):
    hour_start = at("2025-05-01T06:00")
    hour_end = at("2025-05-01T06:59:59.999999")
    next_hour = at("2025-05-01T07:00")
    rows = [
        *(detection(species, hour_start) for species in ("2", "2", None)),
        detection("10", hour_end),
        detection("10", next_hour),
        *(detection(species, hour_start, station_id=2) for species in ("2", "10", "3")),
        detection("4", next_hour, station_id=2),
        detection(None, hour_start, station_id=3),
    ]
    pairs = species_cooccurrence(spark, write_inputs(tmp_path, detections=rows))
    assert values(pairs, *pairs.columns) == [
        ("10", "2", 2, 2, 3, 2, pytest.approx(4 / 3)),
        ("10", "3", 1, 1, 3, 1, pytest.approx(4 / 3)),
        ("2", "3", 1, 1, 2, 1, 2.0),
    ]
