"""Check named queries against hand-computed results on small inputs with boundary values and nulls."""

from datetime import date

import pytest

from songpost.cli import discover_commands
from songpost.defaults import AS_OF
from tests.builders import (
    ago,
    at,
    detection,
    node,
    page,
    paginated_page,
    reading,
    values,
    write_inputs,
)


@pytest.fixture
def run(spark, tmp_path):
    """Run a query on the given tables and return sorted rows for the selected columns (all by default)."""

    def run_query(name: str, *columns: str, **tables: list[dict]) -> list:
        result_df = discover_commands()[name](spark, write_inputs(tmp_path, **tables))
        return values(result_df, *(columns or result_df.columns))

    return run_query


def test_name_conflicts_exclude_nulls_and_unambiguous_species(run):
    names = [
        ("1", "Wren"),
        ("1", "wren"),
        ("2", "Wren"),
        ("3", "Owl"),
        ("3", None),
        (None, "Owl"),
        ("1", "Wren"),
    ]
    rows = [
        detection(species, ago(days=day), common_name=name)
        for day, (species, name) in enumerate(names)
    ]
    assert run("species_name_conflicts", detections=rows) == [
        ("1", "Wren", 2, ago(days=6), AS_OF, 2, 2),
        ("1", "wren", 1, ago(days=1), ago(days=1), 2, 1),
        ("2", "Wren", 1, ago(days=2), ago(days=2), 1, 2),
    ]


def test_ingestion_lag_uses_first_version_and_treats_24_hours_as_on_time(run):
    rows = [
        detection(None, ago(hours=hours), ingested_at=AS_OF) for hours in (24, 25, 96)
    ] * 2
    rows += [
        detection(time=ago(days=30), detection_id="a", ingested_at=ts)
        for ts in (ago(days=30), AS_OF)
    ]
    assert run("ingestion_lag", detections=rows) == [(1, 4, 1, 2, 1, 0, 96.0)]


def test_compaction_keeps_latest_version_including_nulls(run):
    rows = [detection("old", ago(microseconds=1), detection_id="1", score=5.0)] * 2
    rows.append(detection(None, detection_id="1"))
    rows += [
        detection("padded", detection_id="01"),
        detection("elsewhere", detection_id="1", station_id=2),
    ]
    assert run(
        "compact_detections", "species_id", "score", "copies", detections=rows
    ) == [
        ("elsewhere", None, 1),
        ("padded", None, 1),
        (None, None, 3),
    ]


def test_migration_prefers_current_row_over_legacy_even_with_nulls(run):
    legacy = [
        detection("legacy", detection_id=detection_id)
        for detection_id in ("both", "old", "old")
    ]
    current = [
        detection("first", ago(days=9), detection_id="both"),
        detection(None, ago(days=8), detection_id="both"),
    ]
    columns = ("detection_id", "species_id", "ingested_at")
    assert run(
        "migrate_legacy_detections",
        *columns,
        legacy_detections=legacy,
        detections=current,
    ) == [
        ("both", None, ago(days=8)),
        ("old", "legacy", None),
    ]


def test_backfill_fills_nulls_and_preserves_empty_strings_and_names(run):
    meta = [
        {
            "species_id": "1",
            "common_name": "Other",
            "color": "red",
            "image_url": "image",
        }
    ]
    rows = [detection("1", image_url="")] * 2 + [
        detection("2", color="blue"),
        detection(None),
    ]
    columns = ("common_name", "color", "image_url", "has_meta")
    assert run(
        "backfill_species_details", *columns, detections=rows, species_meta=meta
    ) == [
        ("Bird 1", "red", "", True),
        ("Bird 1", "red", "", True),
        ("Bird 2", "blue", None, False),
        ("Bird None", None, None, False),
    ]


def test_missing_ids_are_split_into_batches_of_100(run):
    rows = [detection(species) for species in (*map(str, range(102)), "7", None)]
    first_batch, second_batch = run(
        "batch_missing_ids", detections=rows, species_meta=[{"species_id": "0"}]
    )
    assert (first_batch[0], first_batch[1][:5], first_batch[2]) == (
        0,
        ["1", "10", "100", "101", "11"],
        100,
    )
    assert second_batch == (1, ["99"], 1)


def test_next_fetch_period_starts_at_next_whole_second(run):
    rows = [
        reading(at("2025-05-08T06:30:59.999999"), None),
        reading(at("2025-05-01T00:00")),
    ]
    rows.append(reading(AS_OF, station_id=2))
    assert run(
        "next_fetch_period", sensor_readings=rows, station_overviews=[{"station_id": 3}]
    ) == [
        (1, "2025-05-08T06:31:00Z", "2025-05-10T12:00:00Z"),
        (2, "2025-05-10T12:00:01Z", "2025-05-10T12:00:00Z"),
        (3, None, None),
    ]


def test_incremental_cut_audit_assigns_each_node_to_one_category(run):
    start, high_water_mark = ago(days=9), ago(days=1)
    nodes = [
        node(None, AS_OF),
        node("x", "?"),
        node("early", ago(days=9, seconds=1)),
        node("at the start", start),
    ]
    nodes += [
        node("stored", high_water_mark),
        node("at the mark", high_water_mark),
        *[node("new", AS_OF)] * 3,
    ]
    tables = {
        "raw_pages": [paginated_page(nodes)] * 2
        + [paginated_page([node("stored", start)], station_id=2)],
        "detections": [detection(time=high_water_mark, detection_id="stored")],
        "station_overviews": [
            {"station_id": 1, "earliest_detection_at": start.isoformat()}
        ],
    }
    assert run("incremental_cut_audit", **tables) == [
        (1, 9, 2, 1, 3, 1, 2),
        (2, 1, 0, 0, 1, 0, 0),
    ]


def test_reported_daily_counts_are_reconciled_with_distinct_stored_detections(run):
    totals = [
        ("2025-05-09", 2),
        ("2025-05-09", 1),
        ("2025-05-10", None),
        ("2025-05-01", 4),
        ("2025-02-30", 9),
    ]
    pages = [
        page("daily_counts", [{"date": day, "total": total} for day, total in totals])
    ]
    pages.append(
        page(
            "daily_counts", [{"date": "2025-05-08", "total": 1}], fetched_at=ago(days=1)
        )
    )
    rows = [detection(time=at("2025-05-09T23:59:59.999999"))] * 2 + [
        detection(time=at("2025-05-10T00:00"))
    ]
    assert run("reconcile_daily_counts", raw_pages=pages, detections=rows) == [
        (1, date(2025, 5, 1), 4, 0, -4),
        (1, date(2025, 5, 9), 3, 1, -2),
        (1, date(2025, 5, 10), 0, 1, 1),
    ]


def test_top_species_coverage_uses_only_latest_valid_page(run):
    pages = [
        page("top_species", [{"speciesId": species}], fetched_at=ago(days=day))
        for day, species in ((2, "2"), (1, "1"))
    ]
    pages.append(page("top_species", body=""))
    rows = [
        *map(detection, ("1", "1", "2", "3", None)),
        detection("1", station_id=2),
        detection(None, station_id=3),
    ]
    assert run(
        "top_species_feed_coverage",
        raw_pages=pages,
        detections=rows,
        species_meta=[{"species_id": "2"}],
    ) == [
        (1, 3, 1, 2, 1, 0.5),
        (2, 1, 0, 1, 1, 0.0),
    ]


def test_expected_versus_observed_classifies_weeks_into_four_outcomes(run):
    weeks = [(0, 0.2), (0, 0.5), (1, 0.0), (2, 0.1), (3, None)]
    probabilities = [
        {"station_id": 1, "species_id": "1", "week_no": week, "probability": value}
        for week, value in weeks
    ]
    rows = [
        detection(time=at(ts))
        for ts in ("2024-01-01", "2025-01-07T23:59", "2025-01-08", "2024-12-31")
    ]
    rows += [detection(None), detection(station_id=2)]
    columns = ("week_no", "probability", "detection_count", "outcome")
    assert run(
        "expected_versus_observed",
        *columns,
        species_probabilities=probabilities,
        detections=rows,
    ) == [
        (0, 0.5, 2, "confirmed"),
        (1, 0.0, 1, "unexpected"),
        (2, 0.1, 0, "not_heard"),
        (3, None, 0, "absent"),
        (51, None, 1, "unexpected"),
    ]


def test_repeat_arrival_requires_gap_of_more_than_30_days(run):
    rows = [
        detection(None, at(day))
        for day in ("2025-01-01", "2025-01-31", "2025-03-03", "2025-03-03T23:59")
    ]
    assert run("new_arrivals_history", detections=rows) == [
        (1, None, date(2025, 1, 1), None, None, 1),
        (1, None, date(2025, 3, 3), date(2025, 1, 31), 31, 2),
    ]


def test_weekly_window_includes_current_day_and_six_preceding_days(run):
    species_days = [("2", 1), ("2", 1), (None, 7), ("10", 7), ("2", 8)]
    rows = [detection(species, at(f"2025-05-0{day}")) for species, day in species_days]
    assert [
        (day.day, *rest) for _, day, *rest in run("weekly_top_history", detections=rows)
    ] == [
        (1, 1, "2", 2, 2),
        *[(7, 1, "2", 2, 4), (7, 2, "10", 1, 4), (7, 3, None, 1, 4)],
        *[(8, 1, "10", 1, 3), (8, 2, "2", 1, 3), (8, 3, None, 1, 3)],
    ]


def test_temperature_trend_includes_sensor_days_without_detections(run):
    celsius_by_station = {1: [0.0, 5.0, 10.0, None], 2: [5.0, 5.0, 5.0], 3: [0.0, 5.0]}
    readings = [
        reading(ago(days=d), t, station_id=station)
        for station, temps in celsius_by_station.items()
        for d, t in enumerate(temps)
    ]
    rows = [detection(time=ago(days=2))] * 18 + [
        detection("unmeasured", ago(days=3)),
        detection(None),
    ]
    rows += [detection(station_id=2), detection(station_id=3)]
    # At 32, 41 and 50 degrees Fahrenheit, the detection counts are 0, 0 and 18.
    assert run(
        "species_temperature_trends", sensor_readings=readings, detections=rows
    ) == [
        (1, "1", 3, 1, pytest.approx(1), pytest.approx(-35)),
        (2, "1", 3, 1, None, None),
    ]


def test_monthly_volume_counts_distinct_species_from_365_day_cutoff(run):
    rows = [
        detection("too old", ago(days=365, microseconds=1)),
        detection("1", ago(days=365)),
    ]
    rows += [
        detection(species, at("2024-05-31T23:59")) for species in ("1", None, None)
    ]
    rows.append(detection("1", at("2025-06-01")))
    assert run("monthly_volume", detections=rows) == [
        (1, "2024-05", 4, 2),
        (1, "2025-06", 1, 1),
    ]


def test_peak_probability_groups_by_name_and_ranks_nulls_last(run):
    peaks = [
        ("Wren", 0.2),
        ("Wren", 0.5),
        (None, 0.5),
        ("Owl", 0.5),
        ("Auk", None),
        ("Tit", 0.0),
    ]
    probabilities = [
        {"station_id": 1, "common_name": name, "probability": value}
        for name, value in peaks
    ]
    assert run(
        "peak_probability",
        "rank_no",
        "common_name",
        "max_probability",
        species_probabilities=probabilities,
    ) == [
        (1, "Owl", 0.5),
        (2, "Wren", 0.5),
        (3, None, 0.5),
        (4, "Tit", 0.0),
        (5, "Auk", None),
    ]


def test_category_facets_deduplicate_per_entry_and_use_empty_category_for_total(run):
    category_lists = [["R", "R", "r"], ["R", "", None], [], None]
    entries = [
        {"entry_id": i, "listing": "posts", "categories": names}
        for i, names in enumerate(category_lists)
    ]
    assert run("category_facets", "category", "entries", catalog_entries=entries) == [
        ("", 4),
        ("R", 2),
        ("r", 1),
    ]


def test_search_results_are_paginated_in_listing_order(run):
    posts = [{"title": "RoadMAPs", "published_on": date(2020, 1, 1)}] * 9 + [
        {"author": "Mapp"}
    ]
    posts += [
        {"description": "a map", "published_on": date(2021, 1, 1)},
        {"title": "ma", "author": "p"},
    ]
    projects = [{"listing": "projects", "title": title} for title in ("Map", "map")]
    entries = [
        {"entry_id": i, "listing": "posts"} | entry
        for i, entry in enumerate(posts + projects)
    ]
    assert run(
        "catalog_search",
        "listing",
        "rank_no",
        "page_no",
        "entry_id",
        catalog_entries=entries,
    ) == [
        ("posts", 1, 1, 10),
        *(("posts", i + 2, 1, i) for i in range(9)),
        ("posts", 11, 2, 9),
        ("projects", 1, 1, 13),
        ("projects", 2, 1, 12),
    ]


def test_course_listing_explodes_semesters_and_keeps_courses_without_semesters(run):
    semesters = [
        {"semester_name": "Fall", "url": "fall"},
        None,
        {"semester_name": "Spring", "url": ""},
    ]
    courses = [
        {
            "course_id": 1,
            "course_number": "101",
            "university": "U",
            "teaching_role": " ",
            "semesters": semesters,
        },
        {"course_id": 2, "teaching_role": "", "url": "home", "semesters": []},
    ]
    columns = (
        "course_id",
        "semester_no",
        "details",
        "course_link",
        "semester_name",
        "semester_link",
    )
    assert run(
        "course_listing",
        *columns,
        courses=[course | {"listing": "2024"} for course in courses],
    ) == [
        (1, 1, "101 | U |  ", None, "Fall", "fall"),
        (1, 2, "101 | U |  ", None, None, None),
        (1, 3, "101 | U |  ", None, "Spring", None),
        (2, 0, " | ", "home", None, None),
    ]
