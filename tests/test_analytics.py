"""Edge case tests for the report operators, with hand-computed expected results."""

from datetime import date

import pytest
from pyspark.sql.functions import col

from songpost.defaults import AS_OF
from songpost.operators import (
    activity,
    audits,
    catalog,
    distributions,
    environment,
    geo,
    species,
)
from songpost.operators.relational import filter_trailing_window
from songpost.schemas import CERTAINTY_GRADES
from songpost.sources.inputs import InputTables
from tests.builders import ago, at, detection, create_dataframe, reading, values
from tests.compare import assert_tables_equal


def heard(spark, *rows: dict):
    return create_dataframe(spark, "detections", list(rows))


def test_unknown_and_null_certainties_count_in_total_but_not_in_grades(spark):
    probabilities = {"unlikely": 0.5, "?": 1.0, None: None}
    rows = [
        detection(certainty=grade, probability=value)
        for grade, value in probabilities.items()
    ]
    summary = species.summarise_species(heard(spark, *rows))
    assert values(
        summary, "detection_count", *CERTAINTY_GRADES, "average_probability"
    ) == [(3, 0, 0, 0, 1, 0.75)]


def test_renamed_species_ranks_under_earliest_name_but_has_two_daily_rows(spark):
    detections = heard(
        spark,
        detection("1", AS_OF, common_name="New"),
        detection("1", ago(hours=2), common_name="Old"),
    )
    meta = create_dataframe(
        spark,
        "species_meta",
        [{"species_id": "1", "common_name": "Stale", "color": "red"}],
    )

    assert values(
        species.top_species(species.summarise_species(detections), meta),
        "common_name",
        "color",
    ) == [("Old", "red")]
    assert values(
        activity.daily_counts(activity.to_tallies(detections)),
        "common_name",
        "daily_total",
    ) == [("New", 2), ("Old", 2)]


@pytest.mark.parametrize("filter_values", [100, 1])
def test_earliest_name_ties_break_by_detection_id_then_ingestion_time(
    spark, monkeypatch, filter_values
):
    monkeypatch.setattr(species, "MAX_FILTER_VALUES", filter_values)
    detections = heard(
        spark,
        detection("by id", detection_id="2", common_name="A"),
        detection("by id", detection_id="10", common_name="B"),
        detection("by id", detection_id="3", common_name="C"),
        detection(
            None, detection_id="4", common_name="Corrected", ingested_at=ago(days=-1)
        ),
        detection(None, detection_id="4", common_name="First stored"),
        detection("nameless", ago(days=9), common_name=None),
        detection("nameless", detection_id="5", common_name="Named"),
        detection("nameless", detection_id="6", common_name=None),
    )
    expected_names = {"by id": "B", None: "First stored", "nameless": None}
    assert (
        dict(values(species.summarise_species(detections), "species_id", "common_name"))
        == expected_names
    )
    week_summary = species.summarise_recent(detections, AS_OF).filter("period_days = 7")
    assert dict(values(week_summary, "species_id", "common_name")) == expected_names | {
        "nameless": "Named"
    }


def test_rank_ties_break_lexicographically_by_id_with_nulls_last(spark):
    summary = species.summarise_species(
        heard(spark, detection("2"), detection(None), detection("10"))
    )
    assert values(
        species.rank_by_detection_count(summary, None), "rank_no", "species_id"
    ) == [(1, "10"), (2, "2"), (3, None)]


def test_top_n_limit_excludes_lower_ranked_arrivals_and_rare_species(spark):
    ages_by_species = {
        "new": [1, 2, 3, 40],
        "resident": [1, 2, 3, 8, 9],
        "gone": [9, 10],
        "single": [1],
    }
    detections = heard(
        spark,
        *(
            detection(name, ago(days=age))
            for name, ages in ages_by_species.items()
            for age in ages
        ),
    )
    month_summary = species.summarise_species(
        filter_trailing_window(detections, AS_OF, 30)
    )
    meta = create_dataframe(spark, "species_meta", [])

    assert values(species.arrival_digest(month_summary, AS_OF), "digest") == [
        "- **Bird new** (*Avis new*) — 3 detections\n- **Bird single** (*Avis single*) — 1 detection"
    ]
    assert values(
        species.find_new_arrivals(month_summary, AS_OF, among_top=3), "species_id"
    ) == ["new"]
    assert values(species.rare_species(month_summary, meta), "species_id") == ["single"]
    assert species.rare_species(month_summary, meta, among_top=3).isEmpty()


def test_gallery_card_falls_back_to_thumbnail(spark):
    links = {"image_url": "", "thumbnail_url": "small", "ebird_url": ""}
    meta = create_dataframe(spark, "species_meta", [{"species_id": "1"} | links])
    cards = species.build_gallery(
        species.summarise_species(heard(spark, *[detection()] * 1200)), meta
    )
    (card,) = values(cards, "count_text", "card_image", "card_summary", "card_link")
    assert card == ("1,200 detections", "small", "", None)


def test_local_dates_and_hours_respect_daylight_saving(spark):
    detections = heard(
        spark,
        detection(time=at("2025-01-10T04:30")),
        detection(time=at("2025-07-10T04:30")),
    )
    local_counts = activity.to_tallies(detections, "America/New_York")
    assert values(local_counts, "activity_date", "hour_of_day") == [
        (date(2025, 1, 9), 23),
        (date(2025, 7, 10), 0),
    ]


OPERATORS = {
    "certainty_stack": lambda df, group_by: species.certainty_stack(
        species.summarise_species(df, group_by), by=group_by
    ),
    "rare_search": lambda df, group_by: species.search_rare_species(
        species.summarise_species(df, group_by), "e", group_by
    ),
    "daily_counts": lambda df, group_by: activity.daily_counts(
        activity.to_tallies(df), group_by
    ),
    "by_hour": lambda df, group_by: activity.top_species_by_hour(
        activity.to_tallies(df), 3, group_by
    ),
    "weekly": lambda df, group_by: activity.weekly_top_history(
        activity.to_tallies(df), by=group_by
    ),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_grouping_by_station_matches_single_station_result(spark, odd_tables, name):
    detections = InputTables(spark, odd_tables)["detections"]
    grouped_result = (
        OPERATORS[name](detections.repartition(5), ["station_id"])
        .filter("station_id = 1")
        .drop("station_id")
    )
    assert (
        assert_tables_equal(
            OPERATORS[name](detections.filter("station_id = 1"), []), grouped_result
        )
        > 0
    )


def test_keeps_days_without_detections_and_drops_days_without_temperature(spark):
    readings = create_dataframe(
        spark,
        "sensor_readings",
        [reading(ago(days=400)), reading(ago(days=1)), reading(AS_OF, None)],
    )
    activity_counts = activity.to_tallies(
        heard(spark, *(detection(time=ago(days=days)) for days in (400, 2, 0)))
    )

    def get_daily_counts(**options) -> list:
        daily_df = environment.join_daily_conditions_and_activity(
            readings, activity_counts, AS_OF, **options
        )
        return [
            row[1:]
            for row in values(
                daily_df, "activity_date", "detection_count", "species_richness"
            )
        ]

    assert get_daily_counts() == [(0, 1), (0, 0)]
    assert get_daily_counts(count_days=None) == [(1, 1), (0, 0)]


def test_sensor_gap_exceeds_one_day_and_excludes_endpoints(spark):
    start, end = ago(days=1, microseconds=1), AS_OF
    readings = create_dataframe(
        spark,
        "sensor_readings",
        [reading(ago(days=2, microseconds=1)), reading(start), reading(end)],
    )
    detections = heard(
        spark,
        *(
            detection(time=time)
            for time in (start, ago(days=1), ago(microseconds=1), end)
        ),
    )
    gaps = environment.find_sensor_gaps(readings, detections)
    assert values(gaps, "gap_start", "gap_end", "gap_seconds", "detection_count") == [
        (start, end, 86_400, 2)
    ]


def test_histogram_bins_are_right_closed(spark):
    temperatures = [-1.0, 0.0, 1.0, 2.0, 2.5, 7.0, float("inf"), float("nan"), None]
    readings = create_dataframe(
        spark,
        "sensor_readings",
        [reading(AS_OF, value, aqi=5.0) for value in temperatures],
    )
    bins = distributions.compute_histograms(
        readings, ["temperature", "aqi", "voc"], bins=4
    )
    assert values(bins, "measure_name", "bin_start", "bin_end", "readings") == [
        ("aqi", 5, 5, 9),
        *(
            ("temperature", 2 * index, 2 * index + 2, count)
            for index, count in enumerate([2, 1, 0, 1])
        ),
    ]


def test_point_filter_returns_first_genus_occurrences_with_coordinates(spark):
    occurrences = [
        {
            "occurrence_id": occurrence_id,
            "genus_name": genus,
            "decimal_longitude": 0.0,
            "decimal_latitude": latitude,
        }
        for occurrence_id, (genus, latitude) in enumerate(
            [("Rana", None), ("Bufo", 1.0), ("Rana", 0.0), ("Rana", 2.0)]
        )
    ]
    assert values(
        geo.filter_points(
            geo.points(create_dataframe(spark, "occurrences", occurrences * 2)),
            "Rana",
            1,
        ),
        "occurrence_id",
    ) == [2]


def test_builds_short_and_alias_redirects_and_finds_conflicts(spark):
    aliases_by_folder = {
        "2019-11-20-map_guide": ["../maps/", "/guide"],
        "field_guide": ["../../top", "v1"],
        "plain": None,
    }
    rows = [
        {"entry_id": entry_id, "listing": "posts", "folder": folder, "aliases": aliases}
        for entry_id, (folder, aliases) in enumerate(aliases_by_folder.items())
    ]
    entries = create_dataframe(spark, "catalog_entries", rows)

    assert values(
        catalog.build_short_redirects(entries).filter(col("entry_id") != 1),
        "redirect_line",
    ) == [
        "/guide /posts/2019-11-20-map_guide",
        "/plain /posts/plain",
    ]
    alias_paths = values(catalog.build_alias_redirects(entries), "from_path")
    assert alias_paths == ["/guide", "/posts/field_guide/v1", "/posts/maps/", "/top"]
    assert values(catalog.find_redirect_conflicts(entries), "from_path", "pages") == [
        ("/guide", 2)
    ]


def test_stuck_sensor_fault_depends_on_duration_not_duplicate_count(spark):
    series = {
        1: [(0, 5.0), (300, 5.0)],
        2: [(0, 5.0)] * 20 + [(299, 5.0), (600, None)],
        3: [(0, 5.0), (40, 85.0)],
    }
    rows = [
        reading(ago(seconds=-offset_seconds), value, station_id=station)
        for station, points in series.items()
        for offset_seconds, value in points
    ]
    faults = audits.detect_sensor_faults(
        create_dataframe(spark, "sensor_readings", rows)
    )
    assert values(faults, "station_id", "fault", "high") == [
        (1, "stuck", 5.0),
        (3, "spike", 85.0),
    ]
