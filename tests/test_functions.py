from datetime import UTC, date, datetime, timedelta, timezone

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import array, col, explode, lit, struct

from songpost.functions import labels, text, times, units
from tests.builders import at

few_examples = settings(max_examples=8, deadline=None, derandomize=True, database=None)
naive_datetimes = st.datetimes(datetime(1900, 1, 1), datetime(2400, 1, 1))
offset_minutes = st.integers(-720, 840)


def apply(spark, column_fn, inputs: list, data_type: str = "string") -> list:
    df = spark.range(1).select(
        explode(lit(inputs).cast(f"array<{data_type}>")).alias("value")
    )
    return df.select(column_fn(col("value"))).toArrow().column(0).to_pylist()


def test_offset_timestamp_converts_to_utc_date_and_hour(spark):
    timestamps = ["2026-02-18T20:30:00-05:00"]
    assert apply(
        spark, lambda value: times.utc_date(times.parse_instant(value)), timestamps
    ) == [date(2026, 2, 19)]
    assert apply(
        spark, lambda value: times.utc_hour(times.parse_instant(value)), timestamps
    ) == [1]
    assert apply(
        spark,
        lambda value: times.format_long_date(times.parse_local_date(value)),
        timestamps,
    ) == ["February 18, 2026"]


def test_incomplete_or_invalid_iso_timestamps_parse_to_null(spark):
    invalid_timestamps = [
        *(
            None,
            "",
            "now",
            "2025-05-09",
            "2025-05-09T10:00Z",
            "2025-05-09T10:00:00",
            "2025-05-09 10:00:00Z",
        ),
        *(
            "2025-05-09T10:00:00Z\n",
            "2025-02-30T10:00:00Z",
            "2025-05-09T25:00:00Z",
            "2025-05-09T10:00:00 UTC",
        ),
    ]
    assert set(apply(spark, times.parse_instant, invalid_timestamps)) == {None}
    assert set(
        apply(
            spark,
            lambda value: times.format_long_date(times.parse_local_date(value)),
            invalid_timestamps,
        )
    ) == {"N/A"}


def test_parse_date_accepts_only_valid_iso_dates(spark):
    inputs = ["2024-02-29", "2025-02-29", "2025-5-9", "2025", "2025-05-09T00:00:00Z"]
    assert apply(spark, times.parse_date, inputs) == [
        date(2024, 2, 29),
        None,
        None,
        None,
        None,
    ]


@few_examples
@given(st.lists(st.tuples(naive_datetimes, offset_minutes), min_size=30))
def test_calendar_fields_match_python(spark, cases):
    timestamps = [
        dt.replace(tzinfo=timezone(timedelta(minutes=offset))) for dt, offset in cases
    ]

    def extract_fields(value):
        instant = times.parse_instant(value)
        extractors = (
            times.utc_date,
            times.utc_hour,
            times.hour_start,
            times.iso_seconds,
        )
        return struct(instant, *(extract(instant) for extract in extractors))

    expected = [
        [
            utc,
            utc.date(),
            utc.hour,
            utc.replace(minute=0, second=0, microsecond=0),
            f"{utc:%Y-%m-%dT%H:%M:%SZ}",
        ]
        for utc in (dt.astimezone(UTC) for dt in timestamps)
    ]
    assert [
        list(row.values())
        for row in apply(spark, extract_fields, [dt.isoformat() for dt in timestamps])
    ] == expected


def test_naive_datetime_is_treated_as_utc():
    assert times.in_utc(datetime(2025, 5, 10, 12)) == at("2025-05-10T12:00")


def test_last_week_of_year_includes_remaining_days(spark):
    days = ["2024-01-07", "2024-01-08", "2024-12-22", "2024-12-23", "2024-12-31"]
    assert apply(spark, times.week_of_year, days, "date") == [0, 1, 50, 51, 51]


@few_examples
@given(st.lists(st.integers(-40_000, 40_000).map(lambda n: n / 20), min_size=40))
def test_fixed_point_formatting_matches_python(spark, numbers):
    numbers = [*numbers, 2.5, 3.5, 0.15, 0.05, -0.3, -0.04]
    formatted = apply(
        spark,
        lambda value: array(
            text.format_fixed_point(value, 0), text.format_fixed_point(value, 1)
        ),
        numbers,
        "double",
    )
    assert formatted == [[f"{number:.0f}", f"{number:.1f}"] for number in numbers]


def test_shortest_omits_trailing_decimal_zeros(spark):
    formatted = apply(
        spark, text.shortest, [64.0, 64.25, 0.1 + 0.2, 1200.0, None], "double"
    )
    assert formatted == ["64", "64.25", "0.30000000000000004", "1200", None]


def test_parse_number_accepts_only_decimal_numbers(spark):
    inputs = ["6", "6.5", " 7 ", "1e1", "NaN", "inf", "6d", "0x10", ""]
    assert apply(spark, text.parse_number, inputs) == [
        6,
        6.5,
        7,
        10,
        None,
        None,
        None,
        None,
        None,
    ]


def test_title_case_matches_python(spark):
    phrases = ["rain/SNOW", "light  rain", "o'clock", "2nd éclair", "", " x"]
    assert apply(spark, text.title_case, phrases) == [
        phrase.title() for phrase in phrases
    ]


def test_truncate_text_counts_code_points(spark):
    emoji = "\U0001f426"
    truncated = apply(
        spark, lambda value: text.truncate_text(value, 150), [emoji * 150, emoji * 151]
    )
    assert truncated == [emoji * 150, emoji * 147 + "..."]


@pytest.mark.parametrize(
    ("term", "hits"),
    [("ÄR", [1, 0, 0]), ("a.b", [0, 1, 0]), (r"\E(", [0, 0, 1]), ("", [1, 1, 1])],
)
def test_search_term_is_literal_and_case_insensitive(spark, term, hits):
    assert (
        apply(
            spark,
            lambda _: text.contains_term(["value"], term),
            ["Bär axb", "A.B", r"x\e("],
        )
        == hits
    )


def test_converts_kelvin_to_fahrenheit(spark):
    assert apply(
        spark, units.kelvin_to_fahrenheit, [273.15, 373.15], "double"
    ) == pytest.approx([32, 212])


def test_hour_and_month_labels(spark):
    assert apply(spark, labels.hour_label, [0, 11, 12, 23], "int") == [
        "12AM",
        "11AM",
        "12PM",
        "11PM",
    ]
    assert apply(spark, labels.week_month_label, [0, 1, 47, 2**40], "long") == [
        "Jan",
        "",
        "Dec",
        "",
    ]


def test_certainty_label_raises_on_unknown_grade(spark):
    assert apply(spark, labels.certainty_label, ["very_likely", None]) == [
        "Very Likely",
        None,
    ]
    with pytest.raises(SparkRuntimeException, match="unknown certainty grade: maybe"):
        spark.range(1).select(labels.certainty_label(lit("maybe"))).collect()
