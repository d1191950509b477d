"""Display labels for reports, maps and listings."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    create_map,
    format_string,
    lit,
    raise_error,
    try_element_at,
    when,
)

from songpost.functions.text import format_fixed_point, coalesce_text
from songpost.functions.units import celsius_to_fahrenheit

# Display names of the certainty grades.
CERTAINTY_LABELS = {
    "almost_certain": "Almost Certain",
    "very_likely": "Very Likely",
    "uncertain": "Uncertain",
    "unlikely": "Unlikely",
}

# Month labels for axis ticks, keyed by week of year.
MONTH_TICKS = {
    0: "Jan",
    4: "Feb",
    8: "Mar",
    13: "Apr",
    17: "May",
    21: "Jun",
    26: "Jul",
    30: "Aug",
    34: "Sep",
    39: "Oct",
    43: "Nov",
    47: "Dec",
}


def map_values(key: Column, mapping: Mapping) -> Column:
    """Look up `key` in `mapping`, returning null if it is missing."""
    return try_element_at(
        create_map(*(lit(item) for entry in mapping.items() for item in entry)), key
    )


def certainty_label(grade: Column) -> Column:
    """Return the display name of a grade. Nulls are preserved, and an unknown grade fails the query."""
    unknown_grade_error = raise_error(concat(lit("unknown certainty grade: "), grade))
    return when(
        grade.isNotNull(),
        coalesce(map_values(grade, CERTAINTY_LABELS), unknown_grade_error),
    )


def week_month_label(week_no: Column) -> Column:
    """Return the label of the month that starts around this week, or an empty string for other weeks."""
    return coalesce_text(map_values(week_no, MONTH_TICKS))


def hour_label(hour: Column) -> Column:
    """Format an hour on the 12-hour clock, from `12AM` to `11PM`."""
    return concat(
        ((hour + 11) % 12 + 1).cast("string"), when(hour < 12, "AM").otherwise("PM")
    )


def format_temperature(celsius: Column, decimals: int) -> Column:
    """Format a temperature in Fahrenheit and Celsius, e.g. `68°F (20°C)`."""
    fahrenheit = celsius_to_fahrenheit(celsius)
    return concat(
        format_fixed_point(fahrenheit, decimals),
        lit("°F ("),
        format_fixed_point(celsius, decimals),
        lit("°C)"),
    )


def format_arrival_line(
    common_name: Column | str, scientific_name: Column | str, count: Column
) -> Column:
    """Format a Markdown list item for a newly arrived species."""
    names = (coalesce_text(name, "None") for name in (common_name, scientific_name))
    noun = when(count == 1, "detection").otherwise("detections")
    return format_string("- **%s** (*%s*) — %d %s", *names, count, noun)


def format_occurrence_popup(
    family: Column | str, species: Column | str, collected_date: Column | str
) -> Column:
    """Format the popup HTML for a map point. Values are not escaped."""
    values = (coalesce_text(value, "NA") for value in (family, species, collected_date))
    return format_string("Family: %s <br> Species: %s <br> Date Collected: %s", *values)
