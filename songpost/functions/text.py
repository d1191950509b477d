"""Text matching, number parsing and number formatting."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    call_function,
    coalesce,
    col,
    concat,
    format_number,
    initcap,
    length,
    lit,
    nullif,
    split,
    substring,
    transform,
    translate,
    when,
)

# Stricter than a cast, which would also accept `NaN`, `inf` and `6d`.
_NUMBER_PATTERN = r"\A\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*\z"


def null_if_empty(text: Column | str) -> Column:
    """Replace empty strings with null. Whitespace-only strings are preserved."""
    return nullif(text, lit(""))


def coalesce_text(text: Column | str, fallback: str = "") -> Column:
    """Replace nulls with `fallback`."""
    return coalesce(text, lit(fallback))


def truncate_text(text: Column, limit: int, ellipsis: str = "...") -> Column:
    """Truncate to at most `limit` code points, ending with `ellipsis` if truncated."""
    truncated = concat(substring(text, 1, limit - len(ellipsis)), lit(ellipsis))
    return when(length(text) > limit, truncated).otherwise(text)


def title_case(text: Column | str) -> Column:
    """Capitalise each sequence of letters, e.g. `Rain/Snow`; `initcap` alone only splits on spaces."""
    segments = split(text, r"(?<!\p{L})(?=\p{L})")
    return array_join(transform(segments, initcap), "")


def contains_term(columns: Sequence[str], term: str) -> Column:
    """Check whether any of the columns contains `term` as a case-insensitive literal substring."""
    escaped_term = "".join(
        char if char.isalnum() else rf"\x{{{ord(char):x}}}" for char in term
    )
    return reduce(
        operator.or_, (col(name).rlike(f"(?iu){escaped_term}") for name in columns)
    )


def parse_number(text: Column) -> Column:
    """Parse a decimal number as a double, returning null for invalid input."""
    return when(text.rlike(_NUMBER_PATTERN), text.try_cast("double"))


def format_fixed_point(number: Column, decimals: int) -> Column:
    """Format with `decimals` decimal places, using half-even rounding on the double's exact value."""
    return translate(format_number(number, decimals), ",", "")


def shortest(number: Column) -> Column:
    """Format with only as many decimal places as needed; whole numbers have none."""
    return call_function("format_number", number, lit("0." + "#" * 30))
