"""Date and timestamp parsing, bucketing and formatting.

Calendar fields are derived from epoch time, so results do not depend on the session time zone.
"""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    date_format,
    date_from_unix_date,
    dayofyear,
    floor,
    format_string,
    least,
    lit,
    pmod,
    substring,
    timestamp_seconds,
    unix_seconds,
    when,
)

HOUR_SECONDS = 3_600
DAY_SECONDS = 86_400
WEEKS_PER_YEAR = 52

_ISO_DATE_PATTERN = r"\A\d{4}-\d\d-\d\d\z"
_ISO_TIMESTAMP_PATTERN = (
    r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)\z"
)


def in_utc(moment: datetime) -> datetime:
    """Convert `moment` to UTC. Naive datetimes are assumed to be in UTC already."""
    return moment.astimezone(UTC) if moment.tzinfo else moment.replace(tzinfo=UTC)


def epoch_micros(moment: datetime) -> int:
    return (in_utc(moment) - datetime.fromtimestamp(0, UTC)) // timedelta(
        microseconds=1
    )


def parse_instant(text: Column) -> Column:
    """Parse an ISO 8601 timestamp with seconds and `Z` or an offset, returning null for any other input."""
    return when(text.rlike(_ISO_TIMESTAMP_PATTERN), text.try_cast("timestamp"))


def parse_date(text: Column) -> Column:
    """Parse a `yyyy-MM-dd` date, returning null for invalid input."""
    return when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))


def parse_local_date(text: Column) -> Column:
    """Extract the date of an ISO 8601 timestamp at its own offset, returning null for invalid input."""
    return when(
        parse_instant(text).isNotNull(), substring(text, 1, 10).try_cast("date")
    )


def time_bucket(instant: Column | str, bucket_seconds: int) -> Column:
    """Return the index, counted from the epoch, of the fixed-width time bucket containing `instant`."""
    return floor(unix_seconds(instant) / bucket_seconds)


def utc_date(instant: Column | str) -> Column:
    return date_from_unix_date(time_bucket(instant, DAY_SECONDS))


def utc_hour(instant: Column | str) -> Column:
    return pmod(time_bucket(instant, HOUR_SECONDS), 24).cast("int")


def hour_start(instant: Column | str) -> Column:
    return timestamp_seconds(time_bucket(instant, HOUR_SECONDS) * HOUR_SECONDS)


def next_whole_second(instant: Column | str) -> Column:
    """Truncate to whole seconds and add one second."""
    return timestamp_seconds(unix_seconds(instant) + 1)


def week_of_year(date: Column | str) -> Column:
    """Return the week index (0 to 51), counting seven-day weeks from 1 January. Week 51 includes the remaining days."""
    return least(floor((dayofyear(date) - 1) / 7), lit(WEEKS_PER_YEAR - 1))


def year_month(date: Column | str) -> Column:
    """Format a date as year and month, e.g. `2025-03`."""
    return date_format(date, "yyyy-MM")


def format_long_date(date: Column | str) -> Column:
    """Format a date in long form, e.g. `March 05, 2025`, or return `N/A` for null."""
    return coalesce(date_format(date, "MMMM dd, yyyy"), lit("N/A"))


def date_range(start_date: Column | str, end_date: Column | str) -> Column:
    """Format a date range, e.g. `Mar 05, 2025 – May 08, 2025`."""
    return concat_ws(
        " – ", *(date_format(date, "MMM dd, yyyy") for date in (start_date, end_date))
    )


def iso_seconds(instant: Column) -> Column:
    """Format as ISO 8601 in UTC, e.g. `2025-05-08T06:30:41Z`, truncating fractional seconds."""
    minute = pmod(time_bucket(instant, 60), 60)
    second = pmod(unix_seconds(instant), 60)
    time_part = format_string("T%02d:%02d:%02dZ", utc_hour(instant), minute, second)
    return concat(utc_date(instant).cast("string"), time_part)
