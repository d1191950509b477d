"""Default parameters shared by several queries."""

from datetime import UTC, datetime

# The library never reads the wall clock, so runs are reproducible. This is the default
# as-of time for library calls; the CLI passes the current time instead.
AS_OF = datetime(2025, 5, 10, 12, tzinfo=UTC)

# Lengths of the report's trailing windows.
WEEK_DAYS = 7
MONTH_DAYS = 30
YEAR_DAYS = 365

PAGE_SIZE = 10

# Default grouping key (`by`) for operators. `by=()` treats the whole network as one station.
PER_STATION = ("station_id",)
