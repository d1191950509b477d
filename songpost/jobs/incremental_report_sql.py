"""DuckDB reference SQL for the `incremental_report` job: the report, fully recomputed for each run."""

from datetime import datetime, timedelta

from songpost.defaults import MONTH_DAYS, WEEK_DAYS, YEAR_DAYS
from songpost.jobs.incremental_report import RUN_TIMES
from songpost.jobs.report_sql import REPORT_TABLES
from songpost.plans.shared_sql import (
    MONTH_START,
    AS_OF_TIMESTAMP,
    WEEK_START,
    YEAR_START,
)

_WINDOW_OFFSET_DAYS = {
    YEAR_START: YEAR_DAYS,
    MONTH_START: MONTH_DAYS,
    WEEK_START: WEEK_DAYS,
    AS_OF_TIMESTAMP: 0,
}


def rewrite_query_as_of(query: str, as_of: datetime, sees_all: bool) -> str:
    """Rewrite a report query to run at `as_of` on the latest row versions ingested by then (no cutoff if `sees_all`)."""
    for bound, days in _WINDOW_OFFSET_DAYS.items():
        query = query.replace(bound, f"'{as_of - timedelta(days=days)}'::TIMESTAMPTZ")
    ingestion_filter = "true" if sees_all else f"ingested_at <= TIMESTAMPTZ '{as_of}'"
    dedup_ctes = (
        f"""current_{name} AS MATERIALIZED (
            FROM {name} WHERE {ingestion_filter}
            QUALIFY row_number() OVER (PARTITION BY station_id, {key} ORDER BY ingested_at DESC) = 1)"""
        for name, key in (
            ("detections", "detection_id"),
            ("sensor_readings", "read_at"),
        )
    )
    return f"""WITH {", ".join(dedup_ctes)} FROM (
        WITH detections AS (FROM current_detections), sensor_readings AS (FROM current_sensor_readings)
        FROM ({query}))"""


_ALL_ROWS = " UNION ALL BY NAME ".join(
    f"SELECT '{name}' AS table_name, * FROM ({sql})"
    for name, sql in REPORT_TABLES.items()
)
_CHECKSUMS = f"""
SELECT table_name, station_id, count(*) AS row_count,
       sum(coalesce(detection_count, total_detections))::BIGINT AS detection_sum,
       sum(coalesce(species_richness, total_species))::BIGINT AS species_sum
FROM ({_ALL_ROWS}) GROUP BY table_name, station_id
"""

INCREMENTAL_STATION_REPORT = "\nUNION ALL\n".join(
    f"SELECT DATE '{as_of.date()}' AS run_date, * FROM ({rewrite_query_as_of(_CHECKSUMS, as_of, as_of == RUN_TIMES[-1])})"
    for as_of in RUN_TIMES
)
