"""DuckDB reference SQL for the `catch_up` job: the sync queries, applied once per daily run."""

from datetime import timedelta

from songpost.defaults import WEEK_DAYS
from songpost.jobs import responses_sql, sync_sql
from songpost.jobs.catch_up import LAST_THREE_DAYS
from songpost.plans.environment_sql import CURRENT_CONDITIONS
from songpost.plans.shared_sql import (
    AS_OF_TIMESTAMP,
    RICHNESS,
    WEEK_START,
    good_pages_sql,
)

_STORED_TABLES = (
    "detections",
    "sensor_readings",
    "species_meta",
    "species_probabilities",
)
_RUN_TIMESTAMPS = [f"TIMESTAMPTZ '{as_of}'" for as_of in LAST_THREE_DAYS]


def _build_run_ctes(run_no: int) -> str:
    """Build a run's output CTEs, `NAME_<run_no>`. Unsuffixed table names refer to the previous run's output."""
    run_timestamp = _RUN_TIMESTAMPS[run_no - 1]
    week_start = (
        f"TIMESTAMPTZ '{LAST_THREE_DAYS[run_no - 1] - timedelta(days=WEEK_DAYS)}'"
    )
    pages_cte = f"""raw_pages AS (
        SELECT * EXCLUDE (run) FROM arrivals
        WHERE run = {run_no} OR run < {run_no} AND kind NOT IN ('detections', 'environment')
    )"""
    previous_ctes = ", ".join(
        f"{name} AS (FROM {name}_{run_no - 1})" for name in _STORED_TABLES
    )

    def build_step_sql(query: str) -> str:
        run_sql = query.replace(AS_OF_TIMESTAMP, run_timestamp).replace(
            WEEK_START, week_start
        )
        return f"MATERIALIZED (WITH {pages_cte}, {previous_ctes}, station_overviews AS (FROM overviews_{run_no}) FROM ({run_sql}))"

    return f"""
    overviews_{run_no} AS MATERIALIZED (
        WITH {pages_cte} FROM ({responses_sql.OVERVIEW_RECORDS}) JOIN (
            SELECT station_id, max(fetched_at) AS overview_fetched_at FROM ({good_pages_sql("overview")})
            WHERE json_type(doc, '$.data.station') = 'OBJECT' GROUP BY station_id
        ) USING (station_id)
    ),
    weather_{run_no} AS {build_step_sql(CURRENT_CONDITIONS)},
    detections_{run_no} AS {build_step_sql(sync_sql.SYNC_DETECTIONS)},
    sensor_readings_{run_no} AS {build_step_sql(sync_sql.SYNC_ENVIRONMENT)},
    species_meta_{run_no} AS {build_step_sql(sync_sql.sync_species_meta_sql(f"detections_{run_no}"))},
    species_probabilities_{run_no} AS {build_step_sql(sync_sql.REFRESH_PROBABILITIES)},
    stations_{run_no} AS (
        SELECT ({run_timestamp} AT TIME ZONE 'UTC')::DATE AS run_date, station_id, overview_fetched_at, weather_line,
               coalesce(total, 0) AS total_detections, coalesce(richness, 0) AS total_species, latest_detected_at,
               coalesce(in_week, 0) AS week_detections, coalesce(undescribed, 0) AS species_without_meta,
               coalesce(readings, 0) AS sensor_rows, latest_read_at, coalesce(modelled_weeks, 0) AS probability_rows
        FROM overviews_{run_no} JOIN weather_{run_no} USING (station_id)
        FULL JOIN (
            SELECT station_id, count(*) AS total, {RICHNESS} AS richness, max(detected_at) AS latest_detected_at,
                   count(*) FILTER (detected_at >= {week_start}) AS in_week,
                   count(DISTINCT species_id)
                       FILTER (species_id NOT IN (SELECT species_id FROM species_meta_{run_no})) AS undescribed
            FROM detections_{run_no} GROUP BY station_id
        ) USING (station_id)
        FULL JOIN (
            SELECT station_id, count(*) AS readings, max(read_at) AS latest_read_at
            FROM sensor_readings_{run_no} GROUP BY station_id
        ) USING (station_id)
        LEFT JOIN (
            SELECT station_id, count(*) AS modelled_weeks FROM species_probabilities_{run_no} GROUP BY station_id
        ) USING (station_id)
    )"""


CATCH_UP_DAILY_RUNS = f"""
WITH arrivals AS MATERIALIZED (
    SELECT *, CASE WHEN max(fetched_at) OVER landed <= {_RUN_TIMESTAMPS[0]} THEN 1
                   WHEN max(fetched_at) OVER landed <= {_RUN_TIMESTAMPS[1]} THEN 2 ELSE 3 END AS run
    FROM raw_pages WINDOW landed AS (PARTITION BY station_id, kind, fetch_id)
),
{", ".join(f"{name}_0 AS (FROM {name})" for name in _STORED_TABLES)},
{_build_run_ctes(1)}, {_build_run_ctes(2)}, {_build_run_ctes(3)}
FROM stations_1 UNION ALL FROM stations_2 UNION ALL FROM stations_3
"""
