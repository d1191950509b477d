"""DuckDB SQL equivalent of the `retention` job's result."""

from songpost.plans.shared_sql import DETECTION_DATE, READING_DATE

_SERIES = (
    ("detections", "detection_id", DETECTION_DATE),
    ("sensor_readings", "read_at", READING_DATE),
)
_RETAINED_VERSIONS = {
    3: "ingested_at < TIMESTAMPTZ '2025-05-08 12:00:00+00'",
    4: "true",
}

EXPIRE_TABLE_VERSIONS = "UNION ALL".join(
    f"""
    SELECT '{table}' AS table_name, {version_no} AS version_no, station_id, {date_expr} AS activity_date,
           count(*) AS row_count, max(ingested_at) AS latest_ingested_at
    FROM (
        FROM {table} WHERE {ingestion_filter}
        QUALIFY row_number() OVER (PARTITION BY station_id, {key} ORDER BY ingested_at DESC) = 1
    ) GROUP BY station_id, activity_date
    """
    for table, key, date_expr in _SERIES
    for version_no, ingestion_filter in _RETAINED_VERSIONS.items()
)
