"""Shared DuckDB SQL fragments. All use the default as-of time."""

AS_OF_TIMESTAMP = "TIMESTAMPTZ '2025-05-10 12:00:00+00'"
WEEK_START = "TIMESTAMPTZ '2025-05-03 12:00:00+00'"
MONTH_START = "TIMESTAMPTZ '2025-04-10 12:00:00+00'"
YEAR_START = "TIMESTAMPTZ '2024-05-10 12:00:00+00'"

DETECTION_DATE = "(detected_at AT TIME ZONE 'UTC')::DATE"
DETECTION_HOUR = "hour(detected_at AT TIME ZONE 'UTC')::INT"
READING_DATE = "(read_at AT TIME ZONE 'UTC')::DATE"
READING_HOUR = "date_trunc('hour', read_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC'"

EARLIEST_FIRST = "ORDER BY detected_at, detection_id, ingested_at"
MOST_DETECTED_FIRST = "ORDER BY detection_count DESC, species_id NULLS LAST"
NEWEST_PAGE_FIRST = "ORDER BY fetched_at DESC, fetch_id DESC, page_no DESC"

RICHNESS = "count(DISTINCT [species_id])"

LATEST_DETECTIONS = """
SELECT * FROM detections
QUALIFY row_number() OVER (PARTITION BY station_id, detection_id ORDER BY ingested_at DESC) = 1
"""

SENSOR_DAYS = f"""
SELECT station_id, {READING_DATE} AS activity_date,
       avg(temperature) AS avg_temperature, avg(humidity) AS avg_humidity,
       avg(barometric_pressure) AS avg_pressure, avg(sound_pressure_level) AS avg_sound_level,
       avg(temperature * 9 / 5 + 32) AS avg_temp_f
FROM sensor_readings GROUP BY ALL HAVING count(temperature) > 0
"""

CHECKED_PAGES = """
SELECT *, CASE WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
               WHEN json_exists(doc, '$.errors') THEN 'errors'
               WHEN json_type(doc, '$.data') IS DISTINCT FROM 'OBJECT' THEN 'no_data'
               ELSE 'ok' END AS page_status
FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS doc, count(*) AS copies FROM raw_pages GROUP BY ALL)
"""


def good_pages_sql(kind: str) -> str:
    return (
        f"SELECT * FROM ({CHECKED_PAGES}) WHERE kind = '{kind}' AND page_status = 'ok'"
    )


def latest_pages_sql(kind: str) -> str:
    return f"{good_pages_sql(kind)} QUALIFY row_number() OVER (PARTITION BY station_id {NEWEST_PAGE_FIRST}) = 1"


def parse_timestamp_sql(expr: str) -> str:
    pattern = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN TRY_CAST({expr} AS TIMESTAMPTZ) END"


def hour_label(hour_expr: str) -> str:
    return f"strftime(TIMESTAMP '2000-01-01' + to_hours({hour_expr}), '%-I%p')"
