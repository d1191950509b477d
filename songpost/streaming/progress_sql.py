"""DuckDB SQL equivalent of the `progress` stream's final result."""

from songpost.plans.shared_sql import DETECTION_DATE, READING_HOUR

STREAM_WINDOW_CLOSURE = f"""
WITH stamped AS (
    SELECT 'detections' AS table_name, station_id, {DETECTION_DATE}::TIMESTAMP AT TIME ZONE 'UTC' AS window_start,
           ingested_at
    FROM detections
    UNION ALL SELECT 'sensor_readings', station_id, {READING_HOUR}, ingested_at FROM sensor_readings
), judged AS (
    SELECT *, min(ingested_at) OVER (PARTITION BY table_name, station_id ORDER BY epoch_us(window_start)
                                     RANGE BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS closed_at
    FROM stamped
)
SELECT table_name, station_id, window_start, count(*) AS row_count, closed_at,
       count(*) FILTER (ingested_at > closed_at) AS late_rows
FROM judged GROUP BY ALL
"""
