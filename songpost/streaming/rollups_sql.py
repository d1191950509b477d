"""DuckDB reference queries for the final output of the `rollups` streaming jobs."""

from songpost.plans.environment_sql import ENVIRONMENT_HOURLY
from songpost.plans.shared_sql import DETECTION_DATE, RICHNESS, SENSOR_DAYS

STREAM_DAILY_COUNTS = f"""
SELECT station_id, activity_date, species_id, common_name, count(*) AS detection_count,
       (sum(count(*)) OVER (PARTITION BY station_id, activity_date))::BIGINT AS daily_total
FROM (SELECT *, {DETECTION_DATE} AS activity_date FROM detections)
GROUP BY station_id, activity_date, species_id, common_name
"""

STREAM_ENVIRONMENT_HOURLY = ENVIRONMENT_HOURLY

STREAM_ENVIRONMENT_ACTIVITY = f"""
SELECT station_id, activity_date, avg_temp_f, avg_humidity, avg_pressure,
       coalesce(heard, 0) AS detection_count, coalesce(richness, 0) AS species_richness
FROM ({SENSOR_DAYS}) LEFT JOIN (
    SELECT station_id, {DETECTION_DATE} AS activity_date, count(*) AS heard, {RICHNESS} AS richness
    FROM detections GROUP BY ALL
) USING (station_id, activity_date)
"""
