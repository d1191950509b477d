"""DuckDB SQL equivalents of the `activity` queries."""

from songpost.plans.shared_sql import (
    DETECTION_DATE,
    DETECTION_HOUR,
    LATEST_DETECTIONS,
    MONTH_START,
    MOST_DETECTED_FIRST,
    RICHNESS,
    YEAR_START,
    hour_label,
    parse_timestamp_sql,
)


def _format_long_date(expr: str) -> str:
    return f"if({parse_timestamp_sql(expr)} IS NULL, 'N/A', strftime(TRY_CAST(left({expr}, 10) AS DATE), '%B %d, %Y'))"


STATION_TOTALS = f"""
SELECT station_id, coalesce(heard, counts.detections) AS total_detections,
       coalesce(richness, counts.species) AS total_species,
       {_format_long_date("earliest_detection_at")} AS first_detection,
       {_format_long_date("latest_detection_at")} AS latest_detection
FROM station_overviews
LEFT JOIN (SELECT station_id, count(*) AS heard, {RICHNESS} AS richness FROM detections GROUP BY ALL) USING (station_id)
"""

DAILY_DETECTION_COUNTS = f"""
SELECT station_id, activity_date, species_id, common_name, dayofyear(activity_date) AS day_of_year,
       (sum(count(*)) OVER (PARTITION BY station_id, activity_date))::BIGINT AS daily_total, count(*) AS detection_count
FROM (SELECT *, {DETECTION_DATE} AS activity_date FROM detections WHERE detected_at >= {YEAR_START})
GROUP BY station_id, activity_date, species_id, common_name
"""

DAILY_ACTIVITY = f"""
SELECT station_id, {DETECTION_DATE} AS activity_date, count(*) AS detection_count, {RICHNESS} AS species_richness
FROM detections WHERE detected_at >= {MONTH_START} GROUP BY ALL
"""

MONTHLY_VOLUME = f"""
SELECT station_id, strftime({DETECTION_DATE}, '%Y-%m') AS year_month,
       count(*) AS detection_count, {RICHNESS} AS species_richness
FROM detections WHERE detected_at >= {YEAR_START} GROUP BY ALL
"""

TIME_OF_DAY_COUNTS = f"""
SELECT station_id, species_id, common_name, {DETECTION_HOUR} AS hour_of_day,
       (sum(count(*)) OVER (PARTITION BY station_id, species_id))::BIGINT AS total_count, count(*) AS detection_count
FROM detections GROUP BY 1, 2, 3, 4
"""

HOURLY_ACTIVITY = f"""
SELECT station_id, {DETECTION_HOUR} AS hour_of_day, {hour_label(DETECTION_HOUR)} AS hour_label,
       count(*) AS detection_count
FROM detections GROUP BY ALL
"""

TOP_SPECIES_BY_HOUR = f"""
WITH names AS (
    SELECT station_id, common_name,
           (row_number() OVER (PARTITION BY station_id ORDER BY count(*) DESC, common_name NULLS LAST))::INT AS rank_no
    FROM detections GROUP BY station_id, common_name
)
SELECT station_id, common_name, species_id, {DETECTION_HOUR} AS hour_of_day, rank_no, count(*) AS detection_count
FROM detections JOIN names USING (station_id, common_name) WHERE rank_no <= 15 GROUP BY ALL
"""

LOCAL_HOURS = """
SELECT station_id, species_id, hour(detected_at AT TIME ZONE coalesce(time_zone, 'UTC'))::INT AS local_hour
FROM detections
LEFT JOIN (SELECT * FROM station_overviews WHERE time_zone IN (SELECT name FROM pg_timezone_names())) USING (station_id)
"""

LOCAL_HOURLY_ACTIVITY = f"""
SELECT species_id, local_hour, {hour_label("local_hour")} AS hour_label,
       count(*) AS detection_count, count(DISTINCT station_id) AS stations
FROM ({LOCAL_HOURS}) GROUP BY ALL
"""

_SPECIES_DAYS = f"""
SELECT station_id, species_id, {DETECTION_DATE} AS day, count(*) AS heard FROM detections GROUP BY ALL
"""

NEW_ARRIVALS_HISTORY = f"""
SELECT station_id, species_id, day AS arrival_date, previous_date, (day - previous_date)::INT AS days_away,
       heard AS detection_count
FROM (
    SELECT *, lag(day) OVER (PARTITION BY station_id, species_id ORDER BY day) AS previous_date FROM ({_SPECIES_DAYS})
)
WHERE previous_date IS NULL OR day - previous_date > 30
"""

WEEKLY_TOP_HISTORY = f"""
WITH days AS ({_SPECIES_DAYS}), weeks AS (
    SELECT station_id, report_date, species_id, sum(heard)::BIGINT AS detection_count
    FROM days JOIN (SELECT DISTINCT station_id, day AS report_date FROM days) USING (station_id)
    WHERE day BETWEEN report_date - 6 AND report_date GROUP BY ALL
)
SELECT station_id, report_date,
       (row_number() OVER (PARTITION BY station_id, report_date {MOST_DETECTED_FIRST}))::INT AS rank_no,
       species_id, detection_count,
       (sum(detection_count) OVER (PARTITION BY station_id, report_date))::BIGINT AS week_total
FROM weeks QUALIFY rank_no <= 10
"""

SPECIES_VISITS = f"""
WITH marked AS (
    SELECT *, epoch_us(detected_at) - lag(epoch_us(detected_at))
              OVER (PARTITION BY station_id, species_id ORDER BY detected_at) > 300000000 AS after_pause
    FROM ({LATEST_DETECTIONS})
),
numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY station_id, species_id ORDER BY detected_at) AS visit
    FROM marked
)
SELECT station_id, species_id, min(detected_at) AS visit_start, max(detected_at) AS visit_end,
       count(*) AS detection_count, max(confidence) AS best_confidence
FROM numbered GROUP BY station_id, species_id, visit
"""

SPECIES_COOCCURRENCE = f"""
WITH heard AS (
    SELECT DISTINCT station_id, date_trunc('hour', detected_at AT TIME ZONE 'UTC') AS hour_start, species_id
    FROM ({LATEST_DETECTIONS}) WHERE species_id IS NOT NULL
),
counted AS (SELECT *, count(*) OVER (PARTITION BY species_id) AS total FROM heard)
SELECT a.species_id AS species_a, b.species_id AS species_b, count(*) AS hours_together,
       count(DISTINCT station_id) AS stations, a.total AS hours_a, b.total AS hours_b,
       count(*) * (SELECT count(DISTINCT (station_id, hour_start)) FROM heard) / (a.total * b.total) AS lift
FROM counted AS a JOIN counted AS b USING (station_id, hour_start)
WHERE a.species_id < b.species_id GROUP BY a.species_id, b.species_id, a.total, b.total
"""

NEAREST_CONFIRMING_STATION = f"""
WITH sightings AS (
    SELECT station_id, species_id, {DETECTION_DATE} AS activity_date, count(*) AS detection_count,
           any_value(radians(coords.lat)) AS lat, any_value(radians(coords.lon)) AS lon
    FROM ({LATEST_DETECTIONS})
    LEFT JOIN (FROM station_overviews WHERE abs(coords.lat) <= 90 AND abs(coords.lon) <= 180) USING (station_id)
    WHERE species_id IS NOT NULL GROUP BY ALL
), pairs AS (
    SELECT a.*, b.station_id AS other_id,
           sin((a.lat - b.lat) / 2) ** 2 + cos(a.lat) * cos(b.lat) * sin((a.lon - b.lon) / 2) ** 2 AS haversine
    FROM sightings a LEFT JOIN sightings b
      ON a.species_id = b.species_id AND a.activity_date = b.activity_date AND a.station_id != b.station_id
)
SELECT station_id, species_id, activity_date, detection_count, count(other_id) AS other_stations,
       first(other_id ORDER BY haversine, other_id) FILTER (haversine IS NOT NULL) AS nearest_station_id,
       2 * 6371 * asin(sqrt(if(min(haversine) > 1, 1, min(haversine)))) AS distance_km
FROM pairs GROUP BY station_id, species_id, activity_date, detection_count
"""
