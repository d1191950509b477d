"""DuckDB SQL equivalents of the `upkeep` queries."""

from songpost.jobs.responses_sql import (
    DECODE_DETECTIONS,
    DECODE_TOP_SPECIES,
    REPORTED_DAYS,
)
from songpost.plans.shared_sql import (
    CHECKED_PAGES,
    DETECTION_DATE,
    READING_HOUR,
    parse_timestamp_sql,
    latest_pages_sql,
)

DETECTION_HIGH_WATER_MARKS = (
    "SELECT station_id, max(detected_at) AS mark FROM detections GROUP BY ALL"
)
STATION_START_TIMES = f"SELECT station_id, {parse_timestamp_sql('earliest_detection_at')} AS started FROM station_overviews"

HIGH_WATER_MARK = """
SELECT 'detections' AS table_name, station_id, max(detected_at) AS latest_at, count(*) AS row_count
FROM detections GROUP BY station_id
UNION ALL
SELECT 'sensor_readings', station_id, max(read_at), count(*) FROM sensor_readings GROUP BY station_id
"""

NEXT_FETCH_PERIOD = """
SELECT station_id, strftime((max(read_at) AT TIME ZONE 'UTC') + INTERVAL 1 SECOND, '%Y-%m-%dT%H:%M:%SZ') AS period_from,
       CASE WHEN count(read_at) > 0 THEN '2025-05-10T12:00:00Z' END AS period_to
FROM (SELECT station_id, read_at FROM sensor_readings UNION ALL SELECT station_id, NULL FROM station_overviews)
GROUP BY station_id
"""

INCREMENTAL_CUT_AUDIT = f"""
WITH classified AS (
    SELECT station_id,
           CASE WHEN detection_id IS NULL OR detected_at IS NULL THEN 'unusable'
                WHEN detected_at < started THEN 'before_start'
                WHEN mark IS NULL OR detected_at > mark THEN 'taken'
                WHEN known THEN 'already_stored' ELSE 'lost_late' END AS verdict
    FROM ({DECODE_DETECTIONS})
    LEFT JOIN ({DETECTION_HIGH_WATER_MARKS}) USING (station_id) LEFT JOIN ({STATION_START_TIMES}) USING (station_id)
    LEFT JOIN (SELECT DISTINCT station_id, detection_id, true AS known FROM detections) USING (station_id, detection_id)
)
SELECT station_id, count(*) AS nodes, count(*) FILTER (verdict = 'unusable') AS unusable,
       count(*) FILTER (verdict = 'before_start') AS before_start, count(*) FILTER (verdict = 'taken') AS taken,
       count(*) FILTER (verdict = 'already_stored') AS already_stored,
       count(*) FILTER (verdict = 'lost_late') AS lost_late
FROM classified GROUP BY station_id
"""

STALE_SPECIES = """
SELECT species_id, 'missing' AS reason, count(*) AS detection_count
FROM detections ANTI JOIN species_meta USING (species_id) WHERE species_id IS NOT NULL GROUP BY species_id
UNION ALL
SELECT species_id, 'no_link', count(detection_id)
FROM species_meta LEFT JOIN detections USING (species_id) WHERE species_meta.ebird_url IS NULL GROUP BY species_id
"""

BACKFILL_SPECIES_DETAILS = """
SELECT detection_id, station_id, detected_at, d.species_id, d.common_name, d.scientific_name,
       coalesce(d.ebird_url, m.ebird_url) AS ebird_url, coalesce(d.image_url, m.image_url) AS image_url,
       coalesce(d.thumbnail_url, m.thumbnail_url) AS thumbnail_url, coalesce(d.color, m.color) AS color,
       coalesce(d.wikipedia_summary, m.wikipedia_summary) AS wikipedia_summary, m.species_id IS NOT NULL AS has_meta
FROM detections AS d LEFT JOIN species_meta AS m ON d.species_id = m.species_id
"""

RECONCILE_DAILY_COUNTS = f"""
WITH reported AS (
    SELECT station_id, activity_date, sum(coalesce(daily_total, 0))::BIGINT AS reported_count
    FROM ({REPORTED_DAYS}) SEMI JOIN ({latest_pages_sql("daily_counts")}) USING (fetch_id, page_no)
    WHERE activity_date IS NOT NULL GROUP BY ALL
), kept AS (
    SELECT station_id, {DETECTION_DATE} AS activity_date, count(DISTINCT detection_id) AS ids
    FROM detections GROUP BY ALL
)
SELECT reported.*, coalesce(ids, 0) AS stored_count, coalesce(ids, 0) - reported_count AS difference
FROM reported LEFT JOIN kept USING (station_id, activity_date)
"""

TOP_SPECIES_FEED_COVERAGE = f"""
WITH feed AS (
    SELECT DISTINCT station_id, species_id, true AS listed
    FROM ({DECODE_TOP_SPECIES}) SEMI JOIN ({latest_pages_sql("top_species")}) USING (fetch_id, page_no)
)
SELECT station_id, count(DISTINCT species_id) AS detected_species,
       count(DISTINCT species_id) FILTER (listed) AS listed_species,
       count(DISTINCT species_id) FILTER (listed IS NULL) AS unlisted_species,
       count(DISTINCT species_id) FILTER (listed IS NULL AND known IS NULL) AS unlisted_without_meta,
       count(listed) / count(*) AS listed_share
FROM detections LEFT JOIN feed USING (station_id, species_id)
LEFT JOIN (SELECT species_id, true AS known FROM species_meta) USING (species_id)
WHERE species_id IS NOT NULL GROUP BY station_id
"""

SPECIES_NAME_CONFLICTS = """
WITH named AS (SELECT * FROM detections WHERE species_id IS NOT NULL AND common_name IS NOT NULL)
SELECT species_id, common_name, count(*) AS detection_count, min(detected_at) AS first_detected_at,
       max(detected_at) AS latest_detected_at, names_of_id, ids_of_name
FROM named
JOIN (SELECT species_id, count(DISTINCT common_name) AS names_of_id FROM named GROUP BY ALL) USING (species_id)
JOIN (SELECT common_name, count(DISTINCT species_id) AS ids_of_name FROM named GROUP BY ALL) USING (common_name)
WHERE names_of_id > 1 OR ids_of_name > 1 GROUP BY ALL
"""

INGESTION_LAG = """
SELECT station_id, count(*) AS detections, count(*) FILTER (versions > 1) AS corrected,
       count(*) FILTER (hours > 24) AS later_than_1d, count(*) FILTER (hours > 72) AS later_than_3d,
       count(*) FILTER (hours > 168) AS later_than_7d, max(hours) AS max_lag_hours
FROM (
    SELECT station_id, count(DISTINCT ingested_at) AS versions,
           first(epoch_us(ingested_at) - epoch_us(detected_at) ORDER BY ingested_at) / 3600e6 AS hours
    FROM detections GROUP BY station_id, detection_id
) GROUP BY station_id
"""

SENSOR_FAULTS = f"""
SELECT station_id, {READING_HOUR} AS hour_start, measure_name,
       CASE WHEN count(DISTINCT v) = 1 AND floor(epoch(max(read_at))) - floor(epoch(min(read_at))) >= 300 THEN 'stuck'
            WHEN max(v) - min(v) > if(measure_name = 'humidity', 50, 15) THEN 'spike' END AS fault,
       min(v) AS low, max(v) AS high
FROM sensor_readings UNPIVOT (v FOR measure_name IN (temperature, humidity, barometric_pressure))
GROUP BY 1, 2, 3 HAVING fault IS NOT NULL
"""

FEED_FIELD_AUDIT = f"""
WITH RECURSIVE found AS (
    SELECT kind, fetch_id, page_no, fetched_at, NULL::VARCHAR AS field_path, doc -> 'data' AS item
    FROM ({CHECKED_PAGES}) WHERE page_status = 'ok'
    UNION ALL
    SELECT kind, fetch_id, page_no, fetched_at, unnest(
        CASE WHEN json_type(item) = 'ARRAY' THEN [{{p: field_path || '[]', v: v}} FOR v IN json_extract(item, '$[*]')]
             ELSE [{{p: concat_ws('.', field_path, names[i]), v: members[i]}} FOR i IN range(1, len(names) + 1)
                   IF NOT list_contains(names[i + 1:], names[i])] END, recursive := true)
    FROM (SELECT *, json_keys(item) AS names, json_extract(item, '$.*') AS members FROM found)
)
SELECT kind, field_path,
       CASE WHEN coalesce(json_type(item), 'NULL') IN ('OBJECT', 'ARRAY', 'BOOLEAN', 'NULL')
            THEN lower(coalesce(json_type(item), 'NULL'))
            WHEN json_type(item) = 'VARCHAR' THEN 'string' ELSE 'number' END AS json_type,
       count(*) AS value_count, count(DISTINCT (fetch_id, page_no)) AS page_count,
       min(fetched_at) AS first_seen_at, max(fetched_at) AS last_seen_at
FROM found WHERE field_path IS NOT NULL GROUP BY ALL
"""
