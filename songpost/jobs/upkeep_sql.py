"""DuckDB SQL equivalents of the `upkeep` jobs' results."""

from songpost.plans.shared_sql import DETECTION_DATE, LATEST_DETECTIONS, MONTH_START

COMPACT_DETECTIONS = f"""
SELECT latest.*, copies FROM ({LATEST_DETECTIONS}) AS latest
JOIN (SELECT station_id, detection_id, count(*) AS copies FROM detections GROUP BY ALL) USING (station_id, detection_id)
"""

MIGRATE_LEGACY_DETECTIONS = f"""
({LATEST_DETECTIONS})
UNION ALL BY NAME
SELECT DISTINCT * FROM legacy_detections ANTI JOIN detections USING (station_id, detection_id)
"""

STORE_AND_SCAN_RECENT = f"""
SELECT *, {DETECTION_DATE} AS activity_date FROM detections WHERE detected_at >= {MONTH_START}
"""

INCREMENTAL_DAILY_COUNTS = f"""
SELECT station_id, {DETECTION_DATE} AS activity_date, species_id, count(*) AS detection_count
FROM ({LATEST_DETECTIONS}) GROUP BY ALL
"""

BATCH_MISSING_IDS = """
SELECT batch_no, list(species_id ORDER BY species_id) AS species_ids, count(*)::INT AS id_count
FROM (
    SELECT species_id, ((row_number() OVER (ORDER BY species_id) - 1) // 100)::INT AS batch_no
    FROM (SELECT species_id FROM detections WHERE species_id IS NOT NULL EXCEPT SELECT species_id FROM species_meta)
) GROUP BY batch_no
"""
