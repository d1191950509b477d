"""DuckDB reference queries for the final output of the `species` streaming jobs."""

from songpost.plans.shared_sql import EARLIEST_FIRST

STREAM_TOP_SPECIES = """
SELECT station_id,
       (row_number() OVER (PARTITION BY station_id ORDER BY count(*) DESC, species_id NULLS LAST))::INT AS rank_no,
       species_id, count(*) AS detection_count, max(detected_at) AS latest_detected_at,
       (sum(count(*)) OVER (PARTITION BY station_id))::BIGINT AS total_detections,
       count(*) OVER (PARTITION BY station_id) AS total_species
FROM detections GROUP BY station_id, species_id QUALIFY rank_no <= 10
"""

STREAM_FIRST_SIGHTINGS = f"""
SELECT station_id, species_id, detected_at AS first_detected_at, detection_id, d.common_name,
       m.ebird_url IS NULL AS needs_meta
FROM detections AS d LEFT JOIN species_meta AS m USING (species_id) WHERE species_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY station_id, species_id {EARLIEST_FIRST}) = 1
"""
