"""DuckDB SQL equivalents of the `sync` jobs' first-run results."""

from songpost import schemas
from songpost.jobs import responses_sql as decoded
from songpost.jobs.landing_sql import page_acceptance_sql
from songpost.plans.shared_sql import (
    LATEST_DETECTIONS,
    NEWEST_PAGE_FIRST,
    AS_OF_TIMESTAMP,
    WEEK_START,
    latest_pages_sql,
)
from songpost.plans.upkeep_sql import DETECTION_HIGH_WATER_MARKS, STATION_START_TIMES

LANDED_PAGES = "SELECT DISTINCT fetch_id, page_no, fetched_at FROM raw_pages"
_ACCEPTED_PAGES = f"SELECT fetch_id, page_no, fetched_at FROM ({page_acceptance_sql()}) WHERE accepted"


def incoming_detections_sql(pages_sql: str, condition: str) -> str:
    return f"""
    SELECT {", ".join(schemas.DETECTIONS.names[:-1])}, fetched_at AS ingested_at
    FROM ({decoded.DECODE_DETECTIONS}) JOIN ({pages_sql}) USING (fetch_id, page_no)
    LEFT JOIN ({DETECTION_HIGH_WATER_MARKS}) USING (station_id) LEFT JOIN ({STATION_START_TIMES}) USING (station_id)
    WHERE detection_id IS NOT NULL AND detected_at IS NOT NULL AND ({condition})
    QUALIFY row_number() OVER (PARTITION BY station_id, detection_id {NEWEST_PAGE_FIRST}, node_no DESC) = 1
    """


def incoming_readings_sql(pages_sql: str, condition: str) -> str:
    return f"""
    SELECT {", ".join(schemas.SENSOR_READINGS.names[:-1])}, fetched_at AS ingested_at
    FROM ({decoded.DECODE_ENVIRONMENT}) JOIN ({pages_sql}) USING (fetch_id, page_no)
    LEFT JOIN (SELECT station_id, max(read_at) AS mark FROM sensor_readings GROUP BY ALL) USING (station_id)
    WHERE read_at IS NOT NULL AND ({condition})
    QUALIFY row_number() OVER (PARTITION BY station_id, read_at {NEWEST_PAGE_FIRST}, node_no DESC) = 1
    """


def upsert_sql(table: str, key: str, source_sql: str) -> str:
    return f"""
    WITH taken AS ({source_sql})
    SELECT * FROM taken
    UNION ALL
    SELECT * FROM {table} ANTI JOIN taken USING (station_id, {key})
    QUALIFY row_number() OVER (PARTITION BY station_id, {key} ORDER BY ingested_at DESC) = 1
    """


_START_TIME_FILTER = "(started IS NULL OR detected_at >= started)"

FIRST_LOAD_DETECTIONS = incoming_detections_sql(_ACCEPTED_PAGES, _START_TIME_FILTER)

SYNC_DETECTIONS = upsert_sql(
    "detections",
    "detection_id",
    incoming_detections_sql(
        _ACCEPTED_PAGES,
        f"{_START_TIME_FILTER} AND (mark IS NULL OR detected_at > mark)",
    ),
)

SYNC_DETECTIONS_LOOKBACK = f"""
SELECT station_id, detection_id, t.detected_at, t.species_id, t.confidence, t.probability, t.score, t.certainty,
       CASE WHEN s.detected_at IS NULL THEN 'insert'
            WHEN (t.detected_at, t.species_id, t.confidence, t.probability, t.score, t.certainty) IS NOT DISTINCT FROM
                 (s.detected_at, s.species_id, s.confidence, s.probability, s.score, s.certainty) THEN 'same'
            ELSE 'update' END AS change_kind,
       s.detected_at AS previous_detected_at
FROM ({incoming_detections_sql(_ACCEPTED_PAGES, "mark IS NULL OR detected_at > mark - INTERVAL 72 HOUR")}) AS t
LEFT JOIN ({LATEST_DETECTIONS}) AS s USING (station_id, detection_id)
"""

SYNC_ENVIRONMENT = upsert_sql(
    "sensor_readings",
    "read_at",
    incoming_readings_sql(
        _ACCEPTED_PAGES,
        f"mark IS NULL OR read_at BETWEEN date_trunc('second', mark + INTERVAL 1 SECOND) AND {AS_OF_TIMESTAMP}",
    ),
)


def _latest_species_sql(source_sql: str, tiebreaker_column: str) -> str:
    return f"""
    SELECT {", ".join(schemas.SPECIES_META.names)} FROM ({source_sql}) JOIN ({LANDED_PAGES}) USING (fetch_id, page_no)
    WHERE species_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY species_id {NEWEST_PAGE_FIRST}, {tiebreaker_column} DESC) = 1
    """


def sync_species_meta_sql(detections_table: str) -> str:
    return f"""
    WITH detected AS (SELECT DISTINCT species_id FROM {detections_table} WHERE species_id IS NOT NULL),
    refresh AS (
        SELECT NOT EXISTS (FROM species_meta) OR EXISTS (FROM species_meta WHERE ebird_url IS NULL)
            OR EXISTS (FROM detected ANTI JOIN species_meta USING (species_id)) AS due
    ),
    listed AS ({_latest_species_sql(decoded.DECODE_TOP_SPECIES, "rank_no")}),
    base AS (SELECT * FROM listed UNION ALL SELECT * FROM species_meta WHERE NOT EXISTS (FROM listed)),
    rebuilt AS (
        SELECT * FROM base
        UNION ALL
        SELECT * FROM ({_latest_species_sql(decoded.DECODE_SPECIES, "node_no")})
        SEMI JOIN detected USING (species_id) ANTI JOIN base USING (species_id)
    )
    SELECT * FROM rebuilt WHERE (SELECT due FROM refresh)
    UNION ALL
    SELECT * FROM species_meta WHERE NOT (SELECT due FROM refresh)
    """


SYNC_SPECIES_META = sync_species_meta_sql("detections")

REFRESH_PROBABILITIES = f"""
WITH incoming AS (
    SELECT station_id, species_id, common_name, week_no, probability, fetched_at
    FROM ({decoded.DECODE_PROBABILITIES}) JOIN ({latest_pages_sql("probabilities")}) USING (station_id, fetch_id, page_no)
    WHERE station_id NOT IN (SELECT station_id FROM species_probabilities WHERE fetched_at > {WEEK_START})
)
SELECT * FROM incoming
UNION ALL
SELECT * FROM species_probabilities ANTI JOIN incoming USING (station_id)
"""

LATEST_OVERVIEWS = f"""
WITH landed AS ({decoded.OVERVIEW_RECORDS})
FROM landed UNION ALL FROM station_overviews ANTI JOIN landed USING (station_id)
"""
