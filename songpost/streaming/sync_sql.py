"""DuckDB reference queries for the final output of the streaming upsert jobs in `sync`."""

from songpost.jobs.sync_sql import (
    LANDED_PAGES,
    upsert_sql,
    incoming_detections_sql,
    incoming_readings_sql,
)

STREAM_SYNC_DETECTIONS = upsert_sql(
    "detections", "detection_id", incoming_detections_sql(LANDED_PAGES, "true")
)

STREAM_SYNC_ENVIRONMENT = upsert_sql(
    "sensor_readings", "read_at", incoming_readings_sql(LANDED_PAGES, "true")
)
