"""DuckDB SQL equivalents of the `report` jobs' first-run results."""

from songpost.jobs import sync_sql
from songpost.plans import activity_sql, environment_sql, species_sql
from songpost.plans.shared_sql import RICHNESS, WEEK_START

REPORT_TABLES = {
    "station_totals": activity_sql.STATION_TOTALS,
    "current_conditions": environment_sql.CURRENT_CONDITIONS,
    "top_species": species_sql.TOP_SPECIES,
    "top_species_recent": species_sql.TOP_SPECIES_RECENT,
    "arrival_digest": species_sql.ARRIVAL_DIGEST,
    "daily_detection_counts": activity_sql.DAILY_DETECTION_COUNTS,
    "daily_activity": activity_sql.DAILY_ACTIVITY,
    "certainty_stack": species_sql.CERTAINTY_STACK,
    "rare_species": species_sql.RARE_SPECIES,
    "time_of_day_counts": activity_sql.TIME_OF_DAY_COUNTS,
    "hourly_activity": activity_sql.HOURLY_ACTIVITY,
    "top_species_by_hour": activity_sql.TOP_SPECIES_BY_HOUR,
    "monthly_volume": activity_sql.MONTHLY_VOLUME,
    "seasonal_top_species": species_sql.SEASONAL_TOP_SPECIES,
    "environment_activity": environment_sql.ENVIRONMENT_ACTIVITY,
    "environment_trends": environment_sql.ENVIRONMENT_TRENDS,
    "coverage_summary": environment_sql.COVERAGE_SUMMARY,
    "environment_hourly": environment_sql.ENVIRONMENT_HOURLY,
    "species_gallery": species_sql.SPECIES_GALLERY,
}

STATION_REPORT = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, station_id, count(*) AS row_count FROM ({sql}) GROUP BY station_id"
    for name, sql in REPORT_TABLES.items()
)

DAILY_REFRESH = f"""
WITH synced AS ({sync_sql.SYNC_DETECTIONS}),
meta AS ({sync_sql.sync_species_meta_sql("synced")}),
heard AS (
    SELECT station_id, count(*) AS total, {RICHNESS} AS richness, max(detected_at) AS latest_detected_at,
           count(*) FILTER (detected_at >= {WEEK_START}) AS in_week,
           count(DISTINCT species_id) FILTER (species_id NOT IN (SELECT species_id FROM meta)) AS undescribed
    FROM synced GROUP BY station_id
),
measured AS (
    SELECT station_id, count(*) AS readings, max(read_at) AS latest_read_at
    FROM ({sync_sql.SYNC_ENVIRONMENT}) GROUP BY station_id
),
modelled AS (SELECT station_id, count(*) AS modelled_weeks FROM ({sync_sql.REFRESH_PROBABILITIES}) GROUP BY station_id)
SELECT station_id, coalesce(total, 0) AS total_detections, coalesce(richness, 0) AS total_species, latest_detected_at,
       coalesce(in_week, 0) AS week_detections, coalesce(undescribed, 0) AS species_without_meta,
       coalesce(readings, 0) AS sensor_rows, latest_read_at, coalesce(modelled_weeks, 0) AS probability_rows
FROM station_overviews
LEFT JOIN heard USING (station_id) LEFT JOIN measured USING (station_id) LEFT JOIN modelled USING (station_id)
"""
