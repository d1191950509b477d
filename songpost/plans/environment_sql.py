"""DuckDB SQL equivalents of the `environment` queries."""

from songpost.plans.shared_sql import (
    DETECTION_DATE,
    READING_DATE,
    READING_HOUR,
    RICHNESS,
    SENSOR_DAYS,
    YEAR_START,
)

CURRENT_CONDITIONS = r"""
WITH sources AS (
    SELECT station_id, weather.temp_k - 273.15::DOUBLE AS feed_c, sensor.temperature AS sensor_c,
           regexp_replace(weather.humidity::VARCHAR, '\.0$', '') AS feed_humidity,
           regexp_replace(sensor.humidity::VARCHAR, '\.0$', '') AS sensor_humidity,
           printf('%.0f', sensor.humidity) AS whole_humidity,
           array_to_string([upper(run[1]) || lower(run[2:])
                            FOR run IN regexp_extract_all(weather.description, '\pL+|\PL+')], '') AS description
    FROM station_overviews
)
SELECT station_id,
       CASE WHEN feed_c IS NOT NULL
            THEN concat_ws(' · ', printf('%.0f°F (%.0f°C)', feed_c * 9 / 5 + 32, feed_c), description,
                           feed_humidity || '% humidity')
            WHEN sensor_c IS NOT NULL
            THEN concat_ws(' · ', printf('%.0f°F (%.0f°C)', sensor_c * 9 / 5 + 32, sensor_c),
                           whole_humidity || '% humidity') || ' (from sensor)'
            ELSE 'Unavailable' END AS weather_line,
       CASE WHEN feed_c IS NOT NULL AND sensor_c IS NOT NULL
            THEN concat_ws(' · ', printf('%.1f°F (%.1f°C)', sensor_c * 9 / 5 + 32, sensor_c),
                           sensor_humidity || '% humidity at sensor') END AS sensor_line
FROM sources
"""

ENVIRONMENT_DAILY = f"""
SELECT station_id, {READING_DATE} AS activity_date, count(*) AS readings,
       avg(temperature) AS avg_temperature, avg(humidity) AS avg_humidity,
       avg(barometric_pressure) AS avg_pressure, avg(sound_pressure_level) AS avg_sound_level
FROM sensor_readings GROUP BY ALL
"""

ENVIRONMENT_HOURLY = f"""
SELECT station_id, {READING_HOUR} AS hour_start, count(*) AS readings,
       avg(temperature * 9 / 5 + 32) AS avg_temp_f, avg(humidity) AS avg_humidity
FROM sensor_readings GROUP BY ALL
"""

ENVIRONMENT_ACTIVITY = f"""
SELECT days.*, coalesce(heard, 0) AS detection_count, coalesce(richness, 0) AS species_richness
FROM ({SENSOR_DAYS}) AS days LEFT JOIN (
    SELECT station_id, {DETECTION_DATE} AS activity_date,
           count(*) FILTER (detected_at >= {YEAR_START}) AS heard, {RICHNESS} AS richness
    FROM detections GROUP BY ALL
) USING (station_id, activity_date)
"""

HOURLY_CONDITIONS_ACTIVITY = f"""
SELECT hours.*, coalesce(heard, 0) AS detection_count, coalesce(richness, 0) AS species_richness
FROM (
    SELECT station_id, {READING_HOUR} AS hour_start, avg(temperature * 9 / 5 + 32) AS avg_temp_f,
           avg(humidity) AS avg_humidity, avg(sound_pressure_level) AS avg_sound_level
    FROM sensor_readings GROUP BY ALL HAVING count(temperature) > 0
) AS hours LEFT JOIN (
    SELECT station_id, date_trunc('hour', detected_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour_start,
           count(*) AS heard, {RICHNESS} AS richness
    FROM detections GROUP BY ALL
) USING (station_id, hour_start)
"""

ENVIRONMENT_TRENDS = f"""
WITH points AS (
    SELECT * FROM (SELECT *, detection_count AS detections FROM ({ENVIRONMENT_ACTIVITY}))
    UNPIVOT (x FOR x_name IN (avg_temp_f, avg_humidity, avg_pressure))
    UNPIVOT (y FOR y_name IN (detections, species_richness))
)
SELECT station_id, x_name, y_name, count(*) AS day_count,
       CASE WHEN max(x) - min(x) >= 1e-9 THEN regr_slope(y, x) END AS slope,
       CASE WHEN max(x) - min(x) >= 1e-9 THEN regr_intercept(y, x) END AS intercept,
       CASE WHEN max(x) - min(x) >= 1e-9 AND max(y) > min(y) THEN regr_r2(y, x) END AS r2,
       min(x) AS x_min, max(x) AS x_max
FROM points GROUP BY ALL HAVING count(*) > 2
"""

SPECIES_TEMPERATURE_TRENDS = f"""
WITH days AS ({SENSOR_DAYS}), heard AS (
    SELECT station_id, {DETECTION_DATE} AS activity_date, species_id, count(*) AS y
    FROM detections WHERE species_id IS NOT NULL GROUP BY ALL
), species AS (
    SELECT DISTINCT station_id, species_id FROM heard JOIN days USING (station_id, activity_date)
), points AS (
    SELECT station_id, species_id, avg_temp_f AS x, coalesce(y, 0) AS y
    FROM species JOIN days USING (station_id) LEFT JOIN heard USING (station_id, activity_date, species_id)
)
SELECT station_id, species_id, count(*) AS day_count, count(*) FILTER (y > 0) AS days_heard,
       CASE WHEN max(x) - min(x) >= 1e-9 THEN regr_slope(y, x) END AS slope,
       CASE WHEN max(x) - min(x) >= 1e-9 THEN regr_intercept(y, x) END AS intercept
FROM points GROUP BY ALL HAVING count(*) > 2
"""

COVERAGE_SUMMARY = f"""
SELECT station_id, min(activity_date) AS first_date, max(activity_date) AS last_date, count(*) AS day_count,
       count(avg_pressure) AS pressure_days, count(*) > 2 AS ready, count(avg_pressure) > 2 AS pressure_ready,
       strftime(min(activity_date), '%b %d, %Y') || ' – ' || strftime(max(activity_date), '%b %d, %Y') AS date_range
FROM ({SENSOR_DAYS}) GROUP BY station_id
"""

DETECTION_CONDITIONS = """
SELECT detection_id, d.station_id, detected_at, species_id, read_at, temperature, humidity, barometric_pressure
FROM (SELECT *, row_number() OVER () AS row_id FROM detections) AS d
LEFT JOIN sensor_readings AS r
  ON r.station_id = d.station_id AND epoch_us(detected_at) - epoch_us(read_at) BETWEEN 0 AND 3600000000
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY read_at DESC, r.ingested_at DESC) = 1
"""

SENSOR_GAPS = """
WITH gaps AS (
    SELECT station_id, lag(read_at) OVER (PARTITION BY station_id ORDER BY read_at) AS gap_start, read_at AS gap_end
    FROM sensor_readings QUALIFY epoch_us(gap_end) - epoch_us(gap_start) > 86400000000
)
SELECT gaps.station_id, gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) // 1000000 AS gap_seconds,
       count(detected_at) AS detection_count
FROM gaps LEFT JOIN detections AS d
  ON d.station_id = gaps.station_id AND detected_at > gap_start AND detected_at < gap_end
GROUP BY ALL
"""

SENSOR_HISTOGRAMS = """
WITH taken AS (
    SELECT measure_name, v FROM sensor_readings
    UNPIVOT (v FOR measure_name IN (temperature, humidity, barometric_pressure, sound_pressure_level, aqi, eco2, voc))
    WHERE v > 0 AND isfinite(v)
), extents AS (
    SELECT measure_name, min(v) AS lo, (max(v) - min(v)) / 19 AS width FROM taken GROUP BY ALL
), filled AS (
    SELECT measure_name, if(width > 0, ceil((v - lo) / width - 0.5), 0)::INT AS bin_no, count(*) AS readings
    FROM taken JOIN extents USING (measure_name) GROUP BY ALL
)
SELECT measure_name, bin_no, lo + (bin_no - 0.5) * width AS bin_start, lo + bin_no * width AS bin_centre,
       lo + (bin_no + 0.5) * width AS bin_end, coalesce(readings, 0) AS readings
FROM (SELECT *, unnest(range(if(width > 0, 20, 1)))::INT AS bin_no FROM extents)
LEFT JOIN filled USING (measure_name, bin_no)
"""
