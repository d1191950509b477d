"""DuckDB SQL equivalents of the `responses` queries."""

from songpost.plans.shared_sql import (
    NEWEST_PAGE_FIRST,
    good_pages_sql,
    parse_timestamp_sql,
)


def _unnest_json_array_sql(
    source_sql: str, path: str, json_column: str = "doc", alias: str = "e"
) -> str:
    """Build SQL that unnests a JSON array into column `<alias>`, with a zero-based index in `<alias>_no`."""
    array_expr = f"json_extract({json_column}, '$.{path}[*]')"
    return f"SELECT *, unnest({array_expr}) AS {alias}, (generate_subscripts({array_expr}, 1) - 1)::INT AS {alias}_no FROM ({source_sql})"


def _metadata(path: str) -> str:
    return f"""e ->> '{path}.commonName' AS common_name, e ->> '{path}.scientificName' AS scientific_name,
        e ->> '{path}.imageUrl' AS image_url, e ->> '{path}.thumbnailUrl' AS thumbnail_url,
        e ->> '{path}.color' AS color, e ->> '{path}.ebirdUrl' AS ebird_url,
        e ->> '{path}.wikipediaSummary' AS wikipedia_summary"""


def _station_overviews_sql(pages_sql: str) -> str:
    """Build SQL that extracts station `s`, weather `w` and sensor reading `e` from overview pages with a station."""
    return f"""SELECT *, json_extract(doc, '$.data.station') AS s, json_extract(doc, '$.data.station.weather') AS w,
        json_extract(doc, '$.data.station.sensors.environment') AS e
        FROM ({pages_sql}) WHERE json_type(doc, '$.data.station') = 'OBJECT'"""


_MEASURES = """(e ->> 'temperature')::DOUBLE AS temperature, (e ->> 'humidity')::DOUBLE AS humidity,
    (e ->> 'barometricPressure')::DOUBLE AS barometric_pressure,
    (e ->> 'soundPressureLevel')::DOUBLE AS sound_pressure_level,
    (e ->> 'aqi')::DOUBLE AS aqi, (e ->> 'eco2')::DOUBLE AS eco2, (e ->> 'voc')::DOUBLE AS voc"""

_TIMESTAMP = parse_timestamp_sql("e ->> 'timestamp'")

DECODE_DETECTIONS = f"""
SELECT fetch_id, page_no, station_id, e_no AS node_no, e ->> 'id' AS detection_id, {_TIMESTAMP} AS detected_at,
       e ->> 'speciesId' AS species_id, e ->> '$.species.commonName' AS common_name,
       e ->> '$.species.scientificName' AS scientific_name, e ->> '$.species.ebirdUrl' AS ebird_url,
       e ->> '$.species.imageUrl' AS image_url, e ->> '$.species.thumbnailUrl' AS thumbnail_url,
       e ->> '$.species.color' AS color, e ->> '$.species.wikipediaSummary' AS wikipedia_summary,
       (e ->> 'confidence')::DOUBLE AS confidence, (e ->> 'probability')::DOUBLE AS probability,
       (e ->> 'score')::DOUBLE AS score, e ->> 'certainty' AS certainty
FROM ({_unnest_json_array_sql(good_pages_sql("detections"), "data.station.detections.nodes")})
"""

DECODE_ENVIRONMENT = f"""
SELECT fetch_id, page_no, station_id, e_no AS node_no, {_TIMESTAMP} AS read_at, {_MEASURES}
FROM ({_unnest_json_array_sql(good_pages_sql("environment"), "data.station.sensors.environmentHistory.nodes")})
"""

DECODE_SPECIES = f"""
SELECT fetch_id, page_no, e_no AS node_no, e ->> 'id' AS species_id, {_metadata("$")}
FROM ({_unnest_json_array_sql(good_pages_sql("species"), "data.allSpecies.nodes")})
"""

DECODE_TOP_SPECIES = f"""
SELECT fetch_id, page_no, station_id, e_no + 1 AS rank_no, e ->> 'speciesId' AS species_id, {_metadata("$.species")},
       (e ->> 'count')::BIGINT AS detection_count,
       coalesce((e ->> '$.breakdown.almostCertain')::BIGINT, 0) AS almost_certain,
       coalesce((e ->> '$.breakdown.veryLikely')::BIGINT, 0) AS very_likely,
       coalesce((e ->> '$.breakdown.uncertain')::BIGINT, 0) AS uncertain,
       coalesce((e ->> '$.breakdown.unlikely')::BIGINT, 0) AS unlikely,
       (e ->> 'averageProbability')::DOUBLE AS average_probability
FROM ({_unnest_json_array_sql(good_pages_sql("top_species"), "data.station.topSpecies")})
"""

REPORTED_DAYS = rf"""
SELECT *, CASE WHEN regexp_full_match(e ->> 'date', '\d{{4}}-\d\d-\d\d')
               THEN TRY_CAST(e ->> 'date' AS DATE) END AS activity_date,
       (e ->> 'dayOfYear')::BIGINT AS day_of_year, (e ->> 'total')::BIGINT AS daily_total
FROM ({_unnest_json_array_sql(good_pages_sql("daily_counts"), "data.dailyDetectionCounts")})
"""

DECODE_DAILY_COUNTS = f"""
SELECT fetch_id, page_no, station_id, e_no AS day_no, entry_no, activity_date, day_of_year, daily_total,
       entry ->> 'speciesId' AS species_id, entry ->> '$.species.commonName' AS common_name,
       (entry ->> 'count')::BIGINT AS detection_count
FROM ({_unnest_json_array_sql(REPORTED_DAYS, "counts", "e", "entry")})
"""

DECODE_TIME_OF_DAY = f"""
SELECT fetch_id, page_no, station_id, e_no AS entry_no, bin_no, e ->> 'speciesId' AS species_id,
       e ->> '$.species.commonName' AS common_name, (e ->> 'count')::BIGINT AS total_count,
       TRY_CAST(bin ->> 'key' AS DOUBLE) AS bin_hour, (bin ->> 'count')::BIGINT AS detection_count
FROM ({_unnest_json_array_sql(_unnest_json_array_sql(good_pages_sql("time_of_day"), "data.station.timeOfDayDetectionCounts"), "bins", "e", "bin")})
"""

DECODE_PROBABILITIES = f"""
SELECT fetch_id, page_no, station_id, e_no AS entry_no, e ->> 'speciesId' AS species_id,
       e ->> '$.species.commonName' AS common_name, w_no::BIGINT AS week_no, (w ->> '$')::DOUBLE AS probability
FROM ({_unnest_json_array_sql(_unnest_json_array_sql(good_pages_sql("probabilities"), "data.station.probabilities"), "weeks", "e", "w")})
"""

DECODE_OVERVIEW = f"""
SELECT fetch_id, page_no, station_id, s ->> 'name' AS station_name, s ->> 'location' AS location_name,
       s ->> 'timezone' AS time_zone, s ->> 'type' AS station_type,
       (s ->> '$.coords.lat')::DOUBLE AS lat, (s ->> '$.coords.lon')::DOUBLE AS lon,
       (s ->> '$.counts.detections')::BIGINT AS reported_detections,
       (s ->> '$.counts.species')::BIGINT AS reported_species,
       {parse_timestamp_sql("s ->> 'earliestDetectionAt'")} AS earliest_detection_at,
       {parse_timestamp_sql("s ->> 'latestDetectionAt'")} AS latest_detection_at,
       (w ->> 'temp')::DOUBLE AS weather_temp, (w ->> 'feelsLike')::DOUBLE AS weather_feels_like,
       (w ->> 'humidity')::DOUBLE AS weather_humidity, (w ->> 'pressure')::DOUBLE AS weather_pressure,
       w ->> 'description' AS weather_description, (w ->> 'windSpeed')::DOUBLE AS weather_wind_speed,
       (w ->> 'cloudiness')::DOUBLE AS weather_cloudiness,
       {parse_timestamp_sql("w ->> 'sunrise'")} AS weather_sunrise, {parse_timestamp_sql("w ->> 'sunset'")} AS weather_sunset,
       {_MEASURES}, {_TIMESTAMP} AS read_at
FROM ({_station_overviews_sql(good_pages_sql("overview"))})
"""

OVERVIEW_RECORDS = f"""
SELECT station_id, s ->> 'name' AS station_name, s ->> 'location' AS location_name,
       s ->> 'timezone' AS time_zone, s ->> 'type' AS station_type,
       from_json(s -> 'coords', '{{"lat": "DOUBLE", "lon": "DOUBLE"}}') AS coords,
       from_json(s -> 'counts', '{{"detections": "BIGINT", "species": "BIGINT"}}') AS counts,
       s ->> 'earliestDetectionAt' AS earliest_detection_at, s ->> 'latestDetectionAt' AS latest_detection_at,
       CASE WHEN json_type(w) = 'OBJECT' THEN struct_pack(
           temp_k := (w ->> 'temp')::DOUBLE, feels_like_k := (w ->> 'feelsLike')::DOUBLE,
           humidity := (w ->> 'humidity')::DOUBLE, pressure := (w ->> 'pressure')::DOUBLE,
           description := w ->> 'description', wind_speed := (w ->> 'windSpeed')::DOUBLE,
           cloudiness := (w ->> 'cloudiness')::DOUBLE, sunrise := w ->> 'sunrise', sunset := w ->> 'sunset'
       ) END AS weather,
       CASE WHEN json_type(e) = 'OBJECT' THEN struct_pack(
           temperature, humidity, barometric_pressure, sound_pressure_level, aqi, eco2, voc, read_at
       ) END AS sensor
FROM (SELECT *, {_MEASURES}, e ->> 'timestamp' AS read_at FROM ({_station_overviews_sql(good_pages_sql("overview"))}))
QUALIFY row_number() OVER (PARTITION BY station_id {NEWEST_PAGE_FIRST}) = 1
"""
