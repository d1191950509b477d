"""DuckDB SQL equivalents of the `species` queries."""

from songpost.plans.shared_sql import (
    DETECTION_DATE,
    EARLIEST_FIRST,
    MONTH_START,
    MOST_DETECTED_FIRST,
    WEEK_START,
)


def _ranked_species_sql(predicate: str = "true", station: str = "station_id") -> str:
    return f"""
    SELECT *, (row_number() OVER (PARTITION BY station_id {MOST_DETECTED_FIRST}))::INT AS rank_no
    FROM (
        SELECT {station} AS station_id, species_id,
               first(common_name {EARLIEST_FIRST}) AS common_name,
               first(scientific_name {EARLIEST_FIRST}) AS scientific_name,
               count(*) AS detection_count,
               count(*) FILTER (certainty = 'almost_certain') AS almost_certain,
               count(*) FILTER (certainty = 'very_likely') AS very_likely,
               count(*) FILTER (certainty = 'uncertain') AS uncertain,
               count(*) FILTER (certainty = 'unlikely') AS unlikely,
               avg(probability) AS average_probability,
               count(DISTINCT detections.station_id) AS stations
        FROM detections WHERE {predicate} GROUP BY 1, 2
    ) LEFT JOIN (SELECT * EXCLUDE (common_name, scientific_name) FROM species_meta) USING (species_id)
    """


_WEEK_RANKING = _ranked_species_sql(f"detected_at >= {WEEK_START}")
_MONTH_RANKING = _ranked_species_sql(f"detected_at >= {MONTH_START}")
_SPECIES_COLUMNS = "species_id, common_name, scientific_name"
_GRADE_COLUMNS = "almost_certain, very_likely, uncertain, unlikely"
_RANKING_COLUMNS = f"""rank_no, {_SPECIES_COLUMNS}, image_url, thumbnail_url, color, ebird_url, wikipedia_summary,
    detection_count, {_GRADE_COLUMNS}, average_probability"""
_RANK_BY_NAME = "(row_number() OVER (PARTITION BY station_id ORDER BY common_name NULLS LAST, species_id NULLS LAST))"

TOP_SPECIES = f"SELECT station_id, {_RANKING_COLUMNS} FROM ({_ranked_species_sql()}) WHERE rank_no <= 100"

TOP_SPECIES_RECENT = f"""
SELECT station_id, 7 AS period_days, {_RANKING_COLUMNS} FROM ({_WEEK_RANKING}) WHERE rank_no <= 50
UNION ALL
SELECT station_id, 30, {_RANKING_COLUMNS} FROM ({_MONTH_RANKING}) WHERE rank_no <= 50
"""

NETWORK_SPECIES_RANKING = (
    f"SELECT {_RANKING_COLUMNS}, stations FROM ({_ranked_species_sql(station='0')})"
)

CERTAINTY_STACK = f"""
SELECT station_id, rank_no, segment_no, species_id, common_name,
       ['Almost Certain', 'Very Likely', 'Uncertain', 'Unlikely'][segment_no] AS certainty_label,
       grades[segment_no] AS detection_count, total_count,
       (list_sum(grades[:segment_no]) - grades[segment_no])::BIGINT AS segment_start,
       list_sum(grades[:segment_no])::BIGINT AS segment_end
FROM (
    SELECT * RENAME (detection_count AS total_count), [{_GRADE_COLUMNS}] AS grades, unnest([1, 2, 3, 4]) AS segment_no
    FROM ({_ranked_species_sql()}) WHERE rank_no <= 15
)
"""

RARE_SPECIES = f"""
SELECT station_id, {_RANK_BY_NAME}::INT AS rank_no, {_SPECIES_COLUMNS}, thumbnail_url, ebird_url, {_GRADE_COLUMNS}
FROM ({_ranked_species_sql()}) WHERE detection_count = 1
"""

RARE_SPECIES_SEARCH = f"""
SELECT station_id, {_RANK_BY_NAME}::INT AS rank_no, (({_RANK_BY_NAME} + 9) // 10)::INT AS page_no, {_SPECIES_COLUMNS},
       count(*) OVER (PARTITION BY station_id) AS hits
FROM ({_ranked_species_sql()})
WHERE detection_count = 1 AND (common_name ILIKE '%warbler%' OR scientific_name ILIKE '%warbler%')
"""

_ARRIVALS = f"""
SELECT week.*, month.rank_no AS month_rank_no
FROM ({_WEEK_RANKING}) AS week JOIN ({_MONTH_RANKING}) AS month
  ON week.station_id = month.station_id AND week.species_id IS NOT DISTINCT FROM month.species_id
WHERE week.detection_count = month.detection_count
"""

NEW_ARRIVALS = f"""
SELECT station_id, (row_number() OVER (PARTITION BY station_id {MOST_DETECTED_FIRST}))::INT AS rank_no, {_SPECIES_COLUMNS},
       detection_count AS week_count
FROM ({_ARRIVALS})
"""

ARRIVAL_DIGEST = f"""
SELECT station_id, count(*) AS arrivals,
       string_agg('- **' || coalesce(common_name, 'None') || '** (*' || coalesce(scientific_name, 'None') || '*) — '
                  || detection_count || if(detection_count = 1, ' detection', ' detections'),
                  chr(10) ORDER BY rank_no) AS digest
FROM ({_ARRIVALS}) WHERE rank_no <= 50 AND month_rank_no <= 50 GROUP BY station_id
"""

SPECIES_GALLERY = f"""
SELECT station_id, rank_no, {_SPECIES_COLUMNS}, printf('%,d detections', detection_count) AS count_text,
       coalesce(nullif(image_url, ''), nullif(thumbnail_url, ''), '') AS card_image,
       CASE WHEN length(wikipedia_summary) > 150 THEN left(wikipedia_summary, 147) || '...'
            ELSE coalesce(wikipedia_summary, '') END AS card_summary,
       nullif(ebird_url, '') AS card_link
FROM ({_ranked_species_sql()}) WHERE rank_no <= 20
"""

PEAK_PROBABILITY = """
SELECT station_id,
       (row_number() OVER (PARTITION BY station_id
                           ORDER BY max(probability) DESC NULLS LAST, common_name NULLS LAST))::INT AS rank_no,
       common_name, max(probability) AS max_probability
FROM species_probabilities GROUP BY station_id, common_name
"""

SEASONAL_TOP_SPECIES = f"""
SELECT station_id, rank_no, species_id, common_name, week_no, probability,
       coalesce(strftime(make_date(2000, list_position([0, 4, 8, 13, 17, 21, 26, 30, 34, 39, 43, 47], week_no), 1),
                         '%b'), '') AS month_label
FROM species_probabilities JOIN ({PEAK_PROBABILITY}) USING (station_id, common_name) WHERE rank_no <= 20
"""

EXPECTED_VERSUS_OBSERVED = f"""
WITH expected AS (
    SELECT station_id, species_id, week_no, max(probability) AS probability
    FROM species_probabilities WHERE species_id IS NOT NULL GROUP BY ALL
), observed AS (
    SELECT station_id, species_id, least((dayofyear({DETECTION_DATE}) - 1) // 7, 51) AS week_no, count(*) AS heard
    FROM detections
    WHERE species_id IS NOT NULL AND station_id IN (SELECT station_id FROM species_probabilities) GROUP BY ALL
)
SELECT station_id, species_id, week_no, probability, coalesce(heard, 0) AS detection_count,
       CASE WHEN probability > 0 THEN if(heard > 0, 'confirmed', 'not_heard')
            ELSE if(heard > 0, 'unexpected', 'absent') END AS outcome
FROM expected FULL JOIN observed USING (station_id, species_id, week_no)
"""
