"""DuckDB SQL equivalents of the `site` queries."""

POINTS = """
SELECT DISTINCT occurrence_id, genus_name, species_name, family_name, event_date,
       decimal_longitude AS lon, decimal_latitude AS lat
FROM occurrences WHERE decimal_longitude BETWEEN -180 AND 180 AND decimal_latitude BETWEEN -90 AND 90
"""

_ENTRY_CATEGORIES = """
SELECT DISTINCT entry_id, listing, title, published_on, category
FROM (SELECT *, unnest(categories) AS category FROM catalog_entries)
WHERE category <> ''
"""


def rank_and_page_sql(partition_by: str) -> str:
    rank_expr = f"""row_number() OVER (PARTITION BY {partition_by}
        ORDER BY CASE WHEN listing = 'projects' THEN title END DESC NULLS LAST,
                 CASE WHEN listing <> 'projects' THEN published_on END DESC NULLS LAST, entry_id)"""
    return f"{rank_expr} AS rank_no, ({rank_expr} + 9) // 10 AS page_no"


OCCURRENCE_BOUNDS = f"""
SELECT genus_name, count(*) AS points,
       min(lon) AS min_lon, max(lon) AS max_lon, min(lat) AS min_lat, max(lat) AS max_lat
FROM ({POINTS}) GROUP BY genus_name
"""

SPECIES_LEGEND = f"""
WITH species AS (SELECT genus_name, species_name, count(*) AS points FROM ({POINTS}) GROUP BY ALL)
SELECT genus_name, species_name, (rank() OVER ramp)::INT AS legend_no, percent_rank() OVER ramp AS ramp_position, points
FROM species WHERE species_name IS NOT NULL WINDOW ramp AS (PARTITION BY genus_name ORDER BY species_name)
UNION ALL
SELECT genus_name, NULL, NULL, NULL, points FROM species WHERE species_name IS NULL
"""

CATEGORY_FACETS = f"""
SELECT listing, category, count(*) AS entries FROM ({_ENTRY_CATEGORIES}) GROUP BY ALL
UNION ALL
SELECT listing, '', count(*) FROM catalog_entries GROUP BY listing
"""

CATALOG_BY_CATEGORY = f"""
SELECT listing, category, entry_id, {rank_and_page_sql("listing, category")}, title, published_on FROM ({_ENTRY_CATEGORIES})
"""

CATALOG_SEARCH = f"""
SELECT entry_id, listing, {rank_and_page_sql("listing")}, title, published_on
FROM catalog_entries WHERE title ILIKE '%map%' OR author ILIKE '%map%' OR description ILIKE '%map%'
"""

OCCURRENCE_POINTS = f"SELECT *, 4326 AS srid FROM ({POINTS})"

ALIAS_REDIRECTS = r"""
WITH split AS (
    SELECT *, regexp_replace(former, '^(\.\.?/)*', '') AS rest,
           len(regexp_extract_all(regexp_extract(former, '^(\.\.?/)*'), '\.\./')) AS climbs
    FROM (SELECT entry_id, listing, folder, unnest(aliases) AS former FROM catalog_entries) WHERE former <> ''
)
SELECT DISTINCT entry_id,
       CASE WHEN former LIKE '/%' THEN former WHEN climbs = 0 THEN '/' || listing || '/' || folder || '/' || rest
            WHEN climbs = 1 THEN '/' || listing || '/' || rest ELSE '/' || rest END AS from_path,
       '/' || listing || '/' || folder AS to_path
FROM split
"""

REDIRECT_CONFLICTS = f"""
SELECT from_path, count(*) AS pages, min(to_path) AS first_page, max(to_path) AS last_page
FROM (
    SELECT from_path, to_path FROM ({ALIAS_REDIRECTS})
    UNION
    SELECT '/' || string_split(folder, '_')[-1], '/posts/' || folder FROM catalog_entries WHERE listing = 'posts'
) GROUP BY from_path HAVING count(*) > 1
"""
