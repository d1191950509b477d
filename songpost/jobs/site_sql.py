"""DuckDB SQL equivalents of the `site` jobs' results."""

from songpost.plans.site_sql import POINTS, SPECIES_LEGEND, rank_and_page_sql

OCCURRENCE_MAP_LAYER = f"""
SELECT p.*, 4326 AS srid,
       'Family: ' || coalesce(family_name, 'NA') || ' <br> Species: ' || coalesce(p.species_name, 'NA')
           || ' <br> Date Collected: ' || coalesce(event_date, 'NA') AS popup,
       legend_no, ramp_position
FROM ({POINTS}) AS p LEFT JOIN ({SPECIES_LEGEND}) AS legend
  ON p.genus_name IS NOT DISTINCT FROM legend.genus_name AND p.species_name = legend.species_name
"""

CATALOG_LISTING = f"""
SELECT entry_id, listing, {rank_and_page_sql("listing")}, title, author, published_on FROM catalog_entries
"""

COURSE_LISTING = """
SELECT course_id, semester_no, listing, title,
       concat(course_number, ' | ', university, ' | ' || nullif(teaching_role, '')) AS details,
       nullif(url, '') AS course_link, semesters[semester_no].semester_name AS semester_name,
       nullif(semesters[semester_no].url, '') AS semester_link
FROM (SELECT *, unnest(if(len(semesters) > 0, range(1, len(semesters) + 1), [0]))::INT AS semester_no FROM courses)
"""

SLUG_REDIRECTS = """
SELECT entry_id, string_split(folder, '_')[-1] AS slug, '/' || slug || ' /posts/' || folder AS redirect_line
FROM catalog_entries WHERE listing = 'posts'
"""
