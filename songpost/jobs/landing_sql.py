"""DuckDB reference SQL for the `landing` jobs."""

from songpost.plans.shared_sql import CHECKED_PAGES

VALIDATE_RESPONSES = f"""
SELECT fetch_id, page_no, station_id, kind, page_status,
       CASE WHEN page_status = 'errors' THEN doc ->> '$.errors[0].message' END AS error_message, copies
FROM ({CHECKED_PAGES})
"""


def page_acceptance_sql(page_limit_predicate: str = "false") -> str:
    """Build a query that annotates each page of a paginated fetch with its end page, end reason and acceptance flag."""
    return f"""
    WITH facts AS (
        SELECT station_id, kind, fetch_id, page_no, fetched_at, page_status,
               json_extract(doc, if(kind = 'detections', '$.data.station.detections',
                                    '$.data.station.sensors.environmentHistory')) AS payload,
               coalesce(json_array_length(payload, '$.nodes'), 0) AS nodes
        FROM ({CHECKED_PAGES}) WHERE kind IN ('detections', 'environment')
    ), reasons AS (
        SELECT *, CASE WHEN page_status <> 'ok' THEN 'failed' WHEN kind = 'detections' AND nodes = 0 THEN 'empty'
                       WHEN (payload ->> '$.pageInfo.hasNextPage') = 'false' THEN 'complete'
                       WHEN {page_limit_predicate} THEN 'truncated' END AS reason
        FROM facts
    ), ends AS (
        SELECT station_id, kind, fetch_id, coalesce(min(page_no) FILTER (reason IS NOT NULL), max(page_no)) AS end_page,
               coalesce(arg_min(reason, page_no) FILTER (reason IS NOT NULL), 'open') AS end_reason
        FROM reasons GROUP BY ALL
    )
    SELECT *, end_reason <> 'failed' AND page_no <= end_page AS accepted
    FROM facts JOIN ends USING (station_id, kind, fetch_id)
    """


ACCEPT_PAGES = f"""
SELECT station_id, kind, fetch_id, count(*) AS pages_landed, end_page, end_reason,
       count(*) FILTER (accepted) AS pages_accepted, coalesce(sum(nodes) FILTER (accepted), 0)::BIGINT AS nodes_accepted
FROM ({page_acceptance_sql("page_no >= if(kind = 'detections', 1000, 400)")}) GROUP BY ALL
"""
