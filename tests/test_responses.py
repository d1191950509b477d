"""Test validation and decoding of raw pages. The invalid response bodies are synthetic."""

from songpost.jobs.landing import accept_pages, validate_responses
from songpost.jobs.responses import decode_detections
from songpost.plans.upkeep import feed_field_audit
from songpost.sources import decode
from songpost.sources.responses import parse_pages
from songpost.sources.versions import read_published
from tests.builders import (
    ago,
    at,
    create_dataframe,
    node,
    page,
    paginated_page,
    response,
    values,
    write_inputs,
)

VALID_RESPONSE = response("detections", {"nodes": [node("a", ago(hours=1))]})

STATUS_BY_BODY = {
    VALID_RESPONSE: "ok",
    f" \n{VALID_RESPONSE}\t": "ok",
    '{"data":{"note":"errors","deeper":{"errors":[]}},"Errors":1}': "ok",
    '{"data":{},"seal":"x","flaw":1}': "ok",
    '{"data":{},"errors":null}': "errors",
    '{"data":{},"errors":[]}': "errors",
    '{"data":{},"\\u0065rrors":0}': "errors",
    '{"data":{},"errors":[{"a":1,"a":2}]}': "errors",
    "{}": "no_data",
    '{"Data":{}}': "no_data",
    '{"data":null}': "no_data",
    '{"data":[{}]}': "no_data",
    '{"data":"{}"}': "no_data",
    None: "malformed",
    "": "malformed",
    "null": "malformed",
    "12": "malformed",
    f"[{VALID_RESPONSE}]": "malformed",
    VALID_RESPONSE[:-1]: "malformed",
    VALID_RESPONSE + "x": "malformed",
    VALID_RESPONSE + VALID_RESPONSE: "malformed",
    f"{VALID_RESPONSE},{VALID_RESPONSE}": "malformed",
    VALID_RESPONSE + ',{"seal":1}]}': "malformed",
    VALID_RESPONSE.replace('"', "'"): "malformed",
    VALID_RESPONSE.replace('"a"', '"a\tb"'): "malformed",
    VALID_RESPONSE.replace('"1"', "NaN"): "malformed",
    '{"data":{},}': "malformed",
    '{"errors":[{"message":"cut off"}]': "malformed",
    "<html>Bad gateway</html>": "malformed",
}
PAGES = [
    page("detections", fetch_id=fetch_id, body=body)
    for fetch_id, body in enumerate(STATUS_BY_BODY)
]


def test_writes_every_page_with_validation_result(spark, tmp_path, out):
    error_page = page(
        "species",
        fetch_id=99,
        body='{"errors":[{"message":"slow down"},{"message":"second"}]}',
    )
    result = validate_responses(
        spark, write_inputs(tmp_path, raw_pages=[*PAGES, error_page, error_page]), out
    )

    expected = [
        (fetch_id, status, None, 1)
        for fetch_id, status in enumerate(STATUS_BY_BODY.values())
    ]
    expected.append((99, "errors", "slow down", 2))
    assert (
        values(result, "fetch_id", "page_status", "error_message", "copies") == expected
    )
    published = read_published(spark, f"{out}/validated", "pages").filter(
        "fetch_id != 99"
    )
    verdicts = {
        body: "usable" if status == "ok" else "quarantined"
        for body, status in STATUS_BY_BODY.items()
    }
    assert dict(values(published, "body", "verdict")) == verdicts


def test_payload_parsing_preserves_page_status(spark):
    pages = parse_pages(create_dataframe(spark, "raw_pages", PAGES), "detections")
    assert values(pages, "fetch_id", "page_status") == list(
        enumerate(STATUS_BY_BODY.values())
    )
    assert values(decode.detections(pages), "fetch_id") == [0, 1]


def test_missing_breakdown_counts_default_to_zero(spark):
    ranked = [
        {"speciesId": "1", "breakdown": None},
        {"speciesId": "2", "breakdown": {"uncertain": 3}},
    ]
    df = decode.top_species(
        parse_pages(
            create_dataframe(spark, "raw_pages", [page("top_species", ranked)]),
            "top_species",
        )
    )
    counts = values(df, "rank_no", "almost_certain", "uncertain", "detection_count")
    assert counts == [(1, 0, 0, None), (2, 0, 3, None)]


def test_accept_pages_reports_end_page_and_reason_per_fetch(spark, tmp_path, out):
    nodes = [{}, None]
    pages = [
        *[paginated_page(nodes, True, fetch_id=1)] * 2,
        paginated_page(nodes, False, fetch_id=1, page_no=3),
        page("detections", fetch_id=1, page_no=4, body=None),
        paginated_page(nodes, True, fetch_id=2),
        page("detections", fetch_id=2, page_no=2, body=None),
        paginated_page(None, False, fetch_id=3),
        paginated_page([], True, "environment", fetch_id=4),
        paginated_page(nodes, True, "environment", fetch_id=4, page_no=400),
        paginated_page(nodes, False, "environment", fetch_id=4, page_no=401),
        paginated_page(nodes, None, fetch_id=5, page_no=400),
    ]
    fetches = accept_pages(spark, write_inputs(tmp_path, raw_pages=pages), out)

    columns = (
        "fetch_id",
        "pages_landed",
        "end_page",
        "end_reason",
        "pages_accepted",
        "nodes_accepted",
    )
    assert values(fetches, *columns) == [
        (1, 3, 3, "complete", 2, 4),
        (2, 2, 2, "failed", 0, 0),
        (3, 1, 1, "empty", 1, 0),
        (4, 3, 400, "truncated", 2, 2),
        (5, 1, 400, "open", 1, 2),
    ]
    published = read_published(spark, f"{out}/accepted", "pages")
    assert values(published, "fetch_id", "page_no") == [
        (1, 1),
        (1, 3),
        (3, 1),
        (4, 1),
        (4, 400),
        (5, 400),
    ]


def test_field_audit_counts_values_by_path_and_raw_json_type(spark, tmp_path):
    data = '{"a": 1, "a": {"b": [1e999, "2", null, [true]]}, "\\u0061.b": [], "A": {}}'
    first = page("overview", body=f'{{"data": {data}}}', fetched_at=at("2025-05-01"))
    second = page(
        "overview", body=' {"data" : {"a": {"b": [7]}}} ', fetched_at=at("2025-05-02")
    )
    error_page = page("overview", body='{"data": {"c": 1}, "errors": null}')
    audit = feed_field_audit(
        spark, write_inputs(tmp_path, raw_pages=[first, first, second, error_page])
    )
    assert values(
        audit.selectExpr("*", "day(last_seen_at) AS day"), *audit.columns[1:5], "day"
    ) == [
        ("A", "object", 1, 1, 1),
        ("a", "object", 2, 2, 2),
        ("a.b", "array", 3, 2, 2),
        ("a.b[]", "array", 1, 1, 1),
        ("a.b[]", "null", 1, 1, 1),
        ("a.b[]", "number", 2, 2, 2),
        ("a.b[]", "string", 1, 1, 1),
        ("a.b[][]", "boolean", 1, 1, 1),
    ]
