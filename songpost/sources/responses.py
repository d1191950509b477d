"""Validate raw API response pages and parse the payload of each response kind."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, octet_length, xxhash64

from songpost.operators.relational import deduplicate_latest, split_by_key_uniqueness

PAGE_KEY = ("fetch_id", "page_no")

# Sort key that orders pages from oldest to newest.
PAGE_ORDER = ("fetched_at", "fetch_id", "page_no")

# Parsed pages take about as much memory as their bodies.
BODY_BYTES_PER_TASK = 32 * 2**20

# Map output column names to API field names.
SPECIES_FIELDS = {
    "common_name": "commonName",
    "scientific_name": "scientificName",
    "ebird_url": "ebirdUrl",
    "image_url": "imageUrl",
    "thumbnail_url": "thumbnailUrl",
    "color": "color",
    "wikipedia_summary": "wikipediaSummary",
}
MEASURE_FIELDS = {
    "temperature": "temperature",
    "humidity": "humidity",
    "barometric_pressure": "barometricPressure",
    "sound_pressure_level": "soundPressureLevel",
    "aqi": "aqi",
    "eco2": "eco2",
    "voc": "voc",
}
GRADE_FIELDS = {
    "almost_certain": "almostCertain",
    "very_likely": "veryLikely",
    "uncertain": "uncertain",
    "unlikely": "unlikely",
}

_SPECIES_DDL = ", ".join(f"{name}: string" for name in SPECIES_FIELDS.values())
_MEASURES_DDL = ", ".join(f"{name}: double" for name in MEASURE_FIELDS.values())
_GRADES_DDL = ", ".join(f"{name}: bigint" for name in GRADE_FIELDS.values())
_NAMED_SPECIES_DDL = "speciesId: string, species: struct<commonName: string>"
_PAGE_INFO_DDL = "pageInfo: struct<hasNextPage: boolean>"

# Payload path for each response kind, relative to `data`.
PAYLOAD_PATHS = {
    "detections": "station.detections",
    "environment": "station.sensors.environmentHistory",
    "species": "allSpecies.nodes",
    "top_species": "station.topSpecies",
    "daily_counts": "dailyDetectionCounts",
    "time_of_day": "station.timeOfDayDetectionCounts",
    "probabilities": "station.probabilities",
    "overview": "station",
}

# String fields also accept JSON numbers and preserve their original digits.
PAYLOAD_TYPES = {
    "detections": f"""struct<{_PAGE_INFO_DDL}, nodes: array<struct<
        id: string, timestamp: string, speciesId: string, species: struct<{_SPECIES_DDL}>,
        confidence: double, probability: double, score: double, certainty: string>>>""",
    "environment": f"struct<{_PAGE_INFO_DDL}, nodes: array<struct<timestamp: string, {_MEASURES_DDL}>>>",
    "species": f"array<struct<id: string, {_SPECIES_DDL}>>",
    "top_species": f"""array<struct<speciesId: string, count: bigint, averageProbability: double,
        breakdown: struct<{_GRADES_DDL}>, species: struct<{_SPECIES_DDL}>>>""",
    "daily_counts": f"""array<struct<date: string, dayOfYear: bigint, total: bigint,
        counts: array<struct<{_NAMED_SPECIES_DDL}, count: bigint>>>>""",
    "time_of_day": f"array<struct<{_NAMED_SPECIES_DDL}, count: bigint, bins: array<struct<count: bigint, key: string>>>>",
    "probabilities": f"array<struct<{_NAMED_SPECIES_DDL}, weeks: array<double>>>",
    "overview": f"""struct<name: string, location: string, timezone: string, type: string,
        coords: struct<lat: double, lon: double>, counts: struct<detections: bigint, species: bigint>,
        earliestDetectionAt: string, latestDetectionAt: string,
        weather: struct<temp: double, feelsLike: double, humidity: double, pressure: double, description: string,
            windSpeed: double, cloudiness: double, sunrise: string, sunset: string>,
        sensors: struct<environment: struct<{_MEASURES_DDL}, timestamp: string>>>""",
}

# Minimal schema for tracking pagination of both paginated kinds: nodes can be counted but their fields are not parsed.
_PAGING_TYPE = f"struct<{_PAGE_INFO_DDL}, nodes: array<struct<>>>"
_PAGING_DATA_TYPE = f"struct<station: struct<detections: {_PAGING_TYPE}, sensors: struct<environmentHistory: {_PAGING_TYPE}>>>"

_ANY_OBJECT_TYPE = "struct<>"


def filter_by_kind(raw_pages: DataFrame, *kinds: str) -> DataFrame:
    return raw_pages.filter(col("kind").isin(*kinds))


def deduplicate_pages(raw_pages: DataFrame) -> DataFrame:
    """Return one row per page, with its number of occurrences in `copies`."""
    first_values = [
        expr(f"first({name}) AS {name}")
        for name in raw_pages.columns
        if name not in PAGE_KEY
    ]
    return raw_pages.groupBy(*PAGE_KEY).agg(*first_values, count("*").alias("copies"))


def fingerprint(raw_pages: DataFrame) -> str:
    """Return a fingerprint of the pages that is independent of row order, file layout and duplicates."""
    hashes = raw_pages.select(xxhash64(*PAGE_ORDER).alias("page"))
    fingerprint_sql = "format_string('%d-pages-%x', count(DISTINCT page), zeroifnull(bit_xor(DISTINCT page)))"
    return hashes.selectExpr(fingerprint_sql).first()[0]


def _strict_parse_sql(data_type: str) -> str:
    """Build SQL that strictly parses `body` into `items` and a corrupt-record field, `flaw`, that is null on success.

    Spark's parser ignores trailing content after the first JSON value. To detect it, the body is wrapped in
    an array whose second element, the `seal` sentinel, is only reached if the body ends cleanly. `errors` is
    a variant so that a JSON null can be distinguished from a missing key.
    """
    return f"""from_json(
        '{{"items":[' || body || ',{{"seal":' || octet_length(body) || '}}]}}',
        'items array<struct<data: {data_type}, errors: variant, seal: int>>, flaw string',
        map('columnNameOfCorruptRecord', 'flaw', 'allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false'))"""


def _page_status_sql(items: str) -> str:
    """Build SQL that derives `page_status` and `error_message` from the `items` of `_strict_parse_sql`."""
    response = f"get({items}, 0)"
    is_well_formed = f"(array_size({items}) = 2 AND {response} IS NOT NULL AND get({items}, 1).seal = octet_length(body))"
    return f"""named_struct(
        'page_status', CASE WHEN {is_well_formed} IS NOT TRUE THEN 'malformed' WHEN {response}.errors IS NOT NULL THEN 'errors'
                            WHEN {response}.data IS NULL THEN 'no_data' ELSE 'ok' END,
        'error_message', CASE WHEN {is_well_formed} THEN try_variant_get({response}.errors, '$[0].message', 'string') END)"""


def validate_pages(pages: DataFrame, data_type: str = _ANY_OBJECT_TYPE) -> DataFrame:
    """Add `page_status`, `error_message` and, for valid pages, `data`. An invalid body never fails the query.

    The status is `malformed` unless the body is exactly one JSON object, `errors` if that key is
    present with any value, `no_data` unless `data` is an object, and `ok` otherwise. A valid page is
    flagged as `mistyped` if any of its values did not match `data_type` and was set to null.

    Bodies that parse cleanly are parsed once. The rest are reparsed without field types to distinguish
    malformed JSON from a type mismatch. Each parse is wrapped in a generator so that the optimizer cannot
    duplicate it into downstream filters.
    """
    parsed = pages.selectExpr(
        "*", f"inline(array({_strict_parse_sql(data_type)})) AS (typed, flaw)"
    )
    reparsed = parsed.selectExpr(
        "*",
        f"explode(array(nvl2(flaw, {_strict_parse_sql(_ANY_OBJECT_TYPE)}.items, NULL))) AS untyped",
    )
    validated = reparsed.selectExpr(
        "*",
        f"IF(flaw IS NULL, {_page_status_sql('typed')}, {_page_status_sql('untyped')}) AS verdict",
    )
    return validated.selectExpr(
        *pages.columns,
        "verdict.*",
        "IF(verdict.page_status = 'ok', get(typed, 0).data, NULL) AS data",
        "verdict.page_status = 'ok' AND flaw IS NOT NULL AS mistyped",
    )


def _with_payload(pages: DataFrame, kind: str) -> DataFrame:
    data_type = PAYLOAD_TYPES[kind]
    for name in reversed(PAYLOAD_PATHS[kind].split(".")):
        data_type = f"struct<{name}: {data_type}>"
    return validate_pages(pages, data_type).selectExpr(
        "* EXCEPT (body, data)",
        "IF(page_status != 'ok' OR mistyped, body, NULL) AS body",
        f"data.{PAYLOAD_PATHS[kind]} AS payload",
    )


def parse_pages(raw_pages: DataFrame, kind: str) -> DataFrame:
    """Deduplicate, validate and parse the pages of one kind.

    `payload` is set only for valid pages, and `body` is retained only for invalid or mistyped ones.
    """
    return _with_payload(deduplicate_pages(filter_by_kind(raw_pages, kind)), kind)


def parse_stored_pages(raw_pages: DataFrame, kind: str) -> DataFrame:
    """Parse a full stored table like `parse_pages`, shuffling only the bodies of duplicated pages."""
    return _with_payload(
        _deduplicate_stored_pages(filter_by_kind(raw_pages, kind)), kind
    )


def repartition_and_parse_pages(raw_pages: DataFrame, kind: str) -> DataFrame:
    """Parse like `parse_pages`, limiting tasks to about `BODY_BYTES_PER_TASK`. Use when the result will be cached.

    Spark would otherwise size tasks by compressed bytes, and bodies compress to a fifth of their size or less.
    """
    pages = filter_by_kind(raw_pages, kind)
    parallelism = raw_pages.sparkSession.sparkContext.defaultParallelism
    total_bytes = pages.agg(F.sum(octet_length("body"))).first()[0] or 1
    num_partitions = max(
        math.ceil(total_bytes / BODY_BYTES_PER_TASK),
        min(parallelism, math.ceil(total_bytes / 2**20)),
    )
    return _with_payload(
        _deduplicate_stored_pages(pages).repartition(num_partitions, *PAGE_KEY), kind
    )


def _deduplicate_stored_pages(pages: DataFrame) -> DataFrame:
    unique, duplicates = split_by_key_uniqueness(pages, PAGE_KEY)
    return unique.withColumn("copies", lit(1)).unionByName(
        deduplicate_pages(duplicates)
    )


def get_valid_pages(raw_pages: DataFrame, kind: str) -> DataFrame:
    """Return the valid pages of one kind with their `payload`, without deduplicating or shuffling them."""
    return _with_payload(filter_by_kind(raw_pages, kind), kind).filter(
        "page_status = 'ok'"
    )


def get_latest_pages(
    raw_pages: DataFrame, kind: str, condition: str = "true"
) -> DataFrame:
    """Return each station's latest valid page of one kind that matches `condition`, with its `payload`."""
    return deduplicate_latest(
        get_valid_pages(raw_pages, kind).filter(condition), ["station_id"], PAGE_ORDER
    )


def parse_paging(raw_pages: DataFrame) -> DataFrame:
    """Validate detection and sensor pages and add a pagination-only `payload`, whose nodes are empty but countable."""
    paths = (f"data.{PAYLOAD_PATHS[kind]}" for kind in ("detections", "environment"))
    payload_sql = f"IF(kind = 'detections', {', '.join(paths)}) AS payload"
    return validate_pages(raw_pages, _PAGING_DATA_TYPE).selectExpr("*", payload_sql)
