"""Profiling of the JSON fields in landed responses, independent of the schemas the decoders expect."""

import json
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, inline
from pyspark.sql.pandas.types import from_arrow_type

from songpost.schemas import build_schema

_JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    float: "number",
    bool: "boolean",
    type(None): "null",
}
_FIELD_COUNTS_TYPE = pa.list_(
    pa.struct(
        {"field_path": pa.string(), "json_type": pa.string(), "values": pa.int64()}
    )
)


def audit_json_fields(pages: DataFrame) -> DataFrame:
    """Return counts and first/last seen times for each `field_path` under `data`, by `kind` and `json_type`.

    `pages` must be valid and deduplicated. Paths join keys with `.` and mark each array with `[]`. If an object
    has duplicate keys, the last value is used. Spark has no built-in function to traverse JSON of arbitrary
    depth, so each task counts its pages' values in Python.
    """

    def count_field_values(body: str) -> list[tuple[bytes, str, int]]:
        counts = Counter()
        stack = list(json.loads(body, parse_int=float)["data"].items())
        while stack:
            path, value = stack.pop()
            counts[path, type(value)] += 1
            if isinstance(value, dict):
                stack += [(f"{path}.{key}", child) for key, child in value.items()]
            elif isinstance(value, list):
                stack += zip([f"{path}[]"] * len(value), value)
        # A JSON escape sequence can leave an unpaired surrogate in a key.
        return [
            (path.encode(errors="backslashreplace"), _JSON_TYPES[value_type], n)
            for (path, value_type), n in counts.items()
        ]

    def profile_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            field_counts = pa.array(
                (count_field_values(body.as_py()) for body in batch["body"]),
                _FIELD_COUNTS_TYPE,
            )
            yield batch.drop_columns("body").append_column("fields", field_counts)

    payloads = pages.select("kind", "fetched_at", "body")
    profiled = payloads.mapInArrow(
        profile_batches,
        build_schema(
            payloads.drop("body").schema, fields=from_arrow_type(_FIELD_COUNTS_TYPE)
        ),
    )
    return (
        profiled.select("kind", "fetched_at", inline("fields"))
        .groupBy("kind", "field_path", "json_type")
        .agg(
            F.sum("values").alias("value_count"),
            count("*").alias("page_count"),
            F.min("fetched_at").alias("first_seen_at"),
            F.max("fetched_at").alias("last_seen_at"),
        )
    )
