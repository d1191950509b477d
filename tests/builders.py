"""Builders for small input tables. All stations, birds and responses are synthetic test data."""

import itertools
import json
import os
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from songpost.defaults import AS_OF
from songpost.schemas import TABLE_SCHEMAS
from songpost.sources.responses import PAYLOAD_PATHS

_ids = itertools.count(1)


def at(iso_timestamp: str) -> datetime:
    return datetime.fromisoformat(iso_timestamp).replace(tzinfo=UTC)


def ago(**duration: float) -> datetime:
    return AS_OF - timedelta(**duration)


def detection(species: str | None = "1", time: datetime = AS_OF, **fields) -> dict:
    return {
        "detection_id": f"d{next(_ids)}",
        "station_id": 1,
        "detected_at": time,
        "species_id": species,
        "common_name": f"Bird {species}",
        "scientific_name": f"Avis {species}",
        "ingested_at": time,
    } | fields


def reading(time: datetime, temperature: float | None = 10.0, **fields) -> dict:
    return {
        "station_id": 1,
        "read_at": time,
        "temperature": temperature,
        "ingested_at": time,
    } | fields


def node(
    detection_id: str | None,
    time: datetime | str | None,
    species: str | None = "1",
    **fields,
) -> dict:
    timestamp = time.isoformat() if isinstance(time, datetime) else time
    return {"id": detection_id, "timestamp": timestamp, "speciesId": species} | fields


def response(kind: str, payload) -> str:
    for key in reversed(["data", *PAYLOAD_PATHS[kind].split(".")]):
        payload = {key: payload}
    return json.dumps(payload)


def page(kind: str, payload=None, **fields) -> dict:
    metadata = {
        "fetch_id": next(_ids) + 10_000,
        "page_no": 1,
        "station_id": 1,
        "kind": kind,
        "fetched_at": AS_OF,
    }
    return metadata | {"body": response(kind, payload)} | fields


def paginated_page(
    nodes: list | None,
    has_next_page: bool | None = False,
    kind: str = "detections",
    **fields,
) -> dict:
    return page(
        kind, {"pageInfo": {"hasNextPage": has_next_page}, "nodes": nodes}, **fields
    )


def create_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(TABLE_SCHEMAS[table_name]))


def create_dataframe(
    spark: SparkSession, table_name: str, rows: list[dict]
) -> DataFrame:
    return spark.createDataFrame(
        create_arrow_table(table_name, rows), TABLE_SCHEMAS[table_name]
    )


def write_inputs(folder: Path, **tables: list[dict]) -> str:
    """Write each table as a single Parquet file."""
    folder.mkdir(exist_ok=True)
    for table_name, rows in tables.items():
        pq.write_table(
            create_arrow_table(table_name, rows), folder / f"{table_name}.parquet"
        )
    return str(folder)


def append_input_file(folder: Path, table_name: str, rows: list[dict]) -> str:
    """Atomically add a Parquet file to a table directory by writing a hidden file and renaming it."""
    table_dir = folder / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(create_arrow_table(table_name, rows), table_dir / ".landing")
    (table_dir / ".landing").rename(table_dir / f"{uuid.uuid4().hex}.parquet")
    return str(folder)


@contextmanager
def blanked(files: list[Path]) -> Iterator[None]:
    """Temporarily zero-fill files so that reads fail, preserving their sizes and timestamps."""

    def overwrite(file: Path, content: bytes) -> None:
        original_stat = file.stat()
        file.write_bytes(content)
        os.utime(file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))

    original_contents = {file: file.read_bytes() for file in files}
    for file, content in original_contents.items():
        overwrite(file, bytes(len(content)))
    yield
    for file, content in original_contents.items():
        overwrite(file, content)


def make_days_unreadable(table_path: str, *days: str) -> AbstractContextManager:
    """Temporarily corrupt a stored table's files in the given date partitions."""
    files = [
        file for day in days for file in Path(table_path).glob(f"*/*={day}/*.parquet")
    ]
    assert len(files) >= len(days)
    return blanked(files)


def records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def values(df: DataFrame, *columns: str) -> list:
    """Collect `columns` as a sorted list of tuples (or scalars for a single column), with nulls last."""
    rows = zip(
        *(column.to_pylist() for column in df.select(*columns).toArrow().columns)
    )
    sorted_rows = sorted(
        rows, key=lambda row: [(value is None, value) for value in row]
    )
    return [row[0] for row in sorted_rows] if len(columns) == 1 else sorted_rows
