"""Builders for small corpora. All texts, including the junk and malformed ones, are synthetic test data."""

import random
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "lang": pa.string(),
            "source": pa.string(),
            "n_chars": pa.int64(),
        }
    ),
    "labels": pa.schema({"doc_id": pa.int64(), "quality": pa.int32()}),
    "benchmark": pa.schema({"item_id": pa.int64(), "text": pa.string()}),
    "pages": pa.schema(
        {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
    ),
}

# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "row",
    "count",
    "key",
    "size",
    "score",
    "shard",
    "slice",
    "weight",
    "strength",
    "cleaned",
    "a.b",
)


def prose(seed: object, words: int = 100, letters: str = "abcdefghijklmnop") -> str:
    rng = random.Random(repr(seed))
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(words)
    )


def replace_words(text: str, positions: Iterable[int], marker: object = "x") -> str:
    """Replace the word at each given position with a unique placeholder."""
    words = text.split()
    for position in positions:
        words[position] = f"new{marker}at{position}"
    return " ".join(words)


def document(doc_id: int | None, text: str | None, **fields) -> dict:
    return {
        "doc_id": doc_id,
        "text": text,
        "lang": "en",
        "source": "web",
        "n_chars": len(text or ""),
    } | fields


def edge_case_documents() -> list[dict]:
    """Return documents that cover edge cases.

    Includes nulls in every column; empty, blank and very long texts; a duplicate row; and duplicate and extreme IDs.
    """
    return [
        document(901, None, lang=None, source=None, n_chars=None),
        document(902, ""),
        document(903, " \t\r\n\x0b\x0c\n"),
        document(904, "one"),
        document(905, "Été 鳥 🐦 a\xa0b \x00 İ J\u030c <|endoftext|>\r\n", source=""),
        document(906, prose("long", 120_000)),
        document(907, "w" * 50_000),
        *[document(908, prose("repeated"))] * 2,
        document(909, prose("first of an id")),
        document(909, prose("second of an id", 110)),
        document(None, prose("no id")),
        document(-(2**63), prose("lowest")),
        document(2**63 - 1, prose("highest")),
    ]


def table(
    spark: SparkSession, rows: list[dict], table_name: str = "documents"
) -> DataFrame:
    return spark.createDataFrame(pa.Table.from_pylist(rows, SCHEMAS[table_name]))


def documents_from_texts(texts: Iterable[str | None], **fields) -> list[dict]:
    return [document(doc_id, text, **fields) for doc_id, text in enumerate(texts)]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit("mine").alias(name) for name in CONFLICTING_COLUMNS))


def write_corpus(folder: Path, **tables: list[dict]) -> str:
    """Write all four corpus tables as Parquet. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for table_name, schema in SCHEMAS.items():
        pq.write_table(
            pa.Table.from_pylist(tables.get(table_name, []), schema),
            folder / f"{table_name}.parquet",
        )
    return str(folder)


def read_rows(folder: str, table_name: str = "documents") -> list[dict]:
    return pq.read_table(f"{folder}/{table_name}.parquet").to_pylist()


def run_sql(sql: str, folder: str) -> pa.Table:
    with duckdb.connect() as conn:
        for table_name in SCHEMAS:
            conn.execute(
                f"CREATE VIEW {table_name} AS FROM '{folder}/{table_name}.parquet'"
            )
        return conn.sql(sql).to_arrow_table()


def word_shingles(text: str | None, shingle_size: int) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + shingle_size])
        for start in range(max(len(words) - shingle_size + 1, min(len(words), 1)))
    }
