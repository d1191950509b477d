"""Read and write web archives (WARC 1.1) as DataFrames of payload chunks.

A record is a sequence of consecutive rows with the same `record_id` and increasing `chunk_no`. Tasks compress, parse
and hash records chunk by chunk, so a multi-gigabyte record needs no more memory than one of `CHUNK_BYTES`.
"""

from collections.abc import Iterator
from datetime import datetime
from itertools import chain

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    greatest,
    isnull,
    length,
    lit,
    md5,
    regexp_replace,
    sequence,
    sha1,
    sha2,
    struct,
    substring,
    to_json,
    unhex,
    upper,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from songpost.defaults import AS_OF
from songpost.functions.times import in_utc
from songpost.llm.batches import encode_utf8
from songpost.llm.tables import broadcast_if_small, configure_session
from songpost.llm.task_files import creating, create_output_dir, open_file
from songpost.llm.warc_format import CHUNK_SCHEMA, parse_records, write_records
from songpost.operators.relational import join_lookup
from songpost.session import checkpoint
from songpost.sources.files import Location

CHUNK_BYTES = 2**16

_BATCH_BYTES, _BATCH_ROWS = 2**22, 4096


def pages_to_chunks(
    pages: DataFrame, *, chunk_bytes: int = CHUNK_BYTES, min_revisit_bytes: int = 0
) -> DataFrame:
    """Convert each row of `page_id`, `url` and `html` into a chunked record for `write_archives`.

    The payload is the UTF-8 encoded HTML, or empty if that is null. Identical payloads of at least
    `min_revisit_bytes` are deduplicated: the first page by id (nulls last) and then URL becomes a response record.
    The rest become revisit records, which refer to it and have one empty chunk. Duplicate rows give duplicate records.
    """
    payloads = pages.select(
        col("page_id").cast("long"), "url", encode_utf8("html").alias("payload")
    ).withColumns(
        {
            "payload_bytes": length("payload").cast("long"),
            # Deduplicate on SHA-256, since the SHA-1 stored in archives is vulnerable to collision attacks.
            "content": unhex(sha2("payload", 256)),
            "page": struct(isnull("page_id").alias("unnumbered"), "page_id", "url"),
        }
    )
    by_content_hash = payloads.where(col("payload_bytes") >= min_revisit_bytes).groupBy(
        "content"
    )
    canonical_pages = (
        by_content_hash.agg(F.min("page").alias("first"), F.count("*").alias("pages"))
        .where("pages > 1")
        .drop("pages")
    )
    records = join_lookup(
        payloads, broadcast_if_small(checkpoint(canonical_pages)), ["content"]
    )

    is_revisit = col("first") != col("page")
    records = records.select(
        _record_id("page").alias("record_id"),
        when(is_revisit, _record_id("first")).alias("refers_to"),
        when(is_revisit, col("first.url")).alias("refers_to_url"),
        *("page_id", "url", "payload_bytes"),
        unhex(sha1("payload")).alias("payload_sha1"),
        when(is_revisit, lit(b"")).otherwise(col("payload")).alias("stored"),
    )
    last_chunk_no = greatest(ceil(length("stored") / chunk_bytes) - 1, lit(0)).cast(
        "int"
    )
    chunks = records.withColumn("chunk_no", explode(sequence(lit(0), last_chunk_no)))
    chunk = substring("stored", col("chunk_no") * chunk_bytes + 1, chunk_bytes)
    return chunks.withColumn("chunk", chunk).drop("stored")


def write_archives(
    chunks: DataFrame, output_dir: str, *, as_of: datetime = AS_OF, gzip_level: int = 1
) -> int:
    """Write one archive per partition to a new directory, with a gzip member per record, and return the record count.

    A record's chunks must be contiguous and in order, as `pages_to_chunks` produces them; their running digest is
    validated against the record's. `as_of` sets the record date. `_SUCCESS` is written once all archives are complete.
    """
    spark = configure_session(chunks)
    date = f"{in_utc(as_of):%Y-%m-%dT%H:%M:%SZ}"
    output_dir = create_output_dir(spark, output_dir)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(batch.to_pylist() for batch in batches)
        if first_row := next(rows, None):
            with creating(
                f"{output_dir}/part-{TaskContext.get().partitionId():06}.warc.gz"
            ) as archive:
                count = write_records(
                    chain([first_row], rows), archive, date, gzip_level
                )
            yield pa.record_batch({"records": [count]})

    (count,) = (
        chunks.mapInArrow(write_partition, "records long").agg(F.sum("records")).first()
    )
    Location(spark, f"{output_dir}/_SUCCESS").write_text("")
    return count or 0


def read_chunks(
    spark: SparkSession, path: str, *, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read all `.warc` and `.warc.gz` files at `path` into rows with at most `chunk_bytes` of payload each.

    Every chunk includes its record's fields and the cumulative size and base32 SHA-1 of the payload. An empty payload
    yields one empty chunk. Payloads exclude HTTP headers. A truncated or malformed archive raises an error.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for archive_path in chain.from_iterable(
            batch["path"].to_pylist() for batch in batches
        ):
            with open_file(archive_path) as file:
                for row in parse_records(file, archive_path, chunk_bytes):
                    rows.append(row)
                    buffered_bytes += len(row["chunk"])
                    if buffered_bytes >= _BATCH_BYTES or len(rows) == _BATCH_ROWS:
                        yield pa.RecordBatch.from_pylist(rows, CHUNK_SCHEMA)
                        rows, buffered_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, CHUNK_SCHEMA)

    # Spark lists the files and partitions them by size. It does not load them unless `content` is selected.
    archives = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{warc,warc.gz}")
        .load(path)
    )
    return archives.select("path").mapInArrow(
        read_partition, from_arrow_schema(CHUNK_SCHEMA)
    )


def summarise_records(chunks: DataFrame) -> DataFrame:
    """Return one row per record from `read_chunks`, with the `payload_bytes` and `payload_digest` computed on read.

    A revisit inherits both from the record it refers to, whose page id is `refers_to_page`; they are null if that
    record is missing from the archives. `intact` indicates whether the digest matches the one in the record header.
    """
    configure_session(chunks)
    column_renames = {
        "bytes_so_far": "payload_bytes",
        "digest_so_far": "payload_digest",
    }
    records = checkpoint(
        chunks.where("is_last")
        .drop("chunk", "chunk_no", "is_last")
        .withColumnsRenamed(column_renames)
    )
    is_revisit = col("record_type").eqNullSafe("revisit")
    non_revisits = records.where(~is_revisit)
    originals = non_revisits.where("record_id IS NOT NULL").groupBy(
        col("record_id").alias("refers_to")
    )
    originals = originals.agg(
        F.min(
            struct(*column_renames.values(), col("page_id").alias("refers_to_page"))
        ).alias("it")
    )
    revisits = records.where(is_revisit).drop(*column_renames.values())
    revisits = join_lookup(
        revisits, originals.select("refers_to", "it.*"), ["refers_to"]
    )
    all_records = non_revisits.unionByName(revisits, allowMissingColumns=True)
    stated_digest = upper("stated_digest")
    return all_records.withColumn(
        "intact",
        when(
            stated_digest.startswith("SHA1:"),
            stated_digest.endswith(col("payload_digest")),
        ),
    )


def _record_id(page_col: str) -> Column:
    """Derive a name-based UUID from the page and its payload, so a revisit can reference another task's record."""
    hex_digest = md5(to_json(struct(col(page_col).alias("page"), "content")))
    return regexp_replace(
        hex_digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
