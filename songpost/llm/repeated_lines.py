"""Remove boilerplate lines shared by many documents, such as menus, footers and licences.

Lines are counted by their 128-bit hashes, so the text itself is never shuffled. The counts are stored in a sharded
index. Each shard is a minimal perfect hash with a fingerprint array and a count array, about ten bytes per line.
Shards are files in a shared directory, and the tasks that read the documents look up counts without a shuffle.

Lines are split on line feeds and compared after trimming ASCII whitespace and lowercasing A to Z.
Blank lines are never counted or removed.
"""

import math
from dataclasses import dataclass
from itertools import chain, compress, islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, conv, explode, substring

from songpost.llm.arrays import run_starts
from songpost.llm.batches import make_text_udf
from songpost.llm.perfect_hash import CountTable, digests_to_keys
from songpost.llm.tables import configure_session, pack, unpack
from songpost.llm.task_files import creating, read_file_buffer, create_output_dir
from songpost.session import checkpoint, resolve_output_folder

LINES_PER_SHARD = 2**18

_BLANK = xxhash.xxh3_128_digest(b"")
_CLEANED = "text string, n_lines long, n_dropped long"


@dataclass(frozen=True)
class LineIndex:
    """Document frequency index for lines that occur in at least `floor` documents.

    `folder` contains one file per non-empty shard. `shard_bytes` holds the size of every shard, including empty ones.
    """

    folder: str
    shard_bytes: tuple[int, ...]
    floor: int


def index_lines(
    docs: DataFrame, floor: int = 2, folder: str | None = None
) -> LineIndex:
    """Write a document frequency index of lines to a new directory. It supports any threshold of at least `floor`."""
    spark = configure_session(docs)
    folder = create_output_dir(spark, resolve_output_folder(spark, folder))
    counts = (
        docs.select(explode(_distinct_line_hashes("text")).alias("digest"))
        .groupBy("digest")
        .count()
    )
    counts = checkpoint(counts.filter(col("count") >= floor))
    shard_count = max(1, math.ceil(counts.count() / LINES_PER_SHARD))

    def write_shard(line_counts: pa.Table) -> pa.Table:
        shard = line_counts["shard"][0].as_py()
        with creating(f"{folder}/{shard}") as file:
            size = file.write(
                CountTable.encode(
                    digests_to_keys(line_counts["digest"].to_pylist()),
                    line_counts["count"].to_numpy(),
                )
            )
        return pa.table({"shard": [shard], "size": [size]})

    shard_groups = counts.withColumn("shard", _shard_id("digest", shard_count)).groupBy(
        "shard"
    )
    shard_sizes = dict(
        shard_groups.applyInArrow(write_shard, "shard long, size long").collect()
    )
    return LineIndex(
        folder, tuple(shard_sizes.get(shard, 0) for shard in range(shard_count)), floor
    )


def drop_repeated_lines(
    docs: DataFrame,
    min_documents: int = 10,
    index: LineIndex | None = None,
    cache_bytes: int = 2**27,
) -> DataFrame:
    """Remove lines found in at least `min_documents` documents from `text`, and add `n_lines` and `n_dropped`.

    Counts come from `index`, which is built from `docs` by default. A line counts once per row, and duplicate rows
    count separately. Null or empty text is treated as one empty line. Removing every line leaves an empty string,
    and long texts are never truncated.

    Each task caches up to `cache_bytes` of shards and reopens the rest for each batch. This is cheap on a mounted
    file system, where shards are memory-mapped; on an object store, the cache should fit the whole index.
    """
    configure_session(docs)
    index = index or index_lines(docs, floor=min_documents)
    if min_documents < max(index.floor, 1):
        raise ValueError(
            f"min_documents must be at least {max(index.floor, 1)} for this index"
        )
    max_cached_shards = np.searchsorted(
        np.cumsum(index.shard_bytes), cache_bytes, "right"
    )
    shard_cache = {}

    def lookup_counts(shard: int, keys: np.ndarray) -> np.ndarray:
        table = shard_cache.get(shard) or CountTable(
            read_file_buffer(f"{index.folder}/{shard}")
        )
        if shard < max_cached_shards:
            shard_cache[shard] = table
        return table.counts(keys)

    def clean_batch(texts: list[bytes]) -> list[tuple]:
        digests = [_hash_lines(text) for text in texts]
        keys = digests_to_keys(chain.from_iterable(digests))
        shard_ids = (keys[:, 0] >> 32) % len(index.shard_bytes)
        counts = np.zeros(len(keys), np.int64)
        order = np.argsort(shard_ids)
        for line_indices in np.split(order, run_starts(shard_ids[order])[1:]):
            if index.shard_bytes[shard := int(shard_ids[line_indices[0]])]:
                counts[line_indices] = lookup_counts(shard, keys[line_indices])
        keep_mask = iter((counts < min_documents).tolist())
        return [
            _filter_lines(text, list(islice(keep_mask, len(doc_digests))))
            for text, doc_digests in zip(texts, digests)
        ]

    cleaned = pack(
        docs, cleaned=make_text_udf(clean_batch, _CLEANED, batch_bytes=2**23)("text")
    )
    return unpack(cleaned.select("row", "cleaned.*"), "text", "n_lines", "n_dropped")


def _hash_lines(text: bytes) -> list[bytes]:
    return [xxhash.xxh3_128_digest(line.strip()) for line in text.lower().split(b"\n")]


def _distinct_line_hashes(text: str) -> Column:
    return make_text_udf(
        lambda texts: [sorted(set(_hash_lines(t)) - {_BLANK}) for t in texts],
        "array<binary>",
    )(text)


def _shard_id(digest_col: str, shard_count: int) -> Column:
    """Derive the shard id from the first four bytes of the digest. The last eight are used as the fingerprint."""
    return conv(F.hex(substring(digest_col, 1, 4)), 16, 10).cast("long") % shard_count


def _filter_lines(text: bytes, keep_mask: list[bool]) -> tuple[str, int, int]:
    filtered_text = b"\n".join(compress(text.split(b"\n"), keep_mask))
    return (
        filtered_text.decode(errors="replace"),
        len(keep_mask),
        keep_mask.count(False),
    )
