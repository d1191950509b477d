"""Align the tokens of two tokenizers over a corpus, to transfer a model's vocabulary or outputs between them.

An alignment group ends at each token boundary shared by both tokenizers, and each A token in a group is linked to each
of its B tokens. A single pass over the texts writes an inverted index that maps each token id pair to `pair_bitmaps`
of the documents that link it. A pair's document frequency is the popcount of its bitmaps, and the same bitmaps map any
per-pair value back to the documents. Texts and individual links are therefore never shuffled, and a pair that occurs
in every document costs one row per block and bit plane.
"""

import os
from collections.abc import Iterator, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, explode, expr, zeroifnull
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from songpost.llm import pair_bitmaps
from songpost.llm.batches import slice_by_bytes, encode_utf8
from songpost.llm.pair_bitmaps import BitmapBlockBuilder
from songpost.llm.tables import configure_session
from songpost.llm.token_groups import Aligner
from songpost.operators.relational import join_lookup

PAIR_KEY = ["a_id", "b_id"]

_BITMAP_COLUMNS = [*PAIR_KEY, "plane", "occupied", "words"]
_DOCUMENT_SCHEMA = "place int, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string"
_LOOKUP_BYTES = 2**22
_ROWS_PER_BATCH = 2**15
_ROW_GROUP_BYTES = 2**24


class AlignmentIndex:
    """Reader for an index written by `write_alignment_index`."""

    def __init__(self, spark: SparkSession, folder: str):
        index_df = spark.read.parquet(folder)
        self._documents = index_df.where("place IS NOT NULL").drop(*_BITMAP_COLUMNS)
        self._bitmaps = index_df.where("plane IS NOT NULL").select(
            "block", *_BITMAP_COLUMNS
        )

    def pair_counts(self) -> DataFrame:
        """Return the document `count` of each linked (`a_id`, `b_id`) pair.

        `best` flags the pairs with the highest count for their `a_id`, including ties.
        """
        words = self._bitmaps.where("plane = 0").select(
            *PAIR_KEY, explode("words").alias("word")
        )
        counts = words.groupBy(*PAIR_KEY).agg(F.sum(bit_count("word")).alias("count"))
        # Each window partition is bounded by the size of B's vocabulary.
        return counts.withColumn(
            "best", expr("count = max(count) OVER (PARTITION BY a_id)")
        )

    def document_scores(self) -> DataFrame:
        """Return each document with `n_best` (number of best-pair links) and `count_sum` (sum of its links' counts)."""
        return self.sum_over_links(
            self.pair_counts().selectExpr(
                *PAIR_KEY, "best AS n_best", "count AS count_sum"
            )
        )

    def sum_over_links(self, pair_values: DataFrame) -> DataFrame:
        """Return each document with the integer non-key columns of `pair_values` summed over its links.

        `pair_values` must have at most one row per pair. Missing pairs and nulls count as 0.
        """
        measures = [name for name in pair_values.columns if name not in PAIR_KEY]
        pair_values = pair_values.select(
            *PAIR_KEY,
            *(zeroifnull(F.col(name).cast("long")).alias(name) for name in measures),
        )

        def sum_block_measures(
            block_key: tuple[pa.Scalar, ...], bitmaps: pa.Table, lookup: pa.Table
        ) -> pa.Table:
            lookup_keys = pair_bitmaps.pair_keys(lookup)
            bitmap_keys = pair_bitmaps.pair_keys(bitmaps)
            sort_order = np.r_[np.argsort(lookup_keys), len(lookup_keys)]
            lookup_idx = sort_order[
                np.searchsorted(lookup_keys[sort_order[:-1]], bitmap_keys)
            ]
            values = np.array(
                [np.r_[lookup[name].to_numpy(), 0][lookup_idx] for name in measures]
            )
            sums = pair_bitmaps.sum_over_links(
                bitmaps, values * (np.r_[lookup_keys, -1][lookup_idx] == bitmap_keys)
            )
            doc_offsets = np.flatnonzero(sums.any(axis=0))
            key_cols = {
                "block": np.full(len(doc_offsets), block_key[0].as_py()),
                "place": doc_offsets.astype(np.int32),
            }
            return pa.table(key_cols | dict(zip(measures, sums[:, doc_offsets])))

        # Join only the bitmap keys to the values, so the bitmaps themselves are shuffled just once.
        block_pairs = self._bitmaps.where("plane = 0").select(
            F.col("block").alias("home"), *PAIR_KEY
        )
        lookup_df = join_lookup(block_pairs, pair_values, PAIR_KEY, "inner")
        cogrouped = self._bitmaps.groupBy("block").cogroup(
            lookup_df.toDF(*lookup_df.columns).groupBy("home")
        )
        sums = cogrouped.applyInArrow(
            sum_block_measures,
            ", ".join(
                ["block long, place int", *(f"{name} long" for name in measures)]
            ),
        )
        return (
            self._documents.join(sums, ["block", "place"], "left")
            .fillna(0, measures)
            .drop("block", "place")
        )


def write_alignment_index(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    piece_model_file: str,
    kept: Mapping[str, Column] | None = None,
) -> AlignmentIndex:
    """Align a byte-level tokenizer (A) and a SentencePiece model (B) on each text and write the index to a new folder.

    The index stores each document's `doc_id`, its token, group and link counts, and its `groups` in the form
    `a1,a2|b1;a3|b2,b3`. As `groups` is four times the size of the text, `kept` can define derived columns to store
    instead.

    A space is prepended to the text for both tokenizers. A text that is null or empty, or that does not round-trip
    exactly through both, has no tokens and empty `groups`. Long texts are not truncated, and long groups are never
    expanded into their links. Each row is a separate document regardless of its id. Other columns are ignored.
    """
    spark = configure_session(docs)
    file_contents = (
        Path(tokenizer_file).read_text("utf-8"),
        Path(piece_model_file).read_bytes(),
    )
    # Python workers retain a broadcast value for the whole job, which also preserves the aligner's word cache.
    worker_cache = spark.sparkContext.broadcast({"files": file_contents})
    schema = StructType.fromDDL(
        f"block long, {_DOCUMENT_SCHEMA}, {pair_bitmaps.COLUMNS}"
    )
    arrow_schema = to_arrow_schema(schema)

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if "aligner" not in worker_cache.value:
            # Spark already runs a task on every core.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            worker_cache.value["aligner"] = Aligner(*worker_cache.value["files"])
        for block_id, columns in _build_index_rows(
            batches,
            worker_cache.value["aligner"],
            TaskContext.get().partitionId() << 32,
        ):
            n_rows = len(next(iter(columns.values())))
            columns = (
                dict.fromkeys(schema.names, pa.nulls(n_rows))
                | columns
                | {"block": np.full(n_rows, block_id)}
            )
            yield from pa.table(columns).cast(arrow_schema).to_batches(_ROWS_PER_BATCH)
        pa.default_memory_pool().release_unused()

    index_df = docs.select(
        F.col("doc_id").cast("long"), encode_utf8("text").alias("text")
    ).mapInArrow(index_partition, schema)
    if kept is not None:
        index_df = index_df.select(
            *index_df.drop("groups").columns,
            *(col.alias(name) for name, col in kept.items()),
        )
    index_df.write.option("parquet.block.size", _ROW_GROUP_BYTES).parquet(folder)
    worker_cache.destroy()
    return AlignmentIndex(spark, folder)


def _build_index_rows(
    batches: Iterator[pa.RecordBatch], aligner: Aligner, first_block_id: int
) -> Iterator[tuple[int, dict]]:
    """Yield (block id, columns) for each block's document rows and bitmap rows. One task commits both together."""
    builder = BitmapBlockBuilder(first_block_id)
    for batch in (
        chunk
        for batch in batches
        for chunk in pa.table(batch).to_batches(pair_bitmaps.BLOCK_DOCUMENTS)
    ):
        texts = batch["text"].to_pylist()
        for lookup_slice in slice_by_bytes(texts, _LOOKUP_BYTES):
            for doc_slice, groups in aligner.align(texts[lookup_slice]):
                if not builder.has_room(len(groups)):
                    yield builder.number, builder.bitmaps()
                    builder = BitmapBlockBuilder(builder.number + 1)
                id_cols = {
                    "place": builder.add(groups),
                    "doc_id": batch["doc_id"][lookup_slice][doc_slice],
                }
                yield builder.number, id_cols | groups.totals() | {
                    "groups": aligner.written(groups)
                }
    if builder.documents:
        yield builder.number, builder.bitmaps()
