"""Read and write a corpus as a single stream of token IDs, stored in Simple-8b encoded files.

A dataset directory contains `part-NNNNNN.s8b` files and an `index.json` manifest, which is written last and records
each file's document and token counts. Each part file consists entirely of little-endian 64-bit words:

    ids        the concatenated token IDs of all documents, in blocks of 1,024
    offsets    the word offset of each block, followed by the end offset of the last block
    documents  all doc_ids, then their null flags, then the per-document token counts (also Simple-8b encoded)
    footer     the word offsets of the offsets and documents sections, followed by the magic bytes "SIMPLE8B"
"""

import json
import os
from collections.abc import Iterable, Iterator
from itertools import accumulate, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, length, spark_partition_id, xxhash64

from songpost.llm.batches import encode_utf8
from songpost.llm.ordering import RangePartitioner
from songpost.llm.simple8b import BLOCK_SIZE, decode, encode
from songpost.llm.tables import configure_session, shuffle_partitions
from songpost.llm.task_files import creating, create_output_dir, open_file
from songpost.llm.tokenizing import Encoder
from songpost.operators.relational import is_skewed
from songpost.session import checkpoint
from songpost.sources.files import Location

_MAGIC = int.from_bytes(b"SIMPLE8B", "little")
_FOOTER_WORDS = 3
_READ_BATCH_IDS = 2**20
# Per-row overhead in a task, excluding the text itself.
_ROW_BYTES = 24

# A batch's doc_ids, per-document token counts, and concatenated token IDs.
EncodedBatch = tuple[pa.Array, np.ndarray, np.ndarray]


def write_token_files(
    docs: DataFrame,
    output_dir: str,
    tokenizer_file: str,
    end_id: int,
    *,
    order: Column | None = None,
) -> None:
    """Tokenize each text, append `end_id`, and write the token IDs to a new directory, one file per shuffle partition.

    `tokenizer_file` is a `tokenizers` JSON file on the machine that submits the job. Documents are sorted by the
    integer column `order` (default `doc_id`), with nulls first and ties broken by `doc_id` and a hash of the text.
    Null or empty text produces only `end_id`, and duplicate rows are preserved.
    """
    spark = configure_session(docs)
    # Python workers retain broadcast values for the duration of the job, which also preserves the encoder's word cache.
    worker_state = spark.sparkContext.broadcast(
        {"tokenizer": Path(tokenizer_file).read_text(encoding="utf-8")}
    )
    output_dir = create_output_dir(spark, output_dir)

    def tokenize_batch(batch: pa.RecordBatch) -> Iterator[EncodedBatch]:
        if "encoder" not in worker_state.value:
            # Disable tokenizer parallelism, since Spark already runs a task on every core.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            worker_state.value["encoder"] = Encoder(worker_state.value["tokenizer"])
        for doc_slice, token_ids, end_offsets in worker_state.value["encoder"].encode(
            batch["text"].to_pylist()
        ):
            yield batch["doc_id"][doc_slice], np.diff(
                end_offsets, prepend=0
            ) + 1, np.insert(token_ids, end_offsets, end_id)
        # Arrow's pool retains freed memory, which would count against the executor for the lifetime of the worker.
        pa.default_memory_pool().release_unused()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_name = f"part-{TaskContext.get().partitionId():06}.s8b"
        with creating(f"{output_dir}/{file_name}") as file:
            num_docs, num_tokens = write_token_file(
                file, chain.from_iterable(map(tokenize_batch, batches))
            )
        yield pa.record_batch(
            {"name": [file_name], "documents": [num_docs], "ids": [num_tokens]}
        )

    sort_key = col("doc_id") if order is None else order
    df = docs.select(
        sort_key.cast("long").alias("key"),
        col("doc_id").cast("long"),
        encode_utf8("text").alias("text"),
    )
    files = (
        _partition_and_sort(df)
        .select("doc_id", "text")
        .mapInArrow(write_partition, "name string, documents long, ids long")
        .collect()
    )
    worker_state.destroy()
    manifest = {"end_id": end_id, "files": [file.asDict() for file in files]}
    Location(spark, f"{output_dir}/index.json").write_text(json.dumps(manifest))


def read_token_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read one row per document: `doc_id`, `start` (stream offset), `n_tokens` and `ids` (little-endian uint32)."""
    input_dir = Location(spark, input_dir).uri()
    files = json.loads(Location(spark, f"{input_dir}/index.json").read_text())["files"]
    file_names = [file["name"] for file in files]
    stream_offsets = [0, *accumulate(file["ids"] for file in files)]

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file_index in chain.from_iterable(
            batch["id"].to_pylist() for batch in batches
        ):
            with open_file(f"{input_dir}/{file_names[file_index]}") as file:
                yield from TokenFile(file).documents(stream_offsets[file_index])

    file_indices = spark.range(0, len(files), numPartitions=max(len(files), 1))
    return file_indices.mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


def _partition_and_sort(df: DataFrame) -> DataFrame:
    """Range-partition and sort the rows, balancing by text size, or by row count if a skewed key must span files."""
    sort_cols = ["key", "doc_id", xxhash64("text")]
    num_partitions = shuffle_partitions(df)
    row_sizes = checkpoint(
        df.select("key", (length("text").cast("long") + _ROW_BYTES).alias("bytes"))
    )
    if is_skewed(row_sizes, ["key"]):
        partitioned_df = df.withColumn(
            "origin", spark_partition_id()
        ).repartitionByRange(num_partitions, *sort_cols, "origin")
    else:
        partitioned_df = RangePartitioner(
            row_sizes, "key", num_partitions, load="bytes"
        ).deal(df)
    return partitioned_df.sortWithinPartitions(*sort_cols)


def write_token_file(
    file: pa.NativeFile, batches: Iterable[EncodedBatch]
) -> tuple[int, int]:
    """Write a single token file and return its document and token counts."""
    doc_ids = []
    lengths = [np.zeros(0, np.int64)]
    offsets = []

    def write_words(words: np.ndarray) -> int:
        start = file.tell() // 8
        file.write(words.astype("<u8").tobytes())
        return start

    def write_blocks(token_ids: np.ndarray) -> None:
        words, block_starts = encode(token_ids)
        offsets.append(write_words(words) + block_starts)

    partial_block = np.zeros(0, np.uint32)
    for batch_doc_ids, batch_lengths, token_ids in batches:
        # Copy the column so that it does not keep the entire batch, including its text, in memory.
        doc_ids.append(pa.concat_arrays([batch_doc_ids]))
        lengths.append(batch_lengths)
        token_ids = np.concatenate([partial_block, token_ids])
        full_blocks, partial_block = np.split(
            token_ids, [len(token_ids) // BLOCK_SIZE * BLOCK_SIZE]
        )
        write_blocks(full_blocks)
    write_blocks(partial_block)

    all_doc_ids = pa.chunked_array(doc_ids, pa.int64())
    all_lengths = np.concatenate(lengths)
    doc_metadata = np.concatenate(
        [
            all_doc_ids.fill_null(0).to_numpy(),
            all_doc_ids.is_null().to_numpy(),
            all_lengths,
        ]
    )
    offsets_start = write_words(np.concatenate([*offsets, [file.tell() // 8]]))
    documents_start = write_words(encode(doc_metadata.view(np.uint64))[0])
    write_words(np.array([offsets_start, documents_start, _MAGIC], np.uint64))
    return len(all_lengths), int(all_lengths.sum())


class TokenFile:
    """Random-access reader for a token file. Document n has ID `doc_ids[n]`, and its tokens start at `bounds[n]`."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        footer_start = file.size() // 8 - _FOOTER_WORDS
        if (
            footer_start < 0
            or self._words(footer_start + 2, footer_start + 3)[0] != _MAGIC
        ):
            raise ValueError("not a whole token file")
        offsets_start, documents_start = self._words(
            footer_start, footer_start + 2
        ).tolist()
        self._offsets = self._words(offsets_start, documents_start).tolist()
        doc_ids, is_null, lengths = (
            decode(self._words(documents_start, footer_start))
            .view(np.int64)
            .reshape(3, -1)
        )
        self.doc_ids = pa.array(doc_ids, mask=is_null.astype(bool))
        self.bounds = np.concatenate([[0], np.cumsum(lengths)])

    def ids(self, start: int, end: int) -> np.ndarray:
        """Return the token IDs at positions `[start, end)`, reading only the blocks that contain them."""
        start_block = start // BLOCK_SIZE
        end_block = -(-end // BLOCK_SIZE)
        token_ids = decode(
            self._words(self._offsets[start_block], self._offsets[end_block]), "<u4"
        )
        return token_ids[
            start - start_block * BLOCK_SIZE : end - start_block * BLOCK_SIZE
        ]

    def documents(self, stream_offset: int) -> Iterator[pa.RecordBatch]:
        """Yield all documents in batches. `stream_offset` is the number of tokens preceding this file in the stream."""
        start_doc = 0
        while start_doc < len(self.doc_ids):
            end_doc = min(
                np.searchsorted(self.bounds, self.bounds[start_doc] + _READ_BATCH_IDS),
                len(self.doc_ids),
            )
            bounds = self.bounds[start_doc : end_doc + 1]
            byte_offsets = (4 * (bounds - bounds[0])).astype(np.int32)
            buffers = [
                None,
                pa.py_buffer(byte_offsets),
                pa.py_buffer(self.ids(bounds[0], bounds[-1])),
            ]
            yield pa.record_batch(
                {
                    "doc_id": self.doc_ids[start_doc:end_doc],
                    "start": stream_offset + bounds[:-1],
                    "n_tokens": np.diff(bounds),
                    "ids": pa.Array.from_buffers(
                        pa.binary(), end_doc - start_doc, buffers
                    ),
                }
            )
            start_doc = end_doc

    def _words(self, start: int, end: int) -> np.ndarray:
        return np.frombuffer(self._file.read_at(8 * (end - start), 8 * start), "<u8")
