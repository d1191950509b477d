"""Corpus readers and DataFrame utilities shared by the operators."""

import itertools
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    broadcast,
    col,
    octet_length,
    struct,
    to_json,
    xxhash64,
)

from songpost.session import (
    DEFAULT_SETTINGS,
    SHUFFLE_SETTING,
    configure,
    get_shared_folder,
    tune_shuffle_partitions,
)
from songpost.sources.files import Location, temporary_folder

MAX_BROADCAST_BYTES = 16 * 2**20

# Limit the Arrow batch size, since each Python worker holds several copies of its batch outside the executor heap.
CORPUS_SETTINGS = DEFAULT_SETTINGS | {
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m"
}

Store = Callable[[DataFrame], DataFrame]


def configure_session(rows: DataFrame) -> SparkSession:
    """Apply Arrow batch size and skew join defaults to the DataFrame's session, preserving user overrides."""
    return configure(rows.sparkSession, CORPUS_SETTINGS)


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read the file or directory `<name>.parquet` and apply library defaults for any unset session settings."""
    path = f"{input_dir}/{name}.parquet"
    tune_shuffle_partitions(
        configure(spark, CORPUS_SETTINGS), lambda: Location(spark, path).size()
    )
    return spark.read.parquet(path)


def files_digest(
    spark: SparkSession, input_dir: str, table_names: Sequence[str]
) -> str:
    """Return a digest that changes when a file in these tables is added, removed or rewritten. Reads only metadata."""
    files = spark.read.format("binaryFile").load(
        [f"{input_dir}/{name}.parquet" for name in table_names]
    )
    count, digest = files.agg(
        F.count("*"), bit_xor(xxhash64("path", "length", "modificationTime"))
    ).first()
    return f"{count} files, {digest}"


def shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get(SHUFFLE_SETTING))


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Store]:
    """Yield a function that materializes a DataFrame as Parquet in the shared directory and reads it back.

    The tables are valid until the context exits. Unlike checkpoints, they support column pruning and give the
    optimizer accurate size statistics.
    """
    table_ids = itertools.count()
    with temporary_folder(spark, get_shared_folder(spark)) as temp_dir:

        def materialize(rows: DataFrame) -> DataFrame:
            path = f"{temp_dir}/{next(table_ids)}"
            rows.write.parquet(path)
            return spark.read.schema(rows.schema).parquet(path)

        yield materialize


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Mark a stored table for broadcast if it measures up to `MAX_BROADCAST_BYTES`. A larger one is shuffled."""
    (size_bytes,) = rows.select(F.sum(octet_length(to_json(struct("*"))) + 8)).first()
    return broadcast(rows) if (size_bytes or 0) <= MAX_BROADCAST_BYTES else rows


def pack(rows: DataFrame, **columns: Column) -> DataFrame:
    """Nest the input columns in a `row` struct to avoid name collisions with the operator's own `columns`."""
    return rows.select(
        struct("*").alias("row"),
        *(column.alias(name) for name, column in columns.items()),
    )


def unpack(packed_df: DataFrame, *result_cols: str) -> DataFrame:
    """Flatten the `row` struct and append `result_cols`, which replace any input columns of the same name."""
    input_cols = [
        name
        for name in packed_df.schema["row"].dataType.names
        if name.lower() not in result_cols
    ]
    return packed_df.select(
        *(col("row").getField(name).alias(name) for name in input_cols), *result_cols
    )
