"""Arrow UDF helpers that process a text column in size-bounded batches."""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# Small enough that the arrays built from one batch fit in a CPU core's cache.
BATCH_BYTES = 2**19


def encode_utf8(text: Column | str) -> Column:
    """Encode a text column as UTF-8 bytes, treating null as empty."""
    return coalesce(text, lit("")).cast("binary")


def slice_by_bytes(texts: Sequence[bytes], target_bytes: int) -> Iterator[slice]:
    """Split texts into contiguous slices, ending each one once its size reaches `target_bytes`."""
    start = n_bytes = 0
    for end, text in enumerate(texts, 1):
        n_bytes += len(text)
        if n_bytes >= target_bytes or end == len(texts):
            yield slice(start, end)
            start, n_bytes = end, 0


def make_text_udf(
    func: Callable[..., Sequence], return_type: str, batch_bytes: int = BATCH_BYTES
) -> Callable[..., Column]:
    """Build an Arrow UDF from a function that maps a list of UTF-8 texts to a list of values of SQL type `return_type`.

    Additional columns are passed as additional lists. Results are yielded after every `batch_bytes` of text, so a
    worker never buffers the results of an entire Spark batch.
    """
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def process_batches(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            # Spark does not wrap a single input column in a tuple.
            inputs = [
                column.to_pylist()
                for column in (batch if isinstance(batch, tuple) else [batch])
            ]
            for row_slice in slice_by_bytes(inputs[0], batch_bytes):
                yield pa.array(
                    func(*(values[row_slice] for values in inputs)), arrow_type
                )
        # Arrow's pool would retain freed memory, which counts against the executor while the worker is idle.
        pa.default_memory_pool().release_unused()

    # The optimizer would inline a deterministic UDF into every filter on its result, evaluating it twice.
    udf = arrow_udf(process_batches, spark_type).asNondeterministic()
    return lambda text, *extra_cols: udf(encode_utf8(text), *extra_cols)
