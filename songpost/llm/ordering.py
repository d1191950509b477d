"""Random ordering and range partitioning that are stable across table scans and task retries."""

from collections.abc import Iterable, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_remove,
    col,
    explode,
    get,
    lit,
    rand,
    sequence,
    split,
    to_json,
    when,
    xxhash64,
)

from songpost.llm.tables import broadcast_if_small, pack
from songpost.operators.relational import spread
from songpost.session import checkpoint

_DUPLICATES_PER_SALT = 1_000
_SAMPLES_PER_RANGE = 100
_MAX_SAMPLES = 4_000_000


def pack_with_shuffle_key(
    docs: DataFrame, identity: Sequence[str], seed: int, **columns: Column
) -> DataFrame:
    """`pack` the rows with a pseudorandom sort key, `draw`, computed as a seeded hash of the `identity` columns.

    Duplicate rows would get the same key and skew a single task. To avoid this, rows that share a value in the first
    identity column are counted and regenerated, with each copy's key salted by its index. The keys do not depend on
    the input partitioning.
    """
    rows = pack(
        docs,
        draw=xxhash64(lit(seed), *identity),
        owner=xxhash64(identity[0]),
        **columns,
    )
    duplicate_keys = checkpoint(
        rows.groupBy("owner").count().filter("count > 1").drop("count")
    )
    if not duplicate_keys.count():
        return rows
    lookup = broadcast_if_small(duplicate_keys)
    unique, duplicates = (
        rows.join(lookup, "owner", how).select(rows.columns)
        for how in ("left_anti", "left_semi")
    )
    chunk_starts = explode(
        sequence(lit(0), col("count") - 1, lit(_DUPLICATES_PER_SALT))
    )
    chunks = spread(
        duplicates.groupBy(rows.columns).count().withColumn("first", chunk_starts),
        ["draw", "first"],
    )
    copies = chunks.selectExpr(
        "*",
        f"explode(sequence(first, least(first + {_DUPLICATES_PER_SALT}, count) - 1)) AS copy",
    )
    salted = copies.withColumn(
        "draw", xxhash64("draw", to_json("row", {"timeZone": "UTC"}), "copy")
    )
    return unique.union(checkpoint(salted.select(rows.columns)))


def long_array(values: Iterable[int]) -> Column:
    """Build a constant `array<long>` column that is sent to the JVM in one call, regardless of its length."""
    return array_remove(split(lit(",".join(map(str, values))), ","), "").cast(
        "array<long>"
    )


def search_sorted(sorted_array: Column, length: int, value: Column) -> Column:
    """Count the elements <= `value` in an ascending array of size `length` by binary search. Return 0 for null."""
    steps = array(
        *(lit(2**power) for power in reversed(range(max(length, 1).bit_length())))
    )

    def advance(index: Column, step: Column) -> Column:
        return when(
            get(sorted_array, index + step - 1) <= value, index + step
        ).otherwise(index)

    return aggregate(steps, lit(0), advance)


class RangePartitioner:
    """Splits an integer key into at most `max_partitions` ranges, roughly balanced by row count or by `load`.

    Null keys go to the first range. Spark's own range sort resamples its bounds on every run and reads whole rows to
    do so. These bounds are sampled once, from the key.
    """

    def __init__(self, rows: DataFrame, key: str, max_partitions: int, load: str = "1"):
        keys = rows.selectExpr(key, f"{load} AS load").dropna()
        sample_rate = min(max_partitions * _SAMPLES_PER_RANGE, _MAX_SAMPLES) / (
            keys.agg(F.sum("load")).first()[0] or 1
        )
        sample = np.unique(
            keys.filter(rand(seed=0) < sample_rate * col("load"))
            .toArrow()[key]
            .to_numpy()
        )
        self.count = max(1, min(max_partitions, len(sample)))
        bounds = sample[np.arange(1, self.count) * len(sample) // self.count]
        self.number = search_sorted(long_array(bounds.tolist()), len(bounds), col(key))

    def deal(self, rows: DataFrame) -> DataFrame:
        """Add `range_no` and repartition to one partition per range, in range order."""
        return rows.withColumn("range_no", self.number).repartitionById(
            self.count, "range_no"
        )
