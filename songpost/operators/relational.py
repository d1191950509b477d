"""General DataFrame operations shared by the other operators."""

import operator
from collections.abc import Sequence
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    desc_nulls_last,
    expr,
    lit,
    pmod,
    xxhash64,
)
from pyspark.sql.types import StructType

from songpost.functions.times import in_utc
from songpost.session import SHUFFLE_SETTING, checkpoint

# Keys are ids or their hashes, so a broadcast of this size takes tens of megabytes.
MAX_BROADCAST_KEYS = 1_000_000

# One task can easily process a group smaller than this, regardless of its share of the data.
HOT_GROUP_ROWS = 50_000


def window_start(as_of: datetime, days: int) -> datetime:
    return in_utc(as_of) - timedelta(days=days)


def within_days(time_column: str, as_of: datetime, days: int) -> Column:
    """Return a predicate for timestamps at most `days` * 24 hours before `as_of`. Those after `as_of` also match."""
    return col(time_column) >= window_start(as_of, days)


def filter_trailing_window(
    rows: DataFrame, as_of: datetime, days: int | None, time_column: str = "detected_at"
) -> DataFrame:
    """Filter to the last `days` days, or return all rows for `None`. The filter is pushed down to the Parquet scan."""
    return rows if days is None else rows.filter(within_days(time_column, as_of, days))


def conform_to_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    """Select, order and cast columns by name to match `schema` exactly, filling missing columns with null."""
    existing_columns = set(rows.columns)
    source_exprs = {
        field.name: f"`{field.name}`" if field.name in existing_columns else "NULL"
        for field in schema
    }
    return rows.selectExpr(
        *(
            f"CAST({source_exprs[f.name]} AS {f.dataType.simpleString()}) AS `{f.name}`"
            for f in schema
        )
    )


def union_by_name(first: DataFrame, *others: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), others, first
    )


def deduplicate_latest(
    rows: DataFrame, key: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Keep the latest row per key according to `order`, treating null as earlier than any value.

    Spark also applies the limit before the shuffle, so each task shuffles one row per key regardless
    of the number of duplicates.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*key).orderBy(*(desc_nulls_last(column) for column in order))
    )
    return rows.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def split_by_key_uniqueness(
    rows: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those with a guaranteed unique key and those that may be duplicates.

    History tables have wide rows and few duplicate keys. One shuffle of the key hashes finds those keys, so all
    other rows skip the shuffle and two sorts needed to compare versions. The duplicate keys are broadcast as a Bloom
    filter of at most `MAX_BROADCAST_KEYS` words, each holding about a dozen keys. As the filter fills, more unique
    keys become false positives, but a duplicate key is never classified as unique.
    """
    word_index = expr(f"pmod(shiftright(_hash, 18), {max(MAX_BROADCAST_KEYS, 1)})")
    bit_mask = expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(_hash, {shift}) & 63))"
            for shift in (0, 6, 12)
        )
    )
    hashed = rows.withColumn("_hash", xxhash64(*key))
    duplicate_hashes = hashed.groupBy("_hash").count().filter("count > 1")
    bloom_filter = broadcast(
        checkpoint(
            duplicate_hashes.groupBy(word_index.alias("_word")).agg(
                bit_or(bit_mask).alias("_bits")
            )
        )
    )
    bloom_match = (word_index == col("_word")) & (
        bit_mask.bitwiseAND(col("_bits")) == bit_mask
    )
    unique, possible_duplicates = (
        hashed.join(bloom_filter, bloom_match, how).drop("_hash")
        for how in ("left_anti", "left_semi")
    )
    return unique, possible_duplicates


def deduplicate_latest_wide(
    rows: DataFrame, key: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate like `deduplicate_latest`, optimised for wide rows with few duplicates.

    `rows` is scanned three times, so it should be materialized.
    """
    unique, possible_duplicates = split_by_key_uniqueness(rows, key)
    return unique.unionByName(deduplicate_latest(possible_duplicates, key, order))


def join_lookup(
    rows: DataFrame, lookup: DataFrame, key: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `rows` to `lookup` on `key` with null-safe equality. `lookup` should have few rows per key.

    Spark broadcasts the lookup only if it estimates it to be small. Otherwise the null-safe condition
    forces a separate shuffle on each side, even for a lookup just grouped by the key. Adaptive query
    execution (AQE) needs those shuffles to split a skewed key of `rows` across tasks.
    """
    aliases = {name: f"_lookup_{name}" for name in key}
    join_condition = reduce(
        operator.and_,
        (col(a).eqNullSafe(col(b)) for a, b in aliases.items()),
        lit(True),
    )
    return rows.join(lookup.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def materialize_lookup(rows: DataFrame) -> DataFrame:
    """Checkpoint and count a narrow DataFrame, adding a broadcast hint if it is small enough.

    Otherwise Spark only learns the size of an aggregate once it is already shuffling the other side of the join.
    """
    checkpointed = checkpoint(rows)
    return (
        broadcast(checkpointed)
        if checkpointed.count() <= MAX_BROADCAST_KEYS
        else checkpointed
    )


def semi_join(rows: DataFrame, other: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows whose key exists in `other`, which is scanned twice and should be materialized or cached.

    A small key set is broadcast, so `rows` is filtered without a shuffle. Otherwise both sides are shuffled.
    """
    keys = other.select(*key)
    can_broadcast = keys.count() <= MAX_BROADCAST_KEYS
    return join_lookup(
        rows, broadcast(keys) if can_broadcast else keys.distinct(), key, "left_semi"
    )


def spread(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Repartition by `key` before a step that multiplies rows. The explicit partition count prevents AQE coalescing."""
    return rows.repartition(int(rows.sparkSession.conf.get(SHUFFLE_SETTING)), *key)


def is_skewed(rows: DataFrame, key: Sequence[str]) -> bool:
    """Return whether a shuffle by `key` would produce a partition that is both large and far above the average size."""
    num_partitions = max(1_000, int(rows.sparkSession.conf.get(SHUFFLE_SETTING)))
    partition_sizes = rows.groupBy(pmod(xxhash64(*key), num_partitions)).count()
    max_rows, total_rows = partition_sizes.agg(F.max("count"), F.sum("count")).first()
    return total_rows is not None and max_rows > max(
        HOT_GROUP_ROWS, 10 * total_rows / num_partitions
    )


def with_group_total(
    rows: DataFrame, by: Sequence[str], value: str, name: str
) -> DataFrame:
    """Add each group's sum of `value` as column `name`. Intended for aggregated rows, as each group runs in one task."""
    return rows.withColumn(name, F.sum(value).over(Window.partitionBy(*by)))
