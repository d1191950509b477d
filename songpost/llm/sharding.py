"""Cluster rows into shards along a Hilbert curve, so a filter on any clustering column can skip most files.

Each column is split into quantile buckets, which together form a grid. The curve visits adjacent cells in order,
so a contiguous segment covers a narrow range of every column. Rows are sorted by Hilbert index and split into
shards of equal weight.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    floor,
    format_string,
    greatest,
    least,
    lit,
    octet_length,
    row_number,
    shiftleft,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    zeroifnull,
)

from songpost.llm.ordering import (
    RangePartitioner,
    search_sorted,
    long_array,
    pack_with_shuffle_key,
)
from songpost.llm.tables import shuffle_partitions, unpack
from songpost.session import checkpoint
from songpost.sources.files import Location

# The rest of the 63-bit sort key is a row hash, which salts skewed cells to spread them across tasks.
MAX_CURVE_BITS = 40


def assign_shards(
    docs: DataFrame,
    dimensions: Sequence[str],
    shard_count: int,
    *,
    weight: Column | None = None,
    bits: int = 8,
    identity: Sequence[str] = ("doc_id", "text"),
) -> DataFrame:
    """Add `curve_index`, `shard` and `slot` (the zero-based position within the shard). Rows are shuffled once.

    Without a `weight`, shard row counts differ by at most one. With a weight, such as text size in bytes, each shard
    deviates from its target by at most the largest row weight. The `dimensions` may be of any sortable type and
    get 2 ** `bits` buckets each, with nulls in the first. Rows within a cell are ordered by a hash of `identity`, and
    duplicate rows get distinct slots.
    """
    if shard_count < 1 or not 0 < bits * len(dimensions) <= MAX_CURVE_BITS:
        raise ValueError(
            f"there must be a shard, and from 1 to {MAX_CURVE_BITS} bits over all dimensions"
        )
    bucket_cols = {
        f"cell_{i}": _quantile_bucket(docs, name, bits)
        for i, name in enumerate(dimensions)
    }
    weight = lit(1) if weight is None else greatest(weight, lit(0))
    packed = pack_with_shuffle_key(
        docs, identity, seed=0, weight=weight.cast("long"), **bucket_cols
    )
    packed = with_hilbert_index(packed, list(bucket_cols), bits)
    salt_bits = 63 - bits * len(dimensions)
    packed = packed.withColumn(
        "key",
        shiftleft("curve_index", salt_bits)
        + shiftrightunsigned("draw", 64 - salt_bits),
    )

    # Compute global statistics from the keys alone, collecting one row per range and then one per shard.
    # Balance ranges by bytes rather than row count, because the curve may cluster all the long texts together.
    byte_lengths = (
        octet_length(col("row")[name])
        for name, dtype in docs.dtypes
        if dtype in ("string", "binary")
    )
    row_bytes = sum(
        map(zeroifnull, byte_lengths), lit(8 * len(docs.columns)).cast("long")
    )
    keys = checkpoint(packed.select("key", "weight", "draw", row_bytes.alias("bytes")))
    partitioner = RangePartitioner(keys, "key", shuffle_partitions(docs), load="bytes")
    range_totals = sorted(
        keys.groupBy(partitioner.number).agg(count("*"), F.sum("weight")).collect()
    )
    row_offsets, weight_offsets = (
        [0, *accumulate(total[column] for total in range_totals)] for column in (1, 2)
    )

    def with_shard_id(df: DataFrame) -> DataFrame:
        range_window = Window.partitionBy("range_no").orderBy("key", "weight", "draw")
        running_weight = F.sum("weight").over(
            range_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        ranked = partitioner.deal(df).withColumns(
            {
                "place": long_array(row_offsets)[col("range_no")]
                + row_number().over(range_window),
                "end": (
                    long_array(weight_offsets)[col("range_no")] + running_weight
                ).cast("decimal(20, 0)"),
            }
        )
        # Assign each row to the shard containing the midpoint of its cumulative weight interval.
        shard = expr(
            f"(2 * end - weight) * {shard_count} DIV {2 * max(weight_offsets[-1], 1)}"
        )
        return ranked.withColumn(
            "shard", least(shard, lit(shard_count - 1)).cast("int")
        )

    shard_starts = dict(
        with_shard_id(keys).groupBy("shard").agg(F.min("place")).collect()
    )
    slot = (
        col("place")
        - long_array(shard_starts.get(shard, 0) for shard in range(shard_count))[
            col("shard")
        ]
    )
    return unpack(
        with_shard_id(packed).withColumn("slot", slot), "curve_index", "shard", "slot"
    )


def write_shards(sharded: DataFrame, folder: str, dimensions: Sequence[str]) -> None:
    """Write the output of `assign_shards` to a new directory, with a manifest of per-file min/max for `dimensions`.

    Each file holds a contiguous segment of the curve. A large shard spans several files, one per task.
    """
    spark = sharded.sparkSession
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        f"{folder}/rows"
    )
    Location(spark, f"{folder}/columns.txt").write_text(
        sharded.schema.toNullable().toDDL()
    )
    written = spark.read.schema(sharded.schema).parquet(f"{folder}/rows")
    low, high = (
        struct(*(agg_fn(name).alias(name) for name in dimensions))
        for agg_fn in (F.min, F.max)
    )
    file_groups = written.groupBy(
        format_string("shard=%d/%s", "shard", "_metadata.file_name").alias("file")
    )
    file_groups.agg(
        count("*").alias("rows"), low.alias("low"), high.alias("high")
    ).write.parquet(f"{folder}/manifest")


def read_shards(spark: SparkSession, folder: str, **bounds: tuple) -> DataFrame:
    """Read rows within inclusive dimension `bounds`, e.g. `n_chars=(500, 900)`, using the manifest to prune files."""
    manifest, predicate = spark.read.parquet(f"{folder}/manifest"), lit(True)
    for name, (low, high) in bounds.items():
        manifest = manifest.filter(
            (col("high")[name] >= low) & (col("low")[name] <= high)
        )
        predicate &= col(name).between(low, high)
    paths = [f"{folder}/rows/{row.file}" for row in manifest.select("file").collect()]
    reader = spark.read.schema(Location(spark, f"{folder}/columns.txt").read_text())
    return reader.option("basePath", f"{folder}/rows").parquet(*paths).filter(predicate)


def with_hilbert_index(df: DataFrame, axes: Sequence[str], bits: int) -> DataFrame:
    """Replace the `axes` columns, each `bits` bits wide, with `curve_index`, using the algorithm of Skilling (2004).

    Each step is a separate projection, so Spark compiles them into one function without duplicating expressions.
    """
    first_axis = axes[0]
    for level in range(bits - 1, 0, -1):
        low_mask = 2**level - 1
        for axis in axes:
            is_set = f"({axis} & {2**level}) != 0"
            diff_bits = f"({first_axis} ^ {axis}) & {low_mask}"
            exchanged = expr(f"{axis} ^ IF({is_set}, 0, {diff_bits})")
            reflected = expr(f"{first_axis} ^ IF({is_set}, {low_mask}, {diff_bits})")
            df = df.withColumns({axis: exchanged, first_axis: reflected})
    interleaved = " + ".join(
        f"shiftleft(CAST(getbit({axis}, {level}) AS long), {level * len(axes) + bit_offset})"
        for level in range(bits)
        for bit_offset, axis in enumerate(reversed(axes))
    )
    df = df.withColumn("curve_index", expr(interleaved)).drop(*axes)
    # The interleaved bits are the Gray code of the index.
    for shift in (1, 2, 4, 8, 16, 32):
        df = df.withColumn(
            "curve_index", expr(f"curve_index ^ shiftright(curve_index, {shift})")
        )
    return df


def _quantile_bucket(docs: DataFrame, dimension: str, bits: int) -> Column:
    """Map each value of `dimension` to the quantile bucket containing the midpoint of its rank range.

    Ranks are exact. Distinct values are range-partitioned and sorted, and running totals across and within partitions
    give the number of rows preceding each value. Only the minimum value of each bucket is collected.
    """
    counts = (
        docs.select(col(dimension).alias("value")).dropna().groupBy("value").count()
    )
    counts = checkpoint(
        counts.orderBy("value").withColumn("slice", spark_partition_id())
    )
    partition_sizes = dict(counts.groupBy("slice").agg(F.sum("count")).collect())
    if not partition_sizes:
        # Always 0. The optimizer would inline a literal into every Hilbert step, doubling the expression each time.
        return search_sorted(array(dimension), 1, col(dimension)).cast("long")
    offsets = [
        0,
        *accumulate(
            partition_sizes.get(partition_id, 0)
            for partition_id in range(max(partition_sizes) + 1)
        ),
    ]
    end_rank = long_array(offsets)[col("slice")] + F.sum("count").over(
        Window.partitionBy("slice").orderBy("value")
    )
    bucketed = counts.withColumn(
        "cell", floor((end_rank - col("count") / 2) / offsets[-1] * 2**bits)
    )
    bucket_ids, min_values = zip(
        *sorted(bucketed.groupBy("cell").agg(F.min("value")).collect())
    )
    bounds = array(
        *(lit(value).cast(counts.schema["value"].dataType) for value in min_values)
    )
    return long_array([0, *bucket_ids])[
        search_sorted(bounds, len(min_values), col(dimension))
    ]
