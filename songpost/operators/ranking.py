"""Ranking, top-k and pagination. Order is defined by a 1-based `rank_no` column, not by row order."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    col,
    count,
    desc_nulls_last,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from songpost.defaults import PAGE_SIZE
from songpost.operators.relational import join_lookup
from songpost.session import checkpoint


def descending_order(measure: str, tie_breaker: str) -> list[Column]:
    """Return the top-k sort order: `measure` descending, then `tie_breaker` ascending, with nulls last."""
    return [desc_nulls_last(measure), asc_nulls_last(tie_breaker)]


def rank_within_groups(
    rows: DataFrame,
    by: Sequence[str],
    order: Sequence[Column],
    limit: int | None = None,
) -> DataFrame:
    """Rank each group's rows by `order`, keeping only the first `limit` if given.

    With a limit, each task shuffles only its local top rows per group. Without one, each group is
    sorted by a single task and must be of bounded size, such as the species of one station. Use
    `rank_large_groups` for unbounded groups.
    """
    if not by and limit is None:
        return rank_large_groups(rows, by, order).withColumn(
            "rank_no", col("rank_no").cast("int")
        )
    ranked = rows.withColumn(
        "rank_no", row_number().over(Window.partitionBy(*by).orderBy(*order))
    )
    return ranked if limit is None else ranked.filter(col("rank_no") <= limit)


def rank_large_groups(
    rows: DataFrame, by: Sequence[str], order: Sequence[Column]
) -> DataFrame:
    """Rank each group's rows by `order`, for skewed data where one group may be most of the table.

    A global sort range-partitions the table. A row's rank is its position within its group and partition
    plus the group's row count in earlier partitions. The sorted rows are checkpointed because recomputing
    the sort could produce different partition boundaries.
    """
    position_columns = {
        "_slice": spark_partition_id(),
        "_place": monotonically_increasing_id(),
    }
    sorted_rows = checkpoint(rows.orderBy(*by, *order).withColumns(position_columns))
    partition_stats = sorted_rows.groupBy(*by, "_slice").agg(
        F.min("_place").alias("_first"), count("*").alias("_rows")
    )
    # This window processes only one row per group and partition.
    preceding_count = F.sum("_rows").over(
        Window.partitionBy(*by).orderBy("_slice")
    ) - col("_rows")
    offsets = partition_stats.select(
        *by, "_slice", (preceding_count - col("_first") + 1).alias("_shift")
    )
    ranked = join_lookup(sorted_rows, offsets, [*by, "_slice"])
    return ranked.select(
        *rows.columns, (col("_place") + col("_shift")).alias("rank_no")
    )


def paginate(ranked: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Add a 1-based `page_no` column to ranked rows."""
    page_no = ceil(col("rank_no") / page_size)
    return ranked.withColumn("page_no", page_no.cast(ranked.schema["rank_no"].dataType))
