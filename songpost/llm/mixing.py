"""Mix data sources according to a curriculum, using only DataFrame operations.

Training runs from position 0 to position 1. A source's schedule is an array of evenly spaced weights over that range,
linearly interpolated. The integral of the schedule is the source's overall weight, which determines how many words
it contributes. The integral up to a position is its cumulative demand. A document is placed where that demand equals
the words of all preceding documents plus half of its own.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    regexp_count,
    sequence,
    shiftright,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
)

from songpost.llm.ordering import pack_with_shuffle_key
from songpost.llm.tables import configure_session, shuffle_partitions, unpack
from songpost.operators.ranking import rank_large_groups
from songpost.operators.relational import join_lookup
from songpost.session import checkpoint


def word_count(text: Column | str) -> Column:
    """Count the words separated by ASCII whitespace. Return 0 for null."""
    return coalesce(regexp_count(text, lit(r"\S+")), lit(0)).cast("long")


def assign_schedules_round_robin(
    docs: DataFrame, schedules: Sequence[Sequence[float]]
) -> DataFrame:
    """Assign schedules round-robin to the sources, sorted by code point with nulls last."""
    sources = rank_large_groups(
        docs.select("source").distinct(), [], [asc_nulls_last("source")]
    )
    schedule_array = array(
        *(lit([float(weight) for weight in weights]) for weights in schedules)
    )
    return sources.select(
        "source", schedule_array[(col("rank_no") - 1) % len(schedules)].alias("weights")
    )


def plan_mix(docs: DataFrame, schedules: DataFrame, **options) -> DataFrame:
    """Add `size`, `source_size`, the source's `target`, `taken` (words sampled) and the row's `positions` in `mix`."""
    planned = _assign_positions(docs, schedules, **options).withColumn(
        "taken", col("size") * F.size("positions")
    )
    return unpack(planned, "size", "source_size", "target", "taken", "positions")


def mix(docs: DataFrame, schedules: DataFrame, **options) -> DataFrame:
    """Return one row per sampled occurrence of a document, range-partitioned and sorted in training order.

    `schedules` has one row of `source` and `weights` per source. Source targets sum to `volume` times the corpus size.
    Each target is capped at `max_epochs` times its source's size; the excess is redistributed to the other sources by
    weight, and a capped source keeps the shape of its schedule. Whole documents are sampled in a random order
    determined by `seed` and the `identity` columns, so a source misses its target by at most half a document.
    A document's `size` defaults to its word count.

    Null is treated as a regular source. Sources without a schedule are not sampled, and null or negative weights
    count as 0. Documents of size 0 are never sampled. Duplicate rows are separate documents. Ties in position are
    broken by source.
    """
    sampled = _assign_positions(docs, schedules, **options).select(
        "row", "source", explode("positions").alias("position")
    )
    return unpack(sampled.orderBy("position", "source"))


def _assign_positions(
    docs: DataFrame,
    schedules: DataFrame,
    *,
    volume: float = 1.0,
    max_epochs: int = 1,
    size: Column | None = None,
    identity: Sequence[str] = ("doc_id", "text"),
    seed: int = 0,
) -> DataFrame:
    if volume < 0 or max_epochs < 1:
        raise ValueError(
            "volume must not be negative, and max_epochs must be at least 1"
        )
    configure_session(docs)
    size = word_count("text") if size is None else coalesce(size, lit(0)).cast("long")
    # Wrap the source in a struct to make the join key null-safe.
    df = pack_with_shuffle_key(docs, identity, seed, source=struct("source"), size=size)

    # Compute running totals in two levels: across the slices of a source's random order, then within each slice.
    # A slice is a fraction of one partition regardless of source size, and the slice count does not affect the result.
    slice_bits = (4 * shuffle_partitions(docs)).bit_length()
    df = df.withColumn("slice", shiftright("draw", 64 - slice_bits))
    slice_sizes = checkpoint(
        df.groupBy("source", "slice").agg(F.sum("size").alias("size"))
    )
    offsets = slice_sizes.select(
        "source",
        "slice",
        _cumulative_size_before(["source"], ["slice"]).alias("slice_start"),
    )
    offsets = join_lookup(
        offsets,
        _compute_source_targets(slice_sizes, schedules, volume, max_epochs),
        ["source"],
    )
    # The window and the join share one shuffle of the documents.
    df = df.withColumn(
        "start", _cumulative_size_before(["source", "slice"], ["draw", "size"])
    )
    df = df.join(offsets, ["source", "slice"], "left")

    midpoint = col("slice_start") + col("start") + col("size") / 2
    epochs = sequence(lit(0), lit(max_epochs - 1))
    midpoints = transform(epochs, lambda epoch: epoch * col("source_size") + midpoint)
    within_target = F.filter(
        midpoints, lambda offset: (offset < col("target")) & (col("size") > 0)
    )
    return df.withColumn(
        "positions",
        _invert_schedule_cdf(
            transform(within_target, lambda offset: offset / col("target"))
        ),
    )


def _compute_source_targets(
    sizes: DataFrame, schedules: DataFrame, volume: float, max_epochs: int
) -> DataFrame:
    """Aggregate `size` by `source` and return `source_size`, `target`, `weights` and the cumulative `areas`."""
    weights_df = schedules.select(
        struct("source").alias("source"), col("weights").cast("array<double>")
    )
    weights_df = weights_df.groupBy("source").agg(F.max("weights").alias("weights"))
    sources = join_lookup(
        sizes.groupBy("source").agg(F.sum("size").alias("source_size")),
        weights_df,
        ["source"],
    )
    padded_weights = "IF(size(weights) > 1, weights, array_repeat(get(weights, 0), 2))"
    cumulative_areas = (
        "aggregate(sequence(1, size(weights) - 1), array(0D),"
        " (areas, i) -> array_append(areas, areas[i - 1] + (weights[i - 1] + weights[i]) / 2))"
    )
    sources = checkpoint(
        sources.withColumn(
            "weights",
            expr(f"transform({padded_weights}, weight -> greatest(weight, 0D))"),
        )
        .withColumn("areas", expr(cumulative_areas))
        .withColumn("weight", expr("element_at(areas, -1) / (size(areas) - 1)"))
        .withColumn("cap", col("source_size") * max_epochs)
    )
    target = least(
        col("weight") * _solve_words_per_weight(sources, volume),
        col("cap").cast("double"),
    )
    return sources.select(
        "source", "source_size", target.alias("target"), "weights", "areas"
    )


def _solve_words_per_weight(sources: DataFrame, volume: float) -> float:
    """Solve for words per unit weight by water-filling: redistribute the excess until no more sources hit their cap."""
    rate, prev_capped_count = 0.0, None
    while True:
        is_capped = col("weight") * rate >= col("cap")
        corpus_size, capped_count, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            count_if(is_capped),
            F.sum(when(is_capped, col("cap")).otherwise(0)),
            # Sum as decimals so the result does not depend on row order.
            F.sum(when(~is_capped, col("weight").cast("decimal(38, 18)"))),
        ).first()
        if capped_count == prev_capped_count or not uncapped_weight:
            return rate
        rate = max(rate, (volume * corpus_size - capped_words) / float(uncapped_weight))
        prev_capped_count = capped_count


def _cumulative_size_before(partition_cols: list[str], order_cols: list[str]) -> Column:
    window = (
        Window.partitionBy(*partition_cols)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum("size").over(window) - col("size")


def _invert_schedule_cdf(fractions: Column) -> Column:
    """Return the position at which the schedule's CDF reaches each fraction. The CDF is piecewise quadratic."""
    weights, areas = col("weights"), col("areas")
    n_segments = F.size(areas) - 1

    def solve_position(fraction: Column) -> Column:
        target_area = fraction * areas[n_segments]
        segment = F.size(
            F.filter(
                F.slice(areas, 2, n_segments - 1), lambda area: area <= target_area
            )
        )
        remaining_area = target_area - areas[segment]
        w_start = weights[segment]
        w_end = weights[segment + 1]
        w_position = sqrt(
            greatest(
                w_start * w_start + 2 * (w_end - w_start) * remaining_area, lit(0.0)
            )
        )
        return (
            segment
            + coalesce(try_divide(2 * remaining_area, w_start + w_position), lit(0.0))
        ) / n_segments

    return transform(fractions, solve_position)
