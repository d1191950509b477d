"""Document fingerprints as bottom-k (KMV) sketches: the k smallest hashes of a text's word shingles.

A sketch is an ascending array of at most k longs. A sketch with fewer than k holds all of its text's shingles and gives
exact results; otherwise the relative error is about 1 / sqrt(k). Merging sketches gives the sketch of the union of
their shingles, so a book, site or corpus can be sketched from its pages. Everything except hashing the text is a
native column expression. Use the same k throughout.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    array_union,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    conv,
    explode_outer,
    get,
    lit,
    lpad,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
)

from songpost.llm.batches import make_text_udf
from songpost.llm.shingles import shingle_sets
from songpost.llm.tables import configure_session, pack, unpack
from songpost.operators.ranking import rank_within_groups

SKETCH_SIZE = 64

_MAX_HASH = 2**63 - 1


def sketch(text: Column | str, k: int = SKETCH_SIZE, shingle_words: int = 5) -> Column:
    """Compute the sketch of the full text.

    A text shorter than `shingle_words` is a single shingle. A null text or one with no words has an empty sketch.
    """

    def compute_bottom_k(texts: list[bytes]) -> list:
        return [shingles[:k] for shingles in shingle_sets(texts, shingle_words)]

    return make_text_udf(compute_bottom_k, "array<long>")(text)


def merge(left: Column, right: Column, k: int = SKETCH_SIZE) -> Column:
    return F.slice(sort_array(array_union(left, right)), 1, k)


def merge_sketches_by_group(
    df: DataFrame,
    group_cols: Sequence[str],
    sketch_col: str = "sketch",
    k: int = SKETCH_SIZE,
) -> DataFrame:
    """Return one merged sketch per group. Null sketches are ignored, and a null key forms its own group.

    Hashes are deduplicated first. Each task then shuffles only its local k smallest hashes per group.
    """
    hashes = df.select(
        struct(*group_cols).alias("row"), explode_outer(sketch_col).alias("hash")
    ).distinct()
    bottom_k = rank_within_groups(hashes, ["row"], [asc_nulls_last("hash")], limit=k)
    return unpack(
        bottom_k.groupBy("row").agg(sort_array(collect_list("hash")).alias(sketch_col)),
        sketch_col,
    )


def distinct_shingles(hashes: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate the distinct shingle count from the fraction of the hash range covered by the k smallest hashes."""
    coverage = _sketch_upper_bound(hashes, k) / 2.0**64 + 0.5
    return when(size(hashes) < k, size(hashes).cast("double")).otherwise(
        (k - 1) / coverage
    )


def estimate_jaccard(left: Column, right: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate the Jaccard similarity of the two shingle sets. Return 1 if both are empty."""
    overlap = size(array_intersect(left, right))
    union_size = (
        _count_comparable_hashes(left, right, k)
        + _count_comparable_hashes(right, left, k)
        - overlap
    )
    return when(size(left) + size(right) == 0, 1.0).otherwise(overlap / union_size)


def containment(query: Column, reference: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate the fraction of the shingles of `query` that occur in `reference`. Return 1 if `query` is empty.

    The result is null if `reference` is so much larger that no hash of `query` falls within its sketch's range.
    """
    fraction = try_divide(
        size(array_intersect(query, reference)),
        _count_comparable_hashes(query, reference, k),
    )
    return when(size(query) == 0, 1.0).otherwise(fraction)


def to_hex(hashes: Column) -> Column:
    return array_join(transform(hashes, lambda value: lpad(F.hex(value), 16, "0")), "")


def from_hex(fingerprint: Column) -> Column:
    hex_hashes = regexp_extract_all(fingerprint, lit("(.{16})"))
    return transform(hex_hashes, lambda value: conv(value, 16, -10).cast("long"))


def compare_texts(
    df: DataFrame, others: Sequence[str], k: int = SKETCH_SIZE
) -> DataFrame:
    """Add the `fingerprint` and `distinct_shingles` of `text`, and compare it with each text column in `others`.

    Each column NAME gets `NAME_fingerprint`, `NAME_resemblance` (Jaccard) and `NAME_containment` (of `text` in NAME).
    """
    configure_session(df)
    sketched = pack(
        df,
        own=sketch("text", k),
        **{f"{name}_sketch": sketch(name, k) for name in others},
    )
    text_sketch = col("own")
    output_cols = {
        "fingerprint": to_hex(text_sketch),
        "distinct_shingles": distinct_shingles(text_sketch, k),
    }
    for name in others:
        other_sketch = col(f"{name}_sketch")
        output_cols[f"{name}_fingerprint"] = to_hex(other_sketch)
        output_cols[f"{name}_resemblance"] = estimate_jaccard(
            text_sketch, other_sketch, k
        )
        output_cols[f"{name}_containment"] = containment(text_sketch, other_sketch, k)
    return unpack(sketched.withColumns(output_cols), *output_cols)


def _sketch_upper_bound(hashes: Column, k: int) -> Column:
    """Return the value up to which the sketch contains every hash of its set."""
    return coalesce(get(hashes, k - 1), lit(_MAX_HASH))


def _count_comparable_hashes(hashes: Column, other_sketch: Column, k: int) -> Column:
    """Count the hashes up to the upper bound of `other_sketch`, for which membership in its set is known."""
    return size(
        F.filter(hashes, lambda value: value <= _sketch_upper_bound(other_sketch, k))
    )
