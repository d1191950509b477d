"""Group spelling variants under their most frequent form, using PartEnum to find all pairs at edit distance 1.

Each word is encoded as a binary vector with one dimension per letter occurrence (first `e`, second `e`, and so on).
An edit changes at most two dimensions. If the dimensions are partitioned and every way of omitting two parts is
enumerated, words one edit apart therefore match on at least one projection (Arasu et al., 2006). These projections
are the signatures used in an equi-join, and each candidate pair is then verified against its text.

Letter signatures cannot distinguish anagrams, which can form very large buckets. The join key therefore also includes
the prefix and suffix around the candidate edit span, and the span is bisected while too many words share its key.
"""

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    col,
    count,
    explode,
    expr,
    length,
    lit,
    regexp_extract_all,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from songpost.llm.batches import make_text_udf
from songpost.llm.tables import Store, configure_session, scratch_tables
from songpost.operators.relational import join_lookup, spread
from songpost.session import checkpoint

LATIN_LETTERS = r"A-Za-zÀ-ÿ"

# Spans shared by more words than this are bisected. A single-letter span is shared only by words one edit apart.
HOT_BUCKET_THRESHOLD = 512

_DIMENSIONS = 64
_MAX_HAMMING_DISTANCE = 2
_SHORT_WORD_BYTES = 128


def extract_words(docs: DataFrame, letters: str = LATIN_LETTERS) -> DataFrame:
    """Return one (`doc_id`, `word`) row per maximal run of the character class `letters`, lowercasing only A-Z.

    Text is never truncated. Null text produces no rows, and duplicate input rows are not deduplicated.
    """
    configure_session(docs)
    lowered = make_text_udf(lambda texts: [text.lower() for text in texts], "binary")(
        "text"
    ).cast("string")
    words = regexp_extract_all("lowered", lit(f"[{letters}]+"), 0)
    return docs.select("doc_id", lowered.alias("lowered")).select(
        "doc_id", explode(words).alias("word")
    )


def group_variants(
    occurrences: DataFrame, *, min_length: int = 5, min_count: int = 3, ratio: int = 2
) -> DataFrame:
    """Map each word to its canonical spelling, given one input row per occurrence of a `word`.

    Only non-null words with at least `min_length` code points and `min_count` occurrences are included. Other input
    columns are ignored. The result has one row per `word`, with:

        form    the most frequent neighbor (ties broken by code point order) if it occurs at least `ratio` times as
                often as the word, otherwise null
        root    the canonical spelling, found by following `form` transitively
        n       the word's occurrence count
        n_near  the number of neighbors at edit distance 1
        form_n  the occurrence count of `form`
    """
    if min_length < 1 or ratio <= 1:
        raise ValueError("min_length must be at least 1, and ratio above 1")
    counts = (
        occurrences.filter(length("word") >= min_length)
        .groupBy("word")
        .agg(count("*").alias("n"))
    )
    with scratch_tables(configure_session(occurrences)) as store:
        words = store(counts.filter(col("n") >= min_count))
        most_frequent = F.min(struct(-col("near_n"), "near", "near_n")).alias("best")
        neighbors = (
            find_one_edit_neighbors(words, store)
            .groupBy("word")
            .agg(count("*").alias("n_near"), most_frequent)
        )
        best = when(col("best.near_n") >= ratio * col("n"), col("best"))
        columns = (
            best["near"].alias("form"),
            zeroifnull("n_near").alias("n_near"),
            best["near_n"].alias("form_n"),
        )
        forms = store(
            words.join(neighbors, "word", "left").select("word", "n", *columns)
        )
        resolved_df = forms.join(
            _resolve_roots(forms, store), "word", "left"
        ).withColumn("root", coalesce("root", "word"))
        return checkpoint(
            resolved_df.select("word", "form", "root", "n", "n_near", "form_n")
        )


def find_one_edit_neighbors(
    words: DataFrame, store: Store, partitions: int = 1, parts: int = 4
) -> DataFrame:
    """Return one row per `word` and neighbor (`near`), with the neighbor's count (`near_n`).

    The input must be a materialized table of distinct `word` values and their counts `n`. Neighbors differ by one
    inserted, deleted or substituted code point. `partitions` and `parts` are passed to `signature_masks`; they trade
    off signature count against candidate count without affecting the result.
    """
    substitution_masks = signature_masks(partitions, parts)
    insertion_masks = _select_covering_masks(substitution_masks)
    masks = when(
        length("word") == col("size"), _long_array_literal(substitution_masks)
    ).otherwise(_long_array_literal(insertion_masks))
    signatures_df = _edit_spans(words, store).withColumn("mask", explode(masks))
    signature = xxhash64("anchor", "mask", expr("vector & mask")).alias("signature")
    is_shorter = (length("word") < col("size")).alias("shorter")
    signatures_df = spread(
        signatures_df.select(
            signature, "word", "n", "vector", "mask", "end", is_shorter
        ),
        ["signature"],
    )

    # A pair can match more than once. Deduplicate by keeping its first matching mask in the span of its first difference.
    diff_bits = expr("one.vector ^ other.vector")

    def find_first_mask(masks: list[int]) -> Column:
        return coalesce(
            *(when(diff_bits.bitwiseAND(lit(mask)) == 0, lit(mask)) for mask in masks)
        )

    mask = when(
        expr("one.shorter OR other.shorter"), find_first_mask(insertion_masks)
    ).otherwise(find_first_mask(substitution_masks))
    is_candidate = (bit_count(diff_bits) <= _MAX_HAMMING_DISTANCE) & expr(
        "NOT (one.shorter AND other.shorter)"
    )
    is_match = expr(
        "left(one.word, one.end) != left(other.word, one.end)"
    ) & _is_one_edit_apart("one.word", "other.word")
    join_condition = expr("one.signature = other.signature") & when(
        is_candidate & (col("one.mask") == mask), is_match
    )
    pairs = signatures_df.alias("one").join(
        signatures_df.alias("other").hint("merge"), join_condition
    )
    return pairs.selectExpr("one.word", "other.word AS near", "other.n AS near_n")


def letter_vector(word_col: str) -> Column:
    """Hash a word's letter multiset into a 64-bit vector. Collisions cancel out and never increase Hamming distance."""
    occurrence = "IF(letter = so_far.letter, so_far.occurrence + 1, 0)"
    bit = f"shiftleft(1L, CAST(pmod(xxhash64(letter, {occurrence}), {_DIMENSIONS}) AS int))"
    return expr(
        f"""aggregate(
        sort_array(split({word_col}, '')), struct('' AS letter, 0 AS occurrence, 0L AS bits),
        (so_far, letter) -> struct(letter AS letter, {occurrence} AS occurrence, so_far.bits ^ {bit} AS bits)).bits"""
    )


def signature_masks(partitions: int, parts: int) -> list[int]:
    """Return PartEnum bitmasks, as longs, such that every pair of dimensions is excluded by at least one mask.

    Dimensions are assigned round-robin to `partitions`, at least one of which has at most `2 // partitions`
    differences. Each partition is split into `parts`, with one mask for every way of omitting that many parts.
    """
    max_diffs = _MAX_HAMMING_DISTANCE // max(partitions, 1)
    if partitions < 1 or parts <= max_diffs or partitions * parts > _DIMENSIONS:
        raise ValueError(
            f"there must be more than {max_diffs} parts per partition, and at most {_DIMENSIONS} in all"
        )
    bits = [
        *(2**position for position in range(_DIMENSIONS - 1)),
        -(2 ** (_DIMENSIONS - 1)),
    ]
    part_masks = (
        [sum(bits[offset::partitions][part::parts]) for part in range(parts)]
        for offset in range(partitions)
    )
    return [
        sum(subset)
        for partition in part_masks
        for subset in combinations(partition, parts - max_diffs)
    ]


def _is_one_edit_apart(col_a: str, col_b: str) -> Column:
    """Check whether two distinct words are at edit distance 1.

    Spark's `levenshtein` takes quadratic time, so long words use a binary search for the common prefix instead.
    """
    steps = ", ".join(str(2**power) for power in reversed(range(30)))
    extend_prefix = f"(n, step) -> IF(left({col_a}, n + step) = left({col_b}, n + step), n + step, n)"
    prefix_len = f"aggregate(array({steps}), 0, {extend_prefix})"
    suffix_len = f"greatest(length({col_a}), length({col_b})) - {prefix_len} - 1"
    return expr(
        f"""IF(octet_length({col_a}) <= {_SHORT_WORD_BYTES}, levenshtein({col_a}, {col_b}, 1) = 1,
        abs(length({col_a}) - length({col_b})) <= 1 AND right({col_a}, {suffix_len}) = right({col_b}, {suffix_len}))"""
    )


def _select_covering_masks(masks: list[int]) -> list[int]:
    """Greedily select masks until every dimension is excluded by at least one.

    This is sufficient for insertions, which change only one dimension.
    """
    selected, common_bits = [], 2**_DIMENSIONS - 1
    while common_bits:
        selected.append(min(masks, key=lambda mask: (mask & common_bits).bit_count()))
        common_bits &= selected[-1]
    return selected


def _long_array_literal(values: list[int]) -> Column:
    return array(*(lit(value).cast("long") for value in values))


def _edit_spans(words: DataFrame, store: Store) -> DataFrame:
    """Split each word into candidate edit spans from `start` to `end`.

    Each word is covered twice: with `size` equal to its length, and with `size` one greater to match insertions.
    `anchor` hashes the size, span bounds, prefix and suffix, none of which are changed by an edit inside the span.
    """
    anchor = expr(
        "xxhash64(size, start, end, left(word, start), right(word, size - end))"
    )
    vectors = words.select("word", "n", letter_vector("word").alias("vector"))
    vectors = vectors.withColumn(
        "size", explode(array(length("word"), length("word") + 1))
    )
    spans = vectors.selectExpr("*", "0 AS start", "size AS end")
    final_spans = None
    while True:
        spans = store(spans.withColumn("anchor", anchor))
        hot_keys = store(
            spans.filter("end - start > 1")
            .groupBy("anchor")
            .count()
            .filter(col("count") > HOT_BUCKET_THRESHOLD)
        )
        leaf_spans = join_lookup(spans, hot_keys, ["anchor"], "left_anti")
        final_spans = (
            leaf_spans if final_spans is None else final_spans.union(leaf_spans)
        )
        if hot_keys.isEmpty():
            return final_spans
        bisect_sql = "stack(2, start, shiftright(start + end, 1), shiftright(start + end, 1), end) AS (start, end)"
        spans = join_lookup(spans, hot_keys, ["anchor"], "left_semi").selectExpr(
            *vectors.columns, bisect_sql
        )


def _resolve_roots(forms: DataFrame, store: Store) -> DataFrame:
    """Resolve the `root` of each `word` with a non-null `form` by pointer jumping.

    Counts increase along a chain, so there are no cycles. Each iteration doubles the number of hops.
    """
    pointers = forms.filter("form IS NOT NULL").selectExpr("word", "form AS root")
    while True:
        joined_df = join_lookup(pointers, pointers.toDF("root", "further"), ["root"])
        pointers = store(
            joined_df.selectExpr(
                "word",
                "coalesce(further, root) AS root",
                "further IS NOT NULL AS moved",
            )
        )
        if pointers.filter("moved").isEmpty():
            return pointers.drop("moved")
        pointers = pointers.drop("moved")
