"""Find benchmark items in documents using a size-partitioned MinHash containment search.

A short item in a long document has a Jaccard similarity near 0, so fixed-length signatures would miss it. Instead,
items are partitioned by shingle count, and each partition's upper bound sets its sketch length: the sketch holds more
of the smallest hashes than an item of that size can be missing while still counting as contained. A document is
sketched for each partition it is large enough to match, using its hashes up to the partition's maximum, so its sketch
grows with its length. There are no false negatives, and each candidate is verified against the actual words.

The corpus is sketched once regardless of the number of items, and sketches are joined on hash. A bounded-size bitmap
filter drops most hashes that occur in no item before that join.

Words are case-insensitive runs of letters and digits. In scripts without spaces, each character is a word.
"""

import re
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    inline,
    isnotnull,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from songpost.llm.batches import make_text_udf
from songpost.llm.shingles import WordBatch, distinct
from songpost.llm.tables import (
    Store,
    broadcast_if_small,
    configure_session,
    pack,
    scratch_tables,
    unpack,
)
from songpost.operators.relational import join_lookup
from songpost.session import checkpoint

MAX_FILTER_BITS = 2**28

# A candidate must share at least this many of an item's smallest hashes, provided the item has that many.
_SPARE_HASHES = 2
_ITEMS_PER_ROW = 1_000
_ASCII_WORDS = bytes(
    byte if byte >= 128 or bytes([byte]).isalnum() else 32 for byte in range(256)
).lower()
_OTHER_SEPARATORS = re.compile(r"[^\x00-\x7f\w]")
# Thai, Lao, Tibetan, Myanmar, Khmer, kana and CJK ideographs.
_UNSPACED = re.compile(
    r"[\u0e00-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]+"
)
_MATCHES = "array<struct<item_id long, containment double>>"
_ROW_KEY = ["doc_id", "text_hash"]


def find_benchmark_matches(
    docs: DataFrame,
    items: DataFrame,
    *,
    shingle_words: int = 5,
    containment: float = 0.8,
    min_item_words: int = 1,
) -> DataFrame:
    """Return `doc_id`, `text_hash`, `item_id` and `containment` for each matching document and benchmark item.

    A document matches if it contains at least the `containment` fraction of the item's shingles.

    `items` has an integer `item_id` and a `text`. An item shorter than one shingle must occur in full, and an item
    with no words matches nothing. Increase `min_item_words` to also ignore trivial items such as a bare "yes".
    Texts are never truncated. Duplicate documents and items produce a single row. `text_hash` distinguishes rows
    with duplicate or null ids.
    """
    if not 0 < containment <= 1:
        raise ValueError("containment must be above 0 and at most 1")
    threshold = Fraction(containment).limit_denominator(10**6)
    with scratch_tables(configure_session(docs)) as store:
        shingled_items = store(
            _shingle_items(items, shingle_words).filter(
                col("n_words") >= max(min_item_words, 1)
            )
        )
        item_sketches = store(_build_item_sketches(shingled_items, threshold))
        doc_hashes = docs.select(
            *_row_key(), explode(_document_sketch(item_sketches)).alias("hash")
        ).distinct()
        hits = (
            join_lookup(doc_hashes, item_sketches, ["hash"], "inner")
            .groupBy(*_ROW_KEY, "item_no", "needed")
            .count()
        )
        candidates = store(hits.filter("count >= needed").select(*_ROW_KEY, "item_no"))
        return checkpoint(
            _verify_candidates(
                docs, candidates, shingled_items, threshold, store
            ).distinct()
        )


def flag_contaminated(docs: DataFrame, items: DataFrame, **options) -> DataFrame:
    """Return each row's `doc_id`, `contaminated` flag, maximum `containment` (0 if no match) and per-item `matches`."""
    matches = sort_array(collect_list(struct("item_id", "containment"))).alias(
        "matches"
    )
    matches_by_doc = (
        find_benchmark_matches(docs, items, **options).groupBy(*_ROW_KEY).agg(matches)
    )
    return join_lookup(docs.select(*_row_key()), matches_by_doc, _ROW_KEY).select(
        "doc_id",
        isnotnull("matches").alias("contaminated"),
        coalesce(array_max("matches.containment"), lit(0.0)).alias("containment"),
        coalesce("matches", array()).alias("matches"),
    )


def drop_contaminated(docs: DataFrame, items: DataFrame, **options) -> DataFrame:
    """Return the rows for which `find_benchmark_matches` finds no match."""
    contaminated_keys = checkpoint(
        find_benchmark_matches(docs, items, **options).select(*_ROW_KEY).distinct()
    )
    packed = pack(docs, **dict(zip(_ROW_KEY, _row_key())))
    return unpack(
        join_lookup(
            packed, broadcast_if_small(contaminated_keys), _ROW_KEY, "left_anti"
        )
    )


def _shingle_items(items: DataFrame, shingle_words: int) -> DataFrame:
    """Return each distinct item's normalized `words`, shingle `width`, shingle count and ascending shingle `hashes`."""

    def shingle_item(text: bytes) -> tuple:
        normalized = _normalize_text(text)
        words = WordBatch([normalized])
        width = min(int(words.counts[0]), shingle_words)
        hashes = distinct(words.shingles(max(width, 1))[0])
        return words.counts[0], normalized, width, len(hashes), hashes

    schema = "n_words long, words binary, width int, size long, hashes array<long>"
    shingled = make_text_udf(lambda texts: list(map(shingle_item, texts)), schema)(
        "text"
    )
    df = (
        items.select(col("item_id").cast("long"), "text")
        .distinct()
        .select("item_id", shingled.alias("it"))
    )
    return df.select(monotonically_increasing_id().alias("item_no"), "item_id", "it.*")


def _build_item_sketches(items: DataFrame, threshold: Fraction) -> DataFrame:
    """Return one row per `hash` in each item's sketch.

    `needed` is the minimum number of matching sketch hashes, and `least` is the minimum number of matching shingles.
    """
    min_overlap = f"(size * {threshold.numerator} + {threshold.denominator - 1}) DIV {threshold.denominator} AS least"
    binned = items.selectExpr("*", min_overlap, "floor(log2(size)) AS size_class")
    partition_cols = ["width", "size_class"]
    lengths = binned.groupBy(*partition_cols).agg(
        expr(f"int(max(size - least)) + {_SPARE_HASHES} AS sketch_length")
    )
    sketched = join_lookup(binned, lengths, partition_cols).withColumn(
        "sketch", F.slice("hashes", 1, "sketch_length")
    )
    min_hits = "size(sketch) - (size - least) AS needed"
    return sketched.selectExpr(
        "item_no", *partition_cols, "least", min_hits, "explode(sketch) AS hash"
    )


def _document_sketch(sketches: DataFrame) -> Column:
    """Return the hashes of `text` that may occur in an item's sketch.

    Items are partitioned by shingle width and power-of-two size class.
    """
    partitions = (
        sketches.groupBy("width", "size_class")
        .agg(F.min("least"), F.max("hash"), F.count("*"))
        .collect()
    )
    mask = (
        min(
            2 ** (sum(count for *_, count in partitions).bit_length() + 12),
            MAX_FILTER_BITS,
        )
        - 1
    )
    bitmap_df = sketches.groupBy(expr(f"(hash & {mask}) DIV 64")).agg(
        expr("bit_or(shiftleft(1L, int(hash & 63)))")
    )
    bitmap, (indices, bits) = (
        np.zeros(mask // 64 + 1, np.int64),
        bitmap_df.toArrow().columns,
    )
    bitmap[indices.to_numpy()] = bits.to_numpy()
    broadcast_bitmap = sketches.sparkSession.sparkContext.broadcast(bitmap)
    bounds_by_width = {}
    for width, _, min_size, max_hash, _ in partitions:
        bounds_by_width.setdefault(width, []).append((min_size, max_hash))

    def sketch_texts(texts: list[bytes]) -> list[list[int]]:
        words = WordBatch([_normalize_text(text) for text in texts])
        doc_hashes = [set() for _ in texts]
        for width, bounds in bounds_by_width.items():
            for shingles, hashes in zip(words.shingles(width), doc_hashes):
                hits = shingles[
                    broadcast_bitmap.value[(shingles & mask) >> 6] >> (shingles & 63)
                    & 1
                    == 1
                ]
                if len(hits) and (
                    cutoffs := [
                        max_hash
                        for min_size, max_hash in bounds
                        if len(shingles) >= min_size
                    ]
                ):
                    hashes.update(hits[hits <= max(cutoffs)].tolist())
        return list(map(list, doc_hashes))

    return make_text_udf(sketch_texts, "array<long>")("text")


def _verify_candidates(
    docs: DataFrame,
    candidates: DataFrame,
    items: DataFrame,
    threshold: Fraction,
    store: Store,
) -> DataFrame:
    """Return the candidates whose exact containment meets `threshold`.

    Candidates are joined to their texts in bounded-size batches. No text is shuffled when there are few candidates.
    """

    def match_items(
        text: bytes, item_batch: list[dict]
    ) -> list[tuple[int | None, float]]:
        item_ngrams, text = [
            set(_word_ngrams(item["words"], item["width"])) for item in item_batch
        ], _normalize_text(text)
        doc_ngrams = (
            ngram
            for width in {item["width"] for item in item_batch}
            for ngram in _word_ngrams(text, width)
        )
        common_ngrams = set().union(*item_ngrams).intersection(doc_ngrams)
        scores = (
            Fraction(len(ngrams & common_ngrams), len(ngrams)) for ngrams in item_ngrams
        )
        return [
            (item["item_id"], float(score))
            for item, score in zip(item_batch, scores)
            if score >= threshold
        ]

    hot_keys = (
        candidates.groupBy(*_ROW_KEY)
        .agg(ceil(F.count("*") / _ITEMS_PER_ROW).alias("lists"))
        .filter("lists > 1")
    )
    pairs = join_lookup(
        join_lookup(candidates, hot_keys, _ROW_KEY), items, ["item_no"], "inner"
    )
    batches = pairs.groupBy(
        *_ROW_KEY, pmod(xxhash64("item_no"), "lists").alias("list_no")
    )
    batches = store(
        batches.agg(collect_list(struct("item_id", "words", "width")).alias("listed"))
    )
    candidate_ids = broadcast_if_small(batches.select("doc_id"))
    texts = join_lookup(
        docs.select(*_row_key(), "text"), candidate_ids, ["doc_id"], "left_semi"
    )
    verify_udf = make_text_udf(
        lambda *columns: list(map(match_items, *columns)), _MATCHES
    )
    return join_lookup(texts, batches, _ROW_KEY, "inner").select(
        *_ROW_KEY, inline(verify_udf("text", "listed"))
    )


def _row_key() -> list[Column]:
    return [col("doc_id"), xxhash64("text").alias("text_hash")]


def _normalize_text(text: bytes) -> bytes:
    """Case-fold the text and replace non-alphanumeric characters with spaces."""
    if not text.isascii():
        casefolded = _OTHER_SEPARATORS.sub(
            " ", text.decode(errors="replace").casefold()
        )
        text = _UNSPACED.sub(
            lambda match: f" {' '.join(match[0])} ", casefolded
        ).encode()
    return text.translate(_ASCII_WORDS)


def _word_ngrams(text: bytes, width: int) -> Iterator[tuple[bytes, ...]]:
    words = text.split()
    return zip(*(words[start:] for start in range(width)))
