"""Near-duplicate detection using MinHash LSH buckets and star-shaped candidate edges.

1. Sketch each text once. Documents with identical shingle sets are exact duplicates, so only the one with the
   smallest id moves on to candidate generation.
2. Use the smallest id in each bucket as its centre and compare the other members only with it. This limits a
   document to one candidate edge per band, regardless of bucket size.
3. Two members may be similar to each other but not to their centre. This only matters for stars that still span
   multiple components. `near_misses` splits those into new stars based on the differences between their members.

Every edge is verified against the full shingle sets, and similar documents that share a bucket always end up in
the same group.
"""

from fractions import Fraction

import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    col,
    explode,
    expr,
    length,
    size,
    to_json,
    xxhash64,
)

from songpost.llm.batches import make_text_udf
from songpost.llm.components import connected_components, with_component_id
from songpost.llm.minhash import BandedMinHash
from songpost.llm.near_misses import JaccardThreshold, find_member_links
from songpost.llm.shingles import shingle_sets
from songpost.llm.tables import (
    Store,
    broadcast_if_small,
    configure_session,
    pack,
    scratch_tables,
    unpack,
)
from songpost.operators.relational import join_lookup, deduplicate_latest
from songpost.session import checkpoint


def near_duplicate_groups(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    similarity: float = 0.8,
    false_negative_rate: float = 5e-6
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each row of `docs`.

    Documents are linked if the Jaccard similarity of their shingle sets is at least `similarity`. `component_id` is
    the smallest id in the connected component, and `kept` is true for the document with that id.
    `false_negative_rate` is the probability that a pair exactly at the threshold shares no bucket; more similar
    pairs are missed far less often.

    A text with fewer than `shingle_words` words is a single shingle. Null texts and texts without words have no
    shingles and are never linked. Rows that share an id are treated as one document, linked through any of their
    texts. Rows with a null id are never linked, have no component and are always kept.
    """
    if not 0 < similarity <= 1:
        raise ValueError("similarity must be above 0 and at most 1")
    threshold = JaccardThreshold(Fraction(similarity).limit_denominator(10**6))
    with scratch_tables(configure_session(docs)) as store:
        sketches = store(
            _compute_sketches(
                docs, shingle_words, BandedMinHash(similarity, false_negative_rate)
            )
        )
        valid_sketches = sketches.filter("doc_id IS NOT NULL AND n_shingles > 0")
        duplicates = store(_find_exact_duplicates(valid_sketches))
        deduped = valid_sketches.join(
            broadcast_if_small(duplicates.drop("original")),
            ["doc_id", "digest"],
            "left_anti",
        )
        stars = store(star_edges(deduped))
        shingles_df = store(
            _build_candidate_shingle_sets(stars, docs, shingle_words, store)
        )

        initial_groups = connected_components(
            _verify_star_edges(stars, shingles_df, threshold), store
        )
        member_links = find_member_links(
            stars, shingles_df, initial_groups, threshold, store
        )
        groups = connected_components(
            initial_groups.union(member_links).union(duplicates.drop("digest")), store
        )

        grouped = with_component_id(sketches.select("doc_id", "n_shingles"), groups)
        return checkpoint(grouped.withColumn("kept", expr("doc_id <=> component_id")))


def drop_near_duplicates(
    docs: DataFrame, *, shingle_words: int = 5, similarity: float = 0.8
) -> DataFrame:
    """Return the rows kept by `near_duplicate_groups`. For duplicate ids, keep one row with the longest text."""
    groups = near_duplicate_groups(
        docs, shingle_words=shingle_words, similarity=similarity
    )
    id_counts = groups.filter("doc_id IS NOT NULL").groupBy("doc_id", "kept").count()
    flagged_ids = checkpoint(id_counts.filter("count > 1 OR NOT kept"))
    duplicate_ids = flagged_ids.filter("kept").select("doc_id")

    packed_df = pack(docs, doc_id=col("doc_id"))
    deduped = join_lookup(
        packed_df,
        broadcast_if_small(flagged_ids.select("doc_id")),
        ["doc_id"],
        "left_anti",
    )
    if duplicate_ids.count():
        versions = join_lookup(
            packed_df, broadcast_if_small(duplicate_ids), ["doc_id"], "left_semi"
        )
        deduped = deduped.union(
            deduplicate_latest(
                versions, ["doc_id"], [length("row.text"), xxhash64(to_json("row"))]
            )
        )
    return unpack(deduped)


def star_edges(sketches: DataFrame) -> DataFrame:
    """Return the distinct edges from each `doc_id` to the `centre` of each of its `buckets`, excluding self-loops."""
    members = sketches.select("doc_id", explode("buckets").alias("bucket"))
    id_bounds = members.groupBy("bucket").agg(
        F.min("doc_id").alias("centre"), F.max("doc_id").alias("last")
    )
    centres = id_bounds.filter("centre != last").drop("last")
    return (
        join_lookup(members, centres, ["bucket"], "inner")
        .filter("doc_id != centre")
        .drop("bucket")
        .distinct()
    )


def _compute_sketches(
    docs: DataFrame, shingle_words: int, minhash: BandedMinHash
) -> DataFrame:
    def sketch_batch(texts: list[bytes]) -> list[tuple]:
        return [
            (len(s), xxhash.xxh3_128_digest(s), minhash.buckets(s))
            for s in shingle_sets(texts, shingle_words)
        ]

    sketch_col = make_text_udf(
        sketch_batch, "n_shingles long, digest binary, buckets array<long>"
    )("text")
    return docs.select("doc_id", sketch_col.alias("sketch")).select(
        "doc_id", "sketch.*"
    )


def _find_exact_duplicates(sketches: DataFrame) -> DataFrame:
    """Return documents with the same shingle set as a smaller id, with the smallest such id as `original`."""
    digests = sketches.select("doc_id", "digest")
    id_bounds = digests.groupBy("digest").agg(
        F.min("doc_id").alias("original"), F.max("doc_id").alias("last")
    )
    originals = id_bounds.filter("original != last").drop("last")
    return (
        join_lookup(digests, originals, ["digest"], "inner")
        .filter("doc_id != original")
        .distinct()
    )


def _build_candidate_shingle_sets(
    stars: DataFrame, docs: DataFrame, shingle_words: int, store: Store
) -> DataFrame:
    """Recompute full shingle sets for the documents in `stars`, which is cheaper than storing them for all documents."""
    ids = store(
        stars.select(explode(array("doc_id", "centre")).alias("doc_id")).distinct()
    )
    texts = join_lookup(
        docs.select("doc_id", "text"), broadcast_if_small(ids), ["doc_id"], "left_semi"
    ).distinct()
    shingles = make_text_udf(
        lambda batch: shingle_sets(batch, shingle_words), "array<long>"
    )("text")
    return texts.select("doc_id", shingles.alias("shingles"))


def _verify_star_edges(
    stars: DataFrame, shingles_df: DataFrame, threshold: JaccardThreshold
) -> DataFrame:
    members = join_lookup(stars, shingles_df, ["doc_id"], "inner")
    pairs = join_lookup(
        members, shingles_df.toDF("centre", "centre_shingles"), ["centre"], "inner"
    )
    overlap = size(array_intersect("shingles", "centre_shingles")).cast("long")
    total_size = size("shingles").cast("long") + size("centre_shingles")
    return pairs.filter(
        (total_size > 0) & threshold.reached(overlap, total_size)
    ).select("doc_id", "centre")
