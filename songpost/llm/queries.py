"""Named jobs that read the `documents`, `labels`, `benchmark` and `pages` tables from an input directory.

Each job applies one operator to a whole table and returns one row per document, page or word.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, get, length, lit, lower, lpad, sha2, when

from songpost.llm import (
    alignment,
    decontamination,
    language,
    mixing,
    near_duplicates,
    quality,
    repeated_lines,
    sharding,
    simhash,
    spelling,
    warc,
)
from songpost.llm.batches import encode_utf8
from songpost.llm.fingerprints import compare_texts
from songpost.llm.tables import read_table
from songpost.llm.token_files import read_token_files, write_token_files
from songpost.session import checkpoint, resolve_output_folder

# The weights average 5, 2 and 1. High-weight sources ramp down as low-weight sources ramp up.
CURRICULUM = ((5.75, 5.0, 4.25), (2.0, 2.0, 2.0), (0.25, 1.0, 1.75))
MIX_VOLUME = 1.5
MAX_EPOCHS = 2

TOKENIZER_NAME = "word_bpe_49k.json"
END_ID = 2

BYTE_TOKENIZER_NAME = "byte_bpe_50k.json"
PIECE_MODEL_NAME = "piece_bpe_32k.model"

SHARD_DIMENSIONS = ("lang", "source", "n_chars")


def near_duplicate_groups(
    spark: SparkSession,
    input_dir: str,
    shingle_words: int = 3,
    similarity: float = 0.85,
) -> DataFrame:
    """Assign each document to a near-duplicate group and flag the one to keep from each group."""
    docs = read_table(spark, input_dir, "documents")
    return near_duplicates.near_duplicate_groups(
        docs, shingle_words=shingle_words, similarity=similarity
    )


def repeated_line_removal(
    spark: SparkSession, input_dir: str, min_documents: int = 10
) -> DataFrame:
    """Remove lines shared by many documents and return each document's line counts and cleaned text SHA-256."""
    docs = read_table(spark, input_dir, "documents").select("doc_id", "text")
    cleaned = repeated_lines.drop_repeated_lines(docs, min_documents)
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


def language_predictions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predict each document's language. The quarter of documents marked `held_out` is excluded from training."""
    docs = read_table(spark, input_dir, "documents").withColumn(
        "held_out", _in_fold(2, folds=4)
    )
    model = language.train_language_model(docs.filter("NOT held_out"))
    return language.identify_languages(
        docs.select("doc_id", "held_out", "text"), model
    ).drop("text")


def quality_scores(
    spark: SparkSession, input_dir: str, pass_score: float = 0.3
) -> DataFrame:
    """Score each document's quality. Labels for the fifth of documents marked `held_out` are excluded from training."""
    docs = read_table(spark, input_dir, "documents")
    held_out = _in_fold(0, folds=5)
    ranking = quality.rank_by_labels(
        docs, read_table(spark, input_dir, "labels").filter(~held_out)
    )
    predicted = col("accepted").cast("int").alias("predicted")
    return ranking.scores(pass_score).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def curriculum_mix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's sampled word count and positions in the curriculum, ordered by first position."""
    docs = read_table(spark, input_dir, "documents")
    doc_sizes = checkpoint(
        docs.select("doc_id", "source", mixing.word_count("text").alias("size"))
    )
    schedules = mixing.assign_schedules_round_robin(doc_sizes, CURRICULUM)
    plan = mixing.plan_mix(
        doc_sizes,
        schedules,
        volume=MIX_VOLUME,
        max_epochs=MAX_EPOCHS,
        size=col("size"),
        identity=("doc_id", "size"),
    )
    sorted_plan = plan.orderBy(get("positions", 0).asc_nulls_last(), "doc_id")
    return sorted_plan.select(
        "doc_id", "size", "source_size", "target", "taken", "positions"
    )


def archived_pages(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the pages to WARC files, then read them back and summarise the records."""
    folder = f"{resolve_output_folder(spark, output_dir)}/archives"
    warc.write_archives(
        warc.pages_to_chunks(read_table(spark, input_dir, "pages")), folder
    )
    records = warc.summarise_records(warc.read_chunks(spark, folder))
    refers_to = col("refers_to_page").alias("refers_to")
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", refers_to
    )


def document_fingerprints(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's bottom-k fingerprint and estimated distinct shingle count."""
    return compare_texts(
        read_table(spark, input_dir, "documents").select("doc_id", "text"), others=()
    ).drop("text")


def hilbert_shards(
    spark: SparkSession, input_dir: str, output_dir: str | None = None, shards: int = 16
) -> DataFrame:
    """Write shards with equal row counts, clustered by language, source and length, then read back their contents.

    `law` is the balancing strategy, always "rows". `grown_shard` is always null because adding a shard would move
    every boundary. `size` is the text length in bytes plus one separator byte.
    """
    folder = f"{resolve_output_folder(spark, output_dir)}/shards"
    docs = read_table(spark, input_dir, "documents")
    sharding.write_shards(
        sharding.assign_shards(docs, SHARD_DIMENSIONS, shards), folder, SHARD_DIMENSIONS
    )
    return sharding.read_shards(spark, folder).select(
        "doc_id",
        (length(encode_utf8("text")).cast("long") + 1).alias("size"),
        crc32(encode_utf8("text")).alias("text_crc32"),
        lit("rows").alias("law"),
        *("shard", "slot"),
        lit(None).cast("int").alias("grown_shard"),
        "curve_index",
    )


def packed_tokens(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Write all documents to token files in `doc_id` order, then read them back and summarise each document."""
    return write_and_list_tokens(
        read_table(spark, input_dir, "documents"), output_dir, tokenizer_file
    )


def benchmark_contamination(
    spark: SparkSession,
    input_dir: str,
    containment: float = 0.8,
    min_item_words: int = 1,
) -> DataFrame:
    """Flag documents that contain a benchmark item and identify the matching item."""
    docs = read_table(spark, input_dir, "documents")
    items = read_table(spark, input_dir, "benchmark")
    return decontamination.flag_contaminated(
        docs, items, containment=containment, min_item_words=min_item_words
    )


def simhash_groups(
    spark: SparkSession, input_dir: str, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return each document's hex-encoded SimHash and its group of documents with similar fingerprints."""
    docs = read_table(spark, input_dir, "documents")
    groups = simhash.simhash_groups(
        docs, shingle_words=shingle_words, max_distance=max_distance
    )
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def token_alignment(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    tokenizer_file: str | None = None,
    piece_model_file: str | None = None,
) -> DataFrame:
    """Align two tokenizers' output for each document and score the alignment links by corpus frequency."""
    index = alignment.write_alignment_index(
        read_table(spark, input_dir, "documents"),
        f"{resolve_output_folder(spark, output_dir)}/alignment",
        tokenizer_file or _tokenizer_path(BYTE_TOKENIZER_NAME),
        piece_model_file or _tokenizer_path(PIECE_MODEL_NAME),
        kept={
            "groups_sha256": when(col("n_groups") > 0, sha2("groups", 256)).otherwise(
                ""
            )
        },
    )
    count_cols = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")
    return index.document_scores().select("doc_id", *count_cols, "groups_sha256")


def spelling_variants(
    spark: SparkSession, input_dir: str, min_length: int = 5, min_count: int = 3
) -> DataFrame:
    """Map each word to a much more frequent spelling at edit distance 1, and to the root of that chain."""
    words = spelling.extract_words(read_table(spark, input_dir, "documents"))
    return spelling.group_variants(words, min_length=min_length, min_count=min_count)


def write_and_list_tokens(
    docs: DataFrame,
    output_dir: str | None = None,
    tokenizer_file: str | None = None,
    order: Column | None = None,
) -> DataFrame:
    """Write token files and return each document's offset, token count and token id checksum.

    The tokenizer defaults to `TOKENIZER_NAME` in the directory set by the TOKENIZER_DIR environment variable.
    """
    folder = f"{resolve_output_folder(docs.sparkSession, output_dir)}/tokens"
    write_token_files(
        docs,
        folder,
        tokenizer_file or _tokenizer_path(TOKENIZER_NAME),
        END_ID,
        order=order,
    )
    tokenized_docs = read_token_files(docs.sparkSession, folder)
    return tokenized_docs.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def _tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _in_fold(fold: int, folds: int) -> Column:
    """Check whether the CRC-32 of `doc_id` as a string, modulo `folds`, equals `fold`. Null ids match no fold."""
    return (crc32(col("doc_id").cast("string")) % folds).eqNullSafe(fold)
