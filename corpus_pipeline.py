"""Pipeline from raw documents to token files: quality filtering, deduplication, decontamination, mixing, tokenization.

Each stage takes a session, the previous stage's output, and the input directory, which also contains `labels` and
`benchmark`. All stages except the last preserve their input columns. Nulls, empty text and duplicate rows are
handled as documented by each stage's operator. Empty input produces empty output.
"""

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    shiftleft,
)

from songpost.llm import decontamination, mixing, near_duplicates, quality
from songpost.llm.queries import (
    CURRICULUM,
    MAX_EPOCHS,
    MIX_VOLUME,
    write_and_list_tokens,
)
from songpost.llm.tables import files_digest, read_table
from songpost.session import checkpoint, resolve_output_folder
from songpost.sources.versions import VersionedFolder, publish, get_published_path

INPUT_TABLES = ("documents", "labels", "benchmark")


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality ranker trained on `labels`. Keep all of them if either class has no labels."""
    return quality.rank_by_labels(docs, read_table(spark, sf_dir, "labels")).kept()


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates (similarity threshold 0.8 on five-word shingles), keeping the smallest id per cluster."""
    return near_duplicates.drop_near_duplicates(docs, shingle_words=5, similarity=0.8)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from `benchmark`."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def mix_by_curriculum(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per curriculum sample, in training order. A document may be skipped or repeated."""
    schedules = mixing.assign_schedules_round_robin(docs, CURRICULUM)
    return mixing.mix(docs, schedules, volume=MIX_VOLUME, max_epochs=MAX_EPOCHS)


def encode_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write token files in input order and return each document's location and checksum."""
    if (order := _file_order_column(docs)) is None:
        # Checkpoint first so that every pass sees the same row order.
        docs = checkpoint(docs.select("doc_id", "text"))
        order = monotonically_increasing_id()
    return write_and_list_tokens(docs, output_dir, order=order)


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_by_curriculum),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on `documents` and return the final stage's output.

    Each output is published atomically to `<output_dir>/<stage>` with lineage metadata, then read back for the next
    stage. An interrupted run resumes at the first incomplete stage, and changed input files trigger a full rerun.
    Use `get_token_dir` to locate the token files. Use a new `output_dir` after changing the code or tokenizer.
    """
    output_root = resolve_output_folder(spark, output_dir)
    docs = read_table(spark, sf_dir, "documents")
    origin = files_digest(spark, sf_dir, INPUT_TABLES)
    for name, stage in STAGES:
        stage_path = f"{output_root}/{name}"
        if VersionedFolder(spark, stage_path).current().notes.get("origin") != origin:
            with publish(spark, stage_path, origin=origin) as release:
                options = (
                    {"output_dir": release.path("files")}
                    if stage is encode_tokens
                    else {}
                )
                # Write one file per task so that part file numbers reflect row order.
                writer = stage(spark, docs, sf_dir, **options).write.option(
                    "maxRecordsPerFile", 0
                )
                writer.parquet(release.path("rows"))
        rows_path = get_published_path(spark, stage_path, "rows")
        docs = spark.read.parquet(rows_path)
        origin = rows_path.removeprefix(output_root)
    return docs


def get_token_dir(spark: SparkSession, output_dir: str) -> str:
    """Return the token file directory of the latest completed run in `output_dir`."""
    return f"{get_published_path(spark, f'{output_dir}/tokens', 'files')}/tokens"


def _file_order_column(docs: DataFrame) -> Column | None:
    """Build a sort key from the part file number and row index, or return None if `docs` is not read from Parquet."""
    try:
        metadata = docs.metadataColumn("_metadata")
        part_number = regexp_extract(metadata["file_name"], r"^part-(\d+)", 1).try_cast(
            "long"
        )
        order = shiftleft(coalesce(part_number, lit(0)), 40) + metadata["row_index"]
        docs.select(order)
    except AnalysisException:
        return None
    return order
