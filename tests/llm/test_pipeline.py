"""End-to-end pipeline tests on synthetic low-quality, duplicate and benchmark-contaminated documents."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from songpost.llm import queries
from songpost.llm.tables import CORPUS_SETTINGS
from songpost.llm.token_files import read_token_files
from songpost.sources.versions import VersionedFolder, get_published_path
from tests.builders import values
from tests.llm.corpus import (
    SCHEMAS,
    document,
    replace_words,
    edge_case_documents,
    prose,
    table,
    with_conflicting_columns,
    write_corpus,
)

BENCHMARK_TEXT = prose("item", 20)
CLEAN_TEXTS = [prose(seed) for seed in range(60)]
LOW_QUALITY_TEXTS = [
    text.upper().replace(" ", "!! ") for text in map(prose, range(60, 70))
]
DUPLICATE_TEXTS = [CLEAN_TEXTS[0], replace_words(CLEAN_TEXTS[1], [40])]
CONTAMINATED_TEXTS = [f"{prose('before', 40)} {BENCHMARK_TEXT} {prose('after', 40)}"]
ROWS = [
    document(n, text, source="abc"[n % 3])
    for n, text in enumerate(
        [*CLEAN_TEXTS, *LOW_QUALITY_TEXTS, *DUPLICATE_TEXTS, *CONTAMINATED_TEXTS]
    )
]
SIDE_TABLES = {
    "labels": [
        {"doc_id": doc_id, "quality": int(doc_id < 60)} for doc_id in range(0, 70, 2)
    ],
    "benchmark": [{"item_id": 1, "text": BENCHMARK_TEXT}],
}


def test_applies_every_stage_and_writes_tokens_in_curriculum_order(
    spark, tmp_path, out, settings
):
    settings({"spark.sql.files.maxRecordsPerFile": "25"})
    tokens = corpus_pipeline.run(
        spark, write_corpus(tmp_path, documents=ROWS, **SIDE_TABLES), out
    )
    stage_outputs = [
        pq.read_table(get_published_path(spark, f"{out}/{name}", "rows"))
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(
        output.column_names == SCHEMAS["documents"].names for output in stage_outputs
    )

    filtered_ids, deduplicated_ids, decontaminated_ids, mixed_ids = (
        output["doc_id"].to_pylist() for output in stage_outputs
    )
    assert sorted(filtered_ids) == [*range(60), 70, 71, 72]
    assert sorted(deduplicated_ids) == [*range(60), 72]
    assert sorted(decontaminated_ids) == [*range(60)]
    assert [
        sum(doc_id % 3 == source for doc_id in mixed_ids) for source in range(3)
    ] == [40, 33, 17]
    assert [doc_id for _, doc_id in values(tokens, "start", "doc_id")] == mixed_ids


def test_directly_chained_stages_preserve_curriculum_order(spark, tmp_path):
    mixed_df = corpus_pipeline.mix_by_curriculum(
        spark, table(spark, ROWS), str(tmp_path)
    )
    tokens = corpus_pipeline.encode_tokens(spark, mixed_df, str(tmp_path))
    assert [
        doc_id for _, doc_id in values(tokens, "start", "doc_id")
    ] == mixed_df.toArrow()["doc_id"].to_pylist()


def test_resumes_after_failure_and_restarts_when_inputs_change(
    spark, tmp_path, out, break_commit
):
    def get_stage_versions() -> list[int]:
        return [
            VersionedFolder(spark, f"{out}/{name}").current().number
            for name, _ in corpus_pipeline.STAGES
        ]

    corpus = write_corpus(tmp_path, documents=ROWS, **SIDE_TABLES)
    break_commit("/tokens")
    with pytest.raises(OSError, match="stopped by the test"):
        corpus_pipeline.run(spark, corpus, out)
    assert get_stage_versions() == [1, 1, 1, 1, 0]

    token_index = values(
        corpus_pipeline.run(spark, corpus, out), "start", "doc_id", "n_tokens"
    )
    assert len(token_index) == 90
    assert (
        values(corpus_pipeline.run(spark, corpus, out), "start", "doc_id", "n_tokens")
        == token_index
    )
    assert get_stage_versions() == [1, 1, 1, 1, 1]

    write_corpus(tmp_path, documents=ROWS[:30], **SIDE_TABLES)
    break_commit("/near_duplicates", after=True)
    with pytest.raises(OSError, match="stopped by the test"):
        corpus_pipeline.run(spark, corpus, out)
    assert get_stage_versions() == [2, 2, 1, 1, 1]
    published_df = read_token_files(spark, corpus_pipeline.get_token_dir(spark, out))
    assert values(published_df, "start", "doc_id", "n_tokens") == token_index


@pytest.mark.parametrize(
    ("name", "stage"), corpus_pipeline.STAGES, ids=dict(corpus_pipeline.STAGES)
)
def test_each_stage_handles_edge_cases_and_extra_columns_in_new_session(
    spark, tmp_path, name, stage
):
    session = spark.newSession()
    docs = with_conflicting_columns(table(session, ROWS + edge_case_documents()))
    result = stage(session, docs, write_corpus(tmp_path, **SIDE_TABLES))
    assert {
        key: session.conf.get(key, None) for key in CORPUS_SETTINGS
    } == CORPUS_SETTINGS
    assert result.toArrow().num_rows > 0
    assert name == "tokens" or result.dtypes == docs.dtypes


def test_each_stage_handles_edge_cases_as_documented(spark, tmp_path):
    edge_cases = [
        *edge_case_documents(),
        document(None, LOW_QUALITY_TEXTS[0]),
        document(910, LOW_QUALITY_TEXTS[1]),
        document(910, prose("beside junk")),
    ]
    docs = table(spark, ROWS + edge_cases)
    corpus = write_corpus(tmp_path, **SIDE_TABLES)
    input_counts = Counter((row["doc_id"], row["text"]) for row in edge_cases)

    def count_edge_case_rows(stage, column: str = "text") -> Counter:
        df = stage(spark, docs, corpus).filter("(doc_id BETWEEN 0 AND 900) IS NOT TRUE")
        return Counter(values(df, "doc_id", column))

    accepted = count_edge_case_rows(corpus_pipeline.keep_good_documents)
    assert [
        accepted[908, prose("repeated")],
        accepted[910, prose("beside junk")],
        accepted[None, prose("no id")],
    ] == [2, 1, 1]
    assert (
        accepted[910, LOW_QUALITY_TEXTS[1]] == accepted[None, LOW_QUALITY_TEXTS[0]] == 0
        and accepted <= input_counts
    )
    dropped_duplicates = Counter(
        [
            (908, prose("repeated")),
            (909, prose("first of an id")),
            (910, prose("beside junk")),
        ]
    )
    assert count_edge_case_rows(
        corpus_pipeline.keep_one_of_each_group
    ) == input_counts - dropped_duplicates - Counter([(910, LOW_QUALITY_TEXTS[1])])
    assert count_edge_case_rows(corpus_pipeline.drop_benchmark_leaks) == input_counts
    assert (
        Counter()
        < count_edge_case_rows(corpus_pipeline.mix_by_curriculum)
        <= input_counts + input_counts
    )
    lengths = count_edge_case_rows(corpus_pipeline.encode_tokens, "n_tokens")
    assert lengths.total() == len(edge_cases) and lengths >= Counter(
        [(901, 1), (902, 1), (903, 1), (904, 2)]
    )


@pytest.mark.parametrize(
    "job",
    [
        corpus_pipeline.run,
        queries.near_duplicate_groups,
        queries.packed_tokens,
        queries.repeated_line_removal,
        queries.language_predictions,
        queries.quality_scores,
        queries.curriculum_mix,
        queries.archived_pages,
        queries.hilbert_shards,
        queries.benchmark_contamination,
        queries.simhash_groups,
        queries.token_alignment,
        queries.spelling_variants,
    ],
)
def test_empty_input_returns_no_rows(spark, tmp_path, job):
    assert job(spark, write_corpus(tmp_path)).toArrow().num_rows == 0
