"""Check that jobs avoid redundant shuffles and shuffle only the columns they need. All test data is synthetic."""

import re
from collections.abc import Callable, Iterator

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.streaming import DataStreamWriter

from songpost.defaults import AS_OF
from songpost.jobs.incremental_report import incremental_station_report
from songpost.jobs.retention import expire_table_versions
from songpost.schemas import DETECTIONS
from songpost.sources.stored import read_stored_table
from songpost.streaming.progress import stream_window_closure
from songpost.streaming.sync import stream_sync_detections
from tests.builders import (
    ago,
    detection,
    append_input_file,
    node,
    paginated_page,
    reading,
    values,
)

ROW_COUNT = 600


def measure_shuffle(df: DataFrame) -> dict[str, int]:
    """Execute the DataFrame and return the total `rows` and uncompressed `bytes` written by its shuffles."""

    def iter_shuffle_metrics(plan) -> Iterator:
        class_name = plan.getClass().getSimpleName()
        children = plan.children()
        if class_name == "AdaptiveSparkPlanExec":
            yield from iter_shuffle_metrics(plan.executedPlan())
        elif class_name.endswith("QueryStageExec"):
            yield from iter_shuffle_metrics(plan.plan())
        elif class_name == "ShuffleExchangeExec":
            yield plan.metrics()
        for i in range(children.size()):
            yield from iter_shuffle_metrics(children.apply(i))

    df.collect()
    shuffle_metrics = list(
        iter_shuffle_metrics(df._jdf.queryExecution().executedPlan())
    )
    metric_names = {"rows": "shuffleRecordsWritten", "bytes": "dataSize"}
    return {
        unit: sum(metrics.apply(name).value() for metrics in shuffle_metrics)
        for unit, name in metric_names.items()
    }


@pytest.fixture
def watch(monkeypatch) -> Callable[[str], list[dict[str, int]]]:
    """Record `measure_shuffle` metrics for each Parquet write whose path matches a suffix pattern."""

    def start_recording(suffix_pattern: str) -> list[dict[str, int]]:
        original_parquet = DataFrameWriter.parquet
        write_metrics = []

        def write_with_metrics(writer, path, *args, **options):
            if re.search(f"{suffix_pattern}$", path):
                write_metrics.append(measure_shuffle(writer._df))
            original_parquet(writer, path, *args, **options)

        monkeypatch.setattr(DataFrameWriter, "parquet", write_with_metrics)
        return write_metrics

    return start_recording


def test_summary_shuffles_only_changed_days_and_is_reused_by_report_tables(
    spark, tmp_path, out, watch
):
    rows = [detection(str(i), ago(days=3)) for i in range(ROW_COUNT)]
    input_dir = append_input_file(tmp_path, "detections", [*rows, detection("new")])
    summary_metrics = watch(r"species_days/write-\w+")
    report_metrics = watch(
        "/(daily_detection_counts|monthly_volume|daily_activity|certainty_stack|hourly_activity)"
    )
    incremental_station_report(spark, input_dir, out, [ago(days=1), AS_OF])

    assert [metrics["rows"] for metrics in summary_metrics] == [ROW_COUNT, 1]
    assert [metrics["rows"] for metrics in report_metrics] == [0] * 10
    assert values(
        read_stored_table(spark, f"{out}/summaries/species_days"), "detection_count"
    ) == [1] * (ROW_COUNT + 1)


def test_correction_does_not_shuffle_unchanged_rows_in_partition(
    spark, tmp_path, out, watch
):
    history = [
        detection("old", ago(days=3), detection_id=str(i)) for i in range(ROW_COUNT)
    ]
    stream_sync_detections(
        spark, append_input_file(tmp_path, "detections", history), out
    )
    write_metrics = watch(r"out/detections/write-\w+")
    result_df = stream_sync_detections(
        spark,
        append_input_file(
            tmp_path, "raw_pages", [paginated_page([node("7", AS_OF, "moved")])]
        ),
        out,
    )

    assert values(result_df, "species_id") == ["moved", *["old"] * (ROW_COUNT - 1)]
    # Both versions are shuffled for deduplication, then the retained row is shuffled to its date partition.
    assert [metrics["rows"] for metrics in write_metrics] == [3]


def test_micro_batch_updates_state_store_once(spark, tmp_path, out, monkeypatch):
    original_start = DataStreamWriter.start
    queries = []

    def start_and_capture_query(writer):
        queries.append(original_start(writer))
        return queries[-1]

    monkeypatch.setattr(DataStreamWriter, "start", start_and_capture_query)
    input_dir = append_input_file(
        tmp_path, "detections", [detection(time=ago(days=days)) for days in range(5)]
    )
    assert values(stream_window_closure(spark, input_dir, out), "row_count") == [1] * 5
    assert (
        sum(
            state.numRowsUpdated
            for batch in queries[0].recentProgress
            for state in batch.stateOperators
        )
        == 5
    )


def test_table_version_shuffles_only_new_rows_once(spark, tmp_path, out, watch):
    rows = [reading(ago(days=9, seconds=i)) for i in range(ROW_COUNT)]
    input_dir = append_input_file(
        tmp_path,
        "sensor_readings",
        [*rows, reading(ago(days=9, hours=1), ingested_at=AS_OF)],
    )
    write_metrics = watch(r"history/sensor_readings/write-\w+")

    assert values(
        expire_table_versions(spark, input_dir, out, [ago(days=1)]), "row_count"
    ) == [ROW_COUNT, ROW_COUNT + 1]
    assert [metrics["rows"] for metrics in write_metrics] == [ROW_COUNT, 1]
