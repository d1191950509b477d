"""Check that each input file is counted exactly once after it lands, regardless of when syncs and streams run."""

import os
import shutil

import pyarrow.parquet as pq
import pytest
from songpost.jobs.upkeep import incremental_daily_counts
from songpost.plans.activity import daily_detection_counts
from songpost.sources.inputs import InputTables
from songpost.streaming import progress, rollups, species
from tests.builders import ago, create_arrow_table, detection, append_input_file, values


def heard(spark, input_dir) -> list:
    return values(InputTables(spark, str(input_dir))["detections"], "species_id")


def test_stream_ingests_new_file_with_old_modification_time(spark, tmp_path, out):
    input_dir = append_input_file(tmp_path, "detections", [detection()])
    rollups.stream_daily_counts(spark, input_dir, out)
    pq.write_table(
        create_arrow_table("detections", [detection()]),
        backdated_file := tmp_path / "detections.parquet/old.parquet",
    )
    os.utime(backdated_file, (0, ago(days=400).timestamp()))
    assert values(
        rollups.stream_daily_counts(spark, input_dir, out), "detection_count"
    ) == [2]
