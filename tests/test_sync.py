import random

import pyarrow.parquet as pq
import pytest

from songpost.defaults import AS_OF
from songpost.plans.upkeep import high_water_mark
from songpost.schemas import DETECTIONS
from songpost.sources.stored import read_stored_table
from songpost.streaming.sync import stream_sync_detections
from tests.builders import (
    ago,
    detection,
    append_input_file,
    node,
    paginated_page,
    make_days_unreadable,
    values,
    write_inputs,
)

HIGH_WATER_MARK = ago(days=1)


@pytest.mark.parametrize(
    ("job", "broadcast_keys"),
    [(stream_sync_detections, 1000)],
)
def test_incremental_sync_does_not_read_unchanged_partitions(
    spark, tmp_path, out, monkeypatch, job, broadcast_keys
):
    history = [
        detection("old", ago(days=days), detection_id=f"day {days}")
        for days in (30, 20, 10)
    ]
    input_dir = write_inputs(tmp_path, detections=history)
    job(spark, input_dir, out)

    monkeypatch.setattr(
        "songpost.operators.relational.MAX_BROADCAST_KEYS", broadcast_keys
    )
    append_input_file(
        tmp_path,
        "raw_pages",
        [paginated_page([node("day 20", AS_OF, "moved"), node("today", AS_OF, "new")])],
    )
    with make_days_unreadable(f"{out}/detections", "2025-04-10", "2025-04-30"):
        job(spark, input_dir, out)
    assert values(read_stored_table(spark, f"{out}/detections"), "species_id") == [
        "moved",
        "new",
        "old",
        "old",
    ]


LINKED, UNLINKED = (
    {"species_id": "1", "color": "stored", "ebird_url": url} for url in ("", None)
)
UNDETECTED_SPECIES = {"species_id": "9", "color": "stored", "ebird_url": "link"}
