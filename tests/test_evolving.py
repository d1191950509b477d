"""Schema evolution tests: stored tables accept new columns without a migration."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

from songpost.defaults import AS_OF
from songpost.jobs.editions import SchemaVersion, sync_schema_versions
from songpost.sources.inputs import InputTables
from songpost.sources.stored import StoredTable, read_stored_table
from songpost.sources.versions import VersionedFolder
from tests.builders import ago, detection, node, paginated_page, values, write_inputs


def test_append_adds_preserves_and_widens_columns_by_name(spark, out):
    def append_row(ddl: str, *row) -> None:
        schema = StructType.fromDDL(ddl)
        StoredTable(spark, out, schema).append(spark.createDataFrame([row], schema))

    append_row("id int, note string", 1, "first")
    initial_files = read_stored_table(spark, out).inputFiles()
    append_row("gain float, ID int", 0.5, 2)
    append_row("id long, gain double", 2**40, 0.1)
    with pytest.raises(ValueError, match="note is stored as string"):
        append_row("id long, note int", 4, 4)

    table = read_stored_table(spark, out)
    assert table.dtypes == [("id", "bigint"), ("note", "string"), ("gain", "double")]
    assert values(table, *table.columns) == [
        (1, "first", None),
        (2, None, 0.5),
        (2**40, None, 0.1),
    ]
    assert set(initial_files) < set(table.inputFiles())


def test_each_schema_version_writes_only_its_columns_even_after_restart(
    spark, tmp_path, out, break_commit
):
    def make_node(detection_id: str, days_ago: float) -> dict:
        return node(detection_id, ago(days=days_ago), score=days_ago) | {
            "species": {"color": "red"}
        }

    pages = [
        paginated_page([make_node("first", 5)], fetched_at=ago(days=4)),
        # This fetch completes exactly at the first schema version's cutoff.
        paginated_page(
            [make_node("second", 3)], True, fetch_id=1, fetched_at=ago(days=2.5)
        ),
        paginated_page(
            [make_node("replaced", 4), make_node("behind the mark", 6)],
            fetch_id=1,
            page_no=2,
            fetched_at=ago(days=2),
        ),
        paginated_page([make_node("replaced", 1)]),
    ]
    existing_rows = [detection(time=ago(days=9), detection_id="stored", score=9.0)]
    inputs = InputTables(
        spark, write_inputs(tmp_path, raw_pages=pages * 2, detections=existing_rows)
    )
    schema_versions = (
        SchemaVersion(ago(days=2), lacks=["color"]),
        SchemaVersion(ago(days=1)),
        SchemaVersion(lacks=["score"]),
    )

    break_commit("out/detections", after=True)
    with pytest.raises(OSError, match="stopped by the test"):
        sync_schema_versions(
            inputs, out, schema_versions, inputs["detections"].drop("color")
        )
    table = sync_schema_versions(
        inputs, out, schema_versions, inputs["detections"].drop("color")
    )

    assert values(table, "detection_id", "color", "score") == [
        ("first", None, 5.0),
        ("replaced", "red", None),
        ("second", "red", 3.0),
        ("stored", None, 9.0),
    ]
    table_versions = VersionedFolder(spark, f"{out}/detections").newest(9)
    assert ["color" in version.schema().names for version in table_versions] == [
        False,
        True,
        True,
    ]


@pytest.mark.parametrize(
    "editions",
    [
        [],
        [SchemaVersion(AS_OF)],
        [SchemaVersion(), SchemaVersion()],
        [SchemaVersion(lacks=["detected_at"])],
    ],
)
def test_schema_versions_must_cover_all_time_and_include_required_columns(
    spark, tmp_path, out, editions
):
    with pytest.raises(ValueError):
        sync_schema_versions(InputTables(spark, str(tmp_path)), out, editions)
