"""Sync a backlog of detection pages that spans multiple versions of the feed's schema."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from songpost import schemas
from songpost.functions.times import in_utc
from songpost.jobs import sync
from songpost.jobs.series import DETECTIONS, SeriesStore
from songpost.operators.relational import semi_join
from songpost.session import checkpoint
from songpost.sources.inputs import InputTables
from songpost.sources.responses import filter_by_kind

_FETCH_KEY = ("station_id", "fetch_id")
_REQUIRED_COLUMNS = {*schemas.DETECTION_KEY, "detected_at", "ingested_at"}


@dataclass(frozen=True)
class SchemaVersion:
    """A feed schema valid until `ends` (None for the latest version). `lacks` lists its missing detection columns."""

    ends: datetime | None = None
    lacks: Sequence[str] = ()

    def decode(self, pages: DataFrame) -> DataFrame:
        return DETECTIONS.decode(pages).drop(*self.lacks)


def sync_schema_versions(
    inputs: InputTables,
    output_dir: str,
    versions: Sequence[SchemaVersion],
    seed: DataFrame | None = None,
) -> DataFrame:
    """Apply `sync_detections` to each schema version in order and return the table with its evolved schema.

    Each fetch is assigned to the version in effect when its last page was fetched. The table is initialised from
    `seed`, which defaults to the input table. A column is added by the first version that includes it, without
    rewriting existing files. Columns missing from a row's version are null, even if the row replaces one that had
    values for them. A restart skips pages that are already loaded.
    """
    end_times = [version.ends and in_utc(version.ends) for version in versions[:-1]]
    if (
        not versions
        or versions[-1].ends
        or not all(end_times)
        or end_times != sorted(end_times)
    ):
        raise ValueError(
            "the editions must end in their order, and only the last must not end"
        )
    if any(_REQUIRED_COLUMNS.intersection(version.lacks) for version in versions):
        raise ValueError(f"every edition needs {', '.join(sorted(_REQUIRED_COLUMNS))}")
    raw_pages = filter_by_kind(inputs["raw_pages"], DETECTIONS.page_kind)
    overviews = sync.current_overviews(inputs, output_dir)
    version_index = sum(
        ((F.max("fetched_at") >= end_time).cast("int") for end_time in end_times),
        lit(0),
    )
    fetches = checkpoint(
        raw_pages.groupBy(*_FETCH_KEY).agg(version_index.alias("edition"))
    )
    for index, version in enumerate(versions):
        schema = schemas.build_schema(
            field for field in schemas.DETECTIONS if field.name not in version.lacks
        )
        store = SeriesStore(
            replace(DETECTIONS, schema=schema, decode=version.decode),
            inputs,
            output_dir,
            seed,
        )
        sync.sync_past_mark(
            store,
            overviews,
            semi_join(raw_pages, fetches.filter(col("edition") == index), _FETCH_KEY),
        )
    return store.read_all_columns()
