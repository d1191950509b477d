"""Change data feed for synced tables, written as files that a stream can consume."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from songpost.sources.files import Location
from songpost.sources.inputs import InputTables
from songpost.sources.versions import Version, new_write_id


class ChangeFeed:
    """A folder of change records, whose `weight` is the number of copies of a row inserted (or deleted, if negative).

    Summing them with the rows of `NAME.parquet` at weight 1 gives the table that readers of the same input folder see.
    Each version produces the same entry whenever it is processed, so results do not depend on when a stream runs.
    """

    def __init__(
        self, inputs: InputTables, table: str, columns: Sequence[str], folder: str
    ):
        self._inputs = inputs
        self._table = table
        self._columns = columns
        self._folder = folder
        self.path = f"{folder}/feed"
        self._entries = Location(inputs.spark, self.path)
        if not self._entries.exists():
            self._entries.make_folder()

    def catch_up(self) -> None:
        """Write a feed entry for each version since the last one processed, skipping expired versions."""
        versions = self._inputs.synced(self._table)
        last_processed = max(map(int, self._entries.names()), default=0)
        latest = versions.current().number
        if latest == last_processed:
            return
        if last_processed and not versions.has(last_processed):
            raise FileNotFoundError(
                f"version {last_processed} of {versions.path} expired before this stream had moved past it"
            )
        before = versions.version(last_processed)
        for after in map(
            versions.version,
            filter(versions.has, range(last_processed + 1, latest + 1)),
        ):
            added_paths = versions.needed_paths(after) - versions.needed_paths(before)
            if after.number == latest or all(
                Location(self._inputs.spark, path).exists() for path in added_paths
            ):
                self._feed(before, after)
                before = after

    def _feed(self, before: Version, after: Version) -> None:
        """Write the net changes between two versions as one feed entry.

        The diff covers the folders that the versions do not share, minus the landed files ingested between them.
        The entry is atomically renamed to the version number, so it is emitted exactly once even if a run is interrupted.
        """
        inputs = self._inputs
        versions = self._inputs.synced(self._table)
        old_paths, new_paths = (
            set(versions.paths(version, version.parts)) for version in (before, after)
        )
        landed = inputs.landed(self._table)
        ingested_files = landed.pending(versions, before).without(
            landed.pending(versions, after).listing
        )

        def with_weight(df: DataFrame, weight: int) -> DataFrame:
            return df.select(*self._columns, lit(weight).alias("weight"))

        added, removed = (
            inputs.read(self._table, sorted(paths))
            for paths in (new_paths - old_paths, old_paths - new_paths)
        )
        changes = with_weight(added, 1).union(
            with_weight(removed.unionByName(ingested_files.read(removed.schema)), -1)
        )
        staging_path = f"{self._folder}/drafts/{new_write_id()}"
        changes.groupBy(*self._columns).agg(F.sum("weight").alias("weight")).filter(
            "weight != 0"
        ).write.parquet(staging_path)
        Location(inputs.spark, staging_path).move_to(
            Location(inputs.spark, f"{self.path}/{after.number:010d}")
        )
