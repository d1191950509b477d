"""Read input tables from a folder that holds one `NAME.parquet` file or folder per table.

If sync jobs write to the same folder, a synced table takes precedence over its `NAME.parquet`. A synced time series
logs the landed files it has ingested, and readers union it with all pending files. Each file is therefore included
exactly once from the moment it lands, both before and after the next sync.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from songpost import schemas
from songpost.operators.relational import filter_trailing_window, window_start
from songpost.session import configure, tune_shuffle_partitions
from songpost.sources.files import Location
from songpost.sources.landed import ABSORBED, LandedFiles, create_empty_df
from songpost.sources.stored import StoredTable
from songpost.sources.versions import VersionedFolder


class InputTables:
    """Reads the tables of one folder with their declared schemas: `inputs["detections"]`.

    DataFrames passed as `overrides` replace the folder's tables of the same name.
    """

    def __init__(self, spark: SparkSession, folder: str, **overrides: DataFrame):
        self.spark = configure(spark)
        self.folder = folder
        self._stand_ins = overrides
        tune_shuffle_partitions(spark, lambda: Location(spark, folder).size())

    def __getitem__(self, name: str) -> DataFrame:
        """Read a table by name. A missing table is empty, and columns missing from older files are null."""
        return self._rows(name)

    def recent(self, name: str, as_of: datetime, days: int | None) -> DataFrame:
        """Read a trailing window of a time series. For synced tables, earlier partitions are neither listed nor read."""
        start = None if days is None else window_start(as_of, days)
        return filter_trailing_window(
            self._rows(name, start), as_of, days, schemas.TIME_COLUMNS[name]
        )

    def read(self, name: str, paths: list[str]) -> DataFrame:
        """Read the given files or folders with the table's declared schema."""
        if paths:
            return self.spark.read.schema(schemas.TABLE_SCHEMAS[name]).parquet(*paths)
        if not Location(self.spark, self.folder).exists():
            raise FileNotFoundError(f"no input folder at {self.folder}")
        return create_empty_df(self.spark, schemas.TABLE_SCHEMAS[name])

    def with_all_columns(
        self, name: str, landed_files: LandedFiles, declared_schema: StructType
    ) -> DataFrame:
        """Read the table as of `landed_files`, with the declared columns followed by any extra columns in its files."""
        table = self._synced_table(name, declared_schema)
        version = table.folder.current()
        pending_files = landed_files.pending(table.folder, version)
        pending_df = pending_files.read(
            schemas.with_undeclared_columns(
                declared_schema, pending_files.schema, schemas.TABLE_SCHEMAS[name]
            )
        )
        return (
            table.read(version).unionByName(pending_df, allowMissingColumns=True)
            if version.number
            else pending_df
        )

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def landed(self, name: str) -> LandedFiles:
        return LandedFiles(self.spark, self.path(name))

    def synced(self, name: str) -> VersionedFolder:
        return VersionedFolder(self.spark, f"{self.folder}/{name}")

    def _rows(self, name: str, start: datetime | None = None) -> DataFrame:
        if name in self._stand_ins:
            return self._stand_ins[name]
        schema = schemas.TABLE_SCHEMAS[name]
        version = self.synced(name).current()
        if not version.parts:
            return self.read(
                name,
                (
                    [self.path(name)]
                    if Location(self.spark, self.path(name)).exists()
                    else []
                ),
            )
        table = self._synced_table(name, schema)
        synced_df = (
            table.read_since(start, version) if start else table.read(version)
        ).select(schema.names)
        if (
            ABSORBED in version.logs
            and (
                pending_files := self.landed(name).pending(table.folder, version)
            ).names
        ):
            return synced_df.unionByName(pending_files.read(schema))
        return synced_df

    def _synced_table(self, name: str, schema: StructType) -> StoredTable:
        return StoredTable(
            self.spark, self.synced(name).path, schema, schemas.TIME_COLUMNS.get(name)
        )
