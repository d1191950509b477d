"""List a table's landed files and track which ones have been ingested into the stored table.

Landed files are immutable, so name and length identify a file even after the whole folder is copied or moved.
"""

import re
from functools import cached_property

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import lit, substr
from pyspark.sql.types import StructType

from songpost.schemas import LONG, STRING, TIMESTAMP, build_schema
from songpost.sources.files import Location
from songpost.sources.versions import Version, VersionedFolder

# Name of the log in which each version of a synced time series records the landed files it has ingested.
ABSORBED = "absorbed"

FILE_KEY = ["name", "length"]
_FILE_LISTING_SCHEMA = build_schema(name=STRING, length=LONG, modified_at=TIMESTAMP)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as an empty relation."""
    columns = (
        f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in schema
    )
    return spark.range(1).selectExpr(*columns).limit(0)


class LandedFiles:
    """The files at `root` (a file or folder), or those in an explicit `listing`. Files are listed once, on first use."""

    def __init__(
        self, spark: SparkSession, root: str, listing: DataFrame | None = None
    ):
        self.spark = spark
        self._root = Location(spark, root)
        if listing is not None:
            self.listing = listing

    @cached_property
    def listing(self) -> DataFrame:
        """Each file's `name` (relative to the root), `length` and `modified_at`, listed without opening any file."""
        if not self._root.exists():
            return create_empty_df(self.spark, _FILE_LISTING_SCHEMA)
        files_df = self.spark.read.format("binaryFile").load(
            _escape_glob(self._root.uri())
        )
        return files_df.select(
            substr("path", lit(len(self._root.uri()) + 1)), "length", "modificationTime"
        ).toDF(*_FILE_LISTING_SCHEMA.names)

    @cached_property
    def names(self) -> list[str]:
        return sorted(name for (name,) in self.listing.select("name").collect())

    def only(self, listing: DataFrame) -> "LandedFiles":
        return LandedFiles(self.spark, self._root.uri(), listing)

    def without(self, excluded_df: DataFrame | None) -> "LandedFiles":
        return (
            self
            if excluded_df is None
            else self.only(self.listing.join(excluded_df, FILE_KEY, "left_anti"))
        )

    def pending(self, folder: VersionedFolder, version: Version) -> "LandedFiles":
        """Return the files not yet ingested into `version`. A committed version with no ingestion log supersedes all files."""
        if version.number and ABSORBED not in version.logs:
            return self.only(create_empty_df(self.spark, _FILE_LISTING_SCHEMA))
        return self.without(
            folder.log(
                version,
                ABSORBED,
                build_schema([_FILE_LISTING_SCHEMA[name] for name in FILE_KEY]),
            )
        )

    def read(self, schema: StructType) -> DataFrame:
        """Read the files with `schema`. Columns missing from a file are null."""
        return (
            self._load(self.spark.read.schema(schema))
            if self.names
            else create_empty_df(self.spark, schema)
        )

    @cached_property
    def schema(self) -> StructType:
        """The merged schema of all the files."""
        return (
            self._load(self.spark.read.option("mergeSchema", True)).schema
            if self.names
            else StructType()
        )

    def _load(self, reader: DataFrameReader) -> DataFrame:
        root = self._root.uri()
        if self._root.is_folder():
            reader = reader.option("basePath", root)
        return reader.parquet(*(_escape_glob(root + name) for name in self.names))


def _escape_glob(path: str) -> str:
    """Escape glob metacharacters, since Spark readers treat paths as glob patterns."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)
