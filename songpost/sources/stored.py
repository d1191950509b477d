"""Versioned Parquet tables with incremental, partition-level updates."""

from collections.abc import Callable, Collection, Iterable, Mapping
from dataclasses import dataclass, replace
from datetime import date, datetime
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_contains, col, lit, pmod, split, xxhash64
from pyspark.sql.types import StructType

from songpost.functions.times import in_utc, utc_date
from songpost.schemas import INT, TIMESTAMP, build_schema, merge_schemas
from songpost.session import configure, run_concurrently
from songpost.sources.codebook import CODE_COLUMN, Codebook
from songpost.sources.landed import create_empty_df
from songpost.sources.versions import (
    COMPRESSION,
    PartitionWrites,
    Version,
    VersionedFolder,
)

DAY_COLUMN = "stored_day"

# A partition or log that spans this many writes is compacted by the next update.
MAX_WRITES_PER_PARTITION = 16

# Files are sorted by station and time, so a filter on one station skips the row groups of the others.
ROWS_PER_GROUP = 100_000

_WRITE_SETTINGS = {
    # A small shuffle can still produce hundreds of daily files, which a single coalesced task would write sequentially.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k",
    # Each task sorts the files it rewrites, and rows take at least ten times their Parquet size in memory.
    "spark.sql.files.maxPartitionBytes": "32m",
}


@dataclass(frozen=True)
class WriteContent:
    """Rows to write, split by whether they need a shuffle.

    `placed` rows are already clustered so that each task holds few table partitions (e.g. when read from the table
    itself) and are written without a shuffle. `loose` rows are shuffled by partition first, like a plain DataFrame.
    If both are encoded with a `codebook`, they are decoded after sorting.
    """

    placed: DataFrame | None = None
    loose: DataFrame | None = None
    codebook: Codebook | None = None


WriteRows = DataFrame | WriteContent
MergeFn = Callable[[DataFrame], WriteRows]
Logs = Mapping[str, DataFrame] | None


def read_stored_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the current version of the table at `path` without requiring a schema from the caller."""
    folder = VersionedFolder(spark, path)
    version = folder.current()
    if not version.parts:
        raise FileNotFoundError(f"no rows are stored at {path}")
    reader = spark.read.schema(version.schema()) if version.schema() else spark.read
    return reader.parquet(*folder.paths(version, version.parts))


def day_part(day: date) -> str:
    return f"{DAY_COLUMN}={day}"


def in_day_partitions(day: Column, partitions: Collection[str]) -> Column:
    """Check whether `day` falls in one of `partitions`. The dates are passed as one string literal regardless of count."""
    days = split(
        lit(",".join(name.partition("=")[2] for name in partitions)), ","
    ).cast("array<date>")
    return array_contains(days, day)


class StoredTable:
    """A versioned table, optionally partitioned by the UTC day of `time_column` or by a hash of the station ID.

    A write can record a `load` ID, such as a streaming batch, and append rows to named `logs`, such as the pages
    it processed. Both are committed atomically with the data, so a restarted job can check what is already loaded.

    Each version records its schema: the previous version's columns, followed by any that `schema` or the write adds.
    Adding columns needs no rewrite, only `replace` can drop them, and columns missing from a file are read as null.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        time_column: str | None = None,
        station_buckets: int = 1,
    ):
        self.spark = configure(spark, _WRITE_SETTINGS)
        self.schema = schema
        self.time_column = time_column
        self.folder = VersionedFolder(spark, path)
        self._buckets = station_buckets
        self._part_column = (
            DAY_COLUMN if time_column else f"bucket_of_{station_buckets}"
        )

    def exists(self) -> bool:
        return self.folder.exists()

    def has_rows(self) -> bool:
        return bool(self.folder.current().parts)

    def last_load(self) -> str | None:
        return self.folder.current().notes.get("load")

    def log(self, name: str) -> DataFrame | None:
        """Read all rows appended to a log since the table was last replaced, or return None if it has no writes."""
        return self.folder.log(self.folder.current(), name)

    def read(self, version: Version | None = None) -> DataFrame:
        """Read a version, by default the current one. The result is empty if the table was never written."""
        version = version or self.folder.current()
        return self._scan(version, version.parts)

    def read_parts(
        self, partitions: Collection[str], version: Version | None = None
    ) -> DataFrame:
        """Read `partitions`, plus any that use a different partitioning scheme and so may overlap them."""
        version = version or self.folder.current()
        return self._scan(
            version,
            (
                name
                for name in version.parts
                if name in partitions or not self.fits(name)
            ),
        )

    def read_since(self, start: datetime, version: Version | None = None) -> DataFrame:
        """Read rows at or after `start`. Earlier partitions are pruned before file listing."""
        version, start = version or self.folder.current(), in_utc(start)
        partitions = {
            partition
            for partition in version.parts
            if partition >= day_part(start.date())
        }
        return self.read_parts(partitions, version).filter(
            col(self.time_column) >= start
        )

    def parts_of(self, df: DataFrame) -> set[str]:
        """Return the partitions that the rows of `df` belong to, collecting only one value per day or bucket."""
        values = (
            df.select(self._part_value().alias("value"))
            .distinct()
            .selectExpr("string(value)")
        )
        return {f"{self._part_column}={value}" for (value,) in values.collect()}

    def fits(self, partition: str) -> bool:
        """Check whether a stored partition matches this table's partitioning scheme."""
        return partition.startswith(f"{self._part_column}=")

    def replace(
        self,
        rows: WriteRows,
        load: str | None = None,
        logs: Logs = None,
        schema: StructType | None = None,
    ) -> None:
        """Overwrite the table with `rows`, using the declared columns plus those of `schema`.

        Empty input leaves the table unchanged.
        """
        base = replace(self.folder.current(), parts={}, logs={}, notes={})
        write_id = self.folder.begin_write(base)
        schema = self._schema_of(base, schema)
        partitions, log_writes = self._write_with_logs(
            rows, schema, logs, base, write_id
        )
        if partitions:
            self.folder.commit(
                base, partitions, log_writes, load=load, schema=schema.json()
            )

    def clear(self) -> None:
        """Truncate the table by committing a version with no rows or logs."""
        self.folder.commit(self.folder.current(), {})

    def append(self, df: DataFrame, load: str | None = None) -> None:
        """Append `df` as new files alongside the existing ones."""
        self.rewrite(
            (),
            lambda existing: existing.unionByName(df, allowMissingColumns=True),
            load,
        )

    def update(
        self, affected_rows: DataFrame, merge_fn: MergeFn, load: str | None = None
    ) -> None:
        """Call `rewrite` on the partitions that `affected_rows` belong to."""
        self.rewrite(self.parts_of(affected_rows), merge_fn, load)

    def rewrite_all(self, merge_fn: MergeFn, logs: Logs = None) -> None:
        """Rewrite every partition. Unlike `replace`, this preserves the logs and commits even if the result is empty."""
        self.rewrite(self.folder.current().parts, merge_fn, logs=logs)

    def rewrite(
        self,
        affected_partitions: Collection[str],
        merge_fn: MergeFn,
        load: str | None = None,
        logs: Logs = None,
        schema: StructType | None = None,
    ) -> None:
        """Rewrite `affected_partitions` and add any new columns in `schema` to the table.

        `merge_fn` receives their existing rows and returns the replacement. Result rows that belong to other
        partitions are appended there. It must pass unrelated rows through unchanged, because partitions that need
        compaction or use a different partitioning scheme are rewritten at the same time.
        """
        base = self.folder.current()
        write_id = self.folder.begin_write(base)
        schema = self._schema_of(base, schema)
        partitions = {
            partition: write_ids
            for partition, write_ids in base.parts.items()
            if partition not in affected_partitions
            and self.fits(partition)
            and len(write_ids) < MAX_WRITES_PER_PARTITION
        }
        rows = merge_fn(self._scan(base, base.parts.keys() - partitions.keys()))
        written_partitions, log_writes = self._write_with_logs(
            rows, schema, logs, replace(base, parts=partitions), write_id
        )
        for partition in written_partitions:
            partitions[partition] = [*partitions.get(partition, []), write_id]
        self.folder.commit(
            base, partitions, log_writes, load=load, schema=schema.json()
        )

    def _part_value(self) -> Column:
        if self.time_column is None:
            return (
                pmod(xxhash64("station_id"), self._buckets)
                if self._buckets > 1
                else lit(0)
            )
        time = col(self.time_column)
        return (
            utc_date(time)
            if self.schema[self.time_column].dataType == TIMESTAMP
            else time
        )

    def _schema_of(
        self, version: Version, extra_schema: StructType | None = None
    ) -> StructType:
        return merge_schemas(
            version.schema(), self.schema, extra_schema or StructType()
        )

    def _scan(self, version: Version, partitions: Iterable[str]) -> DataFrame:
        paths = self.folder.paths(version, partitions)
        schema = self._schema_of(version)
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else create_empty_df(self.spark, schema)
        )

    def _arranged(self, content: WriteContent, schema: StructType) -> DataFrame:
        """Add the partition column, then distribute and sort the rows for writing."""
        is_partitioned = self.time_column or self._buckets > 1
        dfs = []
        target_schema = (
            build_schema(schema, **{CODE_COLUMN: INT}) if content.codebook else schema
        )
        for df, needs_shuffle in (
            (content.placed, False),
            (content.loose, is_partitioned),
        ):
            if df is not None:
                df = df.to(target_schema).withColumn(
                    self._part_column, self._part_value()
                )
                # Rebalancing sends whole table partitions to each task, but splits skewed ones across tasks.
                dfs.append(
                    df.hint("rebalance", self._part_column) if needs_shuffle else df
                )
        df = reduce(DataFrame.union, dfs)
        sort_columns = (
            name for name in ("station_id", self.time_column) if name in schema.names
        )
        df = (
            df.sortWithinPartitions(self._part_column, *sort_columns)
            if is_partitioned
            else df
        )
        return content.codebook.unpack(df) if content.codebook else df

    def _write(
        self, rows: WriteRows, schema: StructType, write_id: str
    ) -> PartitionWrites:
        rows = self._arranged(
            rows if isinstance(rows, WriteContent) else WriteContent(loose=rows), schema
        )
        writer = rows.write.option(
            "parquet.block.row.count.limit", ROWS_PER_GROUP
        ).partitionBy(self._part_column)
        # Use append mode because a concurrent log write may already have created this write's folder.
        writer.parquet(
            f"{self.folder.path}/{write_id}", mode="append", compression=COMPRESSION
        )
        return self.folder.written_parts(write_id)

    def _write_with_logs(
        self,
        rows: WriteRows,
        schema: StructType,
        logs: Logs,
        base: Version,
        write_id: str,
    ) -> tuple[PartitionWrites, PartitionWrites]:
        """Write rows and logs concurrently, alongside the data retained in `base`.

        Return the partitions written and the full list of write IDs for each log.
        """
        if not logs:
            return self._write(rows, schema, write_id), base.logs
        log_tasks = (
            partial(self._write_log, name, entries, base, write_id)
            for name, entries in logs.items()
        )
        partitions, *log_write_ids = run_concurrently(
            self.spark, partial(self._write, rows, schema, write_id), *log_tasks
        )
        return partitions, base.logs | dict(zip(logs, log_write_ids))

    def _write_log(
        self, name: str, entries: DataFrame, base: Version, write_id: str
    ) -> list[str]:
        write_ids = base.logs.get(name, [])
        if len(write_ids) >= MAX_WRITES_PER_PARTITION:
            entries = entries.unionByName(self.log(name))
            write_ids = []
        entries.write.parquet(self.folder.side_path(write_id, name))
        return [*write_ids, write_id]
