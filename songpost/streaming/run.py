"""Shared streaming utilities for reading input tables as streams and running checkpointed queries."""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from songpost import schemas
from songpost.session import resolve_output_folder
from songpost.sources.files import Location
from songpost.sources.inputs import InputTables
from songpost.sources.stored import StoredTable
from songpost.sources.versions import VersionedFolder, publish, get_published_path
from songpost.streaming.changes import ChangeFeed

# Target number of micro-batches for a backlog. More are used if a batch would exceed the file limit.
BACKLOG_BATCHES = 3
MAX_FILES_PER_BATCH = 10_000

# How often a running stream polls for new versions of the synced tables.
POLL_SECONDS = 5


class StreamRun:
    """A single run of the streaming job `name`, checkpointed under `<output_dir>/streams/<name>`."""

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        input_dir: str,
        output_dir: str | None,
        every: str | None,
    ):
        self.spark = spark
        self.inputs = InputTables(spark, input_dir)
        self.output_dir = resolve_output_folder(spark, output_dir)
        self._folder = f"{self.output_dir}/streams/{name}"
        self._every = every
        self._feeds: list[ChangeFeed] = []

    def read(self, table_name: str, *columns: str, where: str = "true") -> DataFrame:
        """Stream `columns` from `<table_name>.parquet`.

        A directory is monitored for new files, even if it does not exist yet. A single file is replayed.
        """
        path = self.inputs.path(table_name)
        source = Location(self.spark, path)
        if not source.exists():
            if not Location(self.spark, self.inputs.folder).exists():
                raise FileNotFoundError(f"no input folder at {self.inputs.folder}")
            # Spark rejects a missing directory but accepts a glob with no matches yet.
            path += "/[^_.]*"
        elif not source.is_folder():
            path = self._split(
                table_name,
                self.inputs.read(table_name, [path]).filter(where).select(*columns),
            )
        return (
            self._watch(path, schemas.TABLE_SCHEMAS[table_name])
            .filter(where)
            .select(*columns)
        )

    def follow(self, table_name: str, *columns: str) -> DataFrame:
        """Stream the table and its change feed from syncs in the input folder. A negative `weight` is a retraction."""
        feed = ChangeFeed(
            self.inputs, table_name, columns, f"{self._folder}/changes/{table_name}"
        )
        feed.catch_up()
        self._feeds.append(feed)
        changes_df = self._watch(
            feed.path,
            schemas.build_schema(
                schemas.TABLE_SCHEMAS[table_name], weight=schemas.LONG
            ),
            nested=True,
        )
        return (
            self.read(table_name, *columns)
            .withColumn("weight", lit(1))
            .union(changes_df.select(*columns, "weight"))
        )

    def _watch(self, path: str, schema: StructType, nested: bool = False) -> DataFrame:
        file_count = Location(self.spark, path).file_count()
        files_per_batch = (
            MAX_FILES_PER_BATCH
            if self._every
            else math.ceil(file_count / BACKLOG_BATCHES)
        )
        reader = self.spark.readStream.option(
            "maxFilesPerTrigger", max(1, min(files_per_batch, MAX_FILES_PER_BATCH))
        )
        # The default maxFileAge would skip newly arrived files with a modification time over a week old.
        return (
            reader.option("maxFileAge", "36500d")
            .schema(schema)
            .parquet(path, recursiveFileLookup=nested)
        )

    def _split(self, table_name: str, df: DataFrame) -> str:
        """Copy the rows into several replay files, since a stream reads whole files. Restarts reuse the same files."""
        replay_dir = f"{self._folder}/replay/{table_name}"
        size = str(Location(self.spark, self.inputs.path(table_name)).size())
        recorded_size = (
            VersionedFolder(self.spark, replay_dir).current().notes.get("size")
        )
        if recorded_size not in (None, size):
            raise ValueError(
                f"{self.inputs.path(table_name)} has changed; a table that grows must be a folder of files"
            )
        if recorded_size is None:
            rows_per_file = math.ceil(df.count() / BACKLOG_BATCHES**2)
            with publish(self.spark, replay_dir, size=size) as release:
                df.write.option("maxRecordsPerFile", rows_per_file).parquet(
                    release.path("files")
                )
        return get_published_path(self.spark, replay_dir, "files")

    def table(self, name: str, schema: StructType, **partitioning) -> StoredTable:
        """Return an output table maintained by this job."""
        return StoredTable(
            self.spark, f"{self.output_dir}/{name}", schema, **partitioning
        )

    def for_each_batch(
        self,
        stream_df: DataFrame,
        process_batch: Callable[[DataFrame, str], None],
        mode: str = "append",
    ) -> None:
        """Call `process_batch(batch_df, load_id)` for each micro-batch.

        The load ID is `<query id>_<batch id>`, and the query ID is stable for the lifetime of the checkpoint.
        After a restart, the last batch may be replayed with the same load ID.
        """

        def process_with_load_id(batch_df: DataFrame, batch_id: int) -> None:
            process_batch(
                batch_df,
                f"{self.spark.sparkContext.getLocalProperty('sql.streaming.queryId')}_{batch_id}",
            )

        trigger = (
            {"processingTime": self._every} if self._every else {"availableNow": True}
        )
        writer = (
            stream_df.writeStream.outputMode(mode)
            .foreachBatch(process_with_load_id)
            .trigger(**trigger)
        )
        query = writer.option(
            "checkpointLocation", f"{self._folder}/checkpoint"
        ).start()
        try:
            while self._every and not query.awaitTermination(POLL_SECONDS):
                for feed in self._feeds:
                    feed.catch_up()
            query.awaitTermination()
        finally:
            query.stop()


def is_new(load_id: str, table: StoredTable) -> bool:
    """Return whether this batch has yet to be committed to the table. Used for exactly-once writes."""
    last_load_id = table.last_load()
    if last_load_id and last_load_id.partition("_")[0] != load_id.partition("_")[0]:
        raise RuntimeError(
            f"{table.folder.path} was built from another checkpoint, so it would get its rows twice"
        )
    return last_load_id != load_id
