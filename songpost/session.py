"""Spark session helpers for configuration, shared storage, caching and concurrent jobs."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cache

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

SHUFFLE_SETTING = "spark.sql.shuffle.partitions"
# Shuffled rows are several times larger than they are in Parquet.
INPUT_BYTES_PER_SHUFFLE_PARTITION = 32 * 2**20
MAX_SHUFFLE_PARTITIONS = 200_000

DEFAULT_SETTINGS = {
    # Optimize skewed joins even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Let adaptive query execution size the partitions of cached tables too.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Let a task hold one sketch per day or month instead of falling back to sort-based aggregation at 128 keys.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
    # The default INT96 encoding has no statistics, which prevents row group pruning on timestamp filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Tables are partitioned by day, so Spark would otherwise launch one listing task per partition.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "16",
    # A duplicate JSON key in a response's errors must not prevent them from being parsed.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Store streaming state on executor disks instead of the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def configure(
    spark: SparkSession, settings: Mapping[str, str] = DEFAULT_SETTINGS
) -> SparkSession:
    """Apply `settings` without overriding values already set on the session."""
    for key, value in settings.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def tune_shuffle_partitions(
    spark: SparkSession, get_input_bytes: Callable[[], int]
) -> None:
    """Derive the shuffle partition count from the input size, with at least one per core, unless it is already set."""
    if spark.conf.get(SHUFFLE_SETTING, None) is None:
        num_partitions = min(
            get_input_bytes() // INPUT_BYTES_PER_SHUFFLE_PARTITION,
            MAX_SHUFFLE_PARTITIONS,
        )
        spark.conf.set(
            SHUFFLE_SETTING, max(spark.sparkContext.defaultParallelism, num_partitions)
        )


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. Only local sessions fall back to a temporary folder if it is unset."""
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    return _get_local_temp_folder().name


@cache
def _get_local_temp_folder() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="songpost-", ignore_cleanup_errors=True)


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return `output_dir`, defaulting to a unique path under the shared folder."""
    return output_dir or f"{get_shared_folder(spark)}/songpost-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` to the shared folder to avoid nondeterministic recomputation after executor loss."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_folder(rows.sparkSession))
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for the duration of the block and unpersist on exit."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


@contextmanager
def computed(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache and eagerly materialize `rows` so that Spark knows the partitioning and can avoid downstream shuffles."""
    with cached(rows):
        rows.count()
        yield rows


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps as concurrent Spark jobs, raising any failure only after all have finished."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
