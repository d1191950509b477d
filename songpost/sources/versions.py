"""Versioned output with atomic commits.

Spark writes to a new folder that is not yet visible to readers. A small JSON manifest listing the
folders of the new version is then renamed into place to commit it:

    <path>/_versions/0000000002.json
    <path>/<write id>/<part>/*.parquet
    <path>/<write id>/_side/<name>/*.parquet

Files are never overwritten, so an interrupted run leaves the previous version intact and readers keep
a consistent snapshot. Old versions are expired only on request, and a process deletes only its own
output. Each path supports one writer at a time.
"""

import json
import re
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from functools import partial
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from songpost.session import run_concurrently
from songpost.sources.files import Location

PartitionWrites = dict[str, list[str]]

COMPRESSION = "zstd"

_WRITE_ID = re.compile("write-[0-9a-f]{32}")


@dataclass(frozen=True)
class Version:
    """A version manifest.

    `parts` and `logs` map each partition or log name to its write IDs. Version 0 is the state before any write.
    """

    number: int = 0
    parts: PartitionWrites = field(default_factory=dict)
    notes: dict[str, str | None] = field(default_factory=dict)
    logs: PartitionWrites = field(default_factory=dict)

    def writes(self) -> set[str]:
        return {write_id for write_ids in self.parts.values() for write_id in write_ids}

    def schema(self) -> StructType:
        """Return the table schema recorded in this version, or an empty schema if there is none."""
        schema_json = self.notes.get("schema")
        return (
            StructType.fromJson(json.loads(schema_json))
            if schema_json
            else StructType()
        )


@dataclass
class _ProcessOutput:
    """This process's output at one path: its `writes` (write ID to target version number) and committed `versions`."""

    writes: dict[str, int] = field(default_factory=dict)
    versions: set[int] = field(default_factory=set)


_OWN_OUTPUT: dict[str, _ProcessOutput] = {}


class VersionedFolder:
    """Reads, commits and expires the versions stored at one path."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def exists(self) -> bool:
        return self._oldest() > 0

    def has(self, number: int) -> bool:
        """Check whether a version has been committed and its manifest still exists."""
        return self._file(number).exists()

    def current(self) -> Version:
        """Return the latest version.

        Version numbers are contiguous, so a binary search avoids listing the many manifests that a stream produces.
        """
        low = self._oldest()
        high = low + 1
        while self._file(high).exists():
            low, high = high, 2 * high
        while high - low > 1:
            middle = (low + high) // 2
            low, high = (middle, high) if self._file(middle).exists() else (low, middle)
        return self.version(low)

    def version(self, number: int) -> Version:
        return (
            Version(**json.loads(self._file(number).read_text()))
            if number
            else Version()
        )

    def newest(self, count: int) -> list[Version]:
        """Return up to `count` of the latest versions, oldest first."""
        if count < 1:
            raise ValueError("at least one version must be kept")
        return [
            self.version(number)
            for number in range(1, self.current().number + 1)[-count:]
            if self.has(number)
        ]

    def begin_write(self, base: Version) -> str:
        """Register a write for the version after `base` and return its ID, which is also its folder name."""
        write_id = new_write_id()
        self._own().writes[write_id] = base.number + 1
        return write_id

    def commit(
        self,
        base: Version,
        parts: PartitionWrites,
        logs: PartitionWrites | None = None,
        **notes: str | None,
    ) -> None:
        """Commit `parts` as the version after `base`. Fails if another writer has already committed that version."""
        version = Version(base.number + 1, parts, notes, logs or {})
        staged_manifest = self.location(f"_draft-{new_write_id()}.json")
        staged_manifest.write_text(
            json.dumps(asdict(version), indent=1, sort_keys=True)
        )
        staged_manifest.move_to(self._file(version.number))
        self._own().versions.add(version.number)

    def paths(self, version: Version, parts: Iterable[str]) -> list[str]:
        return [
            f"{self.path}/{write_id}/{part}"
            for part in parts
            for write_id in version.parts[part]
        ]

    def side_path(self, write_id: str, name: str) -> str:
        """Return the path of a sidecar table, which holds metadata about a write's rows."""
        return f"{self.path}/{write_id}/_side/{name}"

    def log(
        self, version: Version, name: str, schema: StructType | None = None
    ) -> DataFrame | None:
        """Read a log as of `version`, or return None if it has no writes."""
        paths = [
            self.side_path(write_id, name) for write_id in version.logs.get(name, [])
        ]
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(*paths) if paths else None

    def needed_paths(self, version: Version) -> set[str]:
        """Return the data and log folders that a version references."""
        log_paths = (
            self.side_path(write_id, name)
            for name, write_ids in version.logs.items()
            for write_id in write_ids
        )
        return {*self.paths(version, version.parts), *log_paths}

    def current_paths(self) -> list[str]:
        version = self.current()
        return self.paths(version, version.parts)

    def superseded(self, keep_versions: int = 2) -> list[str]:
        """List the data folders that no retained version references, regardless of which process wrote them."""
        retained = self.newest(keep_versions)
        write_ids = filter(_WRITE_ID.fullmatch, self.location("").names())
        non_empty = (
            name
            for name in write_ids
            if self.written_parts(name) or self.location(f"{name}/_side").exists()
        )
        return [
            f"{self.path}/{name}"
            for write_id in non_empty
            for name in self._unused(write_id, retained)
        ]

    def leftovers(self, keep_versions: int = 2) -> list[str]:
        """List all paths that only older versions need: the `superseded` folders and those versions' manifests."""
        retained = self.newest(keep_versions)
        older_numbers = range(self._oldest(), retained[0].number) if retained else ()
        return [
            *self.superseded(keep_versions),
            *(f"{self.path}/{_version_file_name(number)}" for number in older_numbers),
        ]

    def expire(self, keep_versions: int) -> None:
        """Delete this process's output that the latest `keep_versions` versions do not reference.

        Retained versions are never modified, so they stay readable if this is interrupted. In-progress writes are
        also preserved, as is the output of earlier processes, which `superseded` lists.
        """
        retained = self.newest(keep_versions)
        own_output = self._own()
        if not retained:
            return
        for write_id, number in list(own_output.writes.items()):
            if number <= retained[-1].number:
                for name in self._unused(write_id, retained):
                    self.location(name).remove()
                    own_output.writes.pop(name, None)
        # Delete manifests oldest first so that the remaining version numbers stay contiguous.
        for number in takewhile(
            own_output.versions.__contains__, range(self._oldest(), retained[0].number)
        ):
            self._file(number).remove()
            own_output.versions.remove(number)

    def written_parts(self, write_id: str) -> PartitionWrites:
        return {
            name: [write_id]
            for name in self.location(write_id).names()
            if not name.startswith(("_", "."))
        }

    def location(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    def _unused(self, write_id: str, kept: Sequence[Version]) -> list[str]:
        """List a write's partitions and sidecars not referenced by `kept`, or its whole folder if none is referenced."""
        used_parts = {
            part
            for version in kept
            for part, write_ids in version.parts.items()
            if write_id in write_ids
        }
        used_sidecars = {
            name
            for version in kept
            for name, write_ids in version.logs.items()
            if write_id in write_ids
        }
        if not (used_parts or used_sidecars):
            return [write_id] if self.location(write_id).exists() else []
        sidecars = set(self.location(f"{write_id}/_side").names())
        if used_parts:
            # Sidecar tables other than logs describe the write's rows, so they are retained with those rows.
            used_sidecars |= sidecars.difference(*(version.logs for version in kept))
        unused = [
            *(self.written_parts(write_id).keys() - used_parts),
            *(f"_side/{name}" for name in sidecars - used_sidecars),
        ]
        return [f"{write_id}/{name}" for name in sorted(unused)]

    def _oldest(self) -> int:
        """Return the lowest existing version number, or 0. Manifests are listed only if version 1 is missing."""
        if self.has(1):
            return 1
        stems = (
            name.removesuffix(".json") for name in self.location("_versions").names()
        )
        return min((int(stem) for stem in stems if stem.isdecimal()), default=0)

    def _own(self) -> _ProcessOutput:
        return _OWN_OUTPUT.setdefault(self.location("").uri(), _ProcessOutput())

    def _file(self, number: int) -> Location:
        return self.location(_version_file_name(number))


def _version_file_name(number: int) -> str:
    return f"_versions/{number:010d}.json"


def new_write_id() -> str:
    return f"write-{uuid.uuid4().hex}"


def expire_output(spark: SparkSession, output_dir: str, keep_versions: int) -> None:
    """Expire old versions of every table, report and stream output that this process has published in `output_dir`."""
    prefix = f"{Location(spark, output_dir).uri().rstrip('/')}/"
    for path in [path for path in list(_OWN_OUTPUT) if f"{path}/".startswith(prefix)]:
        VersionedFolder(spark, path).expire(keep_versions)


class Release:
    """A set of tables staged to be published together."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self._folder = folder

    def path(self, name: str) -> str:
        return f"{self._folder}/{name}"

    def write(
        self, name: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write one table and read it back, so that downstream tables can reuse the materialized result."""
        rows.write.partitionBy(*partition_by).parquet(
            self.path(name), compression=COMPRESSION
        )
        return self.spark.read.schema(rows.schema).parquet(self.path(name))

    def write_all(self, **tables: Callable[[], DataFrame]) -> dict[str, DataFrame]:
        """Build and write several tables concurrently."""

        def write_table(name: str) -> DataFrame:
            return self.write(name, tables[name]())

        return dict(
            zip(
                tables,
                run_concurrently(
                    self.spark, *(partial(write_table, name) for name in tables)
                ),
            )
        )


@contextmanager
def publish(spark: SparkSession, path: str, **notes: str) -> Iterator[Release]:
    """Yield a `Release` that atomically replaces the previous one at `path` if the block succeeds."""
    folder = VersionedFolder(spark, path)
    base = folder.current()
    write_id = folder.begin_write(base)
    yield Release(spark, f"{path}/{write_id}")
    folder.commit(base, folder.written_parts(write_id), **notes)


def get_published_path(spark: SparkSession, path: str, name: str) -> str:
    """Return the folder of a table, text output or model in the current release at `path`."""
    folder = VersionedFolder(spark, path)
    version = folder.current()
    if name not in version.parts:
        raise FileNotFoundError(f"nothing named {name} is published at {path}")
    return folder.paths(version, [name])[0]


def read_published(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a table from the current release at `path`."""
    return spark.read.parquet(get_published_path(spark, path, name))
