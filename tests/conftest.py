import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from songpost.schemas import TABLE_SCHEMAS
from songpost.session import configure
from songpost.sources.versions import VersionedFolder
from tests.builders import write_inputs
from tests.odd_tables import EdgeCaseTables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.driver.memory", "4g")
        # Results must not depend on the session time zone, so use one far from UTC with DST and a half-hour offset.
        .config("spark.sql.session.timeZone", "Australia/Adelaide")
        .getOrCreate()
    )
    if session.conf.get("spark.checkpoint.dir", None) is None:
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    session.sparkContext.setLogLevel("ERROR")
    return configure(session)


@pytest.fixture(scope="session")
def sample_tables() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory) -> str:
    generator = EdgeCaseTables(seed=1)
    return write_inputs(
        tmp_path_factory.mktemp("odd"),
        **{name: getattr(generator, name)() for name in TABLE_SCHEMAS}
    )


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory) -> str:
    return write_inputs(
        tmp_path_factory.mktemp("empty"), **{name: [] for name in TABLE_SCHEMAS}
    )


@pytest.fixture(params=["sample_tables", "odd_tables"])
def tables(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def out(tmp_path) -> str:
    return str(tmp_path / "out")


@pytest.fixture
def settings(spark) -> Iterator:
    """Override Spark session config for the duration of a test."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def break_commit(monkeypatch):
    """Inject failures into the next commits to paths with a given suffix, just before or after they take effect."""
    original_commit = VersionedFolder.commit

    def inject_failure(path_suffix: str, times: int = 1, after: bool = False) -> None:
        remaining_failures = iter(range(times))

        def failing_commit(folder, *args, **kwargs):
            should_fail = (
                folder.path.endswith(path_suffix)
                and next(remaining_failures, None) is not None
            )
            if after or not should_fail:
                original_commit(folder, *args, **kwargs)
            if should_fail:
                raise OSError("stopped by the test")

        monkeypatch.setattr(VersionedFolder, "commit", failing_commit)

    return inject_failure
