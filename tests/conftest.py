"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import inspect
import os
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tapeline.session import build_session
from tapeline.sinks.lake import Lake
from tests import odd_tables

pytest.register_assert_rewrite("tests.comparison")

_MAX_CONCURRENT_TESTS = 6
_OUTCOME_KEY = pytest.StashKey[Future]()


@pytest.hookimpl(tryfirst=True)
def pytest_pyfunc_call(pyfuncitem: pytest.Function) -> bool | None:
    """Run the cases of a ``side_by_side`` test concurrently; a small query uses only one core."""
    if not pyfuncitem.get_closest_marker("side_by_side"):
        return None
    test = pyfuncitem.function
    if _OUTCOME_KEY not in pyfuncitem.stash:
        fixtures = {
            name: pyfuncitem.funcargs[name]
            for name in inspect.signature(test).parameters
        }
        with ThreadPoolExecutor(_MAX_CONCURRENT_TESTS) as pool:
            for case in pyfuncitem.session.items:
                if case.function is test:
                    case.stash[_OUTCOME_KEY] = pool.submit(
                        test, **fixtures | case.callspec.params
                    )
    pyfuncitem.stash[_OUTCOME_KEY].result()
    return True


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    settings = {
        "spark.driver.memory": "6g",
        # No test runs long enough to benefit from the optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "3",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
    }
    session = build_session("local[6]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def configure(spark: SparkSession) -> Iterator:
    """Yield a function that overrides session settings for the duration of one test."""
    original_settings: dict[str, str] = {}

    def override_settings(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_settings
    for key, value in original_settings.items():
        spark.conf.set(key, value)


@pytest.fixture
def lake(spark: SparkSession, tmp_path: Path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def odd_rows() -> dict[str, list[dict]]:
    return odd_tables.generate_tables()


@pytest.fixture(scope="session")
def data_folder(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory):
    """Return a factory that writes tables, passed by name, to a new data directory."""
    return lambda **tables: odd_tables.write(tables, tmp_path_factory.mktemp("data"))


@pytest.fixture(scope="session")
def odd_dir(data_folder, odd_rows: dict[str, list[dict]]) -> str:
    return data_folder(**odd_rows)


@pytest.fixture(scope="session")
def empty_dir(data_folder) -> str:
    return data_folder()
