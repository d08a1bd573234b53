"""Shared fixtures for the Spark session and test exports."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from muster import build_session
from tests.support.exports import write_export
from tests.support.messy import generate_messy_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Yield a Spark session in a daylight saving time zone, which must not affect any result."""
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("scratch")),
            "spark.driver.memory": "6g",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable]:
    """Yield a function that overrides a Spark config value for the duration of the test."""
    original_conf = {}

    def set_conf(name: str, value: str) -> None:
        original_conf.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the directory containing the sample exports."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the samples", pytrace=False
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(data_dir: Path) -> str:
    """Return the path to a realistic export of 2,000 devices."""
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def large_sample(data_dir: Path) -> str:
    """Return the path to a realistic export of 20,000 devices."""
    return str(data_dir / "sf0.1")


@pytest.fixture(scope="session")
def make_export(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> Callable:
    """Return a factory that writes an export from per-table rows and returns its path."""
    return lambda **tables: write_export(tmp_path_factory.mktemp("export"), tables)


@pytest.fixture(scope="session")
def messy(make_export: Callable) -> str:
    """Return the path to an export with nulls, duplicates, ties and edge-case strings."""
    return make_export(**generate_messy_tables(seed=1))


@pytest.fixture(scope="session")
def empty(make_export: Callable) -> str:
    """Return the path to an export with no rows."""
    return make_export()
