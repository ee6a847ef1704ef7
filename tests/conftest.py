"""Shared fixtures for the Spark session and test data directories."""

import os

import pytest
from pyspark.sql import SparkSession

from tests import awkward_data
from tests.builders import write_raw_tables
from waymark.session import get_session

# The JVM's optimising JIT compiler costs more than it saves on thousands of tiny queries.
SHORT_RUN_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    session = get_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": SHORT_RUN_JVM_OPTIONS,
            "spark.buffer.pageSize": "1m",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Use a time zone with daylight saving to expose zone-dependent arithmetic.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


def _get_test_data_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to a realistic dataset with about 1,000 users."""
    return _get_test_data_path("sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir() -> str:
    """Return the path to a realistic dataset with about 10,000 users."""
    return _get_test_data_path("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a small dataset with nulls, ties, duplicates, boundary values and hot keys."""
    return write_raw_tables(
        tmp_path_factory.mktemp("awkward"), **awkward_data.generate_raw_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a dataset in which every raw table is empty."""
    return write_raw_tables(tmp_path_factory.mktemp("empty"))
