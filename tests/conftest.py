"""Shared fixtures for the Spark session and test tables."""

from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from flightmart.session import build_session
from flightmart.storage import unique_name
from flightmart.tables.catalog import create_database
from flightmart.tables.versioned import VersionedTable
from tests.builders import DELAY_ROWS, make_delays_df, get_env_folder_or_skip
from tests.odd_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    folder = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.checkpoint.dir": str(folder / "shared"),
            "spark.sql.warehouse.dir": str(folder / "catalog"),
            "spark.sql.shuffle.partitions": "8",
            # Results must not depend on the session time zone, so test in one with DST.
            "spark.sql.session.timeZone": "America/New_York",
            # Tune for many tiny jobs, where compilation and memory allocation dominate runtime.
            "spark.driver.memory": "2g",
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -Xmn400m"
            ),
            "spark.buffer.pageSize": "1m",
            "spark.sql.leafNodeDefaultParallelism": "3",
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Path to the smallest sample of the raw tables."""
    return str(get_env_folder_or_skip("TEST_DATA_DIR") / "sf0.001")


@pytest.fixture(scope="session")
def larger_sample_dir() -> str:
    """Path to a sample large enough to evaluate models and estimates."""
    return str(get_env_folder_or_skip("TEST_DATA_DIR") / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Path to small raw tables of edge cases: nulls, ties, duplicates and invalid values."""
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture
def table(spark: SparkSession, tmp_path: Path) -> VersionedTable:
    """A handle to a table that doesn't exist yet."""
    return VersionedTable(spark, str(tmp_path / "table"))


@pytest.fixture
def delays(spark: SparkSession, table: VersionedTable) -> VersionedTable:
    """A table containing `DELAY_ROWS`, partitioned by month."""
    return table.create(make_delays_df(spark, DELAY_ROWS), ["month"])


@pytest.fixture
def database(spark: SparkSession, tmp_path: Path) -> str:
    name = unique_name("test_")
    create_database(spark, name, str(tmp_path / "database"))
    return name
