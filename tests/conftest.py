import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession
from tests.support.awkward import write_edge_case_tables
from tests.support.seasonal import write_seasonal_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a local session in a time zone with DST, which must never affect results."""
    session = (
        SparkSession.builder.master("local[*]")
        .appName("hourahead-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the folder containing the sample tables at several scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_tables(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_sample_tables(data_root) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def seasonal_tables(tmp_path_factory) -> str:
    return write_seasonal_tables(tmp_path_factory.mktemp("seasonal"))


@pytest.fixture(scope="session")
def run_output(tmp_path_factory) -> Path:
    return tmp_path_factory.mktemp("forecast")
