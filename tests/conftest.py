import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import awkward_tables
from wardcast.operators import joins


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "6g")
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        )
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.python.unix.domain.socket.enabled", "true")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def cluster(spark, monkeypatch):
    """Return a session that simulates cluster-scale plans: no automatic broadcast joins and a low skew threshold."""
    monkeypatch.setattr(joins, "ROWS_PER_SLICE", 5)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    session.conf.set("spark.sql.shuffle.partitions", 16)
    return session


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return _sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory, small_dir) -> str:
    """Return a directory of small edge-case tables with frequent ties, nulls, duplicates and invalid values."""
    return awkward_tables.write(tmp_path_factory.mktemp("awkward tables"), small_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory, small_dir) -> str:
    """Return a directory in which all tables except the stored models are empty."""
    return awkward_tables.write(tmp_path_factory.mktemp("empty"), small_dir, empty=True)


def _sample_data_dir(scale_factor: str) -> str:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables sf0.001 and sf0.01.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)
