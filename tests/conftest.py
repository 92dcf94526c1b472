"""Shared fixtures for the Spark session and input tables."""

import os
from contextlib import contextmanager

import pytest
from pyspark.sql import SparkSession

from tests.build import write_tables
from tests.odd_shop import generate_edge_case_tables
from tillwatch.operators.hot_groups import HOT_GROUP_ROWS_CONF
from tillwatch.session import RUNTIME_FILTER

# Treat groups of a few dozen rows as skewed so that small tables exercise skew handling.
LOW_SKEW_THRESHOLD_CONF = {HOT_GROUP_ROWS_CONF: 20}
# Disable auto-broadcast to force large-table plans, which prefilter lookup tables.
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": -1}
# Make tables of any size eligible for Spark's runtime join filters.
RUNTIME_FILTER_CONF = {f"{RUNTIME_FILTER}.applicationSideScanSizeThreshold": 0}


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        # The data spans a DST transition in this zone, which exposes time zone dependent results.
        .config("spark.sql.session.timeZone", "America/New_York")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@contextmanager
def settings(spark, values):
    """Set Spark session configs within a block and unset them on exit."""
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in values:
            spark.conf.unset(key)


@pytest.fixture
def sliced(spark):
    with settings(spark, LOW_SKEW_THRESHOLD_CONF):
        yield


@pytest.fixture
def large_tables(spark):
    with settings(spark, NO_BROADCAST_CONF):
        yield


@pytest.fixture
def runtime_filters(spark):
    with settings(spark, RUNTIME_FILTER_CONF):
        yield


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_dir(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), **generate_edge_case_tables())


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")
