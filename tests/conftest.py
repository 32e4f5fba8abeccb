"""Shared fixtures for the local SparkSession and test data directories."""

import os

import pytest

from shelfcast.operators.lookup import BROADCAST_BYTES_CONF
from shelfcast.runtime.session import build_session
from tests.made_up_tables import write_edge_case_tables
from tests.support import settings

# Disable the optimizing JIT compiler: its overhead outweighs the gain on thousands of tiny queries.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark():
    session = (
        build_session("shelfcast-tests")
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", FAST_STARTUP_JVM_OPTIONS)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def small_tables():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def medium_tables():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory):
    folder = tmp_path_factory.mktemp("odd-tables")
    write_edge_case_tables(folder)
    return str(folder)


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Override size thresholds to force the large-table code paths on small test data."""
    monkeypatch.setattr("shelfcast.operators.quantiles.BUFFER_LIMIT", 0)
    monkeypatch.setattr("shelfcast.runtime.scratch.GATHERED_ROWS", 0)
    large_table_conf = {
        BROADCAST_BYTES_CONF: "0",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, large_table_conf):
        yield
