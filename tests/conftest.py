"""Shared fixtures for the Spark session and test data directories."""

import os

import pytest

from tallybook.operators import groups, hot_keys, links
from tallybook.session import build_session, local_settings, temporary_settings
from tallybook.sources.schemas import TABLES
from tests.awkward_tables import generate_edge_case_tables
from tests.building import write_tables

pytest.register_assert_rewrite("tests.comparing")

TEST_SPARK_CONF = {
    # Retry failed tasks once to mimic task retries on a cluster.
    "spark.master": "local[4,2]",
    "spark.driver.memory": "4g",
    # Test jobs are too short to benefit from the JVM's optimizing JIT compiler.
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
}
# Spark would otherwise coalesce the tiny test partitions into one and broadcast every join.
CLUSTER_LIKE_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    # This zone's DST transition skips midnight; results must not depend on the time zone.
    "spark.sql.session.timeZone": "America/Santiago",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    warehouse_conf = {
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse"))
    }
    session = build_session(
        "tests", local_settings(4) | TEST_SPARK_CONF | warehouse_conf
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def like_a_cluster(spark, monkeypatch):
    """Force small inputs to use the same query plans as large ones."""
    monkeypatch.setattr(hot_keys, "SMALL_GROUP_ROWS", 5)
    monkeypatch.setattr(groups, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(links, "LEAST_LINKS_PER_TASK", 1)
    with temporary_settings(spark, CLUSTER_LIKE_CONF):
        yield


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("empty"), **{name: [] for name in TABLES}
    )
