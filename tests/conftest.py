"""Shared fixtures: the Spark session, sample data directories and an empty lake for each test."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from chargemart.session import CHECKPOINT_DIR, build_session
from chargemart.sources.lake import Lake
from tests.support.odd_tables import write_edge_case_tables

# The tests run thousands of tiny jobs, which are too short to benefit from the optimising JIT compiler or a large heap.
_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=500m -XX:+UseParallelGC -Xmn500m -Xms1500m "
    "-XX:MetaspaceSize=500m"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        CHECKPOINT_DIR: str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.shuffle.partitions": "4",
        "spark.buffer.pageSize": "1m",
        "spark.driver.memory": "3g",
        "spark.driver.extraJavaOptions": _JVM_OPTIONS,
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(sample_root) -> str:
    return str(sample_root / "sf0.01")


@pytest.fixture(scope="session")
def large_dir(sample_root) -> str:
    return str(sample_root / "sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    data_dir = str(tmp_path_factory.mktemp("odd"))
    write_edge_case_tables(data_dir)
    return data_dir


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"))
