"""Shared pytest fixtures."""

from __future__ import annotations

import os
import sys
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tapeloom.schemas import INPUT_TABLES
from tapeloom.session import build_session
from tapeloom.storage.tables import TableStore
from tapeloom.storage.warehouse import Warehouse
from tests.odd_data import write_edge_case_data
from tests.support import append_input_file

# The suite runs thousands of tiny jobs, so favor fast JIT compilation and process startup over peak performance.
_FAST_STARTUP_JVM_OPTIONS = (
    "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=256m"
)
if sys.platform == "linux":
    _FAST_STARTUP_JVM_OPTIONS += " -Djdk.lang.Process.launchMechanism=VFORK"


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """A local SparkSession that retries a failed task once and writes only under pytest's temporary directory."""
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*, 2]",
        {
            "spark.checkpoint.dir": str(base_dir / "scratch"),
            "spark.sql.warehouse.dir": str(base_dir / "catalog"),
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": f"{_FAST_STARTUP_JVM_OPTIONS} -Dderby.system.home={base_dir}",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Path to a dataset of about 200 companies."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir() -> str:
    """Path to a dataset of about 2,000 companies."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def odd_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Path to a small edge-case dataset in which every kind of data quality issue is frequent."""
    data_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_data(data_dir)
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Path to a dataset whose tables are all empty."""
    data_dir = tmp_path_factory.mktemp("empty")
    for name in INPUT_TABLES:
        append_input_file(data_dir, name, [])
    return str(data_dir)


@pytest.fixture
def store(spark: SparkSession) -> TableStore:
    return TableStore(spark)


@pytest.fixture
def warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark)
