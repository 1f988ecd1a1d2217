"""Shared fixtures: a local Spark session and directories of raw input tables."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from barwright.session import build_session, overridden
from barwright.warehouse.catalog import Warehouse
from tests.awkward_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    # Use a session time zone far from both UTC and New York to expose any dependence on it.
    return build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
        },
    )


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"), seed=1)


@pytest.fixture(scope="session")
def empty_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("empty"), seed=1, trades=0)


@pytest.fixture
def many_slices(spark: SparkSession) -> Iterator[None]:
    """Split even small tables into many partitions so that groups span partition boundaries."""
    overrides = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "23",
        "spark.sql.files.maxPartitionBytes": "32k",
    }
    with overridden(spark, overrides):
        yield


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))
