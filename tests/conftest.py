"""Shared Spark session and data directory fixtures."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import SparkSession

from tests import odd_data

# Tests run thousands of tiny jobs, so code compilation and checkpoint file creation dominate the runtime.
FAST_SPARK_CONFIG = {
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local Spark session. Its time zone is deliberately far from UTC, as results must not depend on it."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config(map=FAST_SPARK_CONFIG)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to a two-week sample of typical, uncleaned traffic data."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    """Return the path to a traffic dataset large enough for model training."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Write a small edge-case dataset and return its path."""
    return odd_data.write_tables(
        tmp_path_factory.mktemp("odd"), **odd_data.build_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Write a dataset in which every table is empty and return its path."""
    return odd_data.write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session", params=["odd_dir", "sample_dir"])
def data_dir(request) -> str:
    """Parametrize a test over the edge-case and sample datasets."""
    return request.getfixturevalue(request.param)
