"""Shared test fixtures. TEST_DATA_DIR must point to the directory containing sf0.001, sf0.01 and sf0.1."""

from __future__ import annotations

import os
from contextlib import ExitStack
from pathlib import Path

import pytest

from ordermill.session import build_session, changed_settings
from tests.awkward import generate_edge_case_tables
from tests.support import write_tables

# The tests run many small jobs, so these settings reduce per-job overhead.
TEST_SPARK_SETTINGS = {
    "spark.driver.memory": "4g",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:+UseTransparentHugePages -XX:ReservedCodeCacheSize=512m",
    "spark.buffer.pageSize": "1m",
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.sql.streaming.checkpointFileManagerClass": "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            **TEST_SPARK_SETTINGS,
            # Use a time zone with DST to verify that timezone-naive timestamps are never converted through it.
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def typical(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def large(data_dir) -> str:
    return str(data_dir / "sf0.1")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def tables(tmp_path_factory):
    """Return a factory that writes rows to a new source. Omitted columns are null and omitted tables are empty."""
    return lambda **rows_by_table: write_tables(
        tmp_path_factory.mktemp("tables"), **rows_by_table
    )


@pytest.fixture
def configure(spark):
    """Override session settings for the duration of a test."""
    with ExitStack() as stack:
        yield lambda settings: stack.enter_context(changed_settings(spark, settings))
