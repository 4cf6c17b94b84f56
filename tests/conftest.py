"""Shared fixtures for Spark sessions and source data folders."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from millwright.operators.components import LOCAL_EDGE_LIMIT_SETTING
from millwright.operators.skew import MIN_CHUNK_ROWS_SETTING
from millwright.session import build_session
from tests.awkward_tables import generate_edge_case_tables
from tests.support import write_source


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """A local session whose JVM time zone observes daylight saving time, which must not affect any result."""
    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setenv("JAVA_TOOL_OPTIONS", "-Duser.timezone=America/Santiago")
        session = build_session(
            "local[*]",
            {
                "spark.sql.shuffle.partitions": "8",
                "spark.driver.memory": "6g",
                "spark.ui.showConsoleProgress": "false",
            },
        )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def splitting_spark(spark: SparkSession) -> SparkSession:
    """A session that forces large-table code paths, with low skew-splitting thresholds and auto-broadcast disabled."""
    session = spark.newSession()
    session.conf.set(MIN_CHUNK_ROWS_SETTING, "25")
    session.conf.set(LOCAL_EDGE_LIMIT_SETTING, "25")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "2k")
    session.conf.set("spark.sql.session.timeZone", "America/Santiago")
    return session


@pytest.fixture(scope="session")
def data_folder() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_source(data_folder: Path) -> str:
    return str(data_folder / "sf0.001")


@pytest.fixture(scope="session")
def medium_source(data_folder: Path) -> str:
    return str(data_folder / "sf0.01")


@pytest.fixture(scope="session")
def awkward_source(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_source(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_source(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_source(tmp_path_factory.mktemp("empty"))
