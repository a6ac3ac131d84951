"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import logging
import os

import pytest
from pyspark.logger import PySparkLogger

from tests.awkward_tables import generate_edge_case_tables, write_tables
from tests.support import settings
from tieout import build_session
from tieout.operators.skew import HOT_KEY_SETTING


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        }
    )
    # Many tests trigger errors on purpose, so suppress Spark's verbose error logging.
    session.sparkContext.setLogLevel("OFF")
    for name in ("DataFrameQueryContextLogger", "SQLQueryContextLogger"):
        PySparkLogger.getLogger(name).setLevel(logging.CRITICAL)
    return session


@pytest.fixture(scope="session")
def data_root() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            returncode=2,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_data(data_root) -> str:
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def medium_data(data_root) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture
def as_if_large(spark):
    """Force the large-input code paths: disable auto broadcast joins and lower the hot-key threshold to 12 rows."""
    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1", HOT_KEY_SETTING: "12"}
    ):
        yield


@pytest.fixture(params=["small", "large"])
def either_size(request):
    """Run a test once on the default code paths and once on those for large, skewed inputs."""
    if request.param == "large":
        request.getfixturevalue("as_if_large")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory, small_data) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), small_data, generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory, small_data) -> str:
    table_names = [*generate_edge_case_tables(), "uploads", "match_reviews"]
    return write_tables(
        tmp_path_factory.mktemp("empty"), small_data, {name: [] for name in table_names}
    )
