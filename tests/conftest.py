"""Shared fixtures: the Spark session, test datasets, and sessions that force large-data plans on small inputs."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from tallymill.session import build_session
from tests.odd_data import write_dirty_tables
from tests.tables import LARGE_DATA_CONF, create_session, write_tables


@pytest.fixture(scope="session")
def spark():
    conf = {
        "spark.master": "local[*]",
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
    }
    session = build_session("tests", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def large_spark(spark):
    """Return a session that uses the code paths for large, skewed data even on tiny inputs."""
    return create_session(spark, LARGE_DATA_CONF)


@pytest.fixture(params=["small plans", "large plans"])
def either_spark(request, spark):
    return create_session(
        spark, LARGE_DATA_CONF if request.param == "large plans" else {}
    )


@pytest.fixture(scope="session")
def sample_data() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def larger_sample_data() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory) -> str:
    return write_dirty_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))
