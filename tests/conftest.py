"""Shared fixtures, including a single local Spark session for all tests."""

import os

import pytest

from assaylens.operators.joins import CHUNK_ROWS_SETTING
from assaylens.session import build_session
from tests.support import settings


@pytest.fixture(scope="session")
def spark():
    local_conf = {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "3g"}
    # Retry failed tasks, as a cluster would.
    session = build_session("local[*, 2]", local_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    """Return the directory containing the sample tables at several scale factors."""
    return os.environ.get("TEST_DATA_DIR") or pytest.skip(
        "TEST_DATA_DIR names no sample tables"
    )


@pytest.fixture
def tiny_chunks(spark):
    """Lower the chunk size so that even small groups exercise the skew-handling code."""
    with settings(spark, {CHUNK_ROWS_SETTING: "7"}):
        yield
