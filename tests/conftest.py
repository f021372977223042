"""Shared fixtures: one local Spark session and the test table folders."""

from __future__ import annotations

import os
import tempfile
import time

import pytest

os.environ["TZ"] = "UTC"
time.tzset()


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    from logweave.session import build_session
    session = build_session(master="local[4]", app_name="logweave-tests",
                            shuffle_partitions=8,
                            extra={"spark.driver.memory": "4g",
                                   "spark.sql.execution.arrow.pyspark.enabled": "true"})
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="logweave-test-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tables_small():
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def tables_mid():
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="logweave-test-")
