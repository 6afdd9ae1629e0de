"""Shared fixtures: one local session, the tables folder and DuckDB views."""

from __future__ import annotations

import os
import tempfile

import pytest

from vigilant.config import build_session

TABLES = ["sensor_messages", "sensor_readings", "alert_messages", "sensor_alerts",
          "prediction_requests"]


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="vigilant-tests-")
    session = build_session("local[8]", "vigilant-tests", 8,
                            {"spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
                             "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse")})
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def sf01() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def scratch_dir():
    return tempfile.mkdtemp(prefix="vigilant-scratch-")
