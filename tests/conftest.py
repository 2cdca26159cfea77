"""Shared fixtures: one local Spark session with a scratch warehouse."""

from __future__ import annotations

import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))

from starhouse.config import WAREHOUSE_CONF, spark_session


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (and the small odd copy)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    scratch = tmp_path_factory.mktemp("warehouse")
    session = spark_session(
        app_name="starhouse-tests", master="local[4]", shuffle_partitions=8,
        extra={WAREHOUSE_CONF: str(scratch), "spark.ui.enabled": "false",
               "spark.ui.showConsoleProgress": "false",
               "spark.checkpoint.dir": str(scratch / "checkpoints")},
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(str(scratch / "checkpoints"))
    yield session
    session.stop()
