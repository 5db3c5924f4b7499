"""Shared fixtures: one local Spark session and the test-data folders."""

from __future__ import annotations

import os
import tempfile
from pathlib import Path

import pytest

from tessera.session import build_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-tests-", dir="/tmp")
    session = build_session(
        "local[8]",
        app_name="tessera-tests",
        shuffle_partitions=8,
        conf={"spark.checkpoint.dir": f"{scratch}/checkpoints", "spark.tessera.outputRoot": f"{scratch}/outputs"},
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def test_data() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sf_small(test_data) -> str:
    return str(test_data / "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(test_data) -> str:
    return str(test_data / "odd")


@pytest.fixture()
def table_dir(spark, tmp_path):
    """Write small tables as ``<dir>/<name>.parquet`` for the jobs that read a data folder."""

    def make(**tables) -> str:
        folder = tempfile.mkdtemp(prefix="tables-", dir=str(tmp_path))
        for name, (rows, schema) in tables.items():
            spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
        return folder

    return make
