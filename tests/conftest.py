"""Shared fixtures: one local Spark session, the test-data folder and a DuckDB oracle."""

from __future__ import annotations

import os
import tempfile
from pathlib import Path

import pytest

from ledgerlake.session import build_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="ledgerlake-tests-")
    session = build_session(
        master="local[4]", shuffle_partitions=8, **{"spark.checkpoint.dir": scratch}
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_dir) -> str:
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(data_dir) -> str:
    odd = data_dir / "odd"
    if not odd.is_dir():
        odd = data_dir.parent / "odd"
    if not odd.is_dir():
        pytest.skip("no folder of odd rows next to the test data")
    return str(odd)
