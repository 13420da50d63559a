from __future__ import annotations

import os
from pathlib import Path

import pytest

from logloom import build_session
from logloom.operators import ordered
from tests import awkward


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in a time zone with DST, to expose any dependence on the session zone."""
    config = {
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session(os.cpu_count(), config)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    return awkward.write_snapshot(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def small_slices(monkeypatch):
    """Lower the slicing thresholds so that hot keys are split even in small test data."""
    monkeypatch.setattr(ordered, "MIN_SLICE_ROWS", 8)
    monkeypatch.setattr(ordered, "SAMPLE_ROWS_PER_SLICE", 4)


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request) -> str:
    """Run on the sample tables with defaults, and on the edge-case tables with hot keys split."""
    if request.param == "awkward":
        request.getfixturevalue("small_slices")
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture(params=["sf0.001", "sf0.01", "sf0.1"])
def any_size_dir(request, data_root) -> str:
    return str(data_root / request.param)
