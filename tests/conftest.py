import os
from pathlib import Path

import pytest

from staywatch.session import build_session
from tests import warehouses


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "staywatch-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            # A large, fractional-hour UTC offset exposes any accidental use of local time.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_warehouse() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_warehouse(tmp_path_factory) -> str:
    return warehouses.write_edge_case_warehouse(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_warehouse(tmp_path_factory) -> str:
    return warehouses.write(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def at(tmp_path):
    """Return a function that resolves a name to a path in the test's temporary directory."""
    return lambda name: str(tmp_path / name)
