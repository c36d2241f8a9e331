import os
import sys
import tempfile
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))


def pytest_configure(config):
    config.addinivalue_line("markers", "slow: runs every job over a whole table")


@pytest.fixture(scope="session")
def data_root() -> Path:
    """The folder holding the sf0.001, sf0.01 and sf0.1 tables."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.fail("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return Path(root)


@pytest.fixture(scope="session")
def spark():
    from emberlake.session import build_session

    checkpoints = tempfile.mkdtemp(prefix="emberlake-test-checkpoints-")
    session = build_session("local[4]", "emberlake-tests", extra={
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": checkpoints,
        "spark.driver.memory": "4g",
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture()
def scratch() -> Path:
    """A new, empty folder for one test's output."""
    return Path(tempfile.mkdtemp(prefix="emberlake-test-"))
