import os
from pathlib import Path

import pytest

from tests.odd_shop import write_edge_case_dataset
from tests.support import SESSION_SETTINGS
from tillhouse.session import build_session
from tillhouse.sources.files import Folder
from tillhouse.sources.lakehouse import Lakehouse
from tillhouse.streaming.store import EventStore


@pytest.fixture(scope="module")
def spark():
    """Return the active SparkSession, or create one if the previous test module stopped it."""
    return build_session("tillhouse-tests", SESSION_SETTINGS)


@pytest.fixture(scope="session")
def data_root() -> Path:
    """The folder that holds the datasets sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_shop(data_root) -> Path:
    return data_root / "sf0.01"


@pytest.fixture(scope="session")
def odd_shop(tmp_path_factory) -> Path:
    """Create a small edge-case dataset dominated by nulls, ties, duplicates and extreme values."""
    return write_edge_case_dataset(tmp_path_factory.mktemp("odd_shop"))


@pytest.fixture(scope="session")
def empty_shop(tmp_path_factory) -> Path:
    return write_edge_case_dataset(tmp_path_factory.mktemp("empty_shop"), empty=True)


@pytest.fixture
def folder(spark, tmp_path) -> Folder:
    return Folder(spark, str(tmp_path))


@pytest.fixture
def lake(folder) -> Lakehouse:
    return Lakehouse(folder / "lake")


@pytest.fixture
def store(folder) -> EventStore:
    return EventStore(folder / "events")
