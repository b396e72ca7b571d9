import os
import sys
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))

from hierloom.session import local_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = local_session(4, shuffle_partitions=4, app="hierloom-tests")
    yield session


@pytest.fixture(scope="session")
def root() -> str:
    return data_root()
