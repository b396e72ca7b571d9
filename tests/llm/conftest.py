import os

import pytest

from hierloom.session import local_session


@pytest.fixture(scope="session")
def spark():
    return local_session(4, shuffle_partitions=4, app="hierloom-tests")


@pytest.fixture(scope="session")
def data_dir() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/odd"
