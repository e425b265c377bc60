import pytest

from tests.conftest import data_root


@pytest.fixture(scope="session")
def data_dir():
    return data_root("sf0.01")
