"""Shared fixtures for the Spark session and the test data directories."""

import os
from pathlib import Path

import pytest

from tests.helpers import local_session
from tests.rough_tables import write_edge_case_tables


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        action="append",
        help="folder under TEST_DATA_DIR to run the query tests on; may be given more than once",
    )


def pytest_generate_tests(metafunc):
    if "data_dir" in metafunc.fixturenames:
        dataset_names = metafunc.config.getoption("tables", None) or ["sf0.01", "rough"]
        metafunc.parametrize("data_dir", dataset_names, indirect=True, scope="session")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return local_session(tmp_path_factory.mktemp("work"))


@pytest.fixture(scope="session")
def small_dir():
    """Return the directory of the smallest test dataset."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def data_dir(request, small_dir, tmp_path_factory):
    """Return the directory of the requested dataset.

    The "rough" dataset is the smallest one with skewed keys and edge-case rows added.
    """
    if request.param == "rough":
        return write_edge_case_tables(small_dir, tmp_path_factory.mktemp("rough"))
    return str(Path(os.environ["TEST_DATA_DIR"]) / request.param)
