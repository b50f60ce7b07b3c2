import os

import pytest

from pageloom.session import local_session
from tests.odd_tables import generate_edge_case_rows, write_tables


def pytest_addoption(parser):
    parser.addoption(
        "--slow",
        action="store_true",
        help="also run every plan on more and larger data sets",
    )


def pytest_configure(config):
    config.addinivalue_line("markers", "slow: runs only with --slow")


def pytest_collection_modifyitems(config, items):
    if not config.getoption("--slow", default=False):
        config.hook.pytest_deselected(
            items=[item for item in items if item.get_closest_marker("slow")]
        )
        items[:] = [item for item in items if not item.get_closest_marker("slow")]


@pytest.fixture(scope="session")
def spark():
    session = local_session()
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_data():
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 datasets."""
    return os.environ.get("TEST_DATA_DIR") or pytest.skip(
        "set TEST_DATA_DIR to the folder of the sample data"
    )


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), **generate_edge_case_rows())


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them on teardown."""
    original_settings = {}

    def apply_settings(settings):
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield apply_settings
    for name, value in original_settings.items():
        spark.conf.set(name, value)
