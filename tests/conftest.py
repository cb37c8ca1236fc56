"""Shared fixtures for the Spark session and test input directories."""

import os

import pytest

from barloom.session import CHECKPOINT_DIR, MAX_GROUP_ROWS, create_session_builder
from tests.odd_tables import make_edge_case_tables
from tests.support import session_settings, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        create_session_builder()
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "3g")
        .config(CHECKPOINT_DIR, str(tmp_path_factory.mktemp("checkpoints")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("catalog")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def market_dir() -> str:
    """Return the path to a market dataset with about 80 tickers."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> str:
    """Write small edge-case tables and return their directory."""
    return write_tables(tmp_path_factory.mktemp("odd"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    """Write an empty version of every table and return the directory."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def all_groups_hot(spark):
    """Lower the skew threshold so that any key with more than two rows is a hot key."""
    with session_settings(spark, {MAX_GROUP_ROWS: "2"}):
        yield
