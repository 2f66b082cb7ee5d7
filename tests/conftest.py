"""Shared fixtures for the Spark session and input folders."""

import pytest

from lotwise.session import build_session
from tests.odd_tables import write_empty_tables, write_edge_case_tables
from tests.support import get_data_dir


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    config = {
        "spark.driver.memory": "3g",
        "spark.sql.shuffle.partitions": "4",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
    }
    session = build_session("local[4]", config)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_folder():
    return get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory, small_folder):
    return write_edge_case_tables(small_folder, tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory, small_folder):
    return write_empty_tables(small_folder, tmp_path_factory.mktemp("empty"))
