"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from fieldcast.operators.lookup import BROADCAST_LIMIT_SETTING
from fieldcast.session import start_session
from fieldcast.sources.files import list_names
from tests import awkward_rows

pytest.register_assert_rewrite("tests.support")


def get_test_data_dir(scale_factor):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


@pytest.fixture(scope="session")
def spark():
    session = start_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "8g",
            "spark.sql.shuffle.partitions": "8",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir():
    return get_test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return get_test_data_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return awkward_rows.write_tables(
        tmp_path_factory.mktemp("awkward"), awkward_rows.ROWS_BY_TABLE
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return awkward_rows.write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def nothing_fits_in_memory(spark):
    """Force every operator to use its code path for tables too large to broadcast."""
    settings = {
        BROADCAST_LIMIT_SETTING: "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key in settings:
        spark.conf.unset(key)


@pytest.fixture
def listed_folders(monkeypatch):
    """Record the directories that versioned outputs list during the test."""
    listed_paths = []

    def list_names_spy(spark, path):
        listed_paths.append(path)
        return list_names(spark, path)

    monkeypatch.setattr("fieldcast.sources.versioned.list_names", list_names_spy)
    return listed_paths
