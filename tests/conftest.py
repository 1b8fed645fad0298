"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os

import pytest

from riskloom.operators import running
from riskloom.session import build_session
from tests.rough_tables import write_dirty_tables


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
    }
    # Allow failed tasks to be retried, as on a cluster.
    return build_session("local[*,2]", spark_conf)


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1", 2
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def tiny_dir(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def small_dir(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def large_dir(data_root):
    return os.path.join(data_root, "sf0.1")


@pytest.fixture(scope="session")
def rough_dir(small_dir, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("rough")
    write_dirty_tables(small_dir, data_dir)
    return str(data_dir)


@pytest.fixture
def small_slabs(monkeypatch):
    """Lower ``SLAB_ROWS`` so that a few hundred rows exercise the large-table code path."""
    monkeypatch.setattr(running, "SLAB_ROWS", 40)
