"""Shared fixtures for the Spark session and input table directories."""

import os
from pathlib import Path

import pytest

from hayari.session import build_session
from tests.support.odd_rows import EDGE_CASE_ROWS
from tests.support.tables import read_rows, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    config = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.shuffle.partitions": "8",
        # Results must not depend on the session time zone, so use one with an unusual UTC offset.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = build_session("local[8]", config)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the `sf0.001`, `sf0.01` and `sf0.1` datasets."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_dir(data_root, tmp_path_factory) -> str:
    """Return a directory with the `sf0.001` tables plus synthetic edge-case rows."""
    base_dir = data_root / "sf0.001"
    tables = {
        name: read_rows(base_dir, name) + rows for name, rows in EDGE_CASE_ROWS.items()
    }
    return write_tables(tmp_path_factory.mktemp("odd"), **tables)


@pytest.fixture
def make_tables(tmp_path_factory):
    """Return a factory that writes input tables to a new directory. Omitted tables are empty."""
    return lambda **tables: write_tables(tmp_path_factory.mktemp("tables"), **tables)
