"""Fixtures shared by all tests."""

from __future__ import annotations

import pytest

from tests import odd_data
from tests.support import load_duckdb_tables, settings, start_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return start_session(tmp_path_factory.mktemp("checkpoints"))


@pytest.fixture(scope="session")
def odd_tables(spark, tmp_path_factory) -> str:
    """Return a directory of small tables containing edge-case rows."""
    data_dir = tmp_path_factory.mktemp("odd_tables")
    odd_data.write_tables(data_dir, odd_data.tables())
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_tables(spark, tmp_path_factory) -> str:
    """Return a directory in which every table has its schema but no rows."""
    data_dir = tmp_path_factory.mktemp("empty_tables")
    odd_data.write_tables(data_dir, dict.fromkeys(odd_data.SCHEMAS, []))
    return str(data_dir)


@pytest.fixture(scope="session")
def odd_database(odd_tables):
    return load_duckdb_tables(odd_tables)


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing so that groups span multiple partitions."""
    overrides = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "7",
    }
    with settings(spark, overrides):
        yield
