"""Test that jobs with a reference SQL statement return the same results as that statement."""

import pytest

from furrow.cli import get_table_jobs
from furrow.queries.sql import sql_files, load_statement
from tests.support import assert_matches_sql, load_duckdb_tables, sample_tables_path

JOBS = get_table_jobs()
JOBS_WITH_SQL = [name for name in JOBS if name in sql_files()]
MAIN_RESULTS = [
    "enrich_readings",
    "daily_metrics",
    "low_moisture_alerts",
    "quarantine_readings",
]


@pytest.mark.parametrize("name", MAIN_RESULTS)
def test_job_matches_sql_on_sample_tables(spark, name):
    data_dir = sample_tables_path("sf0.001")
    assert (
        assert_matches_sql(
            JOBS[name](spark, data_dir),
            load_duckdb_tables(data_dir),
            load_statement(name),
        )
        > 0
    )
