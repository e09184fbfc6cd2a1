"""Test helpers for creating a Spark session, loading DuckDB tables and comparing rows."""

from __future__ import annotations

import math
import os
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, suppress
from pathlib import Path
from threading import Event
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from furrow.session import build_session
from furrow.sources.tables import TABLE_COLUMNS

# A standard deviation exactly halfway between two multiples of 0.01 may round either way.
_TOLERANCES = {"reading_value_std": 0.0100001}


def start_session(checkpoint_dir: Path, cores: int = 4) -> SparkSession:
    """Start a small local session in a time zone with DST, which must not affect any result.

    Failed tasks are retried, as they are on a cluster.
    """
    spark = build_session(
        "furrow-tests",
        {
            "spark.master": f"local[{cores}, 2]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m "
                "-XX:+UseParallelGC -XX:+UseTransparentHugePages"
            ),
            "spark.checkpoint.dir": str(checkpoint_dir),
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.session.timeZone": "Europe/London",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def sample_tables_path(scale_factor: str) -> str:
    """Return the directory of the sample tables for the given scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds the sample tables {scale_factor}"
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale_factor}"


def load_duckdb_tables(tables_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Copy each input table in the directory into an in-process DuckDB database.

    Views are avoided because DuckDB would rely on Parquet statistics, which omit NaN, and
    evaluate `isnan` as false.
    """
    connection = duckdb.connect()
    for name in TABLE_COLUMNS:
        if Path(f"{tables_dir}/{name}.parquet").exists():
            connection.sql(f"CREATE TABLE {name} AS FROM '{tables_dir}/{name}.parquet'")
    return connection


def make_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a small DataFrame via Arrow to avoid starting Python workers."""
    return spark.createDataFrame(arrow_table(schema, rows), schema)


def arrow_table(schema: str, rows: Iterable[Sequence]) -> pa.Table:
    """Convert rows to an Arrow table using a Spark DDL schema."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, arrow_schema)


@contextmanager
def settings(spark: SparkSession, changed: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session configuration."""
    original_conf = {name: spark.conf.get(name) for name in changed}
    for name, value in changed.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


@contextmanager
def stopping_once(target: object, method: str) -> Iterator[None]:
    """Patch a method to raise an error and assert that the enclosed block fails with it."""
    failure_patch = patch.object(
        target, method, side_effect=ConnectionError("planned stop")
    )
    with failure_patch, pytest.raises(
        (ConnectionError, StreamingQueryException), match="planned stop"
    ):
        yield


def measure_shuffle_bytes(spark: SparkSession, job: Callable[[], object]) -> int:
    """Return the shuffle bytes a job writes with automatic broadcast joins disabled.

    If the job returns a DataFrame, it is fully evaluated as part of the measurement.
    """
    disk_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    local_dirs = [Path(local_dir.getPath()) for local_dir in disk_manager.localDirs()]

    def get_file_sizes() -> dict[Path, int]:
        sizes = {}
        for file in (
            file
            for local_dir in local_dirs
            for file in local_dir.glob("*/shuffle_*.data")
        ):
            with suppress(FileNotFoundError):
                sizes[file] = file.stat().st_size
        return sizes

    def poll_file_sizes() -> None:
        """Poll shuffle file sizes, since Spark may delete intermediate files before the job ends."""
        while not job_done.wait(0.02):
            observed_sizes.update(get_file_sizes())

    initial_sizes = get_file_sizes()
    observed_sizes = {}
    job_done = Event()
    no_broadcasts = settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"})
    with no_broadcasts, ThreadPoolExecutor() as pool:
        poll_future = pool.submit(poll_file_sizes)
        try:
            if isinstance(result := job(), DataFrame):
                result.write.format("noop").mode("overwrite").save()
        finally:
            job_done.set()
        poll_future.result()
    return sum(
        size
        for file, size in (observed_sizes | get_file_sizes()).items()
        if file not in initial_sizes
    )


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls first."""
    rows = map(tuple, df.select(*(columns or "*")).collect())
    return sorted(rows, key=lambda row: [(cell is not None, cell) for cell in row])


def assert_rows(df: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that the rows match, ignoring order and comparing floats within a tolerance."""
    actual_rows = sorted(map(tuple, df.collect()), key=_row_sort_key)
    expected_rows = sorted(map(tuple, expected), key=_row_sort_key)
    tolerances = [_TOLERANCES.get(name, 1e-9) for name in df.columns]
    for row, expected_row in zip(actual_rows, expected_rows, strict=False):
        cells = zip(row, expected_row, tolerances, strict=True)
        assert all(
            _is_close(*cell) for cell in cells
        ), f"found {row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(
    df: DataFrame, connection: duckdb.DuckDBPyConnection, sql: str
) -> int:
    """Assert that the columns and rows match the DuckDB query result, and return the row count."""
    expected = connection.sql(sql)
    assert df.columns == expected.columns
    rows = expected.fetchall()
    assert_rows(df, rows)
    return len(rows)


def _row_sort_key(row: tuple) -> tuple:
    non_float_key = [repr(None if isinstance(cell, float) else cell) for cell in row]
    return non_float_key, [round(cell, 6) for cell in row if isinstance(cell, float)]


def _is_close(actual: object, expected: object, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=tolerance)
    return actual == expected
