"""Spark session setup and shared storage for intermediate results."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark import SparkConf
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_SPLIT_SETTING = "spark.sql.files.maxPartitionBytes"
_SMALL_SPLIT_BYTES = 32 << 20
_ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

# Write options for Parquet tables that grow with the feed.
ZSTD_OPTIONS = {"compression": "zstd"}

RECOMMENDED_SETTINGS = {
    # Split join partitions skewed by a high-volume farm, even if that adds a downstream shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Streams and loaders reuse the same few hundred generated classes in every batch.
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    name: str = "furrow", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by `settings`.

    Results do not depend on these settings, the session time zone or ANSI mode.
    """
    conf = SparkConf().setAll(
        list({**RECOMMENDED_SETTINGS, **(settings or {})}.items())
    )
    return SparkSession.builder.config(conf=conf).appName(name).getOrCreate()


@contextmanager
def small_splits(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap the input split size so that tasks can sort without spilling.

    Readings are over ten times larger in memory than in Parquet. The setting is session-wide,
    so enter this context around any worker threads, not inside them.
    """
    original_size = spark.conf.get(_SPLIT_SETTING)
    if _as_bytes(spark, original_size) <= _SMALL_SPLIT_BYTES:
        yield
        return
    spark.conf.set(_SPLIT_SETTING, _SMALL_SPLIT_BYTES)
    try:
        yield
    finally:
        spark.conf.set(_SPLIT_SETTING, original_size)


def limit_arrow_batches(spark: SparkSession, max_bytes: int) -> None:
    """Cap Arrow batches sent to Python at `max_bytes` plus one row, unless a lower limit is set.

    The setting is not restored, because Spark reads it only when a lazy result is evaluated.
    """
    if _as_bytes(spark, spark.conf.get(_ARROW_BATCH_SETTING)) > max_bytes:
        spark.conf.set(_ARROW_BATCH_SETTING, max_bytes)


def _as_bytes(spark: SparkSession, size: str) -> int:
    return spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(size)


def shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by `spark.checkpoint.dir`.

    A local session without that setting gets a temporary folder; a cluster must name one.
    """
    context = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    if folder is None:
        if context.master.split("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder shared by all executors"
            )
        folder = tempfile.mkdtemp(prefix="furrow-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(folder)
    return folder


def new_work_folder(spark: SparkSession) -> str:
    """Return a unique path under the shared folder."""
    return f"{shared_folder(spark).rstrip('/')}/furrow-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared folder so that they survive executor loss."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialise(rows: DataFrame, **options: str) -> DataFrame:
    """Write `rows` to Parquet and read them back, truncating lineage and resetting size statistics.

    Spark greatly overestimates sizes after joins and aggregations. With accurate statistics, it
    broadcasts a small join side without first shuffling the large one, and still shuffles large
    inputs. Iterative jobs also need this: `checkpoint` preserves the estimate, which every join
    multiplies, until query planning is dominated by arithmetic on numbers with millions of digits.
    """
    spark = rows.sparkSession
    folder = new_work_folder(rows.sparkSession)
    rows.write.options(**options).parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)
