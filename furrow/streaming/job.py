"""Shared streaming components: file sources, deduplication, and exactly-once batch processing."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, current_timestamp, lit
from pyspark.sql.streaming import StreamingQuery

from furrow.operators.relational import first_per_key, union_all
from furrow.operators.sieve import BloomFilter
from furrow.schemas import MESSAGES_SCHEMA, RAW_READINGS_SCHEMA
from furrow.session import ZSTD_OPTIONS, materialise, small_splits

# Duplicates can arrive weeks late, so IDs never expire and need a disk-backed state store.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def reading_stream(spark: SparkSession, inbox: str, **options: str | int) -> DataFrame:
    """Stream raw readings from Parquet files arriving in the `inbox` folder."""
    return (
        spark.readStream.schema(RAW_READINGS_SCHEMA).options(**options).parquet(inbox)
    )


def message_stream(spark: SparkSession, inbox: str, **options: str | int) -> DataFrame:
    """Stream broker messages from Parquet files arriving in the `inbox` folder."""
    return spark.readStream.schema(MESSAGES_SCHEMA).options(**options).parquet(inbox)


def with_duplicate_markers(stream_df: DataFrame, key: str) -> DataFrame:
    """Add one marker row for each key in a batch that already appeared in an earlier batch.

    The state holds only the key and two timestamps. `dropDuplicates` would send all duplicates of
    a key to one task, whereas partial aggregation reduces them before the shuffle. Update mode
    emits a key whenever it appears, and the batch timestamps show whether it was seen before.
    """
    batch_time = col("_batch_time")
    markers_df = (
        stream_df.select(key, current_timestamp().alias("_batch_time"))
        .groupBy(key)
        .agg((F.min(batch_time) != F.max(batch_time)).alias("_is_mark"))
        .where("_is_mark")
    )
    return union_all([stream_df.withColumn("_is_mark", lit(False)), markers_df])


def deduplicate_batch(
    batch_df: DataFrame, key: str, order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per previously unseen key in a batch from `with_duplicate_markers`.

    The batch is consumed once and in full, which Spark requires to commit the state. Only rows
    with marked or duplicate keys are then shuffled.
    """
    df = materialise(batch_df, **ZSTD_OPTIONS)
    duplicate_filter = BloomFilter.of_repeats(df, [key])
    is_known = bool_or("_is_mark").alias("_is_known")
    deduplicated_df = first_per_key(
        duplicate_filter.caught(df), [key], order_by, is_known
    ).where("NOT _is_known")
    return (
        duplicate_filter.passed(df)
        .union(deduplicated_df.drop("_is_known"))
        .drop("_is_mark")
    )


class StreamJob(ABC):
    """Base class for streaming jobs that apply micro-batches to tables stored in `folder`.

    On restart, Spark replays the unfinished batch with the same ID and rows, and the tables skip
    batches that are already committed, so no row is lost or duplicated. The input can be any
    streaming DataFrame with the required columns.
    """

    def __init__(self, spark: SparkSession, folder: str, name: str) -> None:
        self.spark = spark
        self._progress = f"{folder}/{name}_progress"

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Add the streaming transformations that run before `apply`."""
        return stream_df

    @abstractmethod
    def apply(self, batch_id: int, batch_df: DataFrame) -> None:
        """Apply one micro-batch to the tables."""

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query with a trigger interval such as '1 minute', or `availableNow` if None."""
        trigger = (
            {"availableNow": True}
            if trigger_interval is None
            else {"processingTime": trigger_interval}
        )
        writer = (
            self.prepare(stream_df)
            .writeStream.outputMode("update")
            .option("checkpointLocation", self._progress)
            .foreachBatch(lambda batch_df, batch_id: self.apply(batch_id, batch_df))
            .trigger(**trigger)
        )
        with _temporary_defaults(self.spark, _ROCKSDB_STATE_SETTINGS), small_splits(
            self.spark
        ):
            return writer.start()

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self.start(stream_df).awaitTermination()


@contextmanager
def _temporary_defaults(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply settings that are unset in the session; a query copies them at startup."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
