"""Streaming jobs that ingest raw readings and broker messages into typed, deduplicated tables."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Protocol, runtime_checkable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import StreamingQuery

from furrow.operators.cleaning import is_usable, parse_readings
from furrow.rules import DEFAULT_CLEANING_RULES, CleaningRules
from furrow.schemas import READINGS_SCHEMA
from furrow.session import checkpoint
from furrow.sources.messages import OK, parse_messages
from furrow.sources.stored import AppendTable
from furrow.streaming.job import StreamJob, deduplicate_batch, with_duplicate_markers

FILE_ORDER = ("src_row",)
ARRIVAL_ORDER = ("received_at", "src_row")


class ReadingSink(Protocol):
    """A table that is updated incrementally from batches of clean readings."""

    def apply(self, batch_id: int, readings_df: DataFrame) -> None:
        """Apply one batch. Must be idempotent, as a batch may be replayed after a restart."""

    def next_batch(self) -> int:
        """Return the ID of the next batch to apply."""


@runtime_checkable
class RuleDependentSink(Protocol):
    """A sink whose contents depend on the alert rules."""

    def adopt_rules(self) -> None:
        """Reconcile stored data with the rules before the stream starts, or raise an error."""


class CleanReadingStream(StreamJob):
    """Cleans incoming readings, appends them to a table, and fans them out to `sinks`.

    Deduplication runs once for all sinks. They read each batch back from the table, so executor
    loss never makes them replay the streaming state. A sink added later is first backfilled with
    the batches it missed. Late readings are never dropped.

    Args:
        order: the columns that define arrival order, used to keep the first duplicate in a batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        sinks: Sequence[ReadingSink] = (),
        order: Sequence[str] = FILE_ORDER,
        cleaning: CleaningRules = DEFAULT_CLEANING_RULES,
    ) -> None:
        super().__init__(spark, folder, "clean_readings")
        self._followers = sinks
        self._order = order
        self._cleaning = cleaning
        schema = f"src_row bigint, {READINGS_SCHEMA}, received_at timestamp_ntz"
        self.readings = AppendTable(spark, f"{folder}/clean_readings", schema)

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        for sink in self._followers:
            if isinstance(sink, RuleDependentSink):
                sink.adopt_rules()
        return super().start(stream_df, trigger_interval)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return with_duplicate_markers(
            parse_readings(stream_df, self._cleaning), "reading_id"
        )

    def apply(self, batch_id: int, batch_df: DataFrame) -> None:
        clean_df = deduplicate_batch(batch_df, "reading_id", self._order).where(
            is_usable()
        )
        self.readings.append(batch_id, clean_df)
        for sink in self._followers:
            for pending_id in range(min(sink.next_batch(), batch_id), batch_id + 1):
                sink.apply(pending_id, self.readings.read_batches([pending_id]))


class MessageStream(StreamJob):
    """Appends each broker message exactly once: to `readings` if valid, else to `dead_letters`."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        cleaning: CleaningRules = DEFAULT_CLEANING_RULES,
    ) -> None:
        super().__init__(spark, folder, "messages")
        self._cleaning = cleaning
        schema = f"message_id bigint, received_at timestamp_ntz, status string, {READINGS_SCHEMA}"
        self.readings = AppendTable(spark, f"{folder}/message_readings", schema)
        self.dead_letters = AppendTable(
            spark, f"{folder}/dead_letters", f"{schema}, payload string"
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        invalid_payload = when(col("status") != OK, col("payload"))
        parsed_df = parse_messages(stream_df, self._cleaning).withColumn(
            "payload", invalid_payload
        )
        return with_duplicate_markers(parsed_df, "message_id")

    def apply(self, batch_id: int, batch_df: DataFrame) -> None:
        messages_df = checkpoint(
            deduplicate_batch(batch_df, "message_id", ["received_at"])
        )
        self.readings.append(batch_id, messages_df.where(col("status") == OK))
        self.dead_letters.append(batch_id, messages_df.where(col("status") != OK))

    def read(self) -> DataFrame:
        """Return all ingested messages, valid or invalid, with their status."""
        return self.readings.read().union(self.dead_letters.read().drop("payload"))
