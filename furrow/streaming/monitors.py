"""Streaming monitors for the raw feed: hourly data quality metrics and farm inactivity."""

from __future__ import annotations

import operator
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from furrow.functions.cells import as_text
from furrow.functions.numbers import sum_or_zero
from furrow.functions.times import arrival_delay, hour_of
from furrow.operators.audits import MAX_ON_TIME_DELAY
from furrow.operators.cleaning import is_usable, parse_readings, with_registered_flag
from furrow.operators.series import GAP_THRESHOLD, find_gaps
from furrow.rules import DEFAULT_CLEANING_RULES, CleaningRules
from furrow.sources.stored import KeyedTable
from furrow.streaming.job import StreamJob

_HOURLY_COUNTS = ("row_count", "unusable_rows", "unknown_farm_rows", "late_rows")


class QualityMonitor(StreamJob):
    """Counts total, unusable, unknown-farm and late rows per arrival hour.

    An hour is flagged as a `breach` if more than `max_unusable_percent` of its rows are unusable.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        farms: DataFrame,
        max_unusable_percent: float = 5,
        cleaning: CleaningRules = DEFAULT_CLEANING_RULES,
    ) -> None:
        super().__init__(spark, folder, "hourly_quality")
        self._farms = farms
        self._max_unusable_percent = max_unusable_percent
        self._cleaning = cleaning
        count_fields = ", ".join(f"{name} bigint" for name in _HOURLY_COUNTS)
        schema = f"hour_start timestamp_ntz, {count_fields}, breach boolean"
        self.hours = KeyedTable(
            spark, f"{folder}/hourly_quality", schema, ["hour_start"]
        )

    def apply(self, batch_id: int, batch_df: DataFrame) -> None:
        per_farm_df = (
            parse_readings(batch_df, self._cleaning)
            .groupBy(hour_of("received_at").alias("hour_start"), "farm_id")
            .agg(
                count("*").alias("row_count"),
                count_if(~is_usable()).alias("unusable_rows"),
                count_if(arrival_delay() > lit(MAX_ON_TIME_DELAY)).alias("late_rows"),
            )
        )
        hourly_df = (
            with_registered_flag(per_farm_df, self._farms)
            .withColumn("unknown_farm_rows", when(~col("registered"), col("row_count")))
            .groupBy("hour_start")
            .agg(*(sum_or_zero(name).alias(name) for name in _HOURLY_COUNTS))
        )
        breach = 100 * col("unusable_rows") > self._max_unusable_percent * col(
            "row_count"
        )
        self.hours.accumulate(
            batch_id,
            hourly_df,
            dict.fromkeys(_HOURLY_COUNTS, operator.add),
            derive={"breach": breach},
        )

    def read(self) -> DataFrame:
        """Return one row per arrival hour with data, including the latest partial hour."""
        return self.hours.read()


class SilenceMonitor(StreamJob):
    """Reports a farm as soon as it exceeds the inactivity threshold, and again when it resumes.

    The stream must be ordered by arrival time. Inactivity is measured against the feed's latest
    arrival time rather than the wall clock, so a replay produces the same results as a live run.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        gap_threshold: timedelta = GAP_THRESHOLD,
        cleaning: CleaningRules = DEFAULT_CLEANING_RULES,
    ) -> None:
        super().__init__(spark, folder, "silences")
        self._longer_than = gap_threshold
        self._cleaning = cleaning
        self.last_seen = KeyedTable(
            spark,
            f"{folder}/last_seen",
            "farm_id string, received_at timestamp_ntz",
            ["farm_id"],
        )
        self.silences = KeyedTable(
            spark,
            f"{folder}/silences",
            "farm_id string, silent_since timestamp_ntz, resumed_at timestamp_ntz",
            ["farm_id", "silent_since"],
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        farm_id = as_text(col("farm_id"), self._cleaning).alias("farm_id")
        # Rows with a null farm_id don't count as farm activity, but still advance the feed time.
        return stream_df.select(farm_id, "received_at")

    def apply(self, batch_id: int, batch_df: DataFrame) -> None:
        prev_seen_df = self.last_seen.read(before=batch_id)
        gaps_df = (
            find_gaps(
                prev_seen_df.union(batch_df),
                ["farm_id"],
                "received_at",
                self._longer_than,
            )
            .withColumnsRenamed({"gap_start": "silent_since", "gap_end": "resumed_at"})
            .persist()
        )
        try:
            has_ended = col("resumed_at").isNotNull()
            last_seen_df = gaps_df.where(~has_ended).select(
                "farm_id", col("silent_since").alias("received_at")
            )
            newly_overdue = self._is_overdue(last_seen_df) & ~self._is_overdue(
                prev_seen_df
            )
            updates_df = gaps_df.where(
                col("farm_id").isNotNull() & (has_ended | newly_overdue)
            )
            self.silences.upsert(batch_id, updates_df)
            self.last_seen.upsert(
                batch_id,
                last_seen_df.join(prev_seen_df, last_seen_df.columns, "left_anti"),
            )
        finally:
            gaps_df.unpersist()

    def read(self) -> DataFrame:
        """Return one row per inactivity period; `resumed_at` is null while it is ongoing."""
        return self.silences.read()

    def _is_overdue(self, last_seen_df: DataFrame) -> Column:
        feed_time = last_seen_df.agg(F.max("received_at")).scalar()
        overdue = feed_time - col("silent_since") > lit(self._longer_than)
        return coalesce(overdue, lit(False))
