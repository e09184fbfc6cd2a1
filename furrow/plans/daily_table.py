"""Daily metrics maintained incrementally, without reprocessing history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from furrow.functions import moments
from furrow.functions.numbers import EXACT_SUM_TYPE, add_exact_sums
from furrow.operators.cleaning import deduplicate_readings, is_usable, parse_readings
from furrow.operators.daily import daily_statistics, summarise_days, join_farm_labels
from furrow.operators.relational import lookup
from furrow.rules import DEFAULT_CLEANING_RULES, CleaningRules
from furrow.schemas import (
    DAILY_COLUMNS,
    DAILY_METRICS_SCHEMA,
    READING_COLUMNS,
    READINGS_SCHEMA,
    SENSOR_DAY,
)
from furrow.sources.stored import AppendTable, KeyedTable


class DailyTable:
    """Persisted table of daily metrics.

    Each row stores mergeable sums, so a late-arriving reading updates its day's metrics without
    rescanning that day's other readings.
    """

    def __init__(self, spark: SparkSession, folder: str, farms: DataFrame) -> None:
        self._farms = farms
        schema = (
            f"{DAILY_METRICS_SCHEMA}, last_batch bigint, "
            f"total {EXACT_SUM_TYPE}, moments {moments.MOMENTS_TYPE}"
        )
        self.table = KeyedTable(
            spark, f"{folder}/daily_metrics", schema, SENSOR_DAY, day="date"
        )

    def apply(self, batch_id: int, readings: DataFrame) -> None:
        """Merge clean readings, which must not be in an earlier batch. Writes only affected days."""
        daily_summaries = join_farm_labels(summarise_days(readings), self._farms)
        self.table.accumulate(
            batch_id,
            daily_summaries.withColumn("last_batch", lit(batch_id)),
            combine={"total": add_exact_sums, "moments": moments.merge},
            derive=daily_statistics(),
        )

    def next_batch(self) -> int:
        """Return the ID of the next batch to apply."""
        return self.table.next_batch()

    def read(self) -> DataFrame:
        """Return the daily metrics for all readings applied so far."""
        return self.table.read().select(*DAILY_COLUMNS)


class DailyLoader:
    """Merges numbered loads of raw readings into a `DailyTable`.

    Deduplication keeps each reading ID's record from the earliest load, even if it is unusable.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        farms: DataFrame,
        cleaning: CleaningRules = DEFAULT_CLEANING_RULES,
    ) -> None:
        self._cleaning = cleaning
        self._seen = AppendTable(
            spark, f"{folder}/first_copies", f"src_row bigint, {READINGS_SCHEMA}"
        )
        self.daily = DailyTable(spark, folder, farms)

    def load(self, batch_id: int, raw_readings: DataFrame) -> None:
        """Apply a load idempotently. Retrying a partial or completed load never double-counts."""
        if batch_id in self.daily.table.batches():
            return
        self.daily.table.require_in_order(batch_id, started=self._seen.batches())
        parsed = parse_readings(
            raw_readings.select("src_row", *READING_COLUMNS), self._cleaning
        )
        unique, possible_duplicates = self._seen.split_off_contested(
            batch_id, parsed, ["reading_id"]
        )
        existing = self._seen.read(
            before=batch_id, matching=possible_duplicates.select("reading_id")
        )
        new_readings = lookup(
            deduplicate_readings(possible_duplicates),
            existing.select("reading_id"),
            ["reading_id"],
            "left_anti",
        )
        self._seen.append(batch_id, unique.union(new_readings))
        self.daily.apply(
            batch_id, self._seen.read_batches([batch_id]).where(is_usable())
        )

    def read(self) -> DataFrame:
        """Return the current daily metrics, with the `last_load` that added a reading to each row."""
        last_load = col("last_batch").cast("int").alias("last_load")
        return self.daily.table.read().select(*DAILY_COLUMNS, last_load)
