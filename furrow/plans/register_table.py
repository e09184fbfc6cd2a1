"""Maintain the stored farm register and restate daily metrics when it changes."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct

from furrow.functions.numbers import sum_or_zero
from furrow.operators.daily import daily_metrics, get_labelled_farms
from furrow.operators.register import is_valid_change, parse_valid_changes
from furrow.operators.relational import (
    DELETE,
    INSERT,
    diff_snapshots,
    last_per_key,
    lookup,
    union_all,
)
from furrow.rules import DEFAULT_CLEANING_RULES, CleaningRules
from furrow.schemas import DAILY_METRICS_SCHEMA, FARM_COLUMNS, FARM_LABELS, SENSOR_DAY
from furrow.session import checkpoint
from furrow.sources.stored import AppendTable, KeyedTable

logger = logging.getLogger(__name__)

_REGISTER_SCHEMA = (
    "farm_id string, region string, crop_type string, area_hectares bigint, owner_name string, "
    "start_date date, change_id bigint, changed_at timestamp_ntz, deleted boolean"
)
_UPDATES_SCHEMA = (
    "change_id bigint, changed_at timestamp_ntz, change_type string, "
    + ", ".join(f"{name} string" for name in FARM_COLUMNS)
)


class RegisterTable:
    """The current register, maintained from CDC events that may be late, repeated or out of order.

    Each row, including the tombstone of a deleted farm, tracks the last change applied to it, so
    that an older change cannot overwrite a newer one.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        cleaning: CleaningRules = DEFAULT_CLEANING_RULES,
    ) -> None:
        self._cleaning = cleaning
        self._table = KeyedTable(
            spark, f"{folder}/register", _REGISTER_SCHEMA, ["farm_id"]
        )
        self.invalid_changes = AppendTable(
            spark, f"{folder}/invalid_changes", _UPDATES_SCHEMA
        )

    def create(self, farms: DataFrame) -> None:
        """Initialise the table from the cleaned register, unless it is already initialised."""
        cdc_defaults = {
            "change_id": lit(None),
            "changed_at": lit(None),
            "deleted": lit(False),
        }
        self._table.upsert(
            0, farms.where(col("farm_id").isNotNull()).withColumns(cdc_defaults)
        )

    def merge(self, updates: DataFrame) -> None:
        """Upsert the valid raw updates and quarantine the rest in `invalid_changes`."""
        invalid = updates.where(~is_valid_change(self._cleaning)).dropDuplicates(
            ["change_id"]
        )
        self.invalid_changes.append(
            self.invalid_changes.next_batch(),
            invalid.join(self.invalid_changes.read(), "change_id", "left_anti"),
        )

        order_by = ["changed_at", "change_id"]
        latest_changes = last_per_key(
            parse_valid_changes(updates, self._cleaning), ["farm_id"], order_by
        )
        last_applied = self._table.read().select(
            "farm_id", struct(*order_by).alias("decided_by")
        )
        newer_changes = lookup(latest_changes, last_applied, ["farm_id"]).where(
            col("decided_by").isNull() | (struct(*order_by) > col("decided_by"))
        )
        is_delete = col("change_type") == DELETE
        self._table.upsert(
            self._table.next_batch(), newer_changes.withColumn("deleted", is_delete)
        )

    def read(self) -> DataFrame:
        """Return the current farms, each with the `last_change_id` applied to it, if any."""
        return (
            self._table.read()
            .where(~col("deleted"))
            .select(*FARM_COLUMNS, col("change_id").alias("last_change_id"))
        )


class RestatedMetrics(KeyedTable):
    """Stored daily metrics, restated for all dates to reflect register changes."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(
            spark,
            f"{folder}/restated_metrics",
            DAILY_METRICS_SCHEMA,
            SENSOR_DAY,
            day="date",
        )

    def create(self, daily: DataFrame) -> None:
        """Initialise from `daily`. If already initialised, only warn when reading counts differ."""
        if not self.batches():
            self.upsert(0, daily)
            return
        input_count, stored_count = (
            df.agg(sum_or_zero("reading_value_count")).first()[0]
            for df in (daily, self.read(1))
        )
        if input_count != stored_count:
            logger.warning(
                "The metrics to restate were begun with %d readings, not %d",
                stored_count,
                input_count,
            )

    def restate(self, readings: DataFrame, farms: DataFrame) -> DataFrame:
        """Update the table to match a new register and return the changed rows.

        Relabelled and deleted farms are updated from their stored rows. Cleaned readings are
        aggregated only for farms that have no rows yet.
        """
        batch_id, stored = self.next_batch(), self.read()
        changed_farms = checkpoint(
            diff_snapshots(
                get_labelled_farms(stored).distinct(),
                get_labelled_farms(farms),
                ["farm_id"],
            )
        )
        new_farms = changed_farms.where(col("change_type") == INSERT)
        new_farm_readings = lookup(
            readings, new_farms.select("farm_id"), ["farm_id"], "left_semi"
        )
        inserts = daily_metrics(new_farm_readings, new_farms).withColumn(
            "change_type", lit(INSERT)
        )
        updates_and_deletes = stored.drop(*FARM_LABELS).join(changed_farms, "farm_id")
        self.merge(batch_id, union_all([inserts, updates_and_deletes]))
        return self.changes(batch_id)
