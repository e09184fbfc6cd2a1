"""Incrementally maintained alert table with a change data feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    date_add,
    date_from_unix_date,
    date_sub,
    explode,
    lit,
    sequence,
    struct,
    unix_date,
)

from furrow.functions.times import day_of
from furrow.operators.alerts import low_moisture_alerts
from furrow.operators.cleaning import deduplicate_readings, is_usable, parse_readings
from furrow.operators.daily import daily_metrics, filter_sensor_types
from furrow.operators.relational import (
    DELETE,
    UPSERT,
    diff_snapshots,
    lookup,
    union_all,
)
from furrow.rules import (
    SOIL_MOISTURE,
    DEFAULT_ALERT_RULES,
    DEFAULT_CLEANING_RULES,
    AlertRules,
    CleaningRules,
)
from furrow.schemas import (
    ALERT_KEY,
    ALERTS_SCHEMA,
    DAILY_METRICS_SCHEMA,
    FARM_DAY,
    FARM_LABELS,
    READING_COLUMNS,
    READINGS_SCHEMA,
)
from furrow.session import materialise
from furrow.sources.stored import AppendTable, KeyedTable

ALERT_INPUTS = (*FARM_DAY, *FARM_LABELS, "reading_value_mean")

_SOURCE_READING_SCHEMA = f"src_row bigint, {READINGS_SCHEMA}"


class AlertTable(KeyedTable):
    """Table of current alerts. `changes(batch)` returns a batch's inserts, updates and deletes."""

    def __init__(
        self, spark: SparkSession, folder: str, rules: AlertRules = DEFAULT_ALERT_RULES
    ) -> None:
        super().__init__(spark, f"{folder}/alerts", ALERTS_SCHEMA, ALERT_KEY)
        self._rules = rules

    def days_around(self, changed_days: DataFrame, before: int) -> DataFrame:
        """Return the farm-days that a run overlapping or adjacent to `changed_days` could cover.

        Such a low-moisture run consists of changed days and adjacent existing runs, each of which
        is either a stored alert or shorter than `min_days`.
        """
        margin_days = max(self._rules.min_days - 1, 0)
        padded_ranges = changed_days.select(
            "farm_id", date_sub("date", margin_days), date_add("date", margin_days)
        )
        date_ranges = (
            self._stored_beside(changed_days, before)
            .select(*ALERT_KEY, "end_date")
            .union(padded_ranges)
        )
        epoch_day = explode(
            sequence(unix_date("start_date"), unix_date("end_date"))
        ).alias("day")
        farm_days = date_ranges.select("farm_id", epoch_day).distinct()
        return materialise(
            farm_days.select("farm_id", date_from_unix_date("day").alias("date"))
        )

    def refresh(
        self, batch_id: int, changed_days: DataFrame, soil_days: DataFrame
    ) -> None:
        """Update the alerts affected by `changed_days`. `soil_days` must cover their `days_around`."""
        recomputed = _find_affected_alerts(
            low_moisture_alerts(soil_days, self._rules), changed_days
        )
        self.merge(
            batch_id,
            diff_snapshots(
                self._stored_beside(changed_days, batch_id), recomputed, ALERT_KEY
            ),
        )

    def restate(self, batch_id: int, soil_days: DataFrame) -> None:
        """Recompute all alerts from `soil_days` and merge the differences (full refresh)."""
        recomputed = low_moisture_alerts(soil_days, self._rules)
        self.merge(batch_id, diff_snapshots(self.read(batch_id), recomputed, ALERT_KEY))

    def follow(self, batch_id: int, soil_table: KeyedTable) -> None:
        """Update the alerts from the daily soil table's changes in the same batch."""
        if batch_id in self.batches():
            return
        if soil_table.batches()[0] == batch_id:
            self.restate(batch_id, soil_table.read(batch_id + 1))
            return
        changed_days = soil_table.changes(batch_id).select(*FARM_DAY)
        days_to_read = self.days_around(changed_days, batch_id)
        self.refresh(
            batch_id,
            changed_days,
            soil_table.read(batch_id + 1, days_to_read, ALERT_INPUTS),
        )

    def _stored_beside(self, changed_days: DataFrame, before: int) -> DataFrame:
        return _find_affected_alerts(
            self.read(before, matching=changed_days.select("farm_id")), changed_days
        )


def _find_affected_alerts(alerts: DataFrame, changed_days: DataFrame) -> DataFrame:
    """Return the alerts that overlap or are adjacent to any of their farm's `changed_days`."""
    is_affected = col("date").between(
        date_sub("start_date", 1), date_add("end_date", 1)
    )
    renamed_days = changed_days.withColumnRenamed("farm_id", "touched_farm")
    return alerts.join(
        renamed_days, (col("farm_id") == col("touched_farm")) & is_affected, "left_semi"
    )


class AlertLoader:
    """Merges numbered loads of raw readings into an `AlertTable`; cost scales with the load size.

    Only farm-days with inserted or deleted soil readings are re-aggregated. The alerts always
    match a full batch run over all loads: deduplication keeps the first record in file order,
    so a late-arriving duplicate can supersede the stored record.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        farms: DataFrame,
        rules: AlertRules = DEFAULT_ALERT_RULES,
        cleaning: CleaningRules = DEFAULT_CLEANING_RULES,
    ) -> None:
        self._farms = farms
        self._cleaning = cleaning
        dedup_schema = (
            f"{_SOURCE_READING_SCHEMA}, displaced struct<{_SOURCE_READING_SCHEMA}>"
        )
        self._copies = AppendTable(spark, f"{folder}/counted_copies", dedup_schema)
        readings_schema = f"{_SOURCE_READING_SCHEMA}, date date"
        keys = [*FARM_DAY, "src_row"]
        self._readings = KeyedTable(
            spark, f"{folder}/soil_readings", readings_schema, keys, day="date"
        )
        self.soil = KeyedTable(
            spark, f"{folder}/soil_days", DAILY_METRICS_SCHEMA, FARM_DAY, day="date"
        )
        self.alerts = AlertTable(spark, folder, rules)

    def load(self, batch_id: int, raw_readings: DataFrame) -> DataFrame:
        """Apply a load idempotently and return the resulting alert changes."""
        if batch_id not in self.alerts.batches():
            self.alerts.require_in_order(batch_id, started=self._copies.batches())
            self._copies.append(
                batch_id, self._new_first_copies(batch_id, raw_readings)
            )
            self._readings.merge(batch_id, self._soil_changes(batch_id))
            changed_days = materialise(
                self._readings.changes(batch_id).select(*FARM_DAY).distinct()
            )
            columns = [name for name in READING_COLUMNS if name != "reading_id"]
            soil_days = daily_metrics(
                self._readings.read(batch_id + 1, changed_days, columns), self._farms
            )
            self.soil.merge(
                batch_id,
                diff_snapshots(
                    self.soil.read(batch_id, changed_days), soil_days, FARM_DAY
                ),
            )
            self.alerts.follow(batch_id, self.soil)
        return self.alerts.changes(batch_id)

    def _new_first_copies(self, batch_id: int, raw_readings: DataFrame) -> DataFrame:
        """Deduplicate the load against stored rows by `src_row`; `displaced` is the superseded row."""
        parsed = parse_readings(
            raw_readings.select("src_row", *READING_COLUMNS), self._cleaning
        )
        unique, possible_duplicates = self._copies.split_off_contested(
            batch_id, parsed, ["reading_id"]
        )
        stored = self._copies.read(
            before=batch_id, matching=possible_duplicates.select("reading_id")
        )
        existing = deduplicate_readings(materialise(stored.drop("displaced")))
        existing = existing.select("reading_id", struct("*").alias("displaced"))
        upserts = lookup(
            deduplicate_readings(possible_duplicates), existing, ["reading_id"]
        ).where("displaced IS NULL OR src_row < displaced.src_row")
        return union_all([unique, upserts])

    def _soil_changes(self, batch_id: int) -> DataFrame:
        batch_readings = self._copies.read_batches([batch_id])
        upserts = batch_readings.drop("displaced").withColumn(
            "change_type", lit(UPSERT)
        )
        deletes = batch_readings.select("displaced.*", lit(DELETE))
        changes = filter_sensor_types(
            upserts.union(deletes).where(is_usable()), SOIL_MOISTURE
        )
        return changes.withColumn("date", day_of("reading_ts"))
