"""Sinks for the clean reading stream that maintain alerts and publish change notices."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit

from furrow.functions.numbers import EXACT_SUM_TYPE, exact_sum, sum_exact_sums
from furrow.functions.times import day_of
from furrow.operators.alert_history import alert_notices
from furrow.operators.daily import daily_mean, get_labelled_farms, filter_sensor_types
from furrow.operators.relational import filter_matching_days, union_all
from furrow.plans.alert_table import ALERT_INPUTS, AlertTable
from furrow.plans.daily_table import DailyTable
from furrow.rules import SOIL_MOISTURE, DEFAULT_ALERT_RULES, AlertRules
from furrow.schemas import FARM_DAY
from furrow.session import materialise
from furrow.sources.stored import AppendTable
from furrow.streaming.rule_log import RuleLog, RuleVersion


class LiveAlerts:
    """Maintains current alerts. Late readings may extend, merge, split, reclassify or retract them.

    Each rule version has its own table. When the stream restarts with different rules, the existing
    table is frozen for auditing and a new one is computed from the stored daily means, which are
    independent of the rules. Reads never change the active rules.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        farms: DataFrame,
        rules: AlertRules = DEFAULT_ALERT_RULES,
    ) -> None:
        self._spark = spark
        self._folder = folder
        self._rules = rules
        self._soil = DailyTable(spark, f"{folder}/alert_inputs", farms)
        self._fed: AlertTable | None = None
        self.rule_log = RuleLog(spark, f"{folder}/alert_rules")

    @property
    def alerts(self) -> AlertTable:
        """The alert table for the latest rule version."""
        return self._table_of(max(self.rule_log.numbers(), default=1))

    def adopt_rules(self) -> None:
        """Activate the configured rules, creating a new version if they differ from the latest."""
        version = self.rule_log.current() or self.rule_log.add(self._rules)
        table = self._restated(version)
        if version.rules != self._rules:
            table = self._restated(self.rule_log.add(self._rules, table.next_batch()))
        self._fed = table

    def apply(self, batch_id: int, readings_df: DataFrame) -> None:
        """Update the affected daily aggregates, then the alerts on or adjacent to those days."""
        if self._fed is None:
            self.adopt_rules()
        self._soil.apply(batch_id, filter_sensor_types(readings_df, SOIL_MOISTURE))
        self._fed.follow(batch_id, self._soil.table)

    def next_batch(self) -> int:
        """Return the ID of the next batch to apply."""
        return (self._fed or self.alerts).next_batch()

    def read(self) -> DataFrame:
        """Return the alerts for all readings so far under the latest rules."""
        return self.alerts.read()

    def read_versions(self) -> DataFrame:
        """Return alerts for every `rule_version`, with superseded versions in their final state."""
        return union_all(
            self._table_of(version_number)
            .read()
            .select(lit(version_number).alias("rule_version"), "*")
            for version_number in self.rule_log.numbers() or [1]
        )

    def _restated(self, version: RuleVersion) -> AlertTable:
        """Return a version's table, backfilled with alerts from all batches before its first."""
        table = self._table_of(version.number, version.rules)
        if table.next_batch() < version.first_batch:
            daily_soil_df = self._soil.table.read(
                before=version.first_batch, columns=ALERT_INPUTS
            )
            table.restate(version.first_batch - 1, daily_soil_df)
        return table

    def _table_of(
        self, version_number: int, rules: AlertRules | None = None
    ) -> AlertTable:
        folder = (
            self._folder
            if version_number == 1
            else f"{self._folder}/rule_version_{version_number}"
        )
        return AlertTable(self._spark, folder, rules or self._rules)


class AlertNotices:
    """An append-only log of the alert changes caused by each day's arrivals.

    The stream must be in arrival order. A day is closed, and its notices are written, once a
    reading arrives on a later day or `close_through` is called. Each log batch uses the last day
    it closes as its ID, so no day's notices can be published twice. Late readings for a closed
    day count towards the next open day.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        farms: DataFrame,
        rules: AlertRules = DEFAULT_ALERT_RULES,
    ) -> None:
        self._farms = farms
        self._rules = rules
        self._rule_log = RuleLog(spark, f"{folder}/notice_rules")
        self._announced = AlertTable(spark, f"{folder}/announced", rules)
        self._arrivals = AppendTable(
            spark,
            f"{folder}/soil_arrivals",
            "farm_id string, date date, arrival_date date, "
            f"total {EXACT_SUM_TYPE}, readings bigint",
        )
        self.log = AppendTable(
            spark,
            f"{folder}/alert_notices",
            "farm_id string, start_date date, notice_date date, notice string, end_date date, "
            "severity string",
        )

    def adopt_rules(self) -> None:
        """Refuse other rules than the first, since a notice that was sent cannot be restated."""
        self._rule_log.hold_to(self._rules)

    def apply(self, batch_id: int, readings_df: DataFrame) -> None:
        """Store a batch's soil moisture aggregates and close all days before its latest arrival."""
        first_open_day = _date_literal(self.closed_through() + timedelta(days=1))
        arrivals_df = (
            filter_sensor_types(readings_df, SOIL_MOISTURE)
            .groupBy(
                "farm_id",
                day_of("reading_ts").alias("date"),
                greatest(day_of("received_at"), first_open_day).alias("arrival_date"),
            )
            .agg(
                exact_sum(col("reading_value")).alias("total"),
                count("*").alias("readings"),
            )
        )
        self._arrivals.append(batch_id, arrivals_df.sortWithinPartitions("date"))
        max_arrival_date = readings_df.agg(F.max(day_of("received_at"))).first()[0]
        if max_arrival_date is not None:
            self.close_through(max_arrival_date - timedelta(days=1))

    def next_batch(self) -> int:
        """Return the ID of the next batch to apply."""
        return self._arrivals.next_batch()

    def closed_through(self) -> date:
        """Return the last closed day, or `date.min` if there is none."""
        return date.fromordinal(max(self.log.batches(), default=1))

    def close_through(self, day: date) -> None:
        """Write notices for all open days up to and including `day`.

        Only the farm-days affected by those arrivals, and the adjacent runs, are reprocessed.
        """
        if day <= (last_closed_day := self.closed_through()):
            return
        cutoff_date = _date_literal(last_closed_day)
        arrival_date = col("arrival_date")
        received_df = self._arrivals.read().where(arrival_date <= _date_literal(day))
        if self.log.batches():
            affected_days_df = materialise(
                received_df.where(arrival_date > cutoff_date)
                .select(*FARM_DAY)
                .distinct()
            )
            nearby_days_df = self._announced.days_around(
                affected_days_df, before=last_closed_day.toordinal() + 1
            )
            input_df = materialise(
                filter_matching_days(nearby_days_df, received_df).join(
                    nearby_days_df, list(FARM_DAY), "left_semi"
                )
            )
            self._announced.refresh(
                day.toordinal(), affected_days_df, self._soil_days(input_df)
            )
        else:
            # The first close affects all received data, so no lookup is needed.
            input_df = received_df
            self._announced.restate(day.toordinal(), self._soil_days(input_df))

        # Collapse the closed days into a single baseline to compare the first open day against.
        arrivals_df = input_df.withColumn(
            "arrival_date", greatest(arrival_date, cutoff_date)
        )
        notices_df = alert_notices(arrivals_df, self._farms, self._rules)
        self.log.append(
            day.toordinal(), notices_df.where(col("notice_date") > cutoff_date)
        )

    def close_all(self) -> None:
        """Close all remaining days, including the last. Call this once the stream has ended."""
        max_arrival_date = self._arrivals.read().agg(F.max("arrival_date")).first()[0]
        if max_arrival_date is not None:
            self.close_through(max_arrival_date)

    def read(self) -> DataFrame:
        """Return all notices published so far."""
        return self.log.read()

    def _soil_days(self, arrivals_df: DataFrame) -> DataFrame:
        mean = daily_mean(sum_exact_sums(col("total")), F.sum("readings"))
        daily_soil_df = arrivals_df.groupBy(*FARM_DAY).agg(
            mean.alias("reading_value_mean")
        )
        return daily_soil_df.join(get_labelled_farms(self._farms), "farm_id")


def _date_literal(day: date) -> Column:
    return lit(day.isoformat()).cast("date")
