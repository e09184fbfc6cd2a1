"""Sinks for the clean reading stream: latest readings, regional windows and anomaly flags."""

from __future__ import annotations

import operator
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    min_by,
    sqrt,
    struct,
    try_divide,
    when,
    window,
    zeroifnull,
)

from furrow.functions import moments
from furrow.functions.numbers import is_below, nan_to_null
from furrow.functions.times import arrival_delay
from furrow.operators.cleaning import filter_identified_sensors, filter_finite_values
from furrow.operators.daily import filter_sensor_types
from furrow.operators.ordered import OrderedGroups
from furrow.operators.relational import lookup
from furrow.rules import SOIL_MOISTURE, DEFAULT_ALERT_RULES, AlertRules
from furrow.schemas import READINGS_SCHEMA, SENSOR
from furrow.session import materialise
from furrow.sources.stored import AppendTable, KeyedTable
from furrow.streaming.rule_log import RuleLog


class LatestReadings:
    """Maintains each sensor's reading count and latest reading by event time."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        schema = (
            "farm_id string, sensor_type string, readings bigint, "
            "latest struct<reading_ts:timestamp_ntz, src_row:bigint, reading_value:double>"
        )
        self.table = KeyedTable(spark, f"{folder}/latest_readings", schema, SENSOR)

    def apply(self, batch_id: int, readings_df: DataFrame) -> None:
        """Merge a batch into the table. A late reading never replaces a newer one."""
        sensor_stats_df = (
            filter_identified_sensors(readings_df)
            .groupBy(*SENSOR)
            .agg(
                count("*").alias("readings"),
                F.max(struct("reading_ts", "src_row", "reading_value")).alias("latest"),
            )
        )
        self.table.accumulate(
            batch_id, sensor_stats_df, {"readings": operator.add, "latest": greatest}
        )

    def next_batch(self) -> int:
        """Return the ID of the next batch to apply."""
        return self.table.next_batch()

    def read(self) -> DataFrame:
        """Return one row per farm and sensor type."""
        return self.table.read().select(
            *SENSOR,
            "latest.src_row",
            "latest.reading_ts",
            "latest.reading_value",
            "readings",
        )


class RegionWindows:
    """Aggregates soil moisture per region over sliding event-time windows.

    Lateness is evaluated per row from its event and arrival times. A watermark would make the
    result depend on batch boundaries, and a single future-dated reading would advance it.
    Readings that are future-dated or delayed beyond `max_delay` are quarantined in `set_aside`.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        farms: DataFrame,
        rules: AlertRules = DEFAULT_ALERT_RULES,
        *,
        length: str = "24 hours",
        slide: str = "6 hours",
        max_delay: timedelta = timedelta(hours=48),
    ) -> None:
        self._regions = farms.select("farm_id", "region").dropna()
        self._rule_log = RuleLog(spark, f"{folder}/window_rules")
        self._rules = rules
        self._window = window("reading_ts", length, slide)
        self._max_delay = max_delay
        schema = (
            "region string, window_start timestamp_ntz, readings bigint, low_readings bigint, "
            "avg_moisture double, total double"
        )
        self.table = KeyedTable(
            spark, f"{folder}/region_windows", schema, ["region", "window_start"]
        )
        self.set_aside = AppendTable(
            spark,
            f"{folder}/untimely_readings",
            f"src_row bigint, {READINGS_SCHEMA}, received_at timestamp_ntz, region string, reason string",
        )

    def adopt_rules(self) -> None:
        """Reject changes to the low threshold, since the stored counts depend on it."""
        self._rule_log.hold_to(AlertRules(self._rules.low_threshold))

    def apply(self, batch_id: int, readings_df: DataFrame) -> None:
        """Merge a batch into the affected window aggregates."""
        value = col("reading_value")
        delay = arrival_delay()
        quarantine_reason = when(delay < lit(timedelta(0)), "future_dated").when(
            delay > lit(self._max_delay), "too_late"
        )
        soil_df = filter_finite_values(
            filter_sensor_types(readings_df, SOIL_MOISTURE)
        ).withColumn("reason", quarantine_reason)
        enriched_df = lookup(soil_df, self._regions, ["farm_id"], "inner")
        self.set_aside.append(batch_id, enriched_df.where(col("reason").isNotNull()))

        windows_df = (
            enriched_df.where(col("reason").isNull())
            .groupBy("region", self._window)
            .agg(
                count("*").alias("readings"),
                count_if(is_below(value, self._rules.low_threshold)).alias(
                    "low_readings"
                ),
                F.sum(value).alias("total"),
            )
            .withColumn("window_start", col("window.start"))
        )
        self.table.accumulate(
            batch_id,
            windows_df,
            dict.fromkeys(["readings", "low_readings", "total"], operator.add),
            derive={"avg_moisture": col("total") / col("readings")},
        )

    def next_batch(self) -> int:
        """Return the ID of the next batch to apply."""
        return self.table.next_batch()

    def read(self) -> DataFrame:
        """Return one row per region and non-empty window, including windows that are still open."""
        return self.table.read().drop("total")


class AnomalyFlags:
    """Flags outliers by z-score against all earlier readings from the same sensor, in file order.

    Each reading is scored against the stored statistics merged with those of the batch's preceding
    rows, so results are independent of batch boundaries and later rows never change a flag.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        min_history: int = 30,
        limit: float = 3.0,
    ) -> None:
        self._min_history = min_history
        self._limit = limit
        self.statistics = KeyedTable(
            spark,
            f"{folder}/running_statistics",
            f"farm_id string, sensor_type string, moments {moments.MOMENTS_TYPE}",
            SENSOR,
        )
        self.flags = AppendTable(
            spark,
            f"{folder}/anomaly_flags",
            "src_row bigint, farm_id string, sensor_type string, reading_ts timestamp_ntz, "
            "reading_value double, history_count bigint, z_score double",
        )

    def apply(self, batch_id: int, readings_df: DataFrame) -> None:
        """Flag a batch's anomalies, then update the running statistics, anomalies included."""
        value = col("reading_value")
        finite_df = filter_finite_values(filter_identified_sensors(readings_df))
        batch_moments = moments.aggregate_moments(value)
        first_value = min_by(value, "src_row")
        sensor_stats_df = materialise(
            finite_df.groupBy(*SENSOR).agg(
                batch_moments.alias("moments"), first_value.alias("first")
            )
        )
        joined_df = lookup(
            finite_df.select("src_row", *SENSOR, "reading_ts", value),
            self._starting_points(batch_id, sensor_stats_df),
            SENSOR,
        )
        offset = value - col("origin")
        ordered_groups = OrderedGroups.of(joined_df, SENSOR, ["src_row"]).with_totals(
            before={"earlier": lit(1), "offsets": offset, "squares": offset * offset}
        )
        n = col("stored_count") + col("earlier")
        mean_offset = try_divide(col("offsets"), n)
        m2 = col("stored_squares") + col("squares") - col("offsets") * mean_offset
        z_score = nan_to_null(
            try_divide(offset - mean_offset, sqrt(try_divide(m2, n - 1)))
        )
        scored_df = ordered_groups.rows.withColumns(
            {"history_count": n, "z_score": z_score}
        )
        is_anomaly = (n >= self._min_history) & (F.abs("z_score") > self._limit)
        self.flags.append(batch_id, scored_df.where(is_anomaly))
        self.statistics.accumulate(
            batch_id, sensor_stats_df.drop("first"), {"moments": moments.merge}
        )

    def next_batch(self) -> int:
        """Return the ID of the next batch to apply."""
        return self.statistics.next_batch()

    def read(self) -> DataFrame:
        """Return all readings flagged so far."""
        return self.flags.read()

    def _starting_points(self, batch_id: int, sensor_stats_df: DataFrame) -> DataFrame:
        """Return each sensor's stored count and sum of squared deviations from an `origin`.

        The origin lies within the range of the sensor's values, so the shifted sums stay small and
        numerically stable, and are exactly zero while all values are equal.
        """
        stored_moments = col("moments")
        has_variance = moments.has_variance(stored_moments)
        return lookup(
            sensor_stats_df.drop("moments"),
            self.statistics.read(before=batch_id),
            SENSOR,
        ).select(
            *SENSOR,
            coalesce(
                when(has_variance, stored_moments["mean"]),
                stored_moments["low"],
                "first",
            ).alias("origin"),
            zeroifnull(stored_moments["n"]).alias("stored_count"),
            when(has_variance, stored_moments["m2"])
            .otherwise(0.0)
            .alias("stored_squares"),
        )
