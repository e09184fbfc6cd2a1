"""Evaluate alerts under configured rule sets, threshold sweeps and alternative data cleaning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    when,
)

from furrow.functions.numbers import exact_mean, round_to_hundredths
from furrow.operators.alerts import grade_runs, low_moisture_alerts, find_low_runs
from furrow.operators.audits import with_limit_violation
from furrow.operators.daily import filter_sensor_types, summarise_days, join_farm_labels
from furrow.operators.relational import diff_snapshots, last_per_key
from furrow.operators.trends import fill_moisture_gaps
from furrow.rules import CRITICAL, SOIL_MOISTURE, DEFAULT_ALERT_RULES, AlertRules
from furrow.schemas import ALERT_COLUMNS, ALERT_KEY, FARM_LABELS
from furrow.session import checkpoint, materialise


def resolve_rules_by_crop(farms: DataFrame, alert_rules: DataFrame) -> DataFrame:
    """Return the effective rule in each rule set for each crop in `farms`.

    A crop-specific rule overrides the set's default (null `crop_type`), and a later rule supersedes
    an earlier one. A crop with no specific or default rule is omitted from that set.
    """
    latest_rules = last_per_key(alert_rules, ["rule_set", "crop_type"], ["rule_id"])
    crop_join_key = explode(array("crop_type", lit(None))).alias("wanted")
    candidates = (
        farms.select("crop_type")
        .dropna()
        .distinct()
        .select("crop_type", crop_join_key)
        .join(
            latest_rules.withColumnRenamed("crop_type", "rule_crop"),
            col("wanted").eqNullSafe(col("rule_crop")),
        )
        .withColumn("is_own", col("rule_crop").isNotNull())
    )
    return last_per_key(candidates, ["rule_set", "crop_type"], ["is_own"]).select(
        *alert_rules.columns
    )


def alerts_by_rule_set(
    daily_soil: DataFrame, farms: DataFrame, alert_rules: DataFrame
) -> DataFrame:
    """Return the alerts for every rule set, each with the `rule_id` that triggered it."""
    days_with_rules = daily_soil.join(
        materialise(resolve_rules_by_crop(farms, alert_rules)), "crop_type"
    )
    scenario_cols = ["rule_set", "rule_id", "min_days", "critical_threshold"]
    runs = find_low_runs(days_with_rules, col("low_threshold"), scenario_cols)
    alerts = grade_runs(runs, col("min_days"), col("critical_threshold"))
    return alerts.select("rule_set", "rule_id", *ALERT_COLUMNS)


def threshold_sweep(
    daily_soil: DataFrame,
    low_thresholds: Sequence[float] = (20, 25, 30, 35, 40),
    min_days_values: Sequence[int] = (2, 3, 5, 7),
    critical_threshold: float = DEFAULT_ALERT_RULES.critical_threshold,
) -> DataFrame:
    """Return alert totals for each (`low_threshold`, `min_days`) pair, including zero totals.

    Runs are computed once per threshold, since `min_days` only filters them by length.
    """
    param_cols = ["low_threshold", "min_days"]
    days_with_thresholds = daily_soil.withColumn(
        "low_threshold", _explode_distinct_values(low_thresholds)
    )
    runs = find_low_runs(days_with_thresholds, col("low_threshold"), ["low_threshold"])
    alerts = grade_runs(
        runs.withColumn("min_days", _explode_distinct_values(min_days_values)),
        col("min_days"),
        critical_threshold,
    )
    totals = alerts.groupBy(*param_cols).agg(
        count("*").alias("alerts"),
        count_if(col("severity") == CRITICAL).alias("critical_alerts"),
        count_distinct("farm_id").alias("farms_with_alerts"),
        F.sum("consecutive_days").alias("alert_days"),
    )
    param_grid = (
        daily_soil.sparkSession.range(1, numPartitions=1)
        .select(_explode_distinct_values(low_thresholds).alias("low_threshold"))
        .withColumn("min_days", _explode_distinct_values(min_days_values))
    )
    return param_grid.join(totals, param_cols, "left").fillna(0)


def alerts_across_gaps(
    daily_soil: DataFrame,
    rules: AlertRules = DEFAULT_ALERT_RULES,
    max_missing_days: int = 3,
) -> DataFrame:
    """Diff the alerts before and after filling short data gaps that would otherwise end a run.

    An 'insert' is an alert missed because of an outage, an 'update' is one truncated by an outage,
    and a 'delete' is one that merges into an earlier alert.
    """
    observed_days = checkpoint(
        daily_soil.select("farm_id", "date", *FARM_LABELS, "reading_value_mean")
    )
    imputed_days = (
        fill_moisture_gaps(observed_days, max_missing_days, carried=FARM_LABELS)
        .where("filled")
        .select(
            "farm_id", "date", *FARM_LABELS, col("moisture").alias("reading_value_mean")
        )
        .join(observed_days, ["farm_id", "date"], "left_anti")
        .withColumn(
            "reading_value_mean", round_to_hundredths(col("reading_value_mean"))
        )
    )
    gap_filled_alerts = low_moisture_alerts(
        observed_days.unionByName(imputed_days), rules
    )
    return diff_snapshots(
        low_moisture_alerts(observed_days, rules), gap_filled_alerts, ALERT_KEY
    )


def alerts_without_impossible_values(
    readings: DataFrame,
    farms: DataFrame,
    limits: DataFrame,
    rules: AlertRules = DEFAULT_ALERT_RULES,
) -> DataFrame:
    """Diff the alerts before and after excluding out-of-range readings from the daily means.

    A single sensor error code can flag a moist day as low (e.g. -99.9) or mask a dry day (e.g. 255).
    """
    value = col("reading_value")
    valid_value = when(col("side").isNull(), value)
    summaries = summarise_days(
        with_limit_violation(filter_sensor_types(readings, SOIL_MOISTURE), limits),
        round_to_hundredths(exact_mean(value)).alias("of_all"),
        round_to_hundredths(exact_mean(valid_value)).alias("of_possible"),
    )
    daily_means = checkpoint(
        join_farm_labels(summaries.drop("total", "moments"), farms)
    )
    original_alerts, corrected_alerts = (
        low_moisture_alerts(
            daily_means.withColumnRenamed(mean_col, "reading_value_mean"), rules
        )
        for mean_col in ("of_all", "of_possible")
    )
    return diff_snapshots(original_alerts, corrected_alerts, ALERT_KEY)


def _explode_distinct_values(values: Sequence[float]) -> Column:
    return explode(lit(sorted(set(values))))
