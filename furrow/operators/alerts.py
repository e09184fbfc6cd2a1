"""Detect runs of consecutive low-moisture days and generate alerts from them.

All functions operate on the daily soil moisture table. Their windows and aggregations reuse a
single shuffle by farm.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    lead,
    lit,
    max_by,
    row_number,
    when,
)

from furrow.functions.numbers import (
    exact_mean,
    is_below,
    round_to_hundredths,
    sum_or_zero,
)
from furrow.rules import CRITICAL, DEFAULT_ALERT_RULES, WARNING, AlertRules
from furrow.schemas import ALERT_COLUMNS, FARM_LABELS


def is_low(threshold: Column | float) -> Column:
    """Check whether the rounded daily mean is strictly below the threshold; null is not low."""
    return is_below(col("reading_value_mean"), threshold)


def severity(mean_moisture: Column, critical_threshold: Column | float) -> Column:
    """Return a run's severity based on its unrounded mean moisture."""
    return when(is_below(mean_moisture, critical_threshold), CRITICAL).otherwise(
        WARNING
    )


def assign_run_ids(
    daily_soil: DataFrame, threshold: Column | float, scenario: Sequence[str] = ()
) -> DataFrame:
    """Add `gap_days` since the farm's previous low day, and assign a `run_id` to each low day.

    A run is a maximal sequence of consecutive low calendar days, so a day without data ends it.
    The `scenario` columns are additional partition keys that define independent series.
    """
    date_window = Window.partitionBy("farm_id", *scenario).orderBy("date")
    is_low_day = is_low(threshold)
    previous_low_date = F.max(when(is_low_day, col("date"))).over(
        date_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    run_number = count_if(is_low_day & ~col("gap_days").eqNullSafe(1)).over(
        date_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    with_gaps = daily_soil.withColumn("gap_days", datediff("date", previous_low_date))
    return with_gaps.withColumn("run_id", when(is_low_day, run_number))


def summarise_runs(
    days_with_run_ids: DataFrame, *aggregates: Column, scenario: Sequence[str] = ()
) -> DataFrame:
    """Aggregate the output of `assign_run_ids` to one row per run.

    Each row has the run's date range, length, `mean_moisture` and any additional `aggregates`.
    """
    return (
        days_with_run_ids.where(col("run_id").isNotNull())
        .groupBy("farm_id", *scenario, "run_id", *FARM_LABELS)
        .agg(
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            count("*").alias("consecutive_days"),
            exact_mean(col("reading_value_mean")).alias("mean_moisture"),
            *aggregates,
        )
    )


def find_low_runs(
    daily_soil: DataFrame, threshold: Column | float, scenario: Sequence[str] = ()
) -> DataFrame:
    """Return low-moisture runs of any length, filtering to low days before the shuffle."""
    days_with_run_ids = assign_run_ids(
        daily_soil.where(is_low(threshold)), threshold, scenario
    )
    return summarise_runs(days_with_run_ids, scenario=scenario)


def grade_runs(
    runs: DataFrame, min_days: Column | int, critical_threshold: Column | float
) -> DataFrame:
    """Filter to runs of at least `min_days` and add `severity` and rounded `avg_moisture`."""
    mean = col("mean_moisture")
    return runs.where(col("consecutive_days") >= min_days).withColumns(
        {
            "avg_moisture": round_to_hundredths(mean),
            "severity": severity(mean, critical_threshold),
        }
    )


def low_moisture_alerts(
    daily_soil: DataFrame, rules: AlertRules = DEFAULT_ALERT_RULES
) -> DataFrame:
    """Return one alert with its severity per run of at least `min_days`, including open runs."""
    runs = find_low_runs(daily_soil, rules.low_threshold)
    return grade_runs(runs, rules.min_days, rules.critical_threshold).select(
        *ALERT_COLUMNS
    )


def low_moisture_days(
    daily_soil: DataFrame, rules: AlertRules = DEFAULT_ALERT_RULES
) -> DataFrame:
    """Return each low day with its per-farm row number (`position`), `gap_days` and `run_id`."""
    low_days = daily_soil.where(is_low(rules.low_threshold))
    position = row_number().over(Window.partitionBy("farm_id").orderBy("date"))
    return assign_run_ids(low_days, rules.low_threshold).select(
        "farm_id",
        "date",
        "reading_value_mean",
        position.cast("bigint").alias("position"),
        "gap_days",
        "run_id",
    )


def dry_spells(
    daily_soil: DataFrame, rules: AlertRules = DEFAULT_ALERT_RULES
) -> DataFrame:
    """Return every run with its `ending` status and whether it `qualifies` as an alert.

    The status is 'recovered' if the next day has data, 'no_data' if data resumes only after a gap,
    and 'open' if there is no later data.
    """
    next_date = lead("date").over(Window.partitionBy("farm_id").orderBy("date"))
    days_with_run_ids = assign_run_ids(
        daily_soil.withColumn("next_day", next_date), rules.low_threshold
    )
    runs = summarise_runs(
        days_with_run_ids, max_by("next_day", "date").alias("next_day")
    )
    gap_days = datediff("next_day", "end_date")
    end_status = (
        when(gap_days == 1, "recovered").when(gap_days > 1, "no_data").otherwise("open")
    )
    return runs.select(
        "farm_id",
        "run_id",
        "start_date",
        "end_date",
        "consecutive_days",
        "mean_moisture",
        (col("consecutive_days") >= rules.min_days).alias("qualifies"),
        end_status.alias("ending"),
    )


def farm_dryness(
    daily_soil: DataFrame, rules: AlertRules = DEFAULT_ALERT_RULES
) -> DataFrame:
    """Summarise observed days, low days, longest run and alert count for each farm with soil data.

    A farm is a `candidate` if it has enough low days for an alert, consecutive or not.
    """
    run_length = when(col("run_id").isNotNull(), col("days"))
    return (
        assign_run_ids(daily_soil, rules.low_threshold)
        .groupBy("farm_id", *FARM_LABELS, "run_id")
        .agg(count("*").alias("days"))
        .groupBy("farm_id", *FARM_LABELS)
        .agg(
            F.sum("days").alias("observed_days"),
            sum_or_zero(run_length).alias("low_days"),
            (sum_or_zero(run_length) >= rules.min_days).alias("candidate"),
            coalesce(F.max(run_length), lit(0)).alias("longest_run"),
            count_if(run_length >= rules.min_days).alias("alerts"),
        )
    )
