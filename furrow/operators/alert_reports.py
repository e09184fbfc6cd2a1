"""Reports for triaging and auditing alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    desc,
    explode,
    lit,
    min_by,
    row_number,
    sequence,
    struct,
    when,
)

from furrow.functions.numbers import exact_mean, sum_or_zero
from furrow.functions.times import day_of
from furrow.operators.alerts import (
    grade_runs,
    low_moisture_alerts,
    assign_run_ids,
    severity,
    summarise_runs,
)
from furrow.operators.cleaning import clean_readings_for_types
from furrow.operators.daily import daily_metrics, soil_days_with_temperature
from furrow.operators.ordered import OrderedGroups
from furrow.operators.relational import lookup
from furrow.operators.sieve import BloomFilter
from furrow.rules import (
    CRITICAL,
    SOIL_MOISTURE,
    DEFAULT_ALERT_RULES,
    DEFAULT_CLEANING_RULES,
    WARNING,
    AlertRules,
    CleaningRules,
)
from furrow.schemas import ALERT_KEY, READING_COLUMNS
from furrow.session import ZSTD_OPTIONS, materialise


def alerts_by_region(alerts: DataFrame) -> DataFrame:
    """Count alerts by severity and affected farms per region; `position` ranks by alert count."""
    region_counts = alerts.groupBy("region").agg(
        count("*").alias("alerts"),
        count_if(col("severity") == CRITICAL).alias("critical_alerts"),
        count_if(col("severity") == WARNING).alias("warning_alerts"),
        count_distinct("farm_id").alias("farms_with_alerts"),
    )
    rank_window = Window.orderBy(desc("alerts"), "region")
    return region_counts.withColumn("position", row_number().over(rank_window))


def alert_priority(alerts: DataFrame) -> DataFrame:
    """Add each alert's `priority` rank in its region: critical first, then longest, then driest."""
    sort_keys = {
        "_can_wait": col("severity") != CRITICAL,
        "_shortness": -col("consecutive_days"),
    }
    region_groups = OrderedGroups.of(
        alerts.withColumns(sort_keys),
        ["region"],
        [*sort_keys, "avg_moisture", *ALERT_KEY],
    )
    ranked = region_groups.with_totals(before={"ahead": lit(1)}).rows
    return ranked.select(*alerts.columns, (col("ahead") + 1).alias("priority"))


def area_under_alert(
    daily_soil: DataFrame, farms: DataFrame, rules: AlertRules = DEFAULT_ALERT_RULES
) -> DataFrame:
    """Aggregate reporting farms, and the farms and hectares under alert, by region and day."""
    run_window = Window.partitionBy("farm_id", "run_id")
    in_alert = count("run_id").over(run_window) >= max(rules.min_days, 1)
    run_severity = severity(
        exact_mean(col("reading_value_mean"), run_window), rules.critical_threshold
    )
    area = col("area_hectares")
    return (
        assign_run_ids(daily_soil, rules.low_threshold)
        .withColumn("severity", when(in_alert, run_severity))
        .join(farms.select("farm_id", area), "farm_id")
        .groupBy("region", "date")
        .agg(
            count("*").alias("reporting_farms"),
            count("severity").alias("farms_under_alert"),
            count_if(col("severity") == CRITICAL).alias("critical_farms"),
            sum_or_zero(when(col("severity").isNotNull() & (area > 0), area)).alias(
                "hectares_under_alert"
            ),
        )
    )


def alert_context(
    daily: DataFrame, rules: AlertRules = DEFAULT_ALERT_RULES
) -> DataFrame:
    """Return each alert's driest date, average temperature and days to recovery."""
    mean = col("reading_value_mean")
    lookahead_window = (
        Window.partitionBy("farm_id")
        .orderBy(desc("date"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    recovery_date = F.min(when(mean >= rules.low_threshold, col("date"))).over(
        lookahead_window
    )
    daily_soil = soil_days_with_temperature(daily).withColumn(
        "next_moist_day", recovery_date
    )
    runs = summarise_runs(
        assign_run_ids(daily_soil, rules.low_threshold),
        min_by("date", struct(mean, "date")).alias("driest_date"),
        count("temperature").alias("temperature_days"),
        exact_mean(col("temperature")).alias("avg_temperature"),
        datediff(F.min("next_moist_day"), F.max("date")).alias("days_to_recovery"),
    )
    return grade_runs(runs, rules.min_days, rules.critical_threshold).select(
        *ALERT_KEY,
        "end_date",
        "severity",
        "driest_date",
        "temperature_days",
        "avg_temperature",
        "days_to_recovery",
    )


def alert_source_trace(
    raw_readings: DataFrame,
    farms: DataFrame,
    rules: AlertRules = DEFAULT_ALERT_RULES,
    cleaning_rules: CleaningRules = DEFAULT_CLEANING_RULES,
) -> DataFrame:
    """Trace each alert to its source soil readings, returning both parsed and raw values."""
    raw_cols = {
        "raw_sensor_type": col("sensor_type"),
        "raw_value": col("reading_value"),
        "raw_ts": col("reading_ts"),
    }
    raw = raw_readings.select("src_row", *READING_COLUMNS).withColumns(raw_cols)
    readings = materialise(
        clean_readings_for_types(raw, [SOIL_MOISTURE], cleaning_rules), **ZSTD_OPTIONS
    )
    alert_days = low_moisture_alerts(daily_metrics(readings, farms), rules).select(
        *ALERT_KEY,
        explode(sequence(lit(0), datediff("end_date", "start_date"))).alias("n"),
    )
    alert_date = date_add("start_date", "n").alias("date")
    alert_days = materialise(alert_days.select(*ALERT_KEY, alert_date))
    dated_readings = readings.withColumn("date", day_of("reading_ts"))
    candidates = BloomFilter.of(alert_days, ["farm_id", "date"]).caught(dated_readings)
    # Force a sort-merge join: consecutive dates compress so well that Spark would otherwise
    # broadcast millions of rows.
    return lookup(
        candidates, alert_days.hint("merge"), ["farm_id", "date"], "inner"
    ).select(
        "src_row", *ALERT_KEY, "reading_id", "reading_value", "reading_ts", *raw_cols
    )
