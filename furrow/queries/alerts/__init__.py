"""Low-moisture alerts, their underlying dry spells, and operational reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_json

from furrow.operators import alert_policies, alert_reports, alerts
from furrow.plans.dataset import FarmData, Tables
from furrow.schemas import ALERTS_SCHEMA
from furrow.sources.exports import OutputFolder

_ALERT_JSON_SCHEMA = (
    "farm_id string, start_date string, end_date string, consecutive_days bigint, "
    "avg_moisture double, region string, crop_type string, severity string"
)


def low_moisture_alerts(
    spark: SparkSession, tables: Tables, output: str | None = None
) -> DataFrame:
    """Export alerts for three or more consecutive dry days to CSV and return them with severity."""
    outputs = OutputFolder.given_or_new(spark, output)
    outputs.write_csv("alerts_csv", FarmData.of(spark, tables).alerts)
    return outputs.read_csv("alerts_csv", ALERTS_SCHEMA)


def alerts_json_export(
    spark: SparkSession, tables: Tables, output: str | None = None
) -> DataFrame:
    """Export the alerts as JSON records and return each record's parsed fields and raw text."""
    outputs = OutputFolder.given_or_new(spark, output)
    outputs.write_json("alerts_json", FarmData.of(spark, tables).alerts)
    return (
        outputs.read_lines("alerts_json")
        .withColumn("alert", from_json("value", _ALERT_JSON_SCHEMA))
        .select("alert.*", col("value").alias("json_text"))
    )


def low_moisture_days(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return each low-moisture day with its dry spell and the gap since the farm's last low day."""
    data = FarmData.of(spark, tables)
    return alerts.low_moisture_days(data.soil, data.alert_rules)


def dry_spells(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return every dry spell and how it ended, including those too short to trigger an alert."""
    data = FarmData.of(spark, tables)
    return alerts.dry_spells(data.soil, data.alert_rules)


def farm_dryness(spark: SparkSession, tables: Tables) -> DataFrame:
    """Summarise observed days, low-moisture days, longest dry spell and alert count per farm."""
    data = FarmData.of(spark, tables)
    return alerts.farm_dryness(data.soil, data.alert_rules)


def alerts_by_region(spark: SparkSession, tables: Tables) -> DataFrame:
    """Rank regions by alert count."""
    return alert_reports.alerts_by_region(FarmData.of(spark, tables).alerts)


def alert_priority(spark: SparkSession, tables: Tables) -> DataFrame:
    """Rank alerts by priority within each region."""
    return alert_reports.alert_priority(FarmData.of(spark, tables).alerts)


def alerts_by_rule_set(spark: SparkSession, tables: Tables) -> DataFrame:
    """Compute alerts for every rule set in `alert_rules`, using per-crop thresholds."""
    data = FarmData.of(spark, tables)
    return alert_policies.alerts_by_rule_set(
        data.soil, data.farms, data.table("alert_rules")
    )


def threshold_sweep(spark: SparkSession, tables: Tables) -> DataFrame:
    """Count the alerts that alternative thresholds and minimum durations would trigger."""
    data = FarmData.of(spark, tables)
    return alert_policies.threshold_sweep(
        data.soil, critical_threshold=data.alert_rules.critical_threshold
    )


def alerts_across_gaps(spark: SparkSession, tables: Tables) -> DataFrame:
    """Find alerts that are created, extended or merged by filling gaps of up to three days."""
    data = FarmData.of(spark, tables)
    return alert_policies.alerts_across_gaps(data.soil, data.alert_rules)


def alerts_without_impossible_values(spark: SparkSession, tables: Tables) -> DataFrame:
    """Find alerts that were triggered, suppressed or altered by probe error codes."""
    data = FarmData.of(spark, tables)
    limits = data.table("sensor_limits")
    return alert_policies.alerts_without_impossible_values(
        data.readings, data.farms, limits, data.alert_rules
    )


def area_under_alert(spark: SparkSession, tables: Tables) -> DataFrame:
    """Aggregate the farms and hectares with an active alert per region and day."""
    data = FarmData.of(spark, tables)
    return alert_reports.area_under_alert(data.soil, data.farms, data.alert_rules)


def alert_context(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return each alert's driest day, temperature and soil recovery time."""
    data = FarmData.of(spark, tables)
    return alert_reports.alert_context(data.daily, data.alert_rules)


def alert_source_trace(spark: SparkSession, tables: Tables) -> DataFrame:
    """Trace each alert's lineage to its raw source rows for auditing."""
    data = FarmData.of(spark, tables)
    return alert_reports.alert_source_trace(
        data.raw_readings, data.farms, data.alert_rules, data.cleaning
    )
