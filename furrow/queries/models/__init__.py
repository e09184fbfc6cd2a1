"""Model training and scoring jobs. Supervised models are scored on held-out dates."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from furrow.models import clusters, drift, farm_days, faults, offsets, outlook
from furrow.plans.dataset import FarmData, Tables
from furrow.session import checkpoint
from furrow.sources.exports import OutputFolder
from furrow.sources.folders import exists
from furrow.sources.tables import table_path

SCORE_FROM = date(2023, 6, 1)


def sensor_fault_classifier(
    spark: SparkSession,
    tables: Tables,
    output: str | None = None,
    score_from: date = SCORE_FROM,
) -> DataFrame:
    """Train a fault classifier on technicians' labels and score all later readings."""
    data = FarmData.of(spark, tables)
    outputs = OutputFolder.given_or_new(spark, output)
    labels = data.table("fault_labels")
    return faults.classify_later_readings(data.readings, labels, score_from, outputs)


def moisture_forecast(
    spark: SparkSession,
    tables: Tables,
    output: str | None = None,
    score_from: date = SCORE_FROM,
) -> DataFrame:
    """Train a model and forecast each farm's next-day soil moisture."""
    outputs = OutputFolder.given_or_new(spark, output)
    data = FarmData.of(spark, tables)
    return outlook.forecast_later_days(
        data.soil, score_from, outputs, **_outlook_settings(data)
    )


def alert_risk_model(
    spark: SparkSession,
    tables: Tables,
    output: str | None = None,
    score_from: date = SCORE_FROM,
) -> DataFrame:
    """Train a model and predict the probability of an alert within a week for farms not yet dry."""
    data = FarmData.of(spark, tables)
    outputs = OutputFolder.given_or_new(spark, output)
    return outlook.assess_later_days(
        data.soil, score_from, outputs, **_outlook_settings(data)
    )


def farm_day_anomaly_model(
    spark: SparkSession, tables: Tables, output: str | None = None
) -> DataFrame:
    """Fit a baseline model per region and compute an anomaly score for every farm-day."""
    outputs = OutputFolder.given_or_new(spark, output)
    features = checkpoint(
        farm_days.build_farm_day_features(FarmData.of(spark, tables).daily)
    )
    outputs.write_parquet("farm_day_models", farm_days.fit(features))
    return farm_days.score(features, outputs.read_parquet("farm_day_models"))


def farm_clusters(
    spark: SparkSession, tables: Tables, output: str | None = None
) -> DataFrame:
    """Assign farms to four clusters based on their soil moisture features."""
    data = FarmData.of(spark, tables)
    features = checkpoint(
        clusters.build_farm_features(data.soil, rules=data.alert_rules)
    )
    model = clusters.fit(features)
    model.save(OutputFolder.given_or_new(spark, output))
    return model.assign(features)


def farm_moisture_offsets(spark: SparkSession, tables: Tables) -> DataFrame:
    """Estimate each farm's persistent soil moisture offset relative to its region."""
    return offsets.farm_moisture_offsets(FarmData.of(spark, tables).soil)


def sensor_drift_detection(spark: SparkSession, tables: Tables) -> DataFrame:
    """Detect gradual drift of each farm's soil probe relative to its region, and when it began."""
    return drift.detect_probe_drift(FarmData.of(spark, tables).soil)


def _outlook_settings(data: FarmData) -> dict:
    """Return the alert rules, plus the valid soil moisture range if `sensor_limits` exists."""
    settings = {"rules": data.alert_rules}
    if exists(data.spark, table_path(data.folder, "sensor_limits")):
        settings["possible"] = outlook.get_valid_moisture_range(
            data.table("sensor_limits")
        )
    return settings
