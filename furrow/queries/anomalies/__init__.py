"""Per-sensor baselines and anomaly detection for readings and daily metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from furrow.operators import anomalies, baselines, series
from furrow.plans.dataset import FarmData, Tables


def rolling_zscore_anomalies(spark: SparkSession, tables: Tables) -> DataFrame:
    """Find anomalous readings by z-score against the same sensor's previous week."""
    return anomalies.rolling_zscore_anomalies(FarmData.of(spark, tables).readings)


def peer_outlier_days(spark: SparkSession, tables: Tables) -> DataFrame:
    """Find farm-days that are outliers relative to the rest of their region on that day."""
    return anomalies.peer_outlier_days(FarmData.of(spark, tables).daily)


def stuck_sensors(spark: SparkSession, tables: Tables) -> DataFrame:
    """Find runs of five or more consecutive identical values from a sensor."""
    return series.stuck_sensors(FarmData.of(spark, tables).readings)


def sensor_statistics(spark: SparkSession, tables: Tables) -> DataFrame:
    """Compute exact summary statistics, including quartiles, for each sensor."""
    return baselines.sensor_statistics(FarmData.of(spark, tables).readings)


def sigma_clipped_baselines(spark: SparkSession, tables: Tables) -> DataFrame:
    """Compute each sensor's baseline and spread, sigma clipping until no outliers remain."""
    return baselines.sigma_clipped_baselines(FarmData.of(spark, tables).readings)
