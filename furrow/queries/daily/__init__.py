"""Daily metrics and their CSV exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from furrow.plans.dataset import FarmData, Tables
from furrow.schemas import DAILY_METRICS_SCHEMA
from furrow.sources.exports import OutputFolder


def daily_metrics(spark: SparkSession, tables: Tables) -> DataFrame:
    """Compute the mean, min, max, standard deviation and count per farm, day and sensor type."""
    return FarmData.of(spark, tables).daily


def daily_soil_moisture(
    spark: SparkSession, tables: Tables, output: str | None = None
) -> DataFrame:
    """Export the daily soil moisture table to CSV and return it as written."""
    outputs = OutputFolder.given_or_new(spark, output)
    outputs.write_csv("daily_soil_moisture", FarmData.of(spark, tables).soil)
    return outputs.read_csv("daily_soil_moisture", DAILY_METRICS_SCHEMA)


def daily_temperature(
    spark: SparkSession, tables: Tables, output: str | None = None
) -> DataFrame:
    """Export the daily temperature table to CSV and return it as written."""
    outputs = OutputFolder.given_or_new(spark, output)
    outputs.write_csv("daily_temperature", FarmData.of(spark, tables).temperature)
    return outputs.read_csv("daily_temperature", DAILY_METRICS_SCHEMA)
