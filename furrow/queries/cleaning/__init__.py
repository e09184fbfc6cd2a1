"""Typed, deduplicated and enriched readings and farms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from furrow.operators import cleaning
from furrow.plans.dataset import FarmData, Tables


def parse_readings(spark: SparkSession, tables: Tables) -> DataFrame:
    """Standardise the sensor type and parse the value and timestamp of every raw reading."""
    data = FarmData.of(spark, tables)
    return cleaning.parse_readings(data.raw_readings.drop("received_at"), data.cleaning)


def dedup_readings(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return the first parsed row for each reading id, without dropping unusable rows."""
    return cleaning.deduplicate_readings(parse_readings(spark, tables))


def clean_readings(spark: SparkSession, tables: Tables) -> DataFrame:
    """Keep the first parsed row per reading id, then drop rows missing a value or timestamp."""
    return FarmData.of(spark, tables).readings


def clean_farms(spark: SparkSession, tables: Tables, strict: bool = False) -> DataFrame:
    """Return the first row for each farm, with its area and start date parsed."""
    data = FarmData.of(spark, tables)
    return cleaning.clean_farms(data.raw_farms, data.cleaning, strict=strict)


def enrich_readings(spark: SparkSession, tables: Tables) -> DataFrame:
    """Enrich each cleaned reading with its date and, where available, its farm's attributes."""
    return FarmData.of(spark, tables).enriched
