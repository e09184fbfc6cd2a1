"""Approximate aggregations over the whole feed using compact, mergeable sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from furrow.operators import sketches
from furrow.operators.cleaning import enrich_readings
from furrow.plans.dataset import FarmData, Tables
from furrow.sources.exports import OutputFolder


def approx_value_quantiles(spark: SparkSession, tables: Tables) -> DataFrame:
    """Estimate percentiles of reading values per region and sensor type."""
    data = FarmData.of(spark, tables)
    return sketches.approx_value_quantiles(enrich_readings(data.readings, data.farms))


def approx_reporting_farms(
    spark: SparkSession, tables: Tables, output: str | None = None
) -> DataFrame:
    """Write sketches per day and sensor type, and use them to estimate distinct reporting farms."""
    outputs = OutputFolder.given_or_new(spark, output)
    daily_sketches = sketches.daily_farm_sketches(FarmData.of(spark, tables).readings)
    outputs.write_parquet("daily_farm_sketches", daily_sketches)
    return sketches.approx_reporting_farms(outputs.read_parquet("daily_farm_sketches"))


def approx_heavy_senders(spark: SparkSession, tables: Tables) -> DataFrame:
    """Find heavy hitters: farms that sent at least 1% of a week's raw rows."""
    data = FarmData.of(spark, tables)
    return sketches.find_heavy_hitters(data.raw_readings, rules=data.cleaning)
