"""Moisture and temperature trends by region, crop and time period."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from furrow.operators import series, trends, wetting
from furrow.operators.daily import daily_metrics
from furrow.plans.dataset import FarmData, Tables
from furrow.rules import RAINFALL, SOIL_MOISTURE


def region_crop_cube(spark: SparkSession, tables: Tables) -> DataFrame:
    """Aggregate moisture and temperature by region and crop, with subtotals and a grand total."""
    data = FarmData.of(spark, tables)
    return trends.region_crop_cube(data.daily, data.farms)


def weekly_region_trend(spark: SparkSession, tables: Tables) -> DataFrame:
    """Compute weekly moisture and temperature trends for each region."""
    return trends.weekly_region_trend(FarmData.of(spark, tables).daily)


def moisture_moving_average(spark: SparkSession, tables: Tables) -> DataFrame:
    """Compute each farm's average soil moisture and low-moisture days over a rolling week."""
    data = FarmData.of(spark, tables)
    return trends.moisture_moving_average(data.soil, rules=data.alert_rules)


def moisture_trend_slopes(spark: SparkSession, tables: Tables) -> DataFrame:
    """Compute the slope of the soil moisture trend for each farm and month."""
    return trends.moisture_trend_slopes(FarmData.of(spark, tables).soil)


def moisture_temperature_correlation(spark: SparkSession, tables: Tables) -> DataFrame:
    """Compute the correlation between soil moisture and temperature by region and crop."""
    return trends.moisture_temperature_correlation(FarmData.of(spark, tables).daily)


def moisture_with_latest_temperature(spark: SparkSession, tables: Tables) -> DataFrame:
    """As-of join each soil reading to its farm's latest temperature in the preceding 24 hours."""
    return series.moisture_with_latest_temperature(FarmData.of(spark, tables).readings)


def daily_moisture_gap_fill(spark: SparkSession, tables: Tables) -> DataFrame:
    """Fill gaps of up to three days in each farm's daily soil moisture."""
    return trends.fill_moisture_gaps(FarmData.of(spark, tables).soil)


def wetting_events(spark: SparkSession, tables: Tables) -> DataFrame:
    """Detect days with a sustained rise in a farm's soil moisture from rain or likely irrigation."""
    data = FarmData.of(spark, tables)
    daily_df = daily_metrics(data.readings_of(SOIL_MOISTURE, RAINFALL), data.farms)
    return wetting.detect_wetting_events(daily_df, data.alert_rules)
