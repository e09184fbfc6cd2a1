"""Comparisons and trends over the daily metrics. Days without a finite mean are excluded."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    covar_pop,
    date_add,
    datediff,
    dayofmonth,
    explode,
    lead,
    lit,
    regr_slope,
    sequence,
    stddev_pop,
    try_divide,
    unix_date,
    when,
)

from furrow.functions.numbers import (
    exact_mean,
    exact_sum,
    mean_from_exact_sum,
    sum_exact_sums,
)
from furrow.functions.times import month_of, week_of
from furrow.operators.alerts import is_low
from furrow.operators.daily import (
    farm_day_window,
    filter_sensor_types,
    soil_days_with_temperature,
    filter_finite_means,
)
from furrow.rules import SOIL_MOISTURE, DEFAULT_ALERT_RULES, TEMPERATURE, AlertRules
from furrow.schemas import FARM_LABELS, SENSOR


def region_crop_cube(daily: DataFrame, farms: DataFrame) -> DataFrame:
    """Aggregate moisture and temperature by region and crop; a null dimension marks a subtotal.

    Daily rows are pre-aggregated per farm, so the cube expands farm rows rather than daily rows
    and can count farms without a distinct count.
    """
    total, days = col("total"), col("days")
    area = when(col("area_hectares") > 0, col("area_hectares").cast("double"))
    per_farm = (
        filter_finite_means(filter_sensor_types(daily, SOIL_MOISTURE, TEMPERATURE))
        .groupBy(*SENSOR, *FARM_LABELS)
        .agg(
            exact_sum(col("reading_value_mean")).alias("total"),
            count("*").alias("days"),
        )
        .join(farms.select("farm_id", "area_hectares"), "farm_id")
    )
    grouping_sets = [
        ["sensor_type", *labels]
        for labels in (FARM_LABELS, ["region"], ["crop_type"], [])
    ]
    weighted_mean = F.sum(area * days * mean_from_exact_sum(total, days)) / F.sum(
        area * days
    )
    return per_farm.groupingSets(grouping_sets, "sensor_type", *FARM_LABELS).agg(
        count("*").alias("farms"),
        F.sum(days).alias("farm_days"),
        mean_from_exact_sum(sum_exact_sums(total), F.sum(days)).alias("avg_value"),
        weighted_mean.alias("area_weighted_value"),
    )


def weekly_region_trend(daily: DataFrame) -> DataFrame:
    """Compute weekly mean moisture and temperature per region, with the week-over-week change."""
    previous_week_window = (
        Window.partitionBy("region", "sensor_type")
        .orderBy(unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    return (
        filter_finite_means(filter_sensor_types(daily, SOIL_MOISTURE, TEMPERATURE))
        .groupBy("region", "sensor_type", week_of(col("date")).alias("week_start"))
        .agg(
            count("*").alias("farm_days"),
            exact_mean(col("reading_value_mean")).alias("avg_value"),
        )
        .withColumn(
            "weekly_change",
            col("avg_value") - F.max("avg_value").over(previous_week_window),
        )
    )


def moisture_moving_average(
    soil_days: DataFrame, window_days: int = 7, rules: AlertRules = DEFAULT_ALERT_RULES
) -> DataFrame:
    """Compute each farm's rolling moisture mean, minimum and low-day count over calendar days."""
    mean = col("reading_value_mean")
    window = farm_day_window(1 - window_days, 0)
    return filter_finite_means(soil_days).select(
        "farm_id",
        "date",
        mean,
        count("*").over(window).alias("window_days"),
        exact_mean(mean, window).alias("moving_mean"),
        F.min(mean).over(window).alias("moving_min"),
        count_if(is_low(rules.low_threshold)).over(window).alias("low_days"),
    )


def moisture_trend_slopes(soil_days: DataFrame) -> DataFrame:
    """Compute the least-squares slope of soil moisture per farm and month, in points per day."""
    mean = col("reading_value_mean")
    return (
        filter_finite_means(soil_days)
        .groupBy("farm_id", month_of(col("date")).alias("month_start"))
        .agg(
            count("*").alias("observed_days"),
            exact_mean(mean).alias("avg_moisture"),
            regr_slope(mean, dayofmonth("date")).alias("slope_per_day"),
        )
        .where(col("observed_days") >= 2)
    )


def moisture_temperature_correlation(daily: DataFrame) -> DataFrame:
    """Compute the Pearson correlation per region and crop over farm-days that have both means."""
    moisture = col("reading_value_mean")
    temperature = col("temperature")
    return (
        filter_finite_means(soil_days_with_temperature(daily))
        .where(temperature.isNotNull())
        .groupBy(*FARM_LABELS)
        .agg(
            count("*").alias("pairs"),
            exact_mean(moisture).alias("avg_moisture"),
            exact_mean(temperature).alias("avg_temperature"),
            _safe_corr(moisture, temperature).alias("correlation"),
        )
    )


def fill_moisture_gaps(
    soil_days: DataFrame, max_missing_days: int = 3, carried: Sequence[str] = ()
) -> DataFrame:
    """Linearly interpolate short gaps in each farm's daily moisture, flagging new rows as `filled`.

    The `carried` columns are forward-filled from the last observed day before each gap.
    """
    mean = col("reading_value_mean")
    span = col("span")
    step = col("step")
    window = Window.partitionBy("farm_id").orderBy("date")
    days_to_fill = when(span - 1 <= max_missing_days, span - 1).otherwise(0)
    interpolated = mean + (col("next_mean") - mean) * step / span
    return (
        filter_finite_means(soil_days)
        .withColumn("span", datediff(lead("date").over(window), "date"))
        .withColumn("next_mean", lead(mean).over(window))
        .withColumn("step", explode(sequence(lit(0), days_to_fill)))
        .select(
            "farm_id",
            date_add("date", step).alias("date"),
            when(step > 0, interpolated).otherwise(mean).alias("moisture"),
            (step > 0).alias("filled"),
            *carried,
        )
    )


def _safe_corr(x: Column, y: Column) -> Column:
    """Aggregate like `corr`, but return null instead of raising if either column is constant."""
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return when(both_vary, try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y)))
