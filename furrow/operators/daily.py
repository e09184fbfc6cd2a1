"""Daily statistics per farm and sensor type.

Readings are aggregated before the join with the register. Partial aggregation reduces a
high-volume farm to one row per day within each task, so its skew does not affect downstream
stages, and a per-farm window is bounded by the number of calendar days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_date, when

from furrow.functions import moments
from furrow.functions.numbers import (
    exact_sum,
    is_finite,
    mean_from_exact_sum,
    round_to_hundredths,
)
from furrow.functions.times import day_of
from furrow.rules import SOIL_MOISTURE, TEMPERATURE
from furrow.schemas import DAILY_COLUMNS, FARM_LABELS, SENSOR_DAY


def summarise_days(readings: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate to one mergeable row per farm, date and type, with exact `total` and `moments`."""
    value = col("reading_value")
    return (
        readings.withColumn("date", day_of("reading_ts"))
        .groupBy(*SENSOR_DAY)
        .agg(
            exact_sum(value).alias("total"),
            moments.aggregate_moments(value).alias("moments"),
            *aggregates,
        )
    )


def daily_mean(total: Column, count: Column) -> Column:
    """Return the rounded daily mean that is published and compared with thresholds."""
    return round_to_hundredths(mean_from_exact_sum(total, count))


def get_labelled_farms(farms: DataFrame) -> DataFrame:
    """Return the id, region and crop of farms that have all three; only these get daily metrics."""
    return farms.select("farm_id", *FARM_LABELS).dropna()


def daily_statistics() -> dict[str, Column]:
    """Return expressions for the five published statistics of a `summarise_days` row."""
    stats = col("moments")
    return {
        "reading_value_mean": daily_mean(col("total"), stats["n"]),
        "reading_value_min": round_to_hundredths(stats["low"]),
        "reading_value_max": round_to_hundredths(stats["high"]),
        "reading_value_std": round_to_hundredths(moments.sample_std(stats)),
        "reading_value_count": stats["n"],
    }


def join_farm_labels(summaries: DataFrame, farms: DataFrame) -> DataFrame:
    """Join region and crop onto summaries, dropping rows without a sensor type or labelled farm."""
    return summaries.where(col("sensor_type").isNotNull()).join(
        get_labelled_farms(farms), "farm_id"
    )


def daily_metrics(readings: DataFrame, farms: DataFrame) -> DataFrame:
    """Compute mean, min, max, stddev and count of clean readings per farm, date and sensor type.

    Readings without a sensor type, and those of farms that are unknown or lack a region or crop,
    are excluded.
    """
    summaries = join_farm_labels(summarise_days(readings), farms)
    return summaries.withColumns(daily_statistics()).select(*DAILY_COLUMNS)


def filter_sensor_types(df: DataFrame, *sensor_types: str) -> DataFrame:
    """Keep the readings or daily rows that exactly match one of the given sensor types."""
    return df.where(col("sensor_type").isin(*sensor_types))


def filter_finite_means(daily: DataFrame) -> DataFrame:
    """Keep the daily rows whose mean is a finite number."""
    return daily.where(is_finite(col("reading_value_mean")))


def soil_days_with_temperature(daily: DataFrame) -> DataFrame:
    """Each farm-day's soil `reading_value_mean` beside its finite mean `temperature`, if any."""
    mean = col("reading_value_mean")
    sensor_type = col("sensor_type")
    soil_mean = when(sensor_type == SOIL_MOISTURE, mean)
    temperature = when((sensor_type == TEMPERATURE) & is_finite(mean), mean)
    return (
        filter_sensor_types(daily, SOIL_MOISTURE, TEMPERATURE)
        # Repartition by farm so this aggregation and downstream per-farm windows share one shuffle.
        .repartition("farm_id")
        .groupBy("farm_id", "date", *FARM_LABELS)
        .agg(
            F.max(soil_mean).alias("reading_value_mean"),
            F.max(temperature).alias("temperature"),
        )
        .where(mean.isNotNull())
    )


def farm_day_window(start: int, end: int) -> WindowSpec:
    """Return a per-farm range window over day offsets `start` to `end`; negative means earlier."""
    return (
        Window.partitionBy("farm_id")
        .orderBy(unix_date("date"))
        .rangeBetween(start, end)
    )
