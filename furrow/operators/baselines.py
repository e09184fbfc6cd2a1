"""Baseline statistics for each sensor, computed over its full history."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    count,
    greatest,
    least,
    lit,
    sort_array,
    struct,
    when,
)

from furrow.functions import moments
from furrow.operators.cleaning import filter_identified_sensors, filter_finite_values
from furrow.operators.daily import filter_sensor_types
from furrow.operators.quantiles import quantile, ranked_values, value_frequencies
from furrow.operators.relational import lookup, union_all
from furrow.rules import SOIL_MOISTURE, TEMPERATURE
from furrow.schemas import SENSOR
from furrow.session import checkpoint, materialise

MAX_VALUES_IN_ONE_ROW = 100_000


def sensor_statistics(readings: DataFrame) -> DataFrame:
    """Compute count, mean, stddev, min, max and exact quartiles of each sensor's finite values."""
    finite = filter_finite_values(filter_identified_sensors(readings))
    value = col("value")
    mean = col("group_sum") / col("group_size")
    sum_sq_dev = F.sum(col("frequency") * (value - mean) * (value - mean))
    stats = moments.build_moments(
        F.sum("frequency"), F.max(mean), sum_sq_dev, F.min(value), F.max(value)
    )
    return (
        ranked_values(finite, SENSOR, col("reading_value"))
        .groupBy(*SENSOR)
        .agg(
            stats["n"].alias("readings"),
            stats["mean"].alias("mean_value"),
            moments.sample_std(stats).alias("std_value"),
            stats["low"].alias("min_value"),
            quantile(0.25).alias("q1"),
            quantile(0.5).alias("median_value"),
            quantile(0.75).alias("q3"),
            stats["high"].alias("max_value"),
        )
    )


def sigma_clipped_baselines(
    readings: DataFrame,
    sigmas: float = 3.0,
    max_values_in_one_row: int = MAX_VALUES_IN_ONE_ROW,
) -> DataFrame:
    """Compute the sigma-clipped mean and stddev of each soil moisture and temperature sensor.

    Values more than `sigmas` standard deviations from the mean of the remaining values are removed
    until convergence; `rounds` counts the passes that removed any. Readings are first reduced to
    distinct values with their frequencies. A sensor whose values fit in one row is clipped within
    that row; larger sensors use one distributed aggregation per pass.
    """
    finite = filter_finite_values(
        filter_identified_sensors(
            filter_sensor_types(readings, SOIL_MOISTURE, TEMPERATURE)
        )
    )
    value_counts = checkpoint(value_frequencies(finite, SENSOR, col("reading_value")))
    large_sensors = materialise(
        value_counts.groupBy(*SENSOR)
        .agg(count("*").alias("distinct_values"), F.sum("frequency").alias("readings"))
        .where(col("distinct_values") > max_values_in_one_row)
        .drop("distinct_values")
    )
    if large_sensors.isEmpty():
        clipped = _clip_within_rows(value_counts, sigmas)
    else:
        small_sensor_values = lookup(value_counts, large_sensors, SENSOR, "left_anti")
        large_sensor_readings = lookup(
            finite.select(*SENSOR, "reading_value"), large_sensors, SENSOR, "left_semi"
        )
        clipped = _clip_within_rows(small_sensor_values, sigmas).unionByName(
            _clip_distributed(checkpoint(large_sensor_readings), large_sensors, sigmas)
        )
    stats = col("kept")
    return clipped.select(
        *SENSOR,
        "readings",
        stats["n"].alias("kept"),
        col("passes").alias("rounds"),
        stats["mean"].alias("mean_value"),
        moments.sample_std(stats).alias("std_value"),
    )


def _clipping_bounds(stats: Column, sigmas: float) -> tuple[Column, Column]:
    """Return the bounds for the next pass. They never widen, so clipped values stay excluded."""
    margin = when(moments.has_variance(stats), sigmas * moments.sample_std(stats))
    mean = stats["mean"]
    return greatest(stats["low"], mean - margin), least(stats["high"], mean + margin)


def _has_outliers(stats: Column, sigmas: float) -> Column:
    lower, upper = _clipping_bounds(stats, sigmas)
    return (stats["low"] < lower) | (stats["high"] > upper)


def _clip_within_rows(value_counts: DataFrame, sigmas: float) -> DataFrame:
    all_values = col("values")

    def build_state(stats: Column, passes: Column) -> Column:
        lower, upper = _clipping_bounds(stats, sigmas)
        return struct(
            stats.alias("kept"),
            passes.alias("passes"),
            lower.alias("lowest"),
            upper.alias("highest"),
            _has_outliers(stats, sigmas).alias("unfinished"),
        )

    def clip(state: Column, _: Column) -> Column:
        inliers = F.filter(
            all_values, lambda v: v["mean"].between(state["lowest"], state["highest"])
        )
        next_state = moments.merge_moments(
            inliers, lambda stats: build_state(stats, state["passes"] + 1)
        )
        return when(state["unfinished"], next_state).otherwise(state)

    initial_state = moments.merge_moments(
        all_values, lambda stats: build_state(stats, lit(0))
    )
    value_moments = moments.repeated_value_moments(col("value"), col("frequency"))
    return (
        value_counts.groupBy(*SENSOR)
        .agg(
            F.sum("frequency").alias("readings"),
            sort_array(collect_list(value_moments)).alias("values"),
        )
        # Each pass removes at least one distinct value, so one step per value ensures convergence.
        .withColumn("end", aggregate(all_values, initial_state, clip))
        .select(*SENSOR, "readings", "end.kept", "end.passes")
    )


def _clip_distributed(
    readings: DataFrame, sensors: DataFrame, sigmas: float
) -> DataFrame:
    value = col("reading_value")
    stats = col("kept")
    lower, upper = _clipping_bounds(stats, sigmas)
    pending = sensors.withColumns({"lowest": lit(-math.inf), "highest": lit(math.inf)})
    converged = []
    while not converged or not pending.isEmpty():
        summaries = materialise(
            lookup(readings, pending, SENSOR, "inner")
            .where(value.between(col("lowest"), col("highest")))
            .groupBy(*SENSOR, "readings")
            .agg(
                moments.aggregate_moments(value).alias("kept"),
                lit(len(converged)).alias("passes"),
            )
        )
        converged.append(summaries.where(~_has_outliers(stats, sigmas)))
        pending = summaries.where(_has_outliers(stats, sigmas)).select(
            *SENSOR, "readings", lower.alias("lowest"), upper.alias("highest")
        )
    return union_all(converged)
