"""Feed-wide statistics computed from mergeable sketches and partial aggregates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    map_from_arrays,
    percentile_approx,
)

from furrow.functions.cells import as_text
from furrow.functions.times import day_of, month_of, week_of
from furrow.operators.cleaning import filter_identified_sensors, filter_finite_values
from furrow.operators.relational import lookup
from furrow.rules import DEFAULT_CLEANING_RULES, CleaningRules

PERCENTILES = (1, 5, 25, 50, 75, 95, 99)

# 2**14 HyperLogLog buckets: a standard error of 0.8% in 8 KB.
_SKETCH_BITS = 14


def approx_value_quantiles(
    enriched: DataFrame,
    percentiles: Sequence[int] = PERCENTILES,
    rank_error: float = 0.0005,
) -> DataFrame:
    """Estimate percentiles of finite values per region and sensor type, within `rank_error`."""
    probabilities = [percentile / 100 for percentile in percentiles]
    estimates = percentile_approx("reading_value", probabilities, round(1 / rank_error))
    return (
        filter_finite_values(filter_identified_sensors(enriched))
        .where(col("region").isNotNull())
        .groupBy("region", "sensor_type")
        .agg(
            count("*").alias("readings"),
            map_from_arrays(lit(list(percentiles)), estimates).alias("estimates"),
        )
        .select("*", explode("estimates").alias("percentile", "estimate"))
        .select("region", "sensor_type", "percentile", "readings", "estimate")
    )


def daily_farm_sketches(readings: DataFrame) -> DataFrame:
    """Compute the reading count and a HyperLogLog sketch of farm IDs per sensor type and day."""
    return (
        filter_identified_sensors(readings)
        .groupBy("sensor_type", day_of("reading_ts").alias("date"))
        .agg(
            count("*").alias("readings"),
            hll_sketch_agg("farm_id", _SKETCH_BITS).alias("farms"),
        )
    )


def approx_reporting_farms(sketches: DataFrame) -> DataFrame:
    """Estimate distinct reporting farms per day, week and month by merging `daily_farm_sketches`."""
    date = col("date")
    periods = {"day": date, "week": week_of(date), "month": month_of(date)}
    return (
        sketches.withColumns(periods)
        .unpivot(
            ["sensor_type", "readings", "farms"], list(periods), "grain", "period_start"
        )
        .groupBy("sensor_type", "grain", "period_start")
        .agg(
            F.sum("readings").alias("readings"),
            hll_sketch_estimate(hll_union_agg("farms")).alias("farms_estimate"),
        )
    )


def find_heavy_hitters(
    raw_readings: DataFrame,
    min_percent: float = 1.0,
    rules: CleaningRules = DEFAULT_CLEANING_RULES,
) -> DataFrame:
    """Find farms that sent at least `min_percent` of the raw rows received in a week.

    Rows are partially aggregated by week and farm in each task, so only counts are shuffled
    and `rows_estimate` is exact.
    """
    farm_counts = (
        raw_readings.select(
            week_of(day_of("received_at")).alias("week_start"),
            as_text(col("farm_id"), rules).alias("farm_id"),
        )
        .where(col("farm_id").isNotNull())
        .groupBy("week_start", "farm_id")
        .agg(count("*").alias("rows_estimate"))
    )
    weekly_totals = farm_counts.groupBy("week_start").agg(
        F.sum("rows_estimate").alias("week_rows")
    )
    return (
        lookup(farm_counts, weekly_totals, ["week_start"], "inner")
        .where(100 * col("rows_estimate") >= min_percent * col("week_rows"))
        .select("week_start", "farm_id", "week_rows", "rows_estimate")
    )
