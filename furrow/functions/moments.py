"""Summary statistics that can be merged without rescanning the underlying values.

A summary is a struct of the count `n`, the `mean`, the sum of squared deviations `m2`, the
minimum `low` and the maximum `high`.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    avg,
    get,
    greatest,
    least,
    lit,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)

from furrow.functions.numbers import is_finite, nan_to_null

MOMENTS_TYPE = "struct<n:bigint, mean:double, m2:double, low:double, high:double>"


def build_moments(
    n: Column, mean: Column, m2: Column, low: Column, high: Column
) -> Column:
    """Build a summary struct. Fields are cast individually so that Spark can prune unused ones."""
    return struct(
        n.cast("bigint").alias("n"),
        mean.cast("double").alias("mean"),
        m2.cast("double").alias("m2"),
        low.cast("double").alias("low"),
        high.cast("double").alias("high"),
    )


def aggregate_moments(value: Column) -> Column:
    """Aggregate the non-null values into a summary."""
    n = F.count(value)
    return build_moments(n, avg(value), var_pop(value) * n, F.min(value), F.max(value))


def repeated_value_moments(value: Column, count: Column) -> Column:
    """Return the summary of a single value repeated `count` times."""
    return build_moments(count, value, lit(0.0), value, value)


def merge(first: Column, second: Column) -> Column:
    """Merge the summaries of two non-empty sets (Chan, Golub and LeVeque, 1979)."""
    n = first["n"] + second["n"]
    delta = second["mean"] - first["mean"]
    weight = second["n"] / n
    return build_moments(
        n,
        first["mean"] + delta * weight,
        first["m2"] + second["m2"] + delta * delta * first["n"] * weight,
        least(first["low"], second["low"]),
        greatest(first["high"], second["high"]),
    )


def merge_moments(
    summaries: Column, finish: Callable[[Column], Column] | None = None
) -> Column:
    """Merge an array of summaries (null if empty), then apply `finish` if provided."""
    remaining = F.slice(summaries, 2, array_size(summaries))
    return aggregate(remaining, get(summaries, 0), merge, finish)


def has_variance(summary: Column) -> Column:
    """Return whether the values differ. Avoids `m2`, which picks up rounding error in merges."""
    return summary["low"] < summary["high"]


def sample_std(summary: Column) -> Column:
    """Return the sample standard deviation; null for a single value or if any value is infinite."""
    is_defined = (
        (summary["n"] > 1) & is_finite(summary["low"]) & is_finite(summary["high"])
    )
    stddev = nan_to_null(sqrt(try_divide(summary["m2"], summary["n"] - 1)))
    return when(is_defined, when(has_variance(summary), stddev).otherwise(0.0))


def z_score(value: Column, summary: Column) -> Column:
    """Return the value's z-score; null if the standard deviation is zero or undefined."""
    return nan_to_null(try_divide(value - summary["mean"], sample_std(summary)))
