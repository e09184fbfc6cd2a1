"""Deterministic means and rounding, independent of row order and partitioning.

Rounded daily means are compared with a threshold, so floating-point error in a sum can trigger or
suppress an alert. Sums are therefore computed exactly to six decimal places: each value is split
into whole units and millionths, which are summed without error. Unlike a decimal sum, this uses
primitive arithmetic, cannot overflow, and propagates infinities. It is exact while the absolute
values sum to less than 2**53, and degrades to an ordinary floating-point sum beyond that.
"""

from __future__ import annotations

import math
import sys

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    least,
    lit,
    log1p,
    nanvl,
    rint,
    signum,
    struct,
    try_divide,
    when,
)

EXACT_SUM_TYPE = "struct<units:double, millionths:bigint>"

_MILLION = 1e6
_LARGEST_EXACT_IN_MILLIONTHS = 2.0**53 / _MILLION


def is_finite(value: Column) -> Column:
    """Return whether the value is neither infinite nor NaN; null for null input."""
    return F.abs(value) < math.inf


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null."""
    return nanvl(value, lit(None).cast("double"))


def is_below(value: Column, threshold: Column | float) -> Column:
    """Return whether `value < threshold`; false if either is null or the threshold is NaN."""
    return coalesce(value < nan_to_null(lit(threshold)), lit(False))


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp the value to the range [`low`, `high`], preserving nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)


def signed_log(value: Column) -> Column:
    """Apply a signed log1p: finite, order-preserving and almost linear near zero. Null for NaN."""
    log_magnitude = log1p(least(F.abs(value), lit(sys.float_info.max)))
    return nan_to_null(signum(value) * log_magnitude)


def round_to_hundredths(value: Column) -> Column:
    """Round to two decimal places as NumPy does: scale, round half to even and scale back."""
    return rint(value * 100) / 100


def exact_sum(value: Column, over: WindowSpec | None = None) -> Column:
    """Aggregate values into an exact sum of `units` and `millionths`, optionally over a window."""
    units = rint(value)
    millionths = nanvl(rint((value - units) * _MILLION), lit(0.0)).cast("bigint")
    return struct(
        _apply_window(F.sum(units), over).alias("units"),
        _apply_window(F.sum(millionths), over).alias("millionths"),
    )


def sum_exact_sums(partial_sum: Column, over: WindowSpec | None = None) -> Column:
    """Aggregate partial exact sums into one, optionally over a window."""
    return struct(
        _apply_window(F.sum(partial_sum["units"]), over).alias("units"),
        _apply_window(F.sum(partial_sum["millionths"]), over).alias("millionths"),
    )


def add_exact_sums(first: Column, second: Column) -> Column:
    """Add two exact sums."""
    return struct(
        (first["units"] + second["units"]).alias("units"),
        (first["millionths"] + second["millionths"]).alias("millionths"),
    )


def mean_from_exact_sum(total: Column, count: Column) -> Column:
    """Divide an exact sum by a count; null if the input was empty or had both +inf and -inf."""
    units = total["units"]
    millionths = total["millionths"]
    as_double = when(
        F.abs(units) < _LARGEST_EXACT_IN_MILLIONTHS,
        (units * _MILLION + millionths) / _MILLION,
    ).otherwise(units + millionths / _MILLION)
    return nan_to_null(try_divide(as_double, count))


def exact_mean(value: Column, over: WindowSpec | None = None) -> Column:
    """Aggregate the non-null values into their mean, optionally over a window."""
    return mean_from_exact_sum(
        exact_sum(value, over), _apply_window(F.count(value), over)
    )


def sum_or_zero(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when it has no non-null values."""
    return coalesce(F.sum(value), lit(0))


def _apply_window(aggregate: Column, window: WindowSpec | None) -> Column:
    return aggregate if window is None else aggregate.over(window)
