"""Exact quantiles of groups of any size.

Spark's built-in exact `percentile` holds all of a group's distinct values in one task's memory.
Here they are counted and ranked in blocks, and only the values at the target ranks reach the
final aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, when

from furrow.operators.ordered import OrderedGroups


def value_frequencies(df: DataFrame, keys: Sequence[str], value: Column) -> DataFrame:
    """Return one row per group and distinct `value`, with its `frequency`."""
    return df.groupBy(*keys, value.alias("value")).agg(count("*").alias("frequency"))


def ranked_values(df: DataFrame, keys: Sequence[str], value: Column) -> DataFrame:
    """Rank the `value_frequencies` of a finite `value` for use with `quantile`.

    `rank` counts the group's smaller values. `group_size` and `group_sum` cover the whole group.
    """
    frequency = col("frequency")
    groups = OrderedGroups.of(value_frequencies(df, keys, value), keys, ["value"])
    return groups.with_totals(
        before={"rank": frequency},
        overall={"group_size": frequency, "group_sum": frequency * col("value")},
    ).rows


def quantile(share: float) -> Column:
    """Return an aggregate for the linearly interpolated quantile of a group's `ranked_values`."""
    position = share * (col("group_size") - 1)
    lower = F.max(when(col("rank") <= floor(position), col("value")))
    upper = F.max(when(col("rank") <= ceil(position), col("value")))
    return lower + F.max(position - floor(position)) * (upper - lower)


def medians(df: DataFrame, keys: Sequence[str], value: Column, name: str) -> DataFrame:
    """Return each group's `group_size` and the exact median of `value`, aliased as `name`."""
    return (
        ranked_values(df, keys, value)
        .groupBy(*keys, "group_size")
        .agg(quantile(0.5).alias(name))
    )
