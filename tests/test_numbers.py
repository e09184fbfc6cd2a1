"""Tests for exact means and mergeable summary statistics."""

import math
import random
import statistics
from fractions import Fraction

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, lit

from furrow.functions import moments
from furrow.functions.numbers import exact_mean, round_to_hundredths
from tests.support import make_df


def aggregate_by_group(spark, groups, agg_fn, num_partitions=1):
    rows = [(name, value) for name, values in groups.items() for value in values]
    df = make_df(spark, "name string, value double", rows).repartition(num_partitions)
    return dict(df.groupBy("name").agg(agg_fn(col("value"))).collect())


@pytest.mark.parametrize("partitions", [1, 5])
def test_mean_is_exact_regardless_of_partitioning(spark, partitions):
    rng = random.Random(3)
    raw_groups = {
        f"scale {scale}, {size}": [
            f"{rng.uniform(-scale, scale):.6f}" for _ in range(size)
        ]
        for scale in (1, 100, 10**7)
        for size in range(1, 40)
    }
    groups = {name: list(map(float, values)) for name, values in raw_groups.items()}
    expected = {
        name: float(sum(map(Fraction, values))) / len(values)
        for name, values in raw_groups.items()
    }
    assert aggregate_by_group(spark, groups, exact_mean, partitions) == expected


def test_exact_mean_handles_extreme_values(spark):
    groups = {
        "up": [1.0, math.inf],
        "down": [-math.inf, 1.0],
        "both": [math.inf, -math.inf],
        "nothing": [None],
        "huge": [1e305, 3e305],
        "below a millionth": [4e-7, 4e-7],
    }
    assert aggregate_by_group(spark, groups, exact_mean) == {
        "up": math.inf,
        "down": -math.inf,
        "both": None,
        "nothing": None,
        "huge": 2e305,
        "below a millionth": 0.0,
    }


def test_rounds_half_to_even(spark):
    groups = {"down": [0.125], "up": [0.375], "negative": [-0.125]}
    rounded = aggregate_by_group(
        spark, groups, lambda value: round_to_hundredths(F.max(value))
    )
    assert rounded == {"down": 0.12, "up": 0.38, "negative": -0.12}


def test_merged_moments_preserve_small_variance_with_large_mean(spark):
    groups = {"far": [1e9 + n / 8 for n in range(30)], "equal": [0.1] * 7, "one": [5.0]}

    def compute_merged_std(value):
        row_moments = collect_list(moments.repeated_value_moments(value, lit(1)))
        return moments.merge_moments(row_moments, moments.sample_std)

    assert aggregate_by_group(spark, groups, compute_merged_std) == {
        "far": pytest.approx(statistics.stdev(groups["far"]), rel=1e-6),
        "equal": 0.0,
        "one": None,
    }
