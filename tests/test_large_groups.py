"""Tests that operators splitting large groups across tasks match reference implementations."""

import random
import statistics
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, first, last, zeroifnull

from furrow.cli import get_table_jobs
from furrow.operators import register
from furrow.operators.baselines import sigma_clipped_baselines
from furrow.operators.cleaning import clean_readings
from furrow.operators.ordered import BLOCK, OrderedGroups
from furrow.operators.quantiles import quantile, ranked_values
from furrow.operators.series import stuck_sensors
from furrow.plans.dataset import FarmData
from furrow.queries.sql import load_statement
from tests.builders import raw_readings, raw_row
from tests.support import assert_matches_sql, assert_rows, make_df, collect_sorted

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame whose hot key has a run of nulls longer than one block."""
    rng = random.Random(5)
    keys = ["hot"] * 12 + ["a", "z", None]
    rows = [
        (rng.choice(keys), n, None if 100 < n < 300 else rng.choice([None, *range(9)]))
        for n in range(400)
    ]
    return make_df(spark, "key string, n int, x int", rows)


def test_blocks_are_balanced_despite_key_skew(skewed):
    blocks_df = OrderedGroups.of(skewed, ["key"], ["n"]).blocks
    assert max(size for _, size in blocks_df.groupBy(BLOCK).count().collect()) < 400 / 4


def test_totals_lag_and_lead_match_window_functions(skewed):
    value = col("x")
    window = Window.partitionBy("key").orderBy("n")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    following_window = window.rowsBetween(1, Window.unboundedFollowing)
    expected_df = skewed.select(
        "*",
        zeroifnull(F.sum(value).over(preceding_window)),
        zeroifnull(F.sum(value).over(Window.partitionBy("key"))),
        last(value, ignorenulls=True).over(preceding_window),
        first(value, ignorenulls=True).over(following_window),
    )
    groups = OrderedGroups.of(skewed, ["key"], ["n"]).with_totals(
        {"so_far": value}, {"all": value}
    )
    actual_df = groups.with_previous("previous", value).with_next("next", value).rows
    assert collect_sorted(actual_df) == collect_sorted(expected_df)


def test_quantiles_match_numpy(skewed):
    probabilities = [0, 0.1, 0.5, 0.99, 1]
    non_null_df = skewed.where("x IS NOT NULL")
    ranked_df = ranked_values(
        non_null_df, ["key"], (col("x") * col("n") / 7).cast("double")
    )
    groups = defaultdict(list)
    for key, n, x in non_null_df.collect():
        groups[key].append(x * n / 7)
    expected = [
        (key, *np.quantile(group, probabilities).tolist())
        for key, group in groups.items()
    ]
    assert_rows(ranked_df.groupBy("key").agg(*map(quantile, probabilities)), expected)


@pytest.mark.parametrize(
    "name",
    [
        "alert_priority",
        "stuck_sensors",
        "sensor_statistics",
        "peer_outlier_days",
        "moisture_with_latest_temperature",
        "farm_register_history",
    ],
)
def test_jobs_match_sql_across_blocks(spark, odd_tables, odd_database, name):
    assert_matches_sql(
        get_table_jobs()[name](spark, odd_tables), odd_database, load_statement(name)
    )


def test_stuck_sensor_run_is_merged_across_blocks(spark):
    values = [1, 2] + ["0", "-0"] * 40 + [3] * 4 + [4] * 5
    readings_df = clean_readings(
        raw_readings(spark, [raw_row(*row) for row in enumerate(values)])
    )
    actual = collect_sorted(
        stuck_sensors(readings_df), "first_src_row", "readings", "reading_value"
    )
    assert actual == [(2, 80, 0.0), (86, 5, 4.0)]


def test_point_in_time_join_matches_sql_for_farms_with_many_versions(
    spark, odd_tables, odd_database
):
    data = FarmData(spark, odd_tables)
    changes_df = register.parse_valid_changes(data.table("farm_updates"))
    history_df = register.build_register_history(data.farms, changes_df)
    actual_df = register.readings_with_farm_history(
        data.readings, history_df, max_versions_to_compare=2
    )
    assert_matches_sql(
        actual_df, odd_database, load_statement("readings_with_farm_history")
    )


@pytest.mark.parametrize("max_values_in_one_row", [1000, 2])
def test_sigma_clipping_matches_python_reference(spark, max_values_in_one_row):
    rng = random.Random(9)
    sensors = {
        "one value": [4.0],
        "all equal": [0.1] * 9,
        "equal but for one": [7.0] * 20 + [8.0],
        "one outlier per pass": [rng.gauss(30, 1) for _ in range(40)]
        + [1e15, -1e6, 1e3, 60.0],
        "heavy tails": [round(rng.gauss(0, 1) ** 3, 1) for _ in range(150)],
    }
    expected = []
    for farm_id, values in sensors.items():
        retained, iterations = values, 0
        while len(set(retained)) > 1:
            mean, threshold = statistics.mean(retained), 3 * statistics.stdev(retained)
            inliers = [value for value in retained if abs(value - mean) <= threshold]
            if inliers == retained:
                break
            retained, iterations = inliers, iterations + 1
        std = statistics.stdev(retained) if len(retained) > 1 else None
        stats = (len(values), len(retained), iterations, statistics.mean(retained), std)
        expected.append((farm_id, "Temperature", *stats))
    rows = [
        (name, "Temperature", value)
        for name, values in sensors.items()
        for value in values
    ]
    readings_df = make_df(
        spark, "farm_id string, sensor_type string, reading_value double", rows
    )
    actual_df = sigma_clipped_baselines(
        readings_df, max_values_in_one_row=max_values_in_one_row
    )
    assert_rows(actual_df, expected)
