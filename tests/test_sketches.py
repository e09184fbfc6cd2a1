"""Test that sketch estimates stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import defaultdict

from furrow.operators.sketches import (
    PERCENTILES,
    approx_reporting_farms,
    daily_farm_sketches,
)
from furrow.queries import sketches
from furrow.queries.sql import load_statement
from tests.support import collect_sorted


def test_quantile_rank_error_is_within_half_a_percent(spark, odd_tables, odd_database):
    groups = odd_database.sql(
        f"""SELECT region, sensor_type, list(reading_value ORDER BY reading_value)
        FROM ({load_statement("enrich_readings")})
        WHERE isfinite(reading_value) AND farm_id || region || sensor_type IS NOT NULL
        GROUP BY ALL"""
    ).fetchall()
    quantiles_df = sketches.approx_value_quantiles(spark, odd_tables)
    actual = defaultdict(list)
    for region, sensor_type, *stats in collect_sorted(quantiles_df):
        actual[region, sensor_type].append(stats)
    assert len(actual) == len(groups)
    for region, sensor_type, values in groups:
        percentiles, counts, estimates = zip(*actual[region, sensor_type], strict=True)
        assert (percentiles, set(counts)) == (PERCENTILES, {len(values)})
        assert list(estimates) == sorted(estimates)
        for percentile, estimate in zip(percentiles, estimates, strict=True):
            rank = percentile / 100 * len(values)
            tolerance = 0.005 * len(values) + 1
            assert estimate in values
            assert bisect_left(values, estimate) <= rank + tolerance
            assert bisect_right(values, estimate) >= rank - tolerance


def test_reporting_farms_per_day_week_and_month(spark, odd_tables, odd_database):
    expected = odd_database.sql(
        f"""SELECT sensor_type, grain, date_trunc(grain, reading_ts)::DATE,
            count(*), count(DISTINCT farm_id)
        FROM (
            SELECT *, unnest(['day', 'week', 'month']) AS grain FROM ({load_statement("clean_readings")})
        )
        WHERE farm_id || sensor_type IS NOT NULL
        GROUP BY ALL"""
    ).fetchall()
    actual = collect_sorted(sketches.approx_reporting_farms(spark, odd_tables))
    for (*period, estimate), (*expected_period, exact_count) in zip(
        actual, sorted(expected), strict=True
    ):
        assert period == expected_period
        assert abs(estimate - exact_count) <= 2


def test_merged_sketches_count_distinct_farms_at_high_cardinality(spark):
    readings_df = spark.range(200_000).selectExpr(
        "concat('F', id DIV 4) AS farm_id",
        "'Temperature' AS sensor_type",
        "make_timestamp_ntz(2023, 5, 1 + id % 4, 12, 0, 0) AS reading_ts",
    )
    actual = approx_reporting_farms(daily_farm_sketches(readings_df)).collect()
    assert len(actual) == 4 + 1 + 1
    assert all(abs(row.farms_estimate / 50_000 - 1) < 0.05 for row in actual)
