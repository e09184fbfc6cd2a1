"""Tests for deduplication, enrichment and daily metrics against hand-computed results."""

import math

import pytest

from furrow.operators import profiling
from furrow.operators.cleaning import clean_farms, clean_readings, enrich_readings
from furrow.operators.daily import daily_metrics
from furrow.schemas import DAILY_STATISTICS, InvalidInput
from furrow.sources.tables import read_table
from tests.builders import day, farms, raw_farms, raw_readings, raw_row
from tests.odd_data import SCHEMAS
from tests.support import make_df, collect_sorted


def test_deduplicates_by_exact_id_and_treats_missing_ids_as_equal(spark):
    ids = ["NA", "", "a", "A", "a "]
    rows = [raw_row(n, 1, reading_id=reading_id) for n, reading_id in enumerate(ids)]
    deduplicated = collect_sorted(
        clean_readings(raw_readings(spark, rows)), "src_row", "reading_id"
    )
    assert deduplicated == [(0, None), (2, "a"), (3, "A"), (4, "a ")]


def test_strict_mode_validates_after_deduplication(spark):
    def make_farms_df(*start_dates):
        rows = [
            (n, "F1", "N", "Rye", "1", "O", start_date)
            for n, start_date in enumerate(start_dates)
        ]
        return make_df(spark, SCHEMAS["farms"], rows)

    assert clean_farms(make_farms_df("NA", "soon"), strict=True).count() == 1
    assert collect_sorted(clean_farms(make_farms_df("soon")), "start_date") == [(None,)]
    with pytest.raises(InvalidInput, match="soon"):
        clean_farms(make_farms_df("soon", "2020-01-01"), strict=True)


def test_daily_statistics(spark):
    values_by_day = [[10, 20, 30], [10], [1, "inf"], ["inf", "-inf"], [0.1] * 3]
    values = [
        (day_offset, value)
        for day_offset, day_values in enumerate(values_by_day)
        for value in day_values
    ]
    rows = [
        raw_row(n, value, day_offset) for n, (day_offset, value) in enumerate(values)
    ]
    daily_df = daily_metrics(
        clean_readings(raw_readings(spark, rows)), farms(spark, "F1")
    )
    assert collect_sorted(daily_df, "date", *DAILY_STATISTICS) == [
        (day(0), 20.0, 10.0, 30.0, 10.0, 3),
        (day(1), 10.0, 10.0, 10.0, None, 1),
        (day(2), math.inf, 1.0, math.inf, None, 2),
        (day(3), None, -math.inf, math.inf, None, 2),
        (day(4), 0.1, 0.1, 0.1, 0.0, 3),
    ]


def test_missing_column_error_includes_column_name(spark, tmp_path):
    incomplete_df = raw_farms(spark, "F1").drop("crop_type")
    with pytest.raises(InvalidInput, match="crop_type"):
        profiling.validate_schema(incomplete_df, profiling.FARMS_SPEC)
    incomplete_df.write.parquet(f"{tmp_path}/farms.parquet")
    with pytest.raises(InvalidInput, match="crop_type"):
        read_table(spark, str(tmp_path), "farms")
