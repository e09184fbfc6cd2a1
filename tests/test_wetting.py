"""Test detection of sustained soil moisture rises and their causes against hand-computed results."""

import math

from furrow.operators.wetting import find_sustained_rises, detect_wetting_events
from furrow.schemas import DAILY_METRICS_SCHEMA
from tests.builders import day, make_soil_days
from tests.support import assert_rows, make_df


def test_rise_must_be_sustained_and_have_four_consecutive_finite_values(spark):
    moisture_by_farm = {
        "AT_THE_LIMIT": [11.06, 11.06, 16.06, 17],
        "JUST_SHORT": [20, 20, 24.99, 30],
        "SPIKE": [20, 20, 60, 21],
        "AFTER_A_DROPOUT": [40, 0, 40, 40],
        "WITH_A_HOLE": [20, None, 20, 40, 40],
        "INFINITE": [20, 20, 40, "inf"],
        "CLIMBING": [10, 10, 20, 30, 40],
    }
    rises_df = find_sustained_rises(make_soil_days(spark, moisture_by_farm), 5).drop(
        "region"
    )
    expected = [
        ("AT_THE_LIMIT", day(2), 5.0),
        *(("CLIMBING", day(i), 10.0) for i in (2, 3)),
    ]
    assert_rows(rises_df, expected)


def test_cause_is_classified_from_median_rainfall_over_two_days(spark):
    rainfall_by_region = {
        "wet": ([0.5, 1.5], [0.0]),
        "one broken gauge": ([0.0], [0.0, 0.2, 900.0, math.inf]),
        "wet and half gauged": ([], [3.0]),
        "dry and half gauged": ([0.99], [math.inf]),
        "ungauged": ([], []),
    }

    def make_row(farm_id, day_offset, sensor_type, region, mean):
        return (
            farm_id,
            day(day_offset),
            sensor_type,
            region,
            "Rye",
            mean,
            mean,
            mean,
            None,
            1,
        )

    rows = [make_row("wet", -1, "SoilMoisture", "wet", 20.0)]
    for region, daily_rainfall in rainfall_by_region.items():
        daily_moisture = enumerate([20.0, 20.0, 40.0, 45.0])
        rows += [
            make_row(region, day_offset, "SoilMoisture", region, mean)
            for day_offset, mean in daily_moisture
        ]
        for day_offset, means in enumerate(daily_rainfall, start=1):
            rows += [
                make_row(f"{region}{i}", day_offset, "Rainfall", region, mean)
                for i, mean in enumerate(means)
            ]
    events_df = detect_wetting_events(make_df(spark, DAILY_METRICS_SCHEMA, rows))
    assert_rows(
        events_df.select("region", "rain", "cause", "ends_alert"),
        [
            ("wet", 1.0, "rain", True),
            ("one broken gauge", 0.2, "likely_irrigation", False),
            ("wet and half gauged", 3.0, "rain", False),
            ("dry and half gauged", 0.99, "unknown", False),
            ("ungauged", None, "unknown", False),
        ],
    )
