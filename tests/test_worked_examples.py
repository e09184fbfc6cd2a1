"""Boundary-case tests that run jobs on small synthetic datasets with hand-calculated results."""

import math
from datetime import date, datetime, time, timedelta

import pytest

from furrow.queries import alerts, anomalies, quality, sketches, stored, trends
from tests import odd_data
from tests.builders import day
from tests.support import assert_rows

SOIL, HEAT = "SoilMoisture", "Temperature"
HOUR, DAY = 60, 24 * 60
LIMITS = [(SOIL, "%", 0.0, 100.0), (HEAT, "C", math.nan, 60.0)]
# Day 0 is Thursday, 30 March.
MONDAY, NEXT_MONDAY = day(-3), day(4)


def timestamp_at(minutes):
    return datetime.combine(day(0), time()) + timedelta(minutes=minutes)


def make_reading(farm_id, value, minute=0, kind=SOIL, *, id_=None, delay=0, text=None):
    fields = farm_id, kind, str(value), text or f"{timestamp_at(minute):%d/%m/%Y %H:%M}"
    return id_, *fields, timestamp_at(minute + delay)


def daily(farm_id, values, kind=SOIL):
    """Build one reading per day starting at day 0, skipping days whose value is None."""
    return [
        make_reading(farm_id, v, i * DAY, kind)
        for i, v in enumerate(values)
        if v is not None
    ]


def farm(name, region="North", crop="Rye", area="10"):
    return name, region, crop, area, "Owner", "2020-01-01"


@pytest.fixture
def tables(spark, tmp_path):
    """Provide a factory that writes input tables, numbering rows from 0, and returns a job runner."""

    def write_inputs(readings, farms=(farm("A"),), **extra_tables):
        reading_rows = [
            (n, id_ or f"R{n}", *rest) for n, (id_, *rest) in enumerate(readings)
        ]
        farm_rows = [(n, *row) for n, row in enumerate(farms)]
        rows_by_table = {
            "sensor_readings": reading_rows,
            "farms": farm_rows,
            "sensor_limits": LIMITS,
            **extra_tables,
        }
        odd_data.write_tables(tmp_path, rows_by_table)
        return lambda job: job(spark, str(tmp_path))

    return write_inputs


@pytest.fixture
def season(tables):
    """Four alerts spanning days 0-2. B's mean equals the critical threshold, and C ties with D."""
    readings = [
        *daily("A", [25, 22, 22, None, 28, 30]),
        *daily("B", [20, 20, 20, 29.996]),
        *daily("C", [10, 10, 10]),
        *daily("D", [10, 10, 10]),
        *daily("A", [10, None, 16, None, 4], HEAT),
        *daily("B", [20, "inf"], HEAT),
    ]
    farms = [farm("A"), farm("B", crop="Oats", area="30")]
    farms += [farm("C", "South", area="-5"), farm("D", "South", area="NA")]
    rules = [
        (1, "by crop", None, 30.0, 3, 20.0),
        (2, "by crop", "Rye", 40.0, 1, 50.0),
        (3, "by crop", "Rye", 23.0, 0, math.nan),
        (4, "never low", None, math.nan, 1, 20.0),
        (5, "oats only", "Oats", 35.0, 4, 25.0),
    ]
    return tables(readings, farms, alert_rules=rules)


def test_alert_context_uses_earliest_driest_day_and_inclusive_recovery_threshold(
    season,
):
    assert_rows(
        season(alerts.alert_context).drop("start_date", "end_date"),
        [
            ("A", "WARNING", day(1), 2, 13.0, 3),
            ("B", "WARNING", day(0), 1, 20.0, 1),
            *((name, "CRITICAL", day(0), 0, None, None) for name in "CD"),
        ],
    )


def test_priority_and_region_rankings_break_ties_by_name(season):
    priorities_df = season(alerts.alert_priority).select("farm_id", "priority")
    assert_rows(priorities_df, [("B", 1), ("A", 2), ("C", 1), ("D", 2)])
    expected_regions = [("North", 2, 0, 2, 2, 1), ("South", 2, 2, 0, 2, 2)]
    assert_rows(season(alerts.alerts_by_region), expected_regions)


def test_later_rules_take_precedence_and_nan_thresholds_never_match(season):
    result_df = season(alerts.alerts_by_rule_set)
    assert_rows(
        result_df.select(
            "rule_id", "farm_id", "start_date", "consecutive_days", "severity"
        ),
        [
            (3, "A", day(1), 2, "WARNING"),
            (1, "B", day(0), 3, "WARNING"),
            *((3, name, day(0), 3, "WARNING") for name in "CD"),
            (5, "B", day(0), 4, "CRITICAL"),
        ],
    )


def test_area_under_alert_ignores_missing_and_negative_areas(season):
    assert_rows(
        season(alerts.area_under_alert),
        [
            *(("North", day(offset), 2, 2, 0, 40) for offset in (0, 1, 2)),
            *(("North", day(offset), 1, 0, 0, 0) for offset in (3, 4, 5)),
            *(("South", day(offset), 2, 2, 2, 0) for offset in (0, 1, 2)),
        ],
    )


def test_threshold_sweep_counts_only_days_strictly_below_each_threshold(season):
    two_and_three_day_counts = {
        20: [(2, 2, 2, 6), (2, 2, 2, 6)],
        25: [(4, 2, 4, 11), (3, 2, 3, 9)],
        30: [(4, 2, 4, 12), (4, 2, 4, 12)],
        35: [(5, 2, 4, 15), (4, 2, 4, 13)],
        40: [(5, 2, 4, 15), (4, 2, 4, 13)],
    }
    expected = [
        (threshold, min_days, *counts)
        for threshold, threshold_counts in two_and_three_day_counts.items()
        for min_days, counts in zip((2, 3, 5, 7), threshold_counts + [(0, 0, 0, 0)] * 2)
    ]
    assert_rows(season(alerts.threshold_sweep), expected)


def test_missing_day_ends_streak_and_mean_rounded_up_to_threshold_is_not_low(season):
    assert_rows(
        season(alerts.low_moisture_days).where("farm_id = 'A'").drop("farm_id"),
        [
            (day(0), 25.0, 1, None, 1),
            (day(1), 22.0, 2, 1, 1),
            (day(2), 22.0, 3, 1, 1),
            (day(4), 28.0, 4, 2, 2),
        ],
    )
    north_df = (
        season(alerts.farm_dryness)
        .where("region = 'North'")
        .drop("region", "crop_type")
    )
    assert_rows(north_df, [("A", 5, 4, True, 3, 1), ("B", 4, 3, True, 3, 1)])


def test_region_crop_cube_weights_by_positive_areas_only(season):
    predicate = f"crop_type IS NULL AND (sensor_type = '{HEAT}' OR region = 'South')"
    assert_rows(
        season(trends.region_crop_cube).where(predicate).drop("crop_type"),
        [
            (HEAT, "North", 2, 4, 12.5, 15.0),
            (HEAT, None, 2, 4, 12.5, 15.0),
            (SOIL, "South", 2, 6, 10.0, None),
        ],
    )


def test_trend_slopes_require_at_least_two_days_per_month(season):
    march, april = date(2023, 3, 1), date(2023, 4, 1)
    assert_rows(
        season(trends.moisture_trend_slopes),
        [
            ("A", march, 2, 23.5, -3.0),
            ("A", april, 3, 80 / 3, 19 / 7),
            ("B", march, 2, 20.0, 0.0),
            ("B", april, 2, 25.0, 10.0),
            *((name, march, 2, 10.0, 0.0) for name in "CD"),
        ],
    )


def test_correlation_is_null_for_single_pair(season):
    expected = [
        ("North", "Rye", 3, 25.0, 10.0, -1.0),
        ("North", "Oats", 1, 20.0, 20.0, None),
    ]
    assert_rows(season(trends.moisture_temperature_correlation), expected)


def test_week_over_week_change_is_null_when_previous_week_is_missing(tables):
    run_job = tables(
        [
            make_reading("A", value, offset * DAY)
            for value, offset in [(10, 0), (20, 3), (18, 4), (7, 18)]
        ]
    )
    assert_rows(
        run_job(trends.weekly_region_trend).drop("region", "sensor_type"),
        [(MONDAY, 2, 15.0, None), (NEXT_MONDAY, 1, 18.0, 3.0), (day(18), 1, 7.0, None)],
    )


def test_gap_fill_interpolates_three_day_gap_but_not_four_day_gap(tables):
    observed = {0: 10.0, 4: 18.0, 9: 12.0, 10: 30.0, 11: 21.0}
    run_job = tables(
        [make_reading("A", value, offset * DAY) for offset, value in observed.items()]
    )
    values_by_day = observed | {1: 12.0, 2: 14.0, 3: 16.0}
    expected_filled = [
        ("A", day(offset), value, offset not in observed)
        for offset, value in values_by_day.items()
    ]
    assert_rows(run_job(trends.daily_moisture_gap_fill), expected_filled)
    expected_alert = (
        "insert",
        "A",
        day(0),
        day(4),
        5,
        14.0,
        "North",
        "Rye",
        "CRITICAL",
    )
    assert_rows(run_job(alerts.alerts_across_gaps), [expected_alert])
    assert_rows(
        run_job(trends.moisture_moving_average).drop("farm_id", "reading_value_mean"),
        [
            (day(0), 1, 10.0, 10.0, 1),
            (day(4), 2, 14.0, 10.0, 2),
            (day(9), 2, 15.0, 12.0, 2),
            (day(10), 3, 20.0, 12.0, 2),
            (day(11), 3, 21.0, 12.0, 2),
        ],
    )


def test_error_codes_trigger_and_mask_alerts_and_appear_in_source_trace(tables):
    false_alert_readings = [
        *daily("A", [20, 100, 20, 50]),
        make_reading("A", -99.9, DAY),
        make_reading("A", 1, id_="R0"),
    ]
    masked_alert_readings = [*daily("B", [0, 0, 0]), make_reading("B", 255, DAY)]
    run_job = tables(
        false_alert_readings + masked_alert_readings, [farm("A"), farm("B")]
    )
    changes_df = run_job(alerts.alerts_without_impossible_values)
    expected = [("delete", "A", 13.35), ("insert", "B", 0.0)]
    assert_rows(changes_df.select("change_type", "farm_id", "avg_moisture"), expected)
    trace_df = run_job(alerts.alert_source_trace).select("src_row", "raw_value")
    assert_rows(trace_df, [(0, "20"), (1, "100"), (2, "20"), (4, "-99.9")])


def test_temperature_as_of_join_has_inclusive_24_hour_tolerance(tables):
    temperature_readings = [
        make_reading("A", 5, HOUR, HEAT),
        make_reading("A", 6, HOUR, HEAT),
        make_reading("B", 7, DAY, HEAT),
    ]
    expected_by_minute = {
        HOUR - 1: None,
        HOUR: 6.0,
        HOUR + DAY: 6.0,
        HOUR + DAY + 1: None,
    }
    run_job = tables(
        temperature_readings
        + [make_reading("A", 40, minute) for minute in expected_by_minute]
    )
    result_df = run_job(trends.moisture_with_latest_temperature).select(
        "reading_ts", "temperature"
    )
    assert_rows(
        result_df,
        [(timestamp_at(minute), value) for minute, value in expected_by_minute.items()],
    )


def test_zscore_baseline_requires_ten_values_in_previous_seven_days(tables):
    baseline_readings = [
        make_reading(name, value) for name in "AB" for value in [9, 11] * 5
    ][:-1]
    later_readings = [
        make_reading("A", 13, 7 * DAY),
        make_reading("A", 14, 7 * DAY),
        make_reading("A", 99, 8 * DAY),
    ]
    result_df = tables(
        [*baseline_readings, *later_readings, make_reading("B", 99, DAY)]
    )(anomalies.rolling_zscore_anomalies)
    scores_df = result_df.select(
        "farm_id", "reading_value", "baseline_count", "z_score"
    )
    assert_rows(scores_df, [("A", 14.0, 10, 4 / math.sqrt(10 / 9))])


def test_peer_outliers_require_three_farms_and_nonzero_spread(tables):
    values_by_farm = {
        "A": [40, 40, 40],
        "B": [42, 40, 99],
        "C": [44, 40],
        "D": [60, 99],
    }
    readings = [
        row for name, values in values_by_farm.items() for row in daily(name, values)
    ]
    result_df = tables(readings, map(farm, values_by_farm))(anomalies.peer_outlier_days)
    assert_rows(
        result_df, [("D", day(0), SOIL, "North", 60.0, 4, 43.0, 0.6745 * 17 / 2)]
    )


def test_sender_with_exactly_one_percent_share_is_heavy_hitter(tables):
    senders = ["A"] * 395 + ["B"] * 4 + ["C"] + ["NA"] * 50
    result_df = tables([make_reading(name, "bad", id_="same") for name in senders])(
        sketches.approx_heavy_senders
    )
    assert_rows(result_df, [(MONDAY, "A", 400, 395), (MONDAY, "B", 400, 4)])


def test_farm_history_has_inclusive_valid_from_and_skips_noop_updates(tables):
    updates = [
        (1, timestamp_at(10), "upsert", *farm("A")),
        (3, timestamp_at(20), "upsert", *farm("A", "East")),
        (2, timestamp_at(20), "upsert", *farm("A", "West")),
        (4, timestamp_at(30), "delete", "A", *[None] * 5),
        (5, timestamp_at(40), "upsert", *farm("A", "East")),
    ]
    version_by_minute = {19: 1, 20: 2, 29: 2, 30: None, 40: 3}
    run_job = tables(
        [make_reading("A", 1, minute) for minute in version_by_minute],
        farm_updates=updates,
    )
    assert_rows(
        run_job(stored.farm_register_history).select(
            "version_no", "valid_from", "valid_to", "region"
        ),
        [
            (1, None, timestamp_at(20), "North"),
            (2, timestamp_at(20), timestamp_at(30), "East"),
            (3, timestamp_at(40), None, "East"),
        ],
    )
    result_df = run_job(stored.readings_with_farm_history).select(
        "reading_ts", "version_no"
    )
    assert_rows(
        result_df,
        [
            (timestamp_at(minute), version)
            for minute, version in version_by_minute.items()
        ],
    )


def test_interval_of_exactly_48_hours_is_not_a_reporting_gap(tables):
    run_job = tables(
        [make_reading("A", 1, minute) for minute in (0, 0, 2 * DAY, 4 * DAY + 1)]
    )
    expected_gap = (
        "A",
        SOIL,
        timestamp_at(2 * DAY),
        timestamp_at(4 * DAY + 1),
        2 * DAY + 1,
        1,
    )
    assert_rows(run_job(quality.reporting_gaps), [expected_gap])


def test_farm_inactive_for_exactly_72_hours_is_not_stale(tables):
    readings = [
        make_reading("A", 1, 0),
        make_reading("B", 1, 1),
        make_reading("a", 1),
        make_reading("C", "?", 3 * DAY + 1),
    ]
    result_df = tables(readings, map(farm, "ABC"))(quality.register_coverage)
    assert_rows(
        result_df.select("farm_id", "status", "readings"),
        [
            ("A", "stale", 1),
            ("B", "reporting", 1),
            ("C", "silent", 0),
            ("a", "unregistered", 1),
        ],
    )


def test_60_minute_delay_is_timely_and_value_at_limit_is_valid(tables):
    run_job = tables(
        [
            make_reading("A", 100, delay=HOUR),
            make_reading("A", 100.5, delay=HOUR + 1),
            make_reading("A", -500, kind=HEAT, delay=-1),
            make_reading("A", "-inf"),
            make_reading("A", "NA", kind="Wind", id_="R0", delay=DAY),
        ]
    )
    assert_rows(run_job(quality.quality_scorecard), [("A", 5, 0.8, 0.8, 0.8, 0.4, 0.4)])
    violations_df = run_job(quality.range_violations).select(
        "src_row", "side", "limit_value"
    )
    assert_rows(violations_df, [(1, "above", 100.0), (3, "below", 0.0)])
    assert_rows(run_job(quality.arrival_delays), [(MONDAY, 4, 1, 30.0, 60.7, 60.97)])


@pytest.fixture
def dirty(tables):
    readings = [
        make_reading("A", "12.5", kind="SoilM", id_="X", text=" 30/03/20023 00:00"),
        make_reading("A", "12.50", id_="X", text="30/03/2023 00:00 "),
        make_reading("A", "ERR", id_="Y", text="never"),
        make_reading("A", 1, id_="Y"),
        make_reading("A", 1, text="NA"),
        make_reading("NA", 2),
        make_reading(" a", 2),
        make_reading("A", 3, kind=""),
        make_reading("B", 4),
    ]
    return tables(readings, [farm("A"), farm("B", region=None, area="8 ha")])


def test_quarantine_reports_first_matching_reason(dirty):
    reasons = [
        "duplicate",
        "bad_value",
        "duplicate",
        "bad_time",
        "no_farm_id",
        "unknown_farm",
    ]
    result_df = dirty(quality.quarantine_readings).select("src_row", "reason")
    assert_rows(
        result_df, enumerate([*reasons, "no_sensor_type", "incomplete_farm"], start=1)
    )


def test_duplicates_with_equal_converted_values_do_not_conflict(dirty):
    assert_rows(
        dirty(quality.duplicate_conflicts),
        [("X", 2, 0, 1, False), ("Y", 2, 2, 2, True)],
    )


def test_conversion_metrics_count_only_first_matching_outcome_per_value(dirty):
    outcomes_by_column = {
        "sensor_type": {"alias_fixed": 1, "missing": 1, "ok": 7},
        "reading_value": {"failed": 1, "ok": 8},
        "reading_ts": {
            "year_repaired": 1,
            "stripped": 1,
            "failed": 1,
            "missing": 1,
            "ok": 5,
        },
    }
    expected = [
        (day(0), name, *outcome_count)
        for name, counts in outcomes_by_column.items()
        for outcome_count in counts.items()
    ]
    assert_rows(dirty(quality.conversion_metrics), expected)


def test_reports_schema_violations_column_profiles_and_spelling_variants(dirty):
    assert_rows(
        dirty(quality.schema_validation)
        .where("NOT passed")
        .drop("table_name", "passed"),
        [
            ("area_hectares", False, 0, 1, 0),
            ("reading_id", True, 0, 0, 2),
            ("reading_value", True, 0, 1, 0),
            ("reading_ts", True, 1, 1, 0),
        ],
    )
    profile_df = dirty(quality.column_profile).where("column_name = 'reading_value'")
    assert_rows(
        profile_df, [("sensor_readings", "reading_value", 9, 0, 7, 1, 5, "1", 2)]
    )
    assert_rows(
        dirty(quality.spelling_variants), [("sensor_readings", "farm_id", " a", "A", 1)]
    )
