"""Tests for alert detection on hand-computed series and for invariants across its outputs."""

import json
import math
from itertools import pairwise

import pytest

from furrow.operators import alerts
from furrow.plans.dataset import FarmData
from furrow.queries.alerts import alerts_json_export
from furrow.rules import AlertRules
from furrow.schemas import ALERT_COLUMNS
from tests.builders import day, make_soil_days
from tests.support import collect_sorted

# Each case holds daily values and the expected alerts as (start day, days, mean, severity).
CASES = {
    "shortest run, across a month end": ([21, 23, 25], [(0, 3, 23.0, "WARNING")]),
    "too short": ([10, 10], []),
    "broken by a day without data": ([10, 10, None, 10], []),
    "the threshold is strict": ([10, 30, 10, 10], []),
    "rounded before the threshold": ([10, 29.996, 10], []),
    "maximal, not sliding": ([10] * 5, [(0, 5, 10.0, "CRITICAL")]),
    "two runs": (
        [10, 10, 10, 50, 25, 25, 25],
        [(0, 3, 10.0, "CRITICAL"), (4, 3, 25.0, "WARNING")],
    ),
    "the critical limit is strict": ([20, 20, 20], [(0, 3, 20.0, "WARNING")]),
    "graded before rounding": ([20, 20, 19.99], [(0, 3, 20.0, "CRITICAL")]),
    "a float sum would fall short": ([19.9, 20.2, 19.9], [(0, 3, 20.0, "WARNING")]),
    "infinitely dry": ([25, "-inf", 25], [(0, 3, -math.inf, "CRITICAL")]),
}


@pytest.fixture(scope="module")
def found_alerts(spark):
    soil_df = make_soil_days(
        spark, {name: values for name, (values, _) in CASES.items()}
    )
    return collect_sorted(alerts.low_moisture_alerts(soil_df))


@pytest.mark.parametrize("case", CASES)
def test_detects_low_moisture_alerts(found_alerts, case):
    expected = [
        (
            case,
            day(start),
            day(start + n_days - 1),
            n_days,
            mean,
            "North",
            "Rye",
            severity,
        )
        for start, n_days, mean, severity in CASES[case][1]
    ]
    assert [alert for alert in found_alerts if alert[0] == case] == expected


def test_alert_rules_are_configurable(spark):
    soil_df = make_soil_days(spark, {"F1": [34, 32, 35, 10]})
    alerts_df = alerts.low_moisture_alerts(soil_df, AlertRules(35, 2, 33.5))
    assert collect_sorted(alerts_df, "start_date", "end_date", "severity") == [
        (day(0), day(1), "CRITICAL")
    ]


def test_classifies_dry_spell_endings(spark):
    soil_df = make_soil_days(spark, {"F1": [10, 40, 10, None, 10, 10, 10]})
    assert collect_sorted(
        alerts.dry_spells(soil_df), "run_id", "qualifies", "ending"
    ) == [
        (1, False, "recovered"),
        (2, False, "no_data"),
        (3, True, "open"),
    ]


def test_alerts_are_non_adjacent_and_independent_of_partitioning(
    spark, odd_tables, many_partitions
):
    data = FarmData(spark, odd_tables)
    alert_rows = sorted(data.alerts.collect())
    assert alert_rows == sorted(
        alerts.low_moisture_alerts(data.soil.repartition(5)).collect()
    )
    for alert in alert_rows:
        assert alert.consecutive_days == (alert.end_date - alert.start_date).days + 1
    for previous, current in pairwise(alert_rows):
        assert (
            previous.farm_id != current.farm_id
            or (current.start_date - previous.end_date).days > 1
        )


def test_json_export_round_trips_alerts(spark, odd_tables):
    exported = sorted(alerts_json_export(spark, odd_tables).collect())
    expected = sorted(FarmData(spark, odd_tables).alerts.collect())
    for row, (farm_id, start, end, *rest) in zip(exported, expected, strict=True):
        assert row[:-1] == (farm_id, start.isoformat(), end.isoformat(), *rest)
        record = json.loads(row.json_text, parse_constant=pytest.fail)
        assert tuple(record) == ALERT_COLUMNS
        assert (
            tuple({**record, "avg_moisture": float(record["avg_moisture"])}.values())
            == row[:-1]
        )
