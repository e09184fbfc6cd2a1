"""Test live alerts when the alert rules change between streaming runs."""

import pytest

from furrow.cli import main
from furrow.operators.cleaning import clean_readings
from furrow.plans.alert_table import AlertTable
from furrow.rules import AlertRules
from furrow.schemas import InvalidInput
from furrow.sources.settings import read_alert_rules
from furrow.streaming.live_alerts import AlertNotices, LiveAlerts
from furrow.streaming.live_tables import RegionWindows
from tests.builders import farms, raw_farms, raw_readings, raw_row
from tests.support import collect_sorted, stopping_once

BROADER_RULES = AlertRules(low_threshold=35, min_days=2, critical_threshold=25)


def collect_versions(alerts):
    columns = ("rule_version", "farm_id", "consecutive_days", "severity")
    return collect_sorted(alerts.read_versions(), *columns)


def test_rule_change_restates_all_alerts_and_preserves_previous_version(
    spark, tmp_path
):
    input_dir = f"{tmp_path}/inbox"
    output_dir = f"{tmp_path}/live"
    rules_path = tmp_path / "rules.json"
    raw_farms(spark, "F1", "QUIET").write.parquet(f"{tmp_path}/farms.parquet")

    def run_stream(rules_json, *rows):
        rules_path.write_text(rules_json)
        if rows:
            raw_readings(spark, rows).write.mode("append").parquet(input_dir)
        main(
            [
                "stream",
                input_dir,
                str(tmp_path),
                output_dir,
                "--tables",
                "alerts",
                "--rules",
                str(rules_path),
            ]
        )
        return LiveAlerts(spark, output_dir, farms(spark))

    quiet_farm_rows = [raw_row(10 + i, 33, i, farm="QUIET") for i in range(2)]
    run_stream("{}", *quiet_farm_rows, *(raw_row(i, 22, i) for i in range(3)))
    broader_rules_json = (
        '{"low_threshold": 35, "min_days": 2, "critical_threshold": 25}'
    )
    original_alert = (1, "F1", 3, "WARNING")
    restated_alert = (2, "QUIET", 2, "WARNING")
    assert collect_versions(run_stream(broader_rules_json)) == [
        original_alert,
        (2, "F1", 3, "CRITICAL"),
        restated_alert,
    ]

    alerts = run_stream(
        broader_rules_json,
        raw_row(3, 22, on=3),
        raw_row(4, 99, on=1, reading_id="R1", received=3),
    )
    assert collect_versions(alerts) == [
        original_alert,
        (2, "F1", 4, "CRITICAL"),
        restated_alert,
    ]
    assert collect_sorted(alerts.read(), "farm_id") == [("F1",), ("QUIET",)]
    rule_history = collect_sorted(alerts.rule_log.read().drop("adopted_at"))
    assert rule_history == [(1, 30.0, 3, 20.0, 0), (2, 35.0, 2, 25.0, 1)]


def test_recovers_from_failures_during_batch_and_restatement(spark, tmp_path):
    def make_live_alerts(*rules):
        return LiveAlerts(spark, str(tmp_path), farms(spark, "F1"), *rules)

    def make_dry_readings(*day_offsets):
        return clean_readings(
            raw_readings(spark, [raw_row(i, 22, i) for i in day_offsets])
        )

    make_live_alerts().apply(0, make_dry_readings(0, 1, 2))
    with stopping_once(AlertTable, "follow"):
        make_live_alerts().apply(1, make_dry_readings(3))
    with stopping_once(AlertTable, "restate"):
        make_live_alerts(BROADER_RULES).adopt_rules()
    reverted_alerts = make_live_alerts()
    reverted_alerts.adopt_rules()
    assert reverted_alerts.next_batch() == 1
    reverted_alerts.apply(1, make_dry_readings(3))
    expected = [
        (1, "F1", 3, "WARNING"),
        (2, "F1", 3, "CRITICAL"),
        (3, "F1", 4, "WARNING"),
    ]
    assert collect_versions(reverted_alerts) == expected


@pytest.mark.parametrize("table", [AlertNotices, RegionWindows])
def test_tables_without_restatement_support_reject_rule_changes(spark, tmp_path, table):
    for _ in range(2):
        table(spark, str(tmp_path), farms(spark)).adopt_rules()
    with pytest.raises(ValueError, match="cannot be restated"):
        table(spark, str(tmp_path), farms(spark), BROADER_RULES).adopt_rules()


@pytest.mark.parametrize(
    "text",
    [
        "",
        "[]",
        '{"low": 35}',
        '{"min_days": 2.5}',
        '{"min_days": true}',
        '{"low_threshold": NaN}',
    ],
)
def test_rejects_invalid_rules_file(spark, tmp_path, text):
    (tmp_path / "rules.json").write_text(text)
    with pytest.raises(InvalidInput):
        read_alert_rules(spark, f"{tmp_path}/rules.json")
