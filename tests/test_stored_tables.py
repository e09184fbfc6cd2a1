"""Test stored tables and their loaders for idempotency, failure recovery and late-arriving data."""

import operator
import random
from pathlib import Path

import pytest

from furrow.operators.alerts import low_moisture_alerts
from furrow.operators.cleaning import clean_readings
from furrow.operators.daily import daily_metrics
from furrow.plans.alert_table import AlertLoader
from furrow.plans.backfill import BackfilledReadings
from furrow.plans.daily_table import DailyLoader
from furrow.plans.dataset import FarmData
from furrow.plans.layers import LayeredTables
from furrow.plans.quarantine import RowCountMismatch, reconcile_row_counts
from furrow.plans.register_table import RegisterTable, RestatedMetrics
from furrow.queries import stored
from furrow.queries.sql import load_statement
from furrow.sources.stored import AppendTable, KeyedTable
from tests.builders import day, farms, raw_farms, raw_readings, raw_row
from tests.support import assert_matches_sql, make_df, collect_sorted, stopping_once

KEY_VALUE_SCHEMA = "k string, n bigint"


def test_append_is_idempotent_and_ignores_partial_writes(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    assert table.read().dtypes == [("k", "string"), ("n", "bigint")]
    no_success_marker = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
    uncommitted_df = make_df(spark, KEY_VALUE_SCHEMA, [("torn", 0)])
    uncommitted_df.write.options(**no_success_marker).parquet(
        f"{tmp_path}/batch-00000000-0"
    )

    assert table.append(0, make_df(spark, KEY_VALUE_SCHEMA, [("a", 1)]))
    reopened = AppendTable(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    assert not reopened.append(0, make_df(spark, KEY_VALUE_SCHEMA, [("again", 1)]))
    assert collect_sorted(reopened.read()) == [("a", 1)]


def test_compaction_limits_directories_scanned(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), "id bigint", merge_every=4)
    batch_ids = range(970, 1036)
    for batch_id in batch_ids:
        table.append(batch_id, spark.range(batch_id, batch_id + 1, numPartitions=1))
    reopened = AppendTable(spark, str(tmp_path), "id bigint", merge_every=4)
    for before, expected_dir_count in [(1036, 3), (1007, 4)]:
        df = reopened.read(before)
        assert (
            len({Path(file).parent for file in df.inputFiles()}) == expected_dir_count
        )
        assert collect_sorted(df) == [(batch_id,) for batch_id in range(970, before)]


def test_read_with_matching_keys_does_not_shuffle_stored_ids(spark, tmp_path, capsys):
    table = AppendTable(spark, str(tmp_path), "id bigint")
    table.append(0, spark.range(1000))
    matched_df = table.read(matching=spark.range(998, 1003))
    assert len(matched_df.collect()) == 2
    matched_df.explain()
    assert "hashpartitioning" not in capsys.readouterr().out


def test_keyed_table_reads_are_consistent_across_snapshots(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["k"], snapshot_every=2)
    combiners = {"n": operator.add}
    table.accumulate(
        0, make_df(spark, KEY_VALUE_SCHEMA, [("a", 1), ("b", 2), (None, 3)]), combiners
    )
    table.merge(
        1,
        make_df(spark, f"change_type string, {KEY_VALUE_SCHEMA}", [("delete", "b", 2)]),
    )
    for _ in range(2):
        table.accumulate(
            2, make_df(spark, KEY_VALUE_SCHEMA, [("b", 10), (None, 10)]), combiners
        )
    assert len(list(tmp_path.glob("snapshots/*/*"))) == 1
    assert collect_sorted(table.read()) == [(None, 13), ("a", 1), ("b", 10)]
    assert collect_sorted(table.read(before=2)) == [(None, 3), ("a", 1)]
    assert collect_sorted(table.read(before=1)) == [(None, 3), ("a", 1), ("b", 2)]


def test_daily_load_updates_only_affected_days_and_recovers_from_failure(
    spark, tmp_path
):
    first_batch = [
        raw_row(5, 10),
        raw_row(6, 40, on=1),
        raw_row(7, "bad", reading_id="B"),
    ]
    second_batch = [
        raw_row(1, 99, reading_id="R5"),
        raw_row(2, 99, reading_id="B"),
        raw_row(3, 20),
    ]
    loader = DailyLoader(spark, str(tmp_path), farms(spark, "F1"))
    loader.load(1, raw_readings(spark, first_batch))
    with stopping_once(loader.daily, "apply"):
        loader.load(2, raw_readings(spark, second_batch))

    resumed_loader = DailyLoader(spark, str(tmp_path), farms(spark, "F1"))
    with pytest.raises(ValueError, match="stopped midway"):
        resumed_loader.load(3, raw_readings(spark, []))
    for batch_id, rows in [
        (2, second_batch),
        (2, second_batch),
        (1, first_batch),
        (3, []),
    ]:
        resumed_loader.load(batch_id, raw_readings(spark, rows))
    with pytest.raises(ValueError, match="too late"):
        resumed_loader.load(0, raw_readings(spark, []))
    actual = collect_sorted(
        resumed_loader.read(),
        "date",
        "reading_value_mean",
        "reading_value_std",
        "last_load",
    )
    assert actual == [(day(0), 15.0, 7.07, 2), (day(1), 40.0, None, 1)]
    assert collect_sorted(resumed_loader.daily.table.changes(2), "date") == [(day(0),)]


def test_late_duplicate_with_lower_src_row_deletes_another_farms_alert(spark, tmp_path):
    loader = AlertLoader(spark, str(tmp_path), farms(spark, "F1", "F2"))
    initial_df = raw_readings(spark, [raw_row(10 + i, 10, i) for i in range(3)])
    late_df = raw_readings(spark, [raw_row(1, 50, reading_id="R11", farm="F2")])
    assert collect_sorted(loader.load(1, initial_df), "change_type", "farm_id") == [
        ("insert", "F1")
    ]
    for _ in range(2):
        assert collect_sorted(loader.load(2, late_df), "change_type", "farm_id") == [
            ("delete", "F1")
        ]
    assert loader.load(3, initial_df.union(late_df)).count() == 0
    assert loader.alerts.read().count() == 0


def test_alert_load_recomputes_only_affected_days_and_adjacent_streaks(spark, tmp_path):
    loader = AlertLoader(spark, str(tmp_path), farms(spark, "F1"))
    values = [10] * 4 + [50] * 10 + [10] * 6
    loader.load(
        1, raw_readings(spark, [raw_row(i, value, i) for i, value in enumerate(values)])
    )
    alert_changes_df = loader.load(2, raw_readings(spark, [raw_row(20, 10, on=20)]))
    assert collect_sorted(
        alert_changes_df, "change_type", "start_date", "end_date"
    ) == [("update", day(14), day(20))]
    soil_changes_df = loader.soil.changes(2)
    assert collect_sorted(soil_changes_df, "date") == [(day(20),)]
    window_days = collect_sorted(
        loader.alerts.days_around(soil_changes_df.select("farm_id", "date"), before=2),
        "date",
    )
    assert window_days == [(day(i),) for i in range(14, 23)]
    humidity_df = raw_readings(spark, [raw_row(21, 10, on=3, sensor_type="Humidity")])
    assert loader.load(3, humidity_df).count() == loader.soil.changes(3).count() == 0


def test_out_of_order_alert_loads_match_full_recompute(spark, tmp_path):
    rng = random.Random(2)
    farm_ids = [f"F{i}" for i in range(30)]
    rows = [
        raw_row(
            src_row,
            rng.choice([5, 15, 25, 25, 70]),
            rng.randrange(40),
            reading_id=str(rng.randrange(6000)),
            farm=rng.choice(farm_ids),
        )
        for src_row in rng.sample(range(2400), 2400)
    ]
    farms_df = farms(spark, *farm_ids)
    loader = AlertLoader(spark, str(tmp_path), farms_df)
    for batch_id, batch in enumerate([rows[:2000], rows[2000:2300], rows[2300:]]):
        loader.load(batch_id, raw_readings(spark, batch))
    daily_df = daily_metrics(clean_readings(raw_readings(spark, rows)), farms_df)
    assert collect_sorted(loader.alerts.read()) == collect_sorted(
        low_moisture_alerts(daily_df)
    )


@pytest.mark.parametrize(
    ("job", "columns", "expected"),
    [
        (
            stored.incremental_daily_merge,
            ["date", "reading_value_mean"],
            [(day(0), 15.0), (day(1), 10.0), (day(2), 10.0)],
        ),
        (
            stored.incremental_alert_changes,
            ["change_type", "avg_moisture"],
            [("insert", 11.67)],
        ),
    ],
)
def test_rerun_ingests_new_rows_and_is_idempotent(
    spark, tmp_path, job, columns, expected
):
    feed_path = f"{tmp_path}/sensor_readings.parquet"
    output_dir = tmp_path / "output"
    raw_farms(spark, "F1").write.parquet(f"{tmp_path}/farms.parquet")
    raw_readings(
        spark, [raw_row(1, 10), raw_row(2, 10, on=1, received=70)]
    ).write.parquet(feed_path)
    job(spark, str(tmp_path), str(output_dir))

    new_rows = [raw_row(3, 20, received=70), raw_row(4, 10, on=2, received=80)]
    raw_readings(spark, new_rows).write.mode("append").parquet(feed_path)
    assert (
        collect_sorted(job(spark, str(tmp_path), str(output_dir)), *columns) == expected
    )
    files_before = sorted(output_dir.rglob("*"))
    assert (
        collect_sorted(job(spark, str(tmp_path), str(output_dir)), *columns) == expected
    )
    assert sorted(output_dir.rglob("*")) == files_before


def test_tables_not_synced_with_feed_warn_about_new_readings(spark, tmp_path, caplog):
    for rows in ([raw_row(1, 10)], [raw_row(1, 10), raw_row(2, 20)]):
        assert not caplog.records
        readings_df = clean_readings(raw_readings(spark, rows))
        BackfilledReadings(spark, str(tmp_path)).create(readings_df)
        RestatedMetrics(spark, str(tmp_path)).create(
            daily_metrics(readings_df, farms(spark, "F1"))
        )
    assert "1 later readings" in caplog.text and "with 1 readings, not 2" in caplog.text


def test_register_upsert_handles_out_of_order_and_duplicate_updates(
    spark, odd_tables, odd_database, tmp_path
):
    data = FarmData(spark, odd_tables)
    table = RegisterTable(spark, str(tmp_path))
    updates_df = data.table("farm_updates")
    table.create(data.farms)
    for predicate in ["month(changed_at) >= 5", "month(changed_at) < 5", "true"]:
        table.merge(updates_df.where(predicate))
    assert_matches_sql(
        table.read(), odd_database, load_statement("farm_register_upsert")
    )
    invalid_changes_sql = f"""
        SELECT DISTINCT * FROM farm_updates
        ANTI JOIN ({load_statement("register_events")}) USING (change_id)"""
    assert (
        assert_matches_sql(
            table.invalid_changes.read(), odd_database, invalid_changes_sql
        )
        > 0
    )


def test_restatement_matches_full_recompute_and_is_idempotent(spark, tmp_path):
    rows = [
        raw_row(i, i, farm=farm_id)
        for i, farm_id in enumerate(["GONE", "MOVED", "NEW"])
    ]
    readings_df = clean_readings(raw_readings(spark, rows))
    farms_df = farms(spark, "MOVED", "NEW", "SILENT").replace("North", "South")
    table = RestatedMetrics(spark, str(tmp_path))
    table.create(daily_metrics(readings_df, farms(spark, "GONE", "MOVED")))
    assert collect_sorted(
        table.restate(readings_df, farms_df), "farm_id", "change_type", "region"
    ) == [
        ("GONE", "delete", "North"),
        ("MOVED", "update", "South"),
        ("NEW", "insert", "South"),
    ]
    assert table.restate(readings_df, farms_df).count() == 0
    assert collect_sorted(table.read()) == collect_sorted(
        daily_metrics(readings_df, farms_df)
    )


def test_reload_overwrites_only_affected_date_partitions(spark, tmp_path):
    tables = LayeredTables(spark, str(tmp_path))
    farms_df = farms(spark, "F1")
    for _ in range(2):
        tables.load(
            raw_readings(spark, [raw_row(i, 10, i) for i in range(3)]), farms_df
        )
    assert collect_sorted(tables.inventory(), "row_count") == [(1,)] * 9
    unaffected_files = sorted(tmp_path.glob(f"*/date={day(0)}/part-*"))

    tables.load_raw(
        raw_readings(spark, [raw_row(1, 55, on=1), raw_row(2, "bad", on=2)])
    )
    tables.build_cleansed([day(1), day(2)])
    tables.build_curated(farms_df, [day(1), day(2)])
    curated_rows = collect_sorted(tables.read("curated"), "date", "reading_value_mean")
    assert curated_rows == [(day(0), 10.0), (day(1), 55.0)]
    assert sorted(tmp_path.glob(f"*/date={day(0)}/part-*")) == unaffected_files


def test_row_count_reconciliation_detects_missing_row(spark):
    raw_df = raw_readings(spark, [raw_row(1, 10), raw_row(2, "bad")])
    daily_df = daily_metrics(clean_readings(raw_df), farms(spark, "F1"))
    assert reconcile_row_counts(raw_df, daily_df, raw_df.where("src_row = 2")) == (
        2,
        1,
        1,
    )
    with pytest.raises(RowCountMismatch):
        reconcile_row_counts(raw_df, daily_df, raw_df.limit(0))
