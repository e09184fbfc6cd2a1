"""Streams, stopped midway and resumed, against plain recomputations over all rows."""

import math
import statistics
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import batched, pairwise
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from furrow.cli import main
from furrow.operators.cleaning import clean_readings
from furrow.plans.daily_table import DailyTable
from furrow.plans.dataset import FarmData
from furrow.queries.sql import load_statement
from furrow.schemas import MESSAGES_SCHEMA, RAW_READINGS_SCHEMA
from furrow.streaming.ingest import ARRIVAL_ORDER, CleanReadingStream, MessageStream
from furrow.streaming.job import message_stream, reading_stream
from furrow.streaming.live_alerts import AlertNotices, LiveAlerts
from furrow.streaming.live_tables import AnomalyFlags, LatestReadings, RegionWindows
from furrow.streaming.monitors import QualityMonitor, SilenceMonitor
from tests import odd_data, plain_python
from tests.builders import day, farms, raw_farms, raw_readings, raw_row
from tests.support import (
    arrow_table,
    assert_matches_sql,
    assert_rows,
    collect_sorted,
    stopping_once,
)


def run_stream_with_restart(
    job,
    rows,
    base_dir,
    stop_in,
    schema=RAW_READINGS_SCHEMA,
    source=reading_stream,
    batches=3,
):
    """Stream the rows in batches. Inject a failure at `stop_in` in the second batch, then retry it."""
    input_dir = base_dir / "inbox"
    input_dir.mkdir()
    for batch_id, batch in enumerate(batched(rows, math.ceil(len(rows) / batches))):
        pq.write_table(arrow_table(schema, batch), input_dir / f"{batch_id}.parquet")
        if batch_id == 1:
            with stopping_once(*stop_in):
                job.catch_up(source(job.spark, str(input_dir)))
        job.catch_up(source(job.spark, str(input_dir)))


@pytest.fixture(scope="module")
def followed(spark, odd_tables, tmp_path_factory):
    """Stream clean readings to four sinks, failing once between two writes of the last sink."""
    base_dir = tmp_path_factory.mktemp("stream")
    farms_df = FarmData(spark, odd_tables).farms
    sinks = {
        "daily": DailyTable(spark, str(base_dir), farms_df),
        "alerts": LiveAlerts(spark, str(base_dir), farms_df),
        "latest": LatestReadings(spark, str(base_dir)),
        "flags": AnomalyFlags(spark, str(base_dir)),
    }
    job = CleanReadingStream(spark, str(base_dir), list(sinks.values()))
    rows = sorted(odd_data.tables()["sensor_readings"])
    run_stream_with_restart(
        job, rows, base_dir, stop_in=(sinks["flags"].statistics, "accumulate")
    )
    return SimpleNamespace(folder=base_dir, readings=job.readings, **sinks)


@pytest.fixture(scope="module")
def readings_by_sensor(odd_database):
    grouped_readings = defaultdict(list)
    readings = odd_database.sql(load_statement("clean_readings")).fetchall()
    for src_row, _, *sensor_key, value, reading_ts in sorted(readings):
        if None not in sensor_key:
            grouped_readings[tuple(sensor_key)].append((reading_ts, src_row, value))
    return grouped_readings


def test_clean_readings_match_batch_result(followed, odd_database):
    assert followed.readings.batches() == [0, 1, 2]
    stored_df = followed.readings.read().drop("received_at")
    assert_matches_sql(stored_df, odd_database, load_statement("clean_readings"))


def test_state_store_holds_only_reading_ids_and_timestamps(spark, followed):
    state_df = spark.read.format("statestore").load(
        f"{followed.folder}/clean_readings_progress"
    )
    assert state_df.select("key.*").columns == ["reading_id"]
    assert [dtype for _, dtype in state_df.select("value.*").dtypes] == [
        "timestamp"
    ] * 2


def test_daily_metrics_match_batch_result(followed, odd_database):
    assert_matches_sql(
        followed.daily.read(), odd_database, load_statement("daily_metrics")
    )


def test_alerts_match_batch_result(followed, odd_database):
    assert_matches_sql(
        followed.alerts.read(), odd_database, load_statement("low_moisture_alerts")
    )


def test_latest_readings(followed, readings_by_sensor):
    expected = []
    for sensor_key, readings in readings_by_sensor.items():
        reading_ts, src_row, value = max(readings)
        expected.append((*sensor_key, src_row, reading_ts, value, len(readings)))
    assert_rows(followed.latest.read(), expected)


def test_anomaly_flags(followed, readings_by_sensor):
    expected = []
    for sensor_key, readings in readings_by_sensor.items():
        history = []
        for reading_ts, src_row, value in readings:
            if not math.isfinite(value):
                continue
            if len(history) >= 30 and len(set(history)) > 1:
                z_score = (value - statistics.fmean(history)) / statistics.stdev(
                    history
                )
                if abs(z_score) > 3:
                    expected.append(
                        (src_row, *sensor_key, reading_ts, value, len(history), z_score)
                    )
            history.append(value)
    assert expected
    assert_rows(followed.flags.read(), expected)


def test_anomaly_flags_skip_zero_variance_history_and_are_numerically_stable(
    spark, tmp_path, many_partitions
):
    values = [0.1] * 40 + [0.2, 1e15]
    readings_df = clean_readings(
        raw_readings(spark, [raw_row(*row) for row in enumerate(values)])
    )
    flags = AnomalyFlags(spark, str(tmp_path))
    flags.apply(0, readings_df.where("src_row < 3"))
    flags.apply(1, readings_df.where("src_row >= 3"))
    z_score = (1e15 - statistics.fmean(values[:-1])) / statistics.stdev(values[:-1])
    assert_rows(
        flags.read().select("src_row", "history_count", "z_score"), [(41, 41, z_score)]
    )


def test_region_windows_keep_first_arrival_and_quarantine_late_or_future_readings(
    spark, tmp_path
):
    rows = [
        raw_row(5, 1, on=1, received=0),
        raw_row(9, 20, reading_id="A"),
        raw_row(1, 99, reading_id="A", received=1),
        raw_row(6, 50, received=1),
        raw_row(7, 1, received=2),
        raw_row(8, 1, farm="STRANGER", received=2),
    ]
    windows = RegionWindows(spark, str(tmp_path), farms(spark, "F1"))
    job = CleanReadingStream(spark, str(tmp_path), [windows], ARRIVAL_ORDER)
    run_stream_with_restart(
        job, rows, tmp_path, stop_in=(windows.table, "accumulate"), batches=2
    )
    noon = rows[1][-1] - timedelta(hours=1)
    window_starts = [noon - timedelta(hours=hours) for hours in (18, 12, 6, 0)]
    assert collect_sorted(windows.read()) == [
        ("North", start, 2, 1, 35.0) for start in window_starts
    ]
    quarantined_rows = collect_sorted(windows.set_aside.read(), "src_row", "reason")
    assert quarantined_rows == [(5, "future_dated"), (7, "too_late")]


@pytest.mark.parametrize("cuts", [(), (3, 5, 8)])
def test_notices_track_alert_lifecycle(spark, tmp_path, cuts):
    # Each event is (value, event day, arrival day).
    events = [
        *((25, 1, 1), (25, 2, 2), (25, 3, 3)),
        (25, 4, 4),
        *((90, 5, 5), (-100, 5, 5)),
        (25, 0, 6),
        *((90, 2, 8), (10, 8, 8)),
    ]
    rows = [
        raw_row(i, value, event_day, received=arrival_day)
        for i, (value, event_day, arrival_day) in enumerate(events)
    ]
    notices = AlertNotices(spark, str(tmp_path), farms(spark, "F1"))
    for batch_id, (start, end) in enumerate(pairwise((0, *cuts, len(rows)))):
        for _ in range(2):
            notices.apply(
                batch_id, clean_readings(raw_readings(spark, rows[start:end]))
            )
    assert notices.closed_through() == day(7)
    for _ in range(2):
        notices.close_all()
    actual = collect_sorted(
        notices.read(), "notice_date", "notice", "start_date", "end_date", "severity"
    )
    assert actual == [
        (day(3), "raised", day(1), day(3), "WARNING"),
        (day(5), "regraded", day(1), day(5), "CRITICAL"),
        (day(6), "raised", day(0), day(5), "WARNING"),
        (day(6), "withdrawn", day(1), day(5), "CRITICAL"),
        (day(8), "raised", day(3), day(5), "CRITICAL"),
        (day(8), "withdrawn", day(0), day(5), "WARNING"),
    ]


def test_messages_are_written_exactly_once_to_valid_or_dead_letter_table(
    spark, tmp_path
):
    messages = odd_data.tables()["sensor_messages"]
    job = MessageStream(spark, str(tmp_path))
    run_stream_with_restart(
        job,
        messages,
        tmp_path,
        (job.dead_letters, "append"),
        MESSAGES_SCHEMA,
        message_stream,
    )
    parsed = {row: plain_python.parse_message(row[2]) for row in messages}
    assert_rows(job.read(), [(*row[:2], *reading) for row, reading in parsed.items()])
    dead_letters_df = job.dead_letters.read().select(
        "message_id", "received_at", "payload"
    )
    assert_rows(
        dead_letters_df, [row for row, reading in parsed.items() if reading[0] != "ok"]
    )


def test_hourly_quality_metrics(spark, odd_tables, tmp_path):
    rows = odd_data.tables()["sensor_readings"]
    farms_df = FarmData(spark, odd_tables).farms
    job = QualityMonitor(spark, str(tmp_path), farms_df)
    run_stream_with_restart(job, sorted(rows), tmp_path, stop_in=(job.hours, "merge"))
    known_farm_ids = {farm.farm_id for farm in farms_df.collect()} - {None}
    hourly_counts = defaultdict(Counter)
    for _, *fields, received_at in rows:
        _, farm_id, _, value, reading_ts = plain_python.parse_reading(fields)
        hourly_counts[received_at.replace(minute=0)].update(
            rows=1,
            unusable=int(value is None or reading_ts is None),
            unknown=int(farm_id not in known_farm_ids),
            late=int(
                reading_ts is not None and received_at - reading_ts > timedelta(hours=1)
            ),
        )
    expected = [
        (hour, *counts.values(), 20 * counts["unusable"] > counts["rows"])
        for hour, counts in hourly_counts.items()
    ]
    assert_rows(job.read(), expected)


def test_silence_stays_open_until_farm_reports_again(spark, tmp_path):
    events = [
        ("QUIET", 0),
        ("BUSY", 2),
        ("BUSY", 3),
        ("NA", 3),
        ("QUIET", 4),
        (None, 6),
    ]
    rows = [
        raw_row(i, "bad", farm=farm_id, received=arrival_day)
        for i, (farm_id, arrival_day) in enumerate(events)
    ]
    arrival_ts = {
        arrival_day: row[-1] for (_, arrival_day), row in zip(events, rows, strict=True)
    }
    job = SilenceMonitor(spark, str(tmp_path))
    run_stream_with_restart(job, rows, tmp_path, stop_in=(job.last_seen, "upsert"))
    assert job.silences.changes(0).count() == 0
    assert collect_sorted(job.silences.read(before=2)) == [
        ("QUIET", arrival_ts[0], None)
    ]
    assert collect_sorted(job.read()) == [
        ("BUSY", arrival_ts[3], None),
        ("QUIET", arrival_ts[0], arrival_ts[4]),
    ]


def test_stream_command_backfills_newly_added_tables(spark, odd_tables, tmp_path):
    input_dir = f"{tmp_path}/inbox"
    output_dir = f"{tmp_path}/live"
    raw_readings(spark, [raw_row(1, 10)]).write.parquet(input_dir)
    main(["stream", input_dir, odd_tables, output_dir, "--tables", "daily"])
    assert not (tmp_path / "live" / "latest_readings").exists()

    raw_readings(spark, [raw_row(2, 20, on=3)]).write.mode("append").parquet(input_dir)
    main(
        ["stream", input_dir, odd_tables, output_dir, "--tables", "latest", "silences"]
    )
    assert collect_sorted(
        LatestReadings(spark, output_dir).read(), "reading_value", "readings"
    ) == [(20.0, 2)]
    assert SilenceMonitor(spark, output_dir).read().count() == 1


def test_stream_command_accepts_threshold_options(spark, tmp_path):
    input_dir = f"{tmp_path}/inbox"
    output_dir = f"{tmp_path}/live"
    raw_farms(spark, "F1").write.parquet(f"{tmp_path}/farms.parquet")
    raw_readings(spark, [raw_row(1, 35)]).write.parquet(input_dir)
    rule_args = [
        "--low-threshold",
        "40",
        "--min-days",
        "1",
        "--critical-threshold",
        "36",
    ]
    main(
        [
            "stream",
            input_dir,
            str(tmp_path),
            output_dir,
            "--tables",
            "alerts",
            *rule_args,
        ]
    )
    assert collect_sorted(
        LiveAlerts(spark, output_dir, farms(spark)).read(), "severity"
    ) == [("CRITICAL",)]
