"""Tests that jobs minimise shuffle volume, even when no table is small enough to broadcast."""

from datetime import date, datetime
from itertools import groupby
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, expr, length, lit, udf

from furrow.models.learning import evaluate_ranking
from furrow.operators.alert_reports import alert_source_trace
from furrow.operators.audits import quality_scorecard, rejected_readings
from furrow.operators.cleaning import clean_readings
from furrow.operators.daily import daily_metrics
from furrow.operators.pseudonyms import pseudonymise
from furrow.operators.relational import union_all
from furrow.plans.alert_table import AlertLoader, AlertTable
from furrow.plans.daily_table import DailyLoader
from furrow.plans.erasure import ErasableTables
from furrow.plans.layers import LayeredTables
from furrow.rules import AlertRules
from furrow.session import materialise
from furrow.sources.csv_files import with_positions
from furrow.sources.stored import KeyedTable
from furrow.streaming.job import deduplicate_batch
from furrow.streaming.live_alerts import AlertNotices, LiveAlerts
from tests.builders import farms, raw_farms
from tests.odd_data import SCHEMAS
from tests.support import make_df, collect_sorted, measure_shuffle_bytes

NUM_ROWS = 20_000
FARM_IDS = [f"F{n}" for n in range(7)]


@pytest.fixture(scope="module")
def feed(spark):
    """Return a week of synthetic soil readings in which every 100th row has a duplicate ID."""
    timestamp_expr = (
        "TIMESTAMP_NTZ'2023-05-01' + make_dt_interval(0, 0, CAST(id / 2 AS INT))"
    )
    readings_df = spark.range(NUM_ROWS, numPartitions=2).selectExpr(
        "id AS src_row",
        "sha2(CAST(IF(id % 100 = 99, id DIV 200 * 100, id) AS STRING), 512) AS reading_id",
        "concat('F', id % 7) AS farm_id",
        "'SoilMoisture' AS sensor_type",
        "CAST(IF(id % 7 = 0, 10, 50) + id % 11 AS STRING) AS reading_value",
        f"date_format({timestamp_expr}, 'dd/MM/yyyy HH:mm') AS reading_ts",
        f"{timestamp_expr} AS received_at",
    )
    return materialise(readings_df)


@pytest.fixture(scope="module")
def share_shuffled(spark, feed):
    """Return a function that measures a job's shuffle bytes relative to a full feed shuffle."""
    baseline_bytes = measure_shuffle_bytes(
        spark, lambda: feed.repartition("reading_id")
    )
    return lambda job: measure_shuffle_bytes(spark, job) / baseline_bytes


@pytest.fixture
def notes(spark, tmp_path):
    """Return an empty table with a small key and a large string payload column."""
    return KeyedTable(
        spark, str(tmp_path), "src_row bigint, reading_id string", ["src_row"]
    )


def get_parquet_codecs(folder):
    footers = [pq.read_metadata(path) for path in Path(folder).rglob("part-*.parquet")]
    return {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    }


def test_erasure_does_not_shuffle_retained_rows(spark, feed, share_shuffled, tmp_path):
    delete_event = (1, datetime(2023, 6, 1), "delete", "F3", *[None] * 5)
    tables = ErasableTables(spark, str(tmp_path))
    updates_df = make_df(spark, SCHEMAS["farm_updates"], [delete_event])
    tables.load(feed, raw_farms(spark, *FARM_IDS), updates_df)
    assert share_shuffled(tables.erase_departed) < 0.1
    retained_df = feed.where(col("farm_id") != "F3")
    assert collect_sorted(tables.read("raw"), "src_row") == collect_sorted(
        retained_df, "src_row"
    )


def test_alert_load_shuffles_only_duplicate_readings(
    spark, feed, share_shuffled, tmp_path
):
    loader = AlertLoader(spark, str(tmp_path), farms(spark, *FARM_IDS))
    loader.load(1, feed.where(col("src_row") < NUM_ROWS / 2))
    assert (
        share_shuffled(
            lambda: loader.load(2, feed.where(col("src_row") >= NUM_ROWS / 2))
        )
        < 0.5
    )
    assert collect_sorted(loader.alerts.read(), "farm_id", "consecutive_days") == [
        ("F0", 7)
    ]


def test_micro_batch_shuffles_only_seen_and_duplicate_ids(feed, share_shuffled):
    seen_ids_df = feed.where("src_row = 1").select(
        "reading_id", lit(True).alias("_is_mark")
    )
    batch_df = union_all([feed.withColumn("_is_mark", lit(False)), seen_ids_df])
    assert (
        share_shuffled(lambda: deduplicate_batch(batch_df, "reading_id", ["src_row"]))
        < 0.3
    )
    actual = collect_sorted(
        deduplicate_batch(batch_df, "reading_id", ["src_row"]), "src_row"
    )
    assert actual == [(n,) for n in range(NUM_ROWS) if n != 1 and n % 100 != 99]


def test_daily_load_shuffles_only_duplicate_readings(
    spark, feed, share_shuffled, tmp_path
):
    loader = DailyLoader(spark, str(tmp_path), farms(spark, *FARM_IDS))
    loader.load(1, feed.where(col("src_row") < NUM_ROWS / 2))
    assert (
        share_shuffled(
            lambda: loader.load(2, feed.where(col("src_row") >= NUM_ROWS / 2))
        )
        < 0.5
    )
    assert loader.read().agg(F.sum("reading_value_count")).first()[0] == NUM_ROWS - 200


def test_keyed_table_read_does_not_shuffle_unchanged_rows(feed, notes, share_shuffled):
    notes.upsert(0, feed)
    notes.upsert(1, feed.where("src_row < 10").withColumn("reading_id", lit("revised")))
    assert share_shuffled(notes.read) < 0.3
    counts_df = (
        notes.read().groupBy((col("reading_id") == "revised").alias("revised")).count()
    )
    assert collect_sorted(counts_df) == [(False, NUM_ROWS - 10), (True, 10)]


def test_accumulate_shuffles_only_rows_with_existing_keys(feed, notes, share_shuffled):
    merge_functions = {"reading_id": concat}
    notes.accumulate(0, feed.where("src_row < 10"), merge_functions)
    int_key_df = feed.withColumn("src_row", col("src_row").cast("int"))
    assert (
        share_shuffled(lambda: notes.accumulate(1, int_key_df, merge_functions)) < 0.5
    )
    lengths_df = notes.read().groupBy(length("reading_id").alias("length")).count()
    assert collect_sorted(lengths_df) == [(128, NUM_ROWS - 10), (256, 10)]


def test_model_evaluation_scores_each_labelled_row_once(spark):
    calls = spark.sparkContext.accumulator(0)

    def score(row_id):
        calls.add(1)
        return row_id / 100

    examples_df = spark.range(100).selectExpr(
        "id", "IF(id < 10, id >= 5, NULL) AS verdict"
    )
    scored_df = examples_df.withColumn("score", udf(score, "double")("id"))
    assert collect_sorted(evaluate_ranking(scored_df, "verdict", "score")) == [
        (5, 5, 1.0)
    ]
    assert calls.value == 10


def test_incremental_alert_update_does_not_shuffle_unused_columns(
    spark, feed, share_shuffled, tmp_path
):
    daily_df = feed.selectExpr(
        "farm_id",
        "date_add(DATE'2023-05-01', CAST(src_row / 7 AS INT)) AS date",
        "'North' AS region",
        "'Rye' AS crop_type",
        "CAST(reading_value AS DOUBLE) AS reading_value_mean",
        "concat(reading_id, sha2(reading_id, 512), sha2(upper(reading_id), 512)) AS remark",
    )
    soil_table = KeyedTable(
        spark, f"{tmp_path}/soil", daily_df.schema.toDDL(), ["farm_id", "date"]
    )
    alerts = AlertTable(spark, str(tmp_path))
    soil_table.upsert(0, daily_df.limit(1))
    alerts.follow(0, soil_table)
    soil_table.upsert(1, daily_df)
    assert share_shuffled(lambda: alerts.follow(1, soil_table)) < 2
    assert collect_sorted(alerts.read(), "farm_id", "consecutive_days") == [
        ("F0", NUM_ROWS // 7 + 1)
    ]


def test_rejected_readings_does_not_shuffle_valid_rows(spark, feed, share_shuffled):
    farms_df = farms(spark, *FARM_IDS)
    assert share_shuffled(lambda: rejected_readings(feed, farms_df)) < 0.3
    rejected = collect_sorted(rejected_readings(feed, farms_df), "src_row", "reason")
    assert rejected == [(n, "duplicate") for n in range(99, NUM_ROWS, 100)]


def test_layers_are_loaded_without_shuffling_the_feed(
    spark, feed, share_shuffled, tmp_path
):
    layers = LayeredTables(spark, str(tmp_path))
    assert share_shuffled(lambda: layers.load(feed, farms(spark, *FARM_IDS))) < 0.3
    assert layers.read("cleansed").count() == NUM_ROWS - 200
    assert get_parquet_codecs(tmp_path) == {"ZSTD"}


def test_unsorted_feed_writes_one_file_per_date_partition(spark, feed, tmp_path):
    LayeredTables(spark, str(tmp_path)).load_raw(feed.repartition(8, "reading_id"))
    assert len(list(tmp_path.glob("raw/date=*/part-*.parquet"))) == 7


def test_alerts_use_zstd_compression_for_all_rule_versions(spark, feed, tmp_path):
    farms_df = farms(spark, *FARM_IDS)
    LiveAlerts(spark, str(tmp_path), farms_df).apply(0, clean_readings(feed))
    resumed = LiveAlerts(spark, str(tmp_path), farms_df, AlertRules(low_threshold=70))
    resumed.adopt_rules()
    assert collect_sorted(resumed.read_versions().groupBy("rule_version").count()) == [
        (1, 1),
        (2, 7),
    ]
    assert get_parquet_codecs(tmp_path) == {"ZSTD"}


def test_pseudonymised_release_does_not_shuffle_hashed_keys(spark, feed, capsys):
    daily_df = daily_metrics(clean_readings(feed), farms(spark, *FARM_IDS))
    release_df = pseudonymise(daily_df, "made up for the test")
    release_df.explain()
    assert "Exchange hashpartitioning" not in capsys.readouterr().out
    keys = [row.farm_key for row in release_df.collect()]
    assert [len(list(group)) for _, group in groupby(keys)] == [7] * len(FARM_IDS)


def test_first_notice_batch_skips_adjacent_day_lookup(spark, feed, tmp_path):
    notices = AlertNotices(spark, str(tmp_path), farms(spark, *FARM_IDS))
    with patch.object(AlertTable, "days_around", side_effect=AssertionError):
        notices.apply(0, clean_readings(feed))
    notices.close_all()
    actual = collect_sorted(notices.read(), "farm_id", "notice_date", "notice")
    assert actual == [("F0", date(2023, 5, 3), "raised")]


def test_with_positions_shuffles_only_blocks_with_gaps(feed, share_shuffled):
    lines_df = feed.withColumn("expected", col("src_row") + 1).withColumn(
        "src_row", expr("IF(src_row < 100, src_row * 3, src_row + 130000)")
    )
    assert share_shuffled(lambda: with_positions(lines_df)) < 0.1
    assert with_positions(lines_df).where("position = expected").count() == NUM_ROWS


def test_scorecard_shuffles_only_duplicate_ids(spark, feed, share_shuffled):
    limits_df = make_df(
        spark, SCHEMAS["sensor_limits"], [("SoilMoisture", "%", 0.0, 100.0)]
    )
    farms_df = farms(spark, *FARM_IDS)
    assert share_shuffled(lambda: quality_scorecard(feed, farms_df, limits_df)) < 0.5
    scores = quality_scorecard(feed, farms_df, limits_df).collect()
    assert (
        sum(round(row.uniqueness * row.row_count) for row in scores) == NUM_ROWS - 200
    )


def test_source_trace_shuffles_only_readings_linked_to_alerts(
    spark, feed, share_shuffled
):
    farms_df = farms(spark, *FARM_IDS)
    assert share_shuffled(lambda: alert_source_trace(feed, farms_df)) < 0.5
    actual = collect_sorted(alert_source_trace(feed, farms_df), "src_row")
    assert actual == [(n,) for n in range(0, NUM_ROWS, 7) if n % 100 != 99]
