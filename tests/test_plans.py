"""Tests for cluster-specific behaviour: shuffles, skew, retries and shared storage."""

import re
from types import SimpleNamespace

import pytest

from furrow.operators.cleaning import enrich_readings
from furrow.plans.dataset import FarmData
from furrow.queries.sql import load_statement
from furrow.session import shared_folder
from tests.builders import farms
from tests.support import settings


def get_query_plan(df, capsys):
    df.explain()
    return capsys.readouterr().out.split("== Initial Plan ==")[0]


def test_alerts_shuffle_by_id_then_by_day_then_by_farm(spark, odd_tables, capsys):
    plan = get_query_plan(FarmData(spark, odd_tables).alerts, capsys)
    shuffle_keys = re.findall(
        r"Exchange hashpartitioning\((.*), \d+\)", re.sub(r"#\d+L?", "", plan)
    )
    register_key = "farm_id"
    assert shuffle_keys == [
        "farm_id",
        "farm_id, date, sensor_type",
        "reading_id",
        register_key,
    ]
    assert not re.search(
        "Python|Cartesian|NestedLoop|SinglePartition|received_at", plan
    )


def test_parses_timestamps_once_and_partially_deduplicates_before_shuffle(
    spark, odd_tables, capsys
):
    plan = get_query_plan(FarmData(spark, odd_tables).daily, capsys)
    assert plan.count("as timestamp_ntz)") == 1
    assert re.search(r"Exchange hashpartitioning\(reading_id.*\n.*partial_min_by", plan)


def test_uses_skew_join_when_register_is_too_large_to_broadcast(spark, capsys):
    readings_df = spark.range(20_000, numPartitions=8).selectExpr(
        "IF(id % 10 < 9, 'HOT', concat('F', id)) AS farm_id",
        "TIMESTAMP_NTZ'2023-05-01' + make_dt_interval(0, 0, CAST(id AS INT)) AS reading_ts",
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with settings(spark, skew_join_conf):
        enriched_df = enrich_readings(readings_df, farms(spark, "HOT", "F9"))
        assert len(enriched_df.collect()) == 20_000
        assert "skew=true" in get_query_plan(enriched_df, capsys)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))
