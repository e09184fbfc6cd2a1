"""Tests for data erasure and pseudonymised releases, using synthetic farms."""

import hashlib
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from furrow.cli import main
from furrow.operators.pseudonyms import pseudonymise
from furrow.operators.register import find_deleted_farm_ids
from furrow.plans.erasure import TABLES, ErasableTables
from furrow.plans.layers import LayeredTables
from furrow.schemas import DAILY_METRICS_SCHEMA
from furrow.sources.exports import OutputFolder
from tests.builders import day, raw_farms, raw_readings, raw_row
from tests.odd_data import SCHEMAS
from tests.support import make_df, collect_sorted, stopping_once

ERASURE_COUNTS = [
    ("cleansed", day(0), 1, 1),
    ("cleansed", day(1), 1, 0),
    ("curated", day(0), 1, 1),
    ("farm_updates", None, 2, 1),
    ("farms", None, 2, 1),
    ("raw", day(0), 1, 1),
    ("raw", day(1), 1, 0),
    ("raw", day(2), 0, 1),
]


def make_updates(spark, *changes):
    """Build farm updates from (change ID, effective hour, change type, farm ID) tuples."""
    rows = [
        (change_id, datetime(2023, 4, 1, hour), change_type, farm_id, *[None] * 5)
        for change_id, hour, change_type, farm_id in changes
    ]
    return make_df(spark, SCHEMAS["farm_updates"], rows)


def read_stored_values(folder):
    files = folder.rglob("part-*.parquet")
    columns = [
        column for file in files for column in pq.ParquetFile(file).read().columns
    ]
    return {
        str(value).strip().lower() for column in columns for value in column.to_pylist()
    }


@pytest.fixture
def stored(spark, tmp_path):
    readings = [
        raw_row(1, 10, farm="GONE"),
        raw_row(2, 20),
        raw_row(3, 30, on=1, farm=" gone"),
        raw_row(4, 40, on=2, reading_id="R1"),
    ]
    changes = [(1, 0, "delete", "GONE")] * 2 + [(2, 0, "upsert", "F1")]
    tables = ErasableTables(spark, str(tmp_path))
    farms_df = raw_farms(spark, "GONE", "F1", "GONE")
    tables.load(raw_readings(spark, readings), farms_df, make_updates(spark, *changes))
    return tables


def test_find_deleted_farm_ids_handles_case_and_whitespace_variants(spark):
    changes_df = make_updates(
        spark,
        (1, 1, "delete", "A"),
        (2, 1, "delete", "NEVER_REGISTERED"),
        (3, 2, "upsert", "BACK"),
        (4, 1, "delete", "BACK"),
        (5, 1, "upsert", "TIED"),
        (6, 1, "delete", "TIED"),
        (7, 1, "DELETE", "INVALID"),
        (8, 1, "delete", "na"),
        (9, 1, "delete", None),
    )
    deleted_ids = ["A", " a\xa0", "NEVER_REGISTERED", "tied", "na"]
    retained_ids = ["a", "BACK", "back", "INVALID", "NA", "", None, "A 1"]
    ids_df = make_df(
        spark,
        "farm_id string",
        [(farm_id,) for farm_id in (deleted_ids + retained_ids) * 2],
    )
    actual_df = find_deleted_farm_ids(
        ids_df, raw_farms(spark, "A", "a", None), changes_df
    )
    assert collect_sorted(actual_df) == sorted((farm_id,) for farm_id in deleted_ids)


def test_erasure_purges_only_deleted_farms_and_is_idempotent(stored, tmp_path):
    unaffected_partition = tmp_path / "raw" / f"date={day(2)}"
    original_files = set(unaffected_partition.iterdir())
    assert "gone" in read_stored_values(tmp_path)

    assert collect_sorted(stored.erase_departed()) == ERASURE_COUNTS
    assert "gone" not in read_stored_values(tmp_path)
    assert not read_stored_values(tmp_path / "erasure_staging")
    assert set(unaffected_partition.iterdir()) == original_files
    assert collect_sorted(stored.read("cleansed"), "reading_id") == [("R2",)]

    snapshot = [collect_sorted(stored.read(table)) for table in TABLES]
    assert set(collect_sorted(stored.erase_departed(), "rows_erased")) == {(0,)}
    assert [collect_sorted(stored.read(table)) for table in TABLES] == snapshot
    assert stored.audit.batches() == [0, 1]


def test_interrupted_erasure_resumes_and_restores_lost_table(spark, stored, tmp_path):
    with stopping_once(LayeredTables, "replace_days"):
        stored.erase_departed()
    OutputFolder(spark, str(tmp_path)).write_parquet("farms", raw_farms(spark))

    restarted = ErasableTables(spark, str(tmp_path))
    assert collect_sorted(restarted.erase_departed()) == ERASURE_COUNTS
    assert collect_sorted(restarted.read("farms"), "farm_id") == [("F1",)]
    assert "gone" not in read_stored_values(tmp_path)


def make_daily_metrics(spark, group_sizes):
    rows = [
        (
            f"{region}{crop}{n}",
            day(day_idx),
            "Humidity",
            region,
            crop,
            2.0,
            1.0,
            3.0,
            1.0,
            3,
        )
        for (region, crop), farm_count in group_sizes.items()
        for n in range(farm_count)
        for day_idx in range(2)
    ]
    return make_df(spark, DAILY_METRICS_SCHEMA, rows)


@pytest.mark.parametrize(
    ("in_the_west", "unlabelled"), [(1, [(None, None, 5)]), (0, [])]
)
def test_suppresses_crop_then_region_for_small_groups(spark, in_the_west, unlabelled):
    group_sizes = {
        ("North", "Rye"): 5,
        ("North", "rye"): 4,
        ("North", "Oats"): 1,
        ("South", "Rye"): 6,
        ("South", "Oats"): 4,
        ("West", "Rye"): in_the_west,
    }
    release_df = pseudonymise(make_daily_metrics(spark, group_sizes), "made up")
    farms_df = release_df.select("farm_key", "region", "crop_type").distinct()
    labelled = [("North", None, 5), ("North", "Rye", 5), ("South", "Rye", 6)]
    assert (
        collect_sorted(farms_df.groupBy("region", "crop_type").count())
        == unlabelled + labelled
    )


def test_pseudonymise_requires_secret(spark):
    with pytest.raises(ValueError, match="need a secret"):
        pseudonymise(make_daily_metrics(spark, {}), "")


def test_release_reads_secret_file_and_overwrites_previous_output(spark, tmp_path):
    raw_farms(spark, "Fé ").write.parquet(f"{tmp_path}/farms.parquet")
    readings_df = raw_readings(spark, [raw_row(1, 35, farm="Fé ")])
    readings_df.write.parquet(f"{tmp_path}/sensor_readings.parquet")
    (tmp_path / "secret").write_text("made up\n")
    command = ["run", "pseudonymised_release", str(tmp_path), f"{tmp_path}/out"]

    main([*command, "--secret-file", f"{tmp_path}/secret", "--min-farms", "1"])
    farm_key = hashlib.sha256("made up:Fé ".encode()).hexdigest()
    expected = (farm_key, day(0), "SoilMoisture", "North", "Rye", 35.0, 35.0, 35.0, 1)
    assert collect_sorted(spark.read.parquet(f"{tmp_path}/out/release")) == [expected]
    main(command)
    assert spark.read.parquet(f"{tmp_path}/out/release").isEmpty()
