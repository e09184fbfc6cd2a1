"""Persisted tables, updated incrementally from new readings and farm register changes."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from furrow.operators import register
from furrow.operators.relational import diff_snapshots
from furrow.plans.alert_table import AlertLoader
from furrow.plans.daily_table import DailyLoader
from furrow.plans.dataset import FarmData, Tables
from furrow.plans.layers import LayeredTables
from furrow.plans.loads import iter_pending_loads
from furrow.plans.register_table import RegisterTable, RestatedMetrics
from furrow.schemas import ALERT_KEY
from furrow.session import new_work_folder
from furrow.sources.exports import OutputFolder


def layered_tables_load(
    spark: SparkSession, tables: Tables, output: str | None = None
) -> DataFrame:
    """Load the raw, cleansed and curated tables by day and return daily row counts."""
    data = FarmData.of(spark, tables)
    layers = LayeredTables(spark, output or new_work_folder(spark), data.cleaning)
    layers.load(data.raw_readings, data.farms)
    return layers.inventory()


def incremental_daily_merge(
    spark: SparkSession,
    tables: Tables,
    output: str | None = None,
    load_starts: Sequence[date] = (date(2023, 5, 1), date(2023, 6, 1)),
) -> DataFrame:
    """Build the daily metrics table incrementally, handling late-arriving and resent readings.

    A rerun with the same `output` processes newly arrived readings as the next load.
    """
    data = FarmData.of(spark, tables)
    folder = output or new_work_folder(spark)
    loader = DailyLoader(spark, folder, data.farms, data.cleaning)
    for load_id, load_df in iter_pending_loads(
        data.raw_readings, f"{folder}/daily_loads", load_starts
    ):
        loader.load(load_id, load_df)
    return loader.read()


def incremental_alert_changes(
    spark: SparkSession,
    tables: Tables,
    output: str | None = None,
    since: date = date(2023, 5, 15),
) -> DataFrame:
    """Return the alerts inserted, updated or deleted by readings received since the given date.

    A rerun with the same `output` processes newly arrived readings as the next load.
    """
    data = FarmData.of(spark, tables)
    folder = output or new_work_folder(spark)
    loader = AlertLoader(spark, folder, data.farms, data.alert_rules, data.cleaning)
    for load_id, load_df in iter_pending_loads(
        data.raw_readings, f"{folder}/alert_loads", [since]
    ):
        loader.load(load_id, load_df)
    return diff_snapshots(loader.alerts.read(before=2), loader.alerts.read(), ALERT_KEY)


def farm_register_upsert(
    spark: SparkSession, tables: Tables, output: str | None = None
) -> DataFrame:
    """Create the register table, merge the update feed into it, and return the result."""
    data = FarmData.of(spark, tables)
    table = RegisterTable(spark, output or new_work_folder(spark), data.cleaning)
    table.create(data.farms)
    table.merge(data.table("farm_updates"))
    return table.read()


def farm_register_history(
    spark: SparkSession, tables: Tables, output: str | None = None
) -> DataFrame:
    """Write every version of each farm's attributes with its validity period (SCD Type 2)."""
    outputs = OutputFolder.given_or_new(spark, output)
    outputs.write_parquet(
        "register_history", _build_history(FarmData.of(spark, tables))
    )
    return outputs.read_parquet("register_history")


def readings_with_farm_history(spark: SparkSession, tables: Tables) -> DataFrame:
    """Join each reading to its farm's region, crop and area as of the reading's timestamp."""
    data = FarmData.of(spark, tables)
    return register.readings_with_farm_history(data.readings, _build_history(data))


def restate_daily_metrics(
    spark: SparkSession, tables: Tables, output: str | None = None
) -> DataFrame:
    """Restate the stored daily metrics using the updated register and return the changes."""
    data = FarmData.of(spark, tables)
    folder = output or new_work_folder(spark)
    metrics = RestatedMetrics(spark, folder)
    metrics.create(data.daily)
    return metrics.restate(data.readings, farm_register_upsert(spark, tables, folder))


def _build_history(data: FarmData) -> DataFrame:
    return register.build_register_history(
        data.farms,
        register.parse_valid_changes(data.table("farm_updates"), data.cleaning),
    )
