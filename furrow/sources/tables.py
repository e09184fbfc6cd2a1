"""Parquet input tables, stored as `<name>.parquet` in a single folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from furrow.schemas import FARM_COLUMNS, READING_COLUMNS, require_columns

TABLE_COLUMNS = {
    "sensor_readings": ("src_row", *READING_COLUMNS, "received_at"),
    "farms": ("src_row", *FARM_COLUMNS),
    "farm_updates": ("change_id", "changed_at", "change_type", *FARM_COLUMNS),
    "reading_files": ("file_id", "file_name", "received_at", "csv_text"),
    "sensor_messages": ("message_id", "received_at", "payload"),
    "fault_labels": ("label_id", "reading_id", "faulty"),
    "alert_rules": (
        "rule_id",
        "rule_set",
        "crop_type",
        "low_threshold",
        "min_days",
        "critical_threshold",
    ),
    "sensor_limits": ("sensor_type", "unit_name", "min_value", "max_value"),
}


def table_path(folder: str, name: str) -> str:
    """Return a table's path, which may be a single file or a folder of files."""
    return f"{folder}/{name}.parquet"


def read_table(
    spark: SparkSession, folder: str, name: str, *, extras: bool = False
) -> DataFrame:
    """Read a table's required columns, raising if any are missing. `extras` includes the rest."""
    df = spark.read.parquet(table_path(folder, name))
    required_columns = TABLE_COLUMNS[name]
    require_columns(name, df.columns, required_columns)
    extra_columns = [
        df[index]
        for index, column in enumerate(df.columns)
        if column not in required_columns
    ]
    return df.select(*required_columns, *(extra_columns if extras else ()))
