"""Column lists and schemas for the inputs and main outputs."""

from __future__ import annotations

from collections.abc import Iterable

READING_COLUMNS = (
    "reading_id",
    "farm_id",
    "sensor_type",
    "reading_value",
    "reading_ts",
)
FARM_ATTRIBUTES = ("region", "crop_type", "area_hectares", "owner_name", "start_date")
FARM_COLUMNS = ("farm_id", *FARM_ATTRIBUTES)

SENSOR = ("farm_id", "sensor_type")
FARM_DAY = ("farm_id", "date")
SENSOR_DAY = ("farm_id", "date", "sensor_type")
FARM_LABELS = ("region", "crop_type")

DAILY_STATISTICS = (
    "reading_value_mean",
    "reading_value_min",
    "reading_value_max",
    "reading_value_std",
    "reading_value_count",
)
DAILY_COLUMNS = (*SENSOR_DAY, *FARM_LABELS, *DAILY_STATISTICS)

ALERT_KEY = ("farm_id", "start_date")
ALERT_COLUMNS = (
    *ALERT_KEY,
    "end_date",
    "consecutive_days",
    "avg_moisture",
    *FARM_LABELS,
    "severity",
)

RAW_READINGS_SCHEMA = (
    "src_row bigint, reading_id string, farm_id string, sensor_type string, "
    "reading_value string, reading_ts string, received_at timestamp_ntz"
)
READINGS_SCHEMA = (
    "reading_id string, farm_id string, sensor_type string, "
    "reading_value double, reading_ts timestamp_ntz"
)
MESSAGES_SCHEMA = "message_id bigint, received_at timestamp_ntz, payload string"
DAILY_METRICS_SCHEMA = (
    "farm_id string, date date, sensor_type string, region string, crop_type string, "
    "reading_value_mean double, reading_value_min double, reading_value_max double, "
    "reading_value_std double, reading_value_count bigint"
)
ALERTS_SCHEMA = (
    "farm_id string, start_date date, end_date date, consecutive_days bigint, "
    "avg_moisture double, region string, crop_type string, severity string"
)


class InvalidInput(ValueError):
    """Raised when an input fails validation."""


def require_columns(
    source: str, columns: Iterable[str], required: Iterable[str]
) -> None:
    """Raise `InvalidInput` listing any required columns that are missing from `source`."""
    present = set(columns)
    missing = [name for name in required if name not in present]
    if missing:
        raise InvalidInput(
            f"{source} lacks the required column(s) {', '.join(missing)}"
        )
