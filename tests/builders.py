"""Test data builders for cases with hand-computed expected results."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession

from furrow.operators.cleaning import clean_farms, clean_readings
from furrow.operators.daily import daily_metrics
from furrow.schemas import RAW_READINGS_SCHEMA
from tests.odd_data import SCHEMAS
from tests.support import make_df

FIRST_DAY = date(2023, 3, 30)


def day(offset: int) -> date:
    """Return the date `offset` days after `FIRST_DAY`."""
    return FIRST_DAY + timedelta(days=offset)


def raw_row(
    src_row: int,
    value: object,
    on: int = 0,
    *,
    reading_id: str | None = None,
    farm: str | None = "F1",
    sensor_type: str | None = "SoilMoisture",
    received: int | None = None,
) -> tuple:
    """Build a raw reading taken at noon on day `on`.

    It arrives at 13:00 on day `received`, which defaults to the same day.
    """
    received_at = datetime.combine(day(on if received is None else received), time(13))
    fields = (
        farm,
        sensor_type,
        None if value is None else str(value),
        f"{day(on):%d/%m/%Y} 12:00",
    )
    return (
        src_row,
        f"R{src_row}" if reading_id is None else reading_id,
        *fields,
        received_at,
    )


def raw_readings(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return make_df(spark, RAW_READINGS_SCHEMA, rows)


def raw_farms(spark: SparkSession, *farm_ids: str | None) -> DataFrame:
    """Build a raw farms table with the same attributes for every farm (North, Rye, 10 ha)."""
    attributes = ("North", "Rye", "10", "Owner", "2020-01-01")
    rows = [(n, farm_id, *attributes) for n, farm_id in enumerate(farm_ids)]
    return make_df(spark, SCHEMAS["farms"], rows)


def farms(spark: SparkSession, *farm_ids: str | None) -> DataFrame:
    return clean_farms(raw_farms(spark, *farm_ids))


def make_soil_days(
    spark: SparkSession, series: dict[str, Sequence[object]]
) -> DataFrame:
    """Build daily soil metrics from one value per farm and day. None marks a day without data."""
    values = [
        (farm, offset, value)
        for farm, farm_values in series.items()
        for offset, value in enumerate(farm_values)
        if value is not None
    ]
    rows = [
        raw_row(n, value, offset, farm=farm)
        for n, (farm, offset, value) in enumerate(values)
    ]
    return daily_metrics(
        clean_readings(raw_readings(spark, rows)), farms(spark, *series)
    )
