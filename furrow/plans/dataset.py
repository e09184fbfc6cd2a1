"""The standard pipeline from a folder of raw Parquet tables to daily metrics and alerts."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from furrow.operators.alerts import low_moisture_alerts
from furrow.operators.cleaning import (
    clean_farms,
    clean_readings,
    clean_readings_for_types,
    enrich_readings,
)
from furrow.operators.daily import daily_metrics
from furrow.rules import (
    SOIL_MOISTURE,
    DEFAULT_ALERT_RULES,
    DEFAULT_CLEANING_RULES,
    TEMPERATURE,
    AlertRules,
    CleaningRules,
)
from furrow.sources.tables import read_table


@dataclass(frozen=True)
class FarmData:
    """Lazy DataFrames over a folder of input tables. Tables are opened only when accessed."""

    spark: SparkSession
    folder: str
    alert_rules: AlertRules = DEFAULT_ALERT_RULES
    cleaning: CleaningRules = DEFAULT_CLEANING_RULES

    @classmethod
    def of(cls, spark: SparkSession, tables: Tables) -> FarmData:
        """Return an existing `FarmData` as is, or create one from a folder with default rules."""
        return tables if isinstance(tables, cls) else cls(spark, tables)

    def table(self, name: str, *, extras: bool = False) -> DataFrame:
        """Read an input table as stored. Set `extras` to include undeclared columns."""
        return read_table(self.spark, self.folder, name, extras=extras)

    @cached_property
    def raw_readings(self) -> DataFrame:
        """Unparsed sensor readings with their source row number and arrival time."""
        return self.table("sensor_readings")

    @cached_property
    def raw_farms(self) -> DataFrame:
        """Unparsed farm register rows with their source row number."""
        return self.table("farms")

    @cached_property
    def readings(self) -> DataFrame:
        """Cleaned sensor readings."""
        return clean_readings(self.raw_readings.drop("received_at"), self.cleaning)

    def readings_of(self, *sensor_types: str) -> DataFrame:
        """Return the cleaned readings for the given sensor types."""
        return clean_readings_for_types(
            self.raw_readings.drop("received_at"), sensor_types, self.cleaning
        )

    @cached_property
    def farms(self) -> DataFrame:
        """Cleaned farm register."""
        return clean_farms(self.raw_farms, self.cleaning)

    @cached_property
    def enriched(self) -> DataFrame:
        """Cleaned readings joined to farm attributes, including extra columns from both tables."""
        raw_readings = self.table("sensor_readings", extras=True).drop("received_at")
        farms = clean_farms(self.table("farms", extras=True), self.cleaning)
        return enrich_readings(clean_readings(raw_readings, self.cleaning), farms)

    @cached_property
    def daily(self) -> DataFrame:
        """Daily metrics for all sensor types."""
        return daily_metrics(self.readings, self.farms)

    @cached_property
    def soil(self) -> DataFrame:
        """Daily soil moisture metrics."""
        return daily_metrics(self.readings_of(SOIL_MOISTURE), self.farms)

    @cached_property
    def temperature(self) -> DataFrame:
        """Daily temperature metrics."""
        return daily_metrics(self.readings_of(TEMPERATURE), self.farms)

    @cached_property
    def alerts(self) -> DataFrame:
        """Low-moisture alerts."""
        return low_moisture_alerts(self.soil, self.alert_rules)


type Tables = str | FarmData
