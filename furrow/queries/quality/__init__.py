"""Data profiling and quality audits for the raw feed and the farm register."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import struct, when

from furrow.operators import audits, profiling, reconciliation, series
from furrow.operators.cleaning import clean_readings, parse_readings
from furrow.plans import quarantine
from furrow.plans.dataset import FarmData, Tables
from furrow.session import materialise
from furrow.sources.exports import OutputFolder
from furrow.sources.messages import parse_messages
from furrow.sources.uploads import parse_uploads, extract_uploaded_readings


def column_profile(spark: SparkSession, tables: Tables) -> DataFrame:
    """Profile each raw column's missing values, distinct values, lengths and mode."""
    data = FarmData.of(spark, tables)
    return profiling.profile_columns(
        data.raw_farms, profiling.FARMS_SPEC, data.cleaning
    ).union(
        profiling.profile_columns(
            data.raw_readings, profiling.READINGS_SPEC, data.cleaning
        )
    )


def schema_validation(spark: SparkSession, tables: Tables) -> DataFrame:
    """Report type and key violations per column for both raw inputs."""
    data = FarmData.of(spark, tables)
    return profiling.validate_schema(
        data.raw_farms, profiling.FARMS_SPEC, data.cleaning
    ).union(
        profiling.validate_schema(
            data.raw_readings, profiling.READINGS_SPEC, data.cleaning
        )
    )


def spelling_variants(spark: SparkSession, tables: Tables) -> DataFrame:
    """Find farm ids, sensor types, regions and crops that differ only by case or padding."""
    data = FarmData.of(spark, tables)
    return profiling.find_spelling_variants(
        data.raw_farms, profiling.FARMS_SPEC, data.cleaning
    ).union(
        profiling.find_spelling_variants(
            data.raw_readings, profiling.READINGS_SPEC, data.cleaning
        )
    )


def conversion_metrics(spark: SparkSession, tables: Tables) -> DataFrame:
    """Count the sensor types, values and timestamps converted, repaired or lost per load date."""
    data = FarmData.of(spark, tables)
    return profiling.conversion_metrics(data.raw_readings, data.cleaning)


def quarantine_readings(
    spark: SparkSession, tables: Tables, output: str | None = None
) -> DataFrame:
    """Quarantine every raw reading excluded from the daily metrics, with its rejection reason."""
    data = FarmData.of(spark, tables)
    outputs = OutputFolder.given_or_new(spark, output)
    return quarantine.quarantine_readings(
        data.raw_readings, data.farms, data.daily, outputs, data.cleaning
    )


def duplicate_conflicts(spark: SparkSession, tables: Tables) -> DataFrame:
    """Report duplicate reading ids, flagging conflicts and valid rows lost to deduplication."""
    data = FarmData.of(spark, tables)
    return audits.duplicate_conflicts(parse_readings(data.raw_readings, data.cleaning))


def register_coverage(spark: SparkSession, tables: Tables) -> DataFrame:
    """Find farms that are unregistered, have never reported, or are inactive as the feed ends."""
    data = FarmData.of(spark, tables)
    last_arrival = data.raw_readings.agg(F.max("received_at")).scalar()
    return audits.register_coverage(data.readings, data.farms, now=last_arrival)


def quality_scorecard(spark: SparkSession, tables: Tables) -> DataFrame:
    """Score each farm's data on completeness, uniqueness, consistency, validity and timeliness."""
    data = FarmData.of(spark, tables)
    return audits.quality_scorecard(
        data.raw_readings, data.farms, data.table("sensor_limits"), data.cleaning
    )


def range_violations(spark: SparkSession, tables: Tables) -> DataFrame:
    """Find cleaned readings with values outside the physically possible range."""
    data = FarmData.of(spark, tables)
    return audits.range_violations(data.readings, data.table("sensor_limits"))


def reporting_gaps(spark: SparkSession, tables: Tables) -> DataFrame:
    """Find gaps of more than two days in each sensor's readings."""
    return series.find_reporting_gaps(FarmData.of(spark, tables).readings)


def arrival_delays(spark: SparkSession, tables: Tables) -> DataFrame:
    """Summarise the arrival latency of readings by week."""
    data = FarmData.of(spark, tables)
    return audits.arrival_delays(clean_readings(data.raw_readings, data.cleaning))


def reconcile_reading_sources(
    spark: SparkSession, tables: Tables, output: str | None = None
) -> DataFrame:
    """Reconcile readings across the feed, broker and uploads, reporting presence and mismatches.

    Conflicts and readings missing from the feed are written to `source_exceptions`, with each
    source's values.
    """
    data = FarmData.of(spark, tables)
    files = data.table("reading_files").select("file_id", "csv_text")
    reconciled = reconciliation.reconcile(
        parse_readings(data.raw_readings, data.cleaning),
        parse_messages(data.table("sensor_messages"), data.cleaning),
        extract_uploaded_readings(parse_uploads(files), data.cleaning),
    )
    lineage_columns = ("feed.src_row", "broker.message_id", "upload.file_id")
    source_records = when(
        reconciliation.is_exception(), struct(*reconciliation.SOURCES)
    )
    report = materialise(
        reconciled.select(
            "reading_id",
            *lineage_columns,
            "status",
            "differing",
            source_records.alias("copies"),
        )
    )
    exceptions = report.where("copies IS NOT NULL")
    OutputFolder.given_or_new(spark, output).write_parquet(
        "source_exceptions",
        exceptions.select("reading_id", "status", "differing", "copies.*"),
    )
    return report.drop("copies")
