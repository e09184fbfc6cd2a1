"""Validate and load CSV uploads from farm loggers, and merge them with the feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from furrow.plans.backfill import BackfilledReadings, load_uploads
from furrow.plans.dataset import FarmData, Tables
from furrow.session import new_work_folder
from furrow.sources.exports import OutputFolder
from furrow.sources.uploads import (
    parse_uploads,
    extract_uploaded_readings,
    validate_uploads,
)


def validate_reading_files(spark: SparkSession, tables: Tables) -> DataFrame:
    """Check each uploaded file for a valid header and well-formed records."""
    return validate_uploads(FarmData.of(spark, tables).table("reading_files"))


def load_reading_files(
    spark: SparkSession, tables: Tables, output: str | None = None
) -> DataFrame:
    """Load valid uploads into one typed table and quarantine the rest."""
    data = FarmData.of(spark, tables)
    files_df = data.table("reading_files")
    return load_uploads(
        files_df, OutputFolder.given_or_new(spark, output), data.cleaning
    )


def backfill_from_files(
    spark: SparkSession, tables: Tables, output: str | None = None
) -> DataFrame:
    """Store the cleaned readings, then use the uploads to backfill those missing from the feed."""
    data = FarmData.of(spark, tables)
    table = BackfilledReadings(spark, output or new_work_folder(spark))
    table.create(data.readings)
    table.backfill(
        extract_uploaded_readings(
            parse_uploads(data.table("reading_files")), data.cleaning
        )
    )
    return table.read()
