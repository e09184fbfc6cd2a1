"""Ingestion of data logger uploads and backfill of readings missing from the live feed."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from furrow.operators.cleaning import is_usable
from furrow.operators.relational import first_per_key, lookup
from furrow.rules import DEFAULT_CLEANING_RULES, CleaningRules
from furrow.schemas import READINGS_SCHEMA
from furrow.session import checkpoint
from furrow.sources.exports import OutputFolder
from furrow.sources.stored import AppendTable
from furrow.sources.uploads import OK, parse_uploads, extract_uploaded_readings

logger = logging.getLogger(__name__)


def load_uploads(
    files: DataFrame,
    outputs: OutputFolder,
    cleaning: CleaningRules = DEFAULT_CLEANING_RULES,
) -> DataFrame:
    """Write `uploaded_readings` and `refused_files`, and return the persisted readings."""
    uploads = checkpoint(parse_uploads(files))
    rejected_files = uploads.where(col("status") != OK).drop("header", "body", "widths")
    outputs.write_parquet("refused_files", rejected_files)
    outputs.write_parquet(
        "uploaded_readings", extract_uploaded_readings(uploads, cleaning)
    )
    return outputs.read_parquet("uploaded_readings")


class BackfilledReadings(AppendTable):
    """Append-only table with one row per reading ID and its `origin` ('feed' or 'file')."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        schema = f"{READINGS_SCHEMA}, origin string, file_id bigint"
        super().__init__(spark, f"{folder}/backfilled_readings", schema)

    def create(self, readings: DataFrame) -> None:
        """Seed the table with clean feed readings. If already seeded, only warn about missing ones."""
        feed_readings = readings.withColumns(
            {"origin": lit("feed"), "file_id": lit(None)}
        )
        if not self.append(0, feed_readings):
            stored_ids = self.read().select("reading_id")
            if missing_count := lookup(
                readings, stored_ids, ["reading_id"], "left_anti"
            ).count():
                logger.warning(
                    "%d later readings of the feed are not in %s",
                    missing_count,
                    self.path,
                )

    def backfill(self, uploaded: DataFrame) -> None:
        """Insert the first usable uploaded record for each reading ID not already in the table."""
        usable = uploaded.where(col("reading_id").isNotNull() & is_usable())
        candidates = first_per_key(usable, ["reading_id"], ["file_id", "record_no"])
        new_readings = candidates.join(self.read(), "reading_id", "left_anti")
        self.append(self.next_batch(), new_readings.withColumn("origin", lit("file")))
