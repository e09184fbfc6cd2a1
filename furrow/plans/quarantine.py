"""Quarantine rejected readings and reconcile row counts to verify that no raw row was lost."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from furrow.functions.numbers import sum_or_zero
from furrow.operators.audits import rejected_readings
from furrow.operators.relational import union_all
from furrow.rules import DEFAULT_CLEANING_RULES, CleaningRules
from furrow.sources.exports import OutputFolder


class ReconciliationCounts(NamedTuple):
    """Raw, accepted and rejected row counts."""

    raw: int
    accepted: int
    rejected: int


class RowCountMismatch(RuntimeError):
    """Raised when the accepted and rejected row counts do not sum to the raw row count."""


def quarantine_readings(
    raw: DataFrame,
    farms: DataFrame,
    daily: DataFrame,
    outputs: OutputFolder,
    cleaning: CleaningRules = DEFAULT_CLEANING_RULES,
) -> DataFrame:
    """Write the rejected rows to `quarantine`, reconcile them with `daily`, and return them."""
    outputs.write_parquet("quarantine", rejected_readings(raw, farms, cleaning))
    rejected = outputs.read_parquet("quarantine")
    reconcile_row_counts(raw, daily, rejected)
    return rejected


def reconcile_row_counts(
    raw: DataFrame, daily: DataFrame, rejected: DataFrame
) -> ReconciliationCounts:
    """Fail unless every raw row is either counted in the daily metrics or rejected."""
    count_dfs = [
        raw.select(lit(1).alias("raw")),
        daily.select(col("reading_value_count").alias("accepted")),
        rejected.select(lit(1).alias("rejected")),
    ]
    counts = ReconciliationCounts(
        *union_all(count_dfs)
        .agg(*map(sum_or_zero, ReconciliationCounts._fields))
        .first()
    )
    if counts.raw != counts.accepted + counts.rejected:
        raise RowCountMismatch(str(counts))
    return counts
