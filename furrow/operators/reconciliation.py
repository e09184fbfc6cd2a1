"""Reconcile readings across the feed, the broker and the logger uploads."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import combinations
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, lit, nullif, struct, when

from furrow.operators.cleaning import is_usable
from furrow.operators.relational import select_with_pushdown_barrier, union_all
from furrow.schemas import READING_COLUMNS

SOURCES = ("feed", "broker", "upload")
CONFLICT = "conflict"

_COMPARED_FIELDS = READING_COLUMNS[1:]


def reconcile(feed: DataFrame, messages: DataFrame, uploads: DataFrame) -> DataFrame:
    """Return a row per reading id with a struct per source, a `status` and the `differing` fields.

    All three inputs are parsed but not deduplicated. The feed contributes its first record, if
    usable; the other sources contribute their first usable record. The status is 'single',
    'agreed' or 'conflict'.

    One aggregation both deduplicates and combines the sources. It needs a single shuffle, and
    partial aggregation first reduces a heavily duplicated id to one row per task.
    """
    candidates = [
        _source_candidates(feed, "feed", ["src_row"]),
        _source_candidates(messages, "broker", ["message_id"]).where("broker.usable"),
        _source_candidates(uploads, "upload", ["file_id", "record_no"]).where(
            "upload.usable"
        ),
    ]
    first_records = (
        union_all(candidates)
        .groupBy("reading_id")
        .agg(*(F.min(s).alias(s) for s in SOURCES))
    )
    usable_records = {
        s: when(col(s)["usable"], col(s).dropFields("usable")) for s in SOURCES
    }

    source_count = sum(col(source).isNotNull().cast("int") for source in SOURCES)
    differing = concat_ws(
        ",", *(when(_has_conflict(field), field) for field in _COMPARED_FIELDS)
    )
    status = when(source_count == 1, "single").when(col("differing").isNull(), "agreed")
    return (
        first_records.withColumns(usable_records)
        .where(source_count > 0)
        .withColumn("differing", nullif(differing, lit("")))
        .withColumn("status", status.otherwise(CONFLICT))
    )


def is_exception() -> Column:
    """Return whether a reconciled reading has conflicting sources or is missing from the feed."""
    return (col("status") == CONFLICT) | col("feed").isNull()


def _source_candidates(
    readings: DataFrame, source: str, order: Sequence[str]
) -> DataFrame:
    """Pack each row with a non-null id into a struct that sorts by `order`."""
    parsed = select_with_pushdown_barrier(readings, *order, *READING_COLUMNS).dropna(
        subset="reading_id"
    )
    record = struct(*order, *_COMPARED_FIELDS, is_usable().alias("usable"))
    return parsed.select("reading_id", record.alias(source))


def _has_conflict(field: str) -> Column:
    pairs = combinations(map(col, SOURCES), 2)
    return reduce(
        or_,
        (
            a.isNotNull() & b.isNotNull() & ~a[field].eqNullSafe(b[field])
            for a, b in pairs
        ),
    )
