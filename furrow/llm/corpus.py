"""Helpers for document tables, which must have `doc_id` and `text` columns, both nullable.

Ids need not be unique. Operators that return documents pack the input columns into one struct,
so input column names cannot collide with intermediate columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    first,
    lit,
    make_valid_utf8,
    sha2,
    struct,
    unhex,
)

from furrow.operators.sieve import BloomFilter
from furrow.sources.tables import table_path


def read_corpus_table(
    spark: SparkSession, folder: str, name: str = "documents"
) -> DataFrame:
    """Read the named Parquet table from `folder`, with all of its columns."""
    return spark.read.parquet(table_path(folder, name))


def sanitise_text(column: str = "text") -> Column:
    """Replace null text with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and the sanitised, non-null `text` for every row of `docs`."""
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"), sanitise_text().alias("text")
    )


def content_hash(content: Column) -> Column:
    """Return the 32-byte SHA-256 digest of a string or binary column."""
    return unhex(sha2(content, 256))


def to_keyed_rows(docs: DataFrame, key: Column) -> DataFrame:
    """Return each row as a `key` and a `row` struct. Use `select("row.*")` to restore it."""
    return docs.select(key.alias("key"), struct("*").alias("row"))


def deduplicate_by_key(
    docs: DataFrame, key: Column, target_keys: DataFrame
) -> DataFrame:
    """Return one row of `docs` per `key` in `target_keys`, in the `to_keyed_rows` format.

    Rows that share a key are aggregated map-side, so hot keys do not cause skew. A Bloom filter
    prunes non-matching rows before the shuffle, even when `target_keys` is too large to broadcast.
    """
    candidates = BloomFilter.of(target_keys, ["key"]).caught(to_keyed_rows(docs, key))
    deduplicated = candidates.groupBy("key").agg(first("row").alias("row"))
    return deduplicated.join(target_keys.select("key"), "key", "left_semi")
