"""Exact and near-duplicate detection jobs."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lower

from furrow.llm.corpus import read_corpus_table
from furrow.llm.exact_dedup import HashIndex
from furrow.llm.near_dedup import near_duplicate_classes

EXACT_DEDUP_SQL = (
    Path(__file__).with_name("exact_dedup.sql").read_text(encoding="utf-8")
)


def exact_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Map each document to the canonical one among its exact duplicates, ignoring ASCII case."""
    groups = HashIndex.build(read_corpus_table(spark, tables_dir)).groups()
    return groups.withColumn("text_sha256", lower(F.hex("digest"))).drop("digest")


def near_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether it is the canonical document."""
    return near_duplicate_classes(read_corpus_table(spark, tables_dir))
