"""Pipeline that transforms raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output and the input table directory. All
stages except the last return documents with the same columns as their input. Handling of null or
empty text, null or duplicate ids and empty tables is defined by each stage's operator.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from furrow.llm.corpus import read_corpus_table
from furrow.llm.exact_dedup import HashIndex
from furrow.llm.near_dedup import drop_near_duplicates
from furrow.llm.packing import pack_pieces
from furrow.llm.queries.safety import fit_toxicity_model
from furrow.llm.queries.tokens import SEQUENCE_LENGTH, training_pieces
from furrow.llm.secret_scan import MASK, SecretLedger
from furrow.session import materialise


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents with a classifier trained on the labelled data in `sf_dir`."""
    return fit_toxicity_model(spark, sf_dir).drop_toxic(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the document with the largest id."""
    return HashIndex.build(docs).kept_rows()


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near duplicates."""
    return drop_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute `n_chars`, if present, for the redacted documents."""
    redacted_df = SecretLedger(spark).redact(docs)
    if "n_chars" not in redacted_df.columns:
        return redacted_df
    n_chars = when(col("text").contains(MASK), length("text")).otherwise(col("n_chars"))
    return redacted_df.withColumn("n_chars", n_chars)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and position in a packed sequence."""
    return pack_pieces(training_pieces(docs), SEQUENCE_LENGTH)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("secret_scan", mask_secrets),
    ("best_fit_packing", pack_sequences),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materialising each result as Parquet."""
    docs = read_corpus_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir))
    return docs
