"""Jobs that detect content unsuitable for training: toxicity, secrets and PII."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, crc32, lit, sha2, size

from furrow.llm.corpus import read_corpus_table, select_id_and_text
from furrow.llm.pii.patterns import VALIDATED_KINDS
from furrow.llm.pii.segments import KINDS
from furrow.llm.pii.tagger import fit_tagger, tag_documents, generate_weak_annotations
from furrow.llm.secret_scan import BASE_RULES, SecretLedger
from furrow.llm.spans import format_spans, filter_spans_by_kind, sort_spans
from furrow.llm.toxicity import ToxicityModel, fit_toxicity


def is_held_out() -> Column:
    """Return a predicate for the 20% of ids held out to evaluate the classifier."""
    return coalesce(crc32(col("doc_id").cast("string")) % 5 == 0, lit(False))


def fit_toxicity_model(spark: SparkSession, tables_dir: str) -> ToxicityModel:
    """Fit the toxicity classifier on the labels that are not held out."""
    train_labels = read_corpus_table(spark, tables_dir, "labels").where(~is_held_out())
    return fit_toxicity(read_corpus_table(spark, tables_dir), train_labels)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score each document for toxicity and flag whether its label was held out."""
    scores = fit_toxicity_model(spark, tables_dir).score_documents(
        read_corpus_table(spark, tables_dir)
    )
    return scores.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def secret_scan(
    spark: SparkSession, tables_dir: str, ledger_dir: str | None = None
) -> DataFrame:
    """Report secrets per document. Pass a previous run's `ledger_dir` to scan incrementally."""
    scanned = SecretLedger(spark, ledger_dir).scan(
        select_id_and_text(read_corpus_table(spark, tables_dir))
    )
    kinds = [rule.kind for rule in BASE_RULES]
    return _build_span_report(
        scanned.withColumn("base", filter_spans_by_kind(col("spans"), *kinds)), kinds
    )


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report PII per document, using a tagger trained on passages from the same table."""
    docs = read_corpus_table(spark, tables_dir)
    tagged = tag_documents(docs, fit_tagger(generate_weak_annotations(docs)))
    spans = sort_spans(concat("checked", "learned"), KINDS, kind_first=True)
    return _build_span_report(
        tagged.withColumns({"base": tagged.checked, "spans": spans}), VALIDATED_KINDS
    )


def _build_span_report(docs: DataFrame, kinds: Sequence[str]) -> DataFrame:
    """Return per-kind counts and a digest of each document's `base` spans, plus all its `spans`."""
    base_spans = col("base")
    return docs.select(
        "doc_id",
        *(
            size(filter_spans_by_kind(base_spans, kind)).cast("long").alias(f"n_{kind}")
            for kind in kinds
        ),
        sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )
