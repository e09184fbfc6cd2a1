"""Test that the Bloom filter has no false negatives and avoids shuffling retained documents."""

from pyspark.sql.functions import col, expr

from furrow.llm.near_dedup import drop_near_duplicates
from furrow.operators.sieve import BloomFilter
from tests.support import measure_shuffle_bytes


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(20_000).selectExpr(
        "id", "IF(id = 0, NULL, concat('k', id)) AS key"
    )
    bloom_filter = BloomFilter.of(df.where("id < 1000"), ["key"])
    matched_ids = {row.id for row in bloom_filter.caught(df).collect()}
    assert set(range(1000)) <= matched_ids and len(matched_ids) < 1020
    assert {row.id for row in bloom_filter.passed(df).collect()} == set(
        range(20_000)
    ) - matched_ids


def test_dropping_near_duplicates_does_not_shuffle_unrelated_texts(spark):
    # Synthetic documents of 200 hashes each. The last duplicates the first, plus one extra word.
    words_expr = "transform(sequence(1, 200), n -> sha2(concat(id % 200, '-', n), 256))"
    text_col = expr(f"concat(array_join({words_expr}, ' '), IF(id = 200, ' more', ''))")
    docs_df = spark.range(201).select(col("id").alias("doc_id"), text_col.alias("text"))
    deduplicated = []
    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: deduplicated.extend(drop_near_duplicates(docs_df).collect())
    )
    assert sorted(row.doc_id for row in deduplicated) == list(range(200))
    assert shuffle_bytes < sum(len(row.text) for row in deduplicated) / 2
