"""Vector search jobs over the embeddings table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from furrow.llm.corpus import read_corpus_table
from furrow.llm.neighbours import VectorIndex


def nearest_neighbours(
    spark: SparkSession, tables_dir: str, k: int = 20, stride: int = 20
) -> DataFrame:
    """Find the `k` nearest other vectors for each vector whose id is divisible by `stride`."""
    vectors = read_corpus_table(spark, tables_dir, "embeddings")
    queries = vectors.where(col("vec_id") % stride == 0)
    return VectorIndex.build(vectors).search(queries, k).neighbours
