"""Tests for corpus operators' memory usage outside the executor heap. All texts are synthetic."""

import os
import re
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql.functions import col, concat, lit, repeat, rpad

from furrow.llm import near_dedup, packing, secret_scan, toxicity
from furrow.llm.batches import SLICE_BYTES, CachedExpander, bounded_slices
from furrow.llm.queries.tokens import training_pieces
from furrow.session import limit_arrow_batches
from tests.llm.samples import generate_text
from tests.support import settings

BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def long_documents(spark):
    """Generate about 12 MB of distinct texts in a single partition."""
    text = concat(
        repeat(lit(f"{generate_text(1, 100)} "), 100), col("id").cast("string")
    )
    return spark.range(200, numPartitions=1).select(
        col("id").alias("doc_id"), text.alias("text")
    )


def without_toxic(docs):
    train_df = docs.where("doc_id < 4")
    labels_df = train_df.select("doc_id", (col("doc_id") % 2).alias("toxic"))
    return toxicity.fit_toxicity(train_df, labels_df).drop_toxic(docs)


@pytest.mark.parametrize(
    "module, operator",
    [
        (toxicity, without_toxic),
        (
            near_dedup,
            lambda docs: near_dedup._compute_sketches(
                docs, near_dedup.SimilaritySettings()
            ),
        ),
        (
            secret_scan,
            lambda docs: secret_scan.SecretLedger(docs.sparkSession).update(docs),
        ),
        (packing, training_pieces),
    ],
    ids=["toxicity", "near_dedup", "secret_scan", "packing"],
)
def test_arrow_batches_are_limited_to_slice_size(spark, monkeypatch, module, operator):
    total_bytes = spark.sparkContext.accumulator(0)
    n_oversized = spark.sparkContext.accumulator(0)

    def bounded_slices_spy(batches, *args, **options):
        for batch in batches:
            total_bytes.add(batch.nbytes)
            n_oversized.add(int(batch.slice(0, len(batch) - 1).nbytes > SLICE_BYTES))
            yield from bounded_slices([batch], *args, **options)

    monkeypatch.setattr(module, "bounded_slices", bounded_slices_spy)
    with settings(spark, {BATCH_SETTING: "64m"}):
        operator(long_documents(spark)).count()
    assert total_bytes.value > 3 * SLICE_BYTES
    assert n_oversized.value == 0


def test_preserves_lower_arrow_batch_limit(spark):
    with settings(spark, {BATCH_SETTING: "64k"}):
        limit_arrow_batches(spark, SLICE_BYTES)
        assert spark.conf.get(BATCH_SETTING) == "64k"


def test_worker_releases_freed_memory_to_os(spark, monkeypatch, tmp_path):
    def read_rss_mb(pid):
        status = Path(f"/proc/{pid}/status").read_text()
        return int(re.search(r"RssAnon:\s+(\d+)", status)[1]) >> 10

    def slice_with_memory_spike(batches):
        yield from bounded_slices(batches)
        arrays = [pa.repeat(1, 1 << 17) for _ in range(128)]
        (tmp_path / "peak").write_text(f"{os.getpid()} {read_rss_mb('self')}")
        arrays.clear()

    monkeypatch.setattr(packing, "bounded_slices", slice_with_memory_spike)
    training_pieces(long_documents(spark).where("doc_id = 0")).count()
    worker_pid, peak_mb = map(int, (tmp_path / "peak").read_text().split())
    assert read_rss_mb(worker_pid) < peak_mb - 100


@pytest.mark.parametrize(
    "limit, expected", [(0, "abbcaadc"), (12, "abcdc"), (1000, "abcd")]
)
def test_cached_expander_computes_only_cache_misses(limit, expected):
    cache_misses = []

    def expand(strings):
        cache_misses.extend(strings.to_pylist())
        return pc.split_pattern(pc.binary_join_element_wise(strings, "!", " "), " ")

    expander = CachedExpander(expand, limit)
    for texts in (["aba", ""], [], ["bc", "ac"], [""], ["adc"]):
        word_lists = pa.array(map(list, texts), pa.list_(pa.string()))
        expected_lists = [
            [item for word in text for item in (word, "!")] for text in texts
        ]
        assert expander(word_lists).to_pylist() == expected_lists
    assert "".join(cache_misses) == expected


def test_packing_does_not_load_piece_content_into_python(spark, monkeypatch):
    allocated_bytes = spark.sparkContext.accumulator(0)
    complete_bins = packing.complete_bins

    def complete_bins_spy(*args):
        allocated_bytes.add(pa.total_allocated_bytes())
        return complete_bins(*args)

    monkeypatch.setattr(packing, "complete_bins", complete_bins_spy)
    content = rpad(col("id").cast("string"), 100_000, "x")
    pieces_df = spark.range(200).select(
        "id", lit(5).alias("length"), content.alias("content")
    )
    packed_df = packing.pack_pieces(pieces_df, 10)
    assert packed_df.where(col("content") == content).count() == 200
    assert 0 < allocated_bytes.value < SLICE_BYTES
