"""Train the PII tagger on Spark and apply it to a corpus."""

from __future__ import annotations

import random
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from furrow.llm.batches import bounded_slices
from furrow.llm.corpus import select_id_and_text, sanitise_text
from furrow.llm.pii.patterns import find_validated_spans
from furrow.llm.pii.segments import ANCHOR, KINDS, Lattice
from furrow.llm.pii.semi_crf import SemiCrf, iter_training_batches
from furrow.llm.pii.surrogates import generate_annotated_passage
from furrow.llm.spans import ARROW_SPANS_TYPE, SPANS_TYPE, Span
from furrow.session import materialise

_MAX_WORD_LENGTH = 64


def generate_weak_annotations(docs: DataFrame, n_examples: int = 6000) -> DataFrame:
    """Generate about one to two times `n_examples` rows of `text` and `spans` from sampled `docs`.

    Validated patterns label PII already in the passages; surrogate values supply the other kinds.
    """
    n_docs = max(docs.count(), 1)
    examples_per_doc = -(-n_examples // n_docs)

    def annotate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_slices(batches):
            examples = []
            for text, seed in zip(batch["text"].to_pylist(), batch["seed"].to_pylist()):
                words = [word for word in text.split() if len(word) <= _MAX_WORD_LENGTH]
                rng = random.Random(seed)
                examples += [
                    generate_annotated_passage(words, rng)
                    for _ in range(examples_per_doc)
                ]
            texts, spans = zip(*examples)
            yield pa.record_batch(
                {"text": texts, "spans": pa.array(spans, ARROW_SPANS_TYPE)}
            )

    seeded_docs = select_id_and_text(docs).withColumn(
        "seed", xxhash64("doc_id", "text")
    )
    sample = seeded_docs.where(pmod("seed", lit(n_docs)) < n_examples)
    return sample.mapInArrow(annotate_batches, f"text string, spans {SPANS_TYPE}")


def fit_tagger(
    annotations: DataFrame,
    max_examples: int = 6000,
    n_shards: int = 4,
    n_rounds: int = 2,
    n_epochs: int = 2,
) -> SemiCrf:
    """Fit the model on up to `max_examples` short texts and their `spans`, sampled by hash.

    Uses iterative parameter mixing (McDonald et al., 2010): in each round, every shard trains the
    current weights on its own examples and the results are averaged. Rows are deduplicated, spans
    of unknown kinds are ignored, and the first of any overlapping spans is kept. With no examples,
    the model predicts no spans.
    """
    distinct_rows = annotations.select(
        sanitise_text().alias("text"), "spans"
    ).distinct()
    hashed_rows = distinct_rows.withColumn("order", xxhash64("text", "spans"))
    sample = hashed_rows.orderBy("order").limit(max_examples)
    examples = materialise(sample.withColumn("shard", pmod("order", lit(n_shards))))
    model = SemiCrf.untrained()
    for _ in range(n_rounds):
        weights_bc = annotations.sparkSession.sparkContext.broadcast(model.weights)

        def train_shard(shard: pa.Table) -> pa.Table:
            shard = shard.sort_by("order")
            texts = shard["text"].to_pylist()
            spans = map(_filter_valid_spans, shard["spans"].to_pylist())
            training_batches = iter_training_batches(
                Lattice(texts, [find_validated_spans(text) for text in texts]),
                list(spans),
            )
            weights = (
                SemiCrf(weights_bc.value)
                .trained(list(training_batches), n_epochs)
                .weights
            )
            return pa.table({"weights": [weights.tobytes()]})

        by_shard = examples.repartitionByRange(n_shards, "shard").groupBy("shard")
        if results := by_shard.applyInArrow(train_shard, "weights binary").collect():
            mean = np.mean(
                [np.frombuffer(row.weights, np.float32) for row in results], axis=0
            )
            model = SemiCrf(mean.reshape(model.weights.shape))
    return model


def tag_texts(
    texts: Sequence[str], model: SemiCrf
) -> tuple[list[list[Span]], list[list[Span]]]:
    """Return each text's validated spans and the predicted spans that do not overlap them."""
    validated_spans = [find_validated_spans(text) for text in texts]
    lattice = Lattice(texts, validated_spans)
    predicted_spans = [[] for _ in texts]
    for start, end, label in model.decode(lattice.candidates()):
        if not lattice.touches_checked(start, end):
            row, span = lattice.span_of(start, end, label)
            predicted_spans[row].append(span)
    return validated_spans, predicted_spans


def tag_documents(docs: DataFrame, model: SemiCrf) -> DataFrame:
    """Tag the PII in every document without a shuffle.

    Returns `doc_id`, `text`, `checked` (validated spans) and `learned` (predicted spans).

    Null or empty texts have no spans, and long texts are never truncated. Null and duplicate ids
    pass through, other columns are ignored, and empty input produces no rows.
    """
    weights_bc = docs.sparkSession.sparkContext.broadcast(model.weights)

    def tag_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_slices(batches, limit=1 << 20):
            has_anchor = np.asarray(pc.match_substring_regex(batch["text"], ANCHOR))
            results = tag_texts(
                batch["text"].filter(has_anchor).to_pylist(), SemiCrf(weights_bc.value)
            )
            indices = np.cumsum(has_anchor) * has_anchor
            for name, spans in zip(("checked", "learned"), results):
                batch = batch.append_column(
                    name, pa.array([[], *spans], ARROW_SPANS_TYPE).take(indices)
                )
            yield batch

    schema = f"doc_id long, text string, checked {SPANS_TYPE}, learned {SPANS_TYPE}"
    return select_id_and_text(docs).mapInArrow(tag_batches, schema)


def _filter_valid_spans(marks: Iterable[dict | None] | None) -> list[Span]:
    spans = {(span["start"], span["end"], span["kind"]) for span in marks or () if span}
    valid_spans = []
    for start, end, kind in sorted(span for span in spans if None not in span):
        if kind in KINDS and (valid_spans[-1][2] if valid_spans else 0) <= start < end:
            valid_spans.append((kind, start, end))
    return valid_spans
