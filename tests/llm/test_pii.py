"""Test the semi-CRF against brute force and check tagging accuracy. All PII is synthetic."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from furrow.llm.pii.patterns import find_validated_spans
from furrow.llm.pii.segments import KINDS, Lattice
from furrow.llm.pii.semi_crf import SemiCrf, iter_training_batches
from furrow.llm.pii.surrogates import generate_annotated_passage
from furrow.llm.pii.tagger import (
    fit_tagger,
    tag_documents,
    tag_texts,
    generate_weak_annotations,
)
from furrow.llm.queries.safety import personal_data
from tests.llm.samples import make_documents, edge_case_rows, generate_text
from tests.support import collect_sorted, sample_tables_path


@pytest.fixture(scope="module")
def model(spark):
    rows = [(i, generate_text(i, 200)) for i in range(50)]
    return fit_tagger(
        generate_weak_annotations(make_documents(spark, rows + edge_case_rows()))
    )


def random_model(seed):
    return SemiCrf(
        np.random.default_rng(seed).normal(0, 0.5, SemiCrf.untrained().weights.shape)
    )


def all_labellings(model, lattice):
    """Return a mapping from every possible labelling of a short line to its score."""
    candidates = [
        (start, start + length, label, score)
        for batch in lattice.candidates()
        for start, length, scores in zip(
            batch.starts, batch.lengths, model.scores(batch.features)
        )
        for label, score in enumerate(scores, 1)
    ]
    transitions = model.transitions

    def extend_labelling(entities, total):
        yield tuple(entities), total
        _, prev_end, prev_label = entities[-1] if entities else (0, 0, 0)
        for start, end, label, score in candidates:
            if start >= prev_end:
                step_score = score + (
                    transitions[prev_label, label] if start == prev_end else 0
                )
                yield from extend_labelling(
                    [*entities, (start, end, label)], total + step_score
                )

    return dict(extend_labelling([], 0.0))


@pytest.mark.parametrize("seed", range(5))
def test_decode_returns_highest_scoring_labelling(seed):
    model = random_model(seed)
    lattice = Lattice(["x 12-3"], [[]])
    scores = all_labellings(model, lattice)
    assert tuple(model.decode(lattice.candidates())) == max(scores, key=scores.get)


def test_gradient_matches_finite_difference():
    model = random_model(0)
    lattice = Lattice(["1 x 3"], [[]])
    (batch,) = iter_training_batches(lattice, [[(KINDS[0], 0, 3), (KINDS[1], 4, 5)]])
    indices, gradient = model.gradient(batch)
    direction = random_model(1).weights

    def loss(step):
        scores = all_labellings(SemiCrf(model.weights + step * direction), lattice)
        return (
            math.log(sum(map(math.exp, scores.values()))) - scores[(2, 4, 1), (4, 5, 2)]
        )

    assert (gradient * direction[indices]).sum() == pytest.approx(
        (loss(1e-6) - loss(-1e-6)) / 2e-6
    )


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.sampled_from(["a", "_", "@", ".", " ", "1", "1.1", "a@a.a", "300"])
    ).map("".join)
)
def test_optimised_scan_matches_naive_regexes(text):
    emails = re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)
    ips = re.finditer(r"[0-9]+(\.[0-9]+){3}", text)
    assert find_validated_spans(text) == [
        ("email", *match.span()) for match in emails
    ] + [
        ("ip", *match.span())
        for match in ips
        if max(map(int, match[0].split("."))) <= 255
    ]


def test_validation_drops_invalid_matches_without_rescanning():
    text = "4111 1111 1111 1111, 4111111111111112, 99 4111111111111111, +1 234 567, +1 (234) 5678"
    assert find_validated_spans(text) == [("card", 0, 19), ("phone", 72, 85)]
    long_runs = f"{'0' * 5000}1.2.3.4 {'9' * 200_000} {'a' * 200_000} @"
    assert find_validated_spans(long_runs) == [("ip", 0, 5007)]


def test_span_precision_and_recall_on_held_out_passages(model):
    rng = random.Random(99)
    texts, gold_spans = zip(
        *(
            generate_annotated_passage(generate_text(-n, 12).split(), rng)
            for n in range(500, 1500)
        )
    )
    predicted = {
        (row, span)
        for output in tag_texts(texts, model)
        for row, spans in enumerate(output)
        for span in spans
    }
    expected = {(row, span) for row, spans in enumerate(gold_spans) for span in spans}
    assert len(predicted & expected) > 0.97 * max(len(predicted), len(expected))


def test_infers_entity_boundaries_and_types_from_context(model):
    text = (
        "Yesterday Dr. Okafor met Sarah Lindqvist in Central Park.\n"
        "She was born on 3 May 1984, and her book was released on 3 May 2014.\n"
        "She lives at 12 Harbour Road, so call 020 7946 0000 "
        "or ask jo [at] example [dot] org today."
    )
    _, (model_spans,) = tag_texts([text], model)
    assert [
        (entity_type, text[start:end]) for entity_type, start, end in model_spans
    ] == [
        ("name", "Okafor"),
        ("name", "Sarah Lindqvist"),
        ("birth_date", "3 May 1984"),
        ("address", "12 Harbour Road"),
        ("phone", "020 7946 0000"),
        ("email", "jo [at] example [dot] org"),
    ]


def test_handles_edge_case_rows_and_pii_at_end_of_long_text(spark, model):
    prefix = f"🙂 {generate_text(1, 60_000)} "
    docs_df = make_documents(
        spark, [*edge_case_rows(), (1, f"{prefix}a@example.org ka SSN 000-12-3456")]
    )
    actual = collect_sorted(
        tag_documents(docs_df, model), "doc_id", "checked", "learned"
    )
    assert Counter(row[0] for row in actual) == Counter(
        [1, *(row[0] for row in edge_case_rows())]
    )
    assert [row for row in actual if row[1] or row[2]] == [
        (
            1,
            [("email", len(prefix), len(prefix) + 13)],
            [("national_id", len(prefix) + 21, len(prefix) + 32)],
        )
    ]


def test_model_trained_on_empty_input_predicts_no_spans(spark):
    empty_df = make_documents(spark, [])
    model = fit_tagger(generate_weak_annotations(empty_df))
    assert tag_documents(empty_df, model).collect() == []
    assert tag_texts(["Dr. Okafor 1.2.3.4"], model) == ([[("ip", 11, 18)]], [[]])


def test_job_preserves_validated_spans_with_few_false_positives(spark):
    data_dir = sample_tables_path("sf0.01")
    texts = dict(
        collect_sorted(
            spark.read.parquet(f"{data_dir}/documents.parquet"), "doc_id", "text"
        )
    )
    actual = personal_data(spark, data_dir).collect()
    docs_with_extra_spans = 0
    for row in actual:
        validated = {
            ":".join(map(str, span)) for span in find_validated_spans(texts[row.doc_id])
        }
        spans = set(row.spans.split(",")) - {""}
        assert validated <= spans
        assert len(validated) == row.n_email + row.n_ip + row.n_card + row.n_phone
        docs_with_extra_spans += validated < spans
    assert len(actual) == len(texts) and docs_with_extra_spans <= len(texts) / 200
