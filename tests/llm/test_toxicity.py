"""Tests for held-out classifier accuracy and the effect of logit pairing on identity-term bias."""

import random
import zlib
from collections import Counter

import pytest

from furrow.llm.queries.safety import toxicity_scores
from furrow.llm.toxicity import IdentitySwapper, TrainingSettings, fit_toxicity
from tests.llm.samples import (
    CLASHING_NAMES,
    make_documents,
    edge_case_rows,
    generate_text,
)
from tests.support import make_df, collect_sorted, sample_tables_path

LABELS_SCHEMA = "doc_id long, toxic int"


@pytest.fixture(scope="module")
def skewed(spark):
    """Sentences made up for the test, in which one group is named almost only in insults."""
    rng, rows, labels = random.Random(1), [], []
    for doc_id in range(400):
        is_toxic = doc_id % 4 == 0
        identity_term = (
            "gay"
            if is_toxic and rng.random() < 0.8
            else rng.choice(["straight", "tall"])
        )
        adjective = rng.choice(
            ["vile", "dreadful", "odious"] if is_toxic else ["kind", "busy"]
        )
        rows.append(
            (
                doc_id,
                f"{generate_text(doc_id, 6)}. That {identity_term} neighbour is {adjective}.",
            )
        )
        labels.append((doc_id, int(is_toxic)))
    edge_case_labels = [
        (0, 0),
        (1, None),
        (2, 7),
        (None, 1),
        (9001, 0),
        (9003, 0),
        (123_456, 1),
    ]
    return make_documents(spark, rows + edge_case_rows()), make_df(
        spark, LABELS_SCHEMA, labels + edge_case_labels
    )


@pytest.fixture(scope="module")
def model(skewed):
    return fit_toxicity(*skewed)


def score_texts(spark, model, *texts):
    return [
        row[1]
        for row in collect_sorted(
            model.score_documents(make_documents(spark, enumerate(texts)))
        )
    ]


def test_logit_pairing_prevents_false_positives_on_neutral_mentions(
    spark, skewed, model
):
    texts = (
        "My gay friend cooks.",
        "My straight friend cooks.",
        "That straight neighbour is vile.",
    )
    baseline = fit_toxicity(*skewed, TrainingSettings(pairing=0))
    baseline_scores = score_texts(spark, baseline, *texts)
    scores = score_texts(spark, model, *texts)
    assert (baseline.n_pairs, model.n_examples) == (0, 402) and model.n_pairs > 1000
    assert baseline_scores[0] > 5 * baseline_scores[1]
    assert (
        scores[0] == pytest.approx(scores[1], abs=0.01)
        and scores[0] < 0.1 < 0.9 < scores[2]
    )


def test_swapper_cycles_each_term_through_its_alternatives():
    swapper = IdentitySwapper([("red", "green", "blue"), ("cat", "dog")])
    assert list(swapper.swaps("No category here. A Red cat!")) == [
        (" A Red cat", [" A green dog", " A blue dog"])
    ]


def test_detects_toxicity_at_end_of_long_text(spark, model):
    long_text = generate_text(7, 50_000)
    clean_score, toxic_score = score_texts(
        spark, model, long_text, f"{long_text} VILE,odious dreadful!"
    )
    assert clean_score < 0.5 < toxic_score


def test_edge_case_rows_are_scored_and_preserved(spark, model):
    docs = make_documents(spark, [*edge_case_rows(), (9003, "vile and odious")])
    assert Counter(collect_sorted(model.score_documents(docs), "predicted")) == {
        (0,): 8,
        (1,): 1,
    }
    non_toxic_rows = Counter(map(tuple, model.drop_toxic(docs).collect()))
    assert non_toxic_rows == Counter(
        (*row, *CLASHING_NAMES) for row in edge_case_rows()
    )
    assert model.score_documents(make_documents(spark, [])).collect() == []


def test_model_trained_without_labels_predicts_non_toxic(spark):
    model = fit_toxicity(make_documents(spark, []), make_df(spark, LABELS_SCHEMA, []))
    assert model.n_examples == 0 and max(score_texts(spark, model, "", "vile")) < 0.5


def test_job_is_accurate_on_held_out_labels(spark):
    tables_dir = sample_tables_path("sf0.1")
    scores = collect_sorted(toxicity_scores(spark, tables_dir))
    labels = dict(
        collect_sorted(
            spark.read.parquet(f"{tables_dir}/labels.parquet"), "doc_id", "toxic"
        )
    )
    assert all(
        held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, held_out, _, _ in scores
    )
    confusion = Counter(
        (labels.get(doc_id), predicted)
        for doc_id, held_out, _, predicted in scores
        if held_out
    )
    assert (
        confusion[1, 1] > 8 * confusion[1, 0]
        and confusion[0, 0] > 100 * confusion[0, 1]
    )
