"""Test near-duplicate clustering against a brute-force pairwise comparison."""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from furrow.llm import near_dedup
from furrow.llm.components import connected_components
from furrow.llm.near_dedup import (
    BlockSize,
    drop_near_duplicates,
    near_duplicate_classes,
)
from furrow.llm.order_minhash import SimilaritySettings, is_within_edit_distance
from furrow.llm.queries import duplicates
from tests.llm.samples import (
    CLASHING_NAMES,
    make_documents,
    edge_case_rows,
    generate_text,
)
from tests.support import make_df, collect_sorted, sample_tables_path


def edit_distance(left, right):
    right, offsets = np.array(right, object), np.arange(len(right) + 1)
    row = offsets
    for i, word in enumerate(left, 1):
        row = np.append(i, np.minimum(row[1:] + 1, row[:-1] + (right != word)))
        row = np.minimum.accumulate(row - offsets) + offsets
    return row[-1]


def brute_force_clusters(rows):
    words = {id_: re.findall(r"[^\W_]+", text.lower()) for id_, text in rows}
    shingles = {
        id_: Counter(
            tuple(tokens[start : start + 5]) for start in range(max(len(tokens) - 4, 1))
        )
        for id_, tokens in words.items()
    }
    labels = {id_: id_ for id_ in words}
    for left, right in combinations(words, 2):
        min_len, max_len = sorted((len(words[left]), len(words[right])))
        if labels[left] == labels[right] or 5 * min_len < 4 * max_len:
            continue
        overlap = (shingles[left] & shingles[right]).total()
        is_similar = 9 * overlap >= 4 * (
            shingles[left].total() + shingles[right].total()
        )
        if is_similar and 5 * edit_distance(words[left], words[right]) <= max_len:
            low, high = sorted((labels[left], labels[right]))
            labels = {
                id_: low if label == high else label for id_, label in labels.items()
            }
    return sorted(labels.items())


def apply_random_edits(text, num_edits, seed):
    words, rng = text.split(), random.Random(seed)
    for _ in range(num_edits):
        position = rng.randrange(len(words))
        inserted = [f"new{rng.randrange(30)}"] * rng.randint(0, 1)
        words[position : position + rng.randint(0, 1)] = inserted
    return " ".join(words)


@settings(max_examples=500, deadline=None)
@given(*[st.lists(st.integers(0, 2), max_size=12)] * 2, st.integers(0, 9))
def test_banded_edit_distance_matches_full_dp(left, right, max_distance):
    is_within = is_within_edit_distance(
        np.array(left, np.int32), np.array(right, np.int32), max_distance
    )
    assert is_within == (edit_distance(left, right) <= max_distance)


def test_sketch_is_sensitive_to_order_and_repetition():
    config = SimilaritySettings(tables=400)
    words = np.random.default_rng(0).integers(0, 2**31, 400)

    def collision_rate(variant):
        return (config.buckets(words) == config.buckets(variant)).mean()

    assert collision_rate(np.delete(words, 200)) > 0.85
    assert collision_rate(np.roll(words, 200)) < 0.2
    assert collision_rate(np.tile(words, 2)) < 0.12


@pytest.mark.parametrize(
    "block", [BlockSize(), BlockSize(texts=3)], ids=["whole", "in blocks"]
)
def test_clusters_match_brute_force(spark, block):
    base = generate_text(1, 120)
    passage = generate_text(2, 80)
    edit_chain = [generate_text(3, 100)]
    for step in range(12):
        edit_chain.append(apply_random_edits(edit_chain[-1], 2, step))
    texts = [
        *(apply_random_edits(base, seed % 7, seed) for seed in range(60)),
        *(f"{passage} {generate_text(100 + seed, 4 + seed)}" for seed in range(30)),
        *edit_chain,
        f"{generate_text(4, 60)} {generate_text(5, 60)}",
        f"{generate_text(5, 60)} {generate_text(4, 60)}",
        "Short, text!",
        "short text",
        "text short",
    ]
    rows = list(enumerate(texts))
    actual = collect_sorted(
        near_duplicate_classes(make_documents(spark, rows), block=block)
    )
    expected = brute_force_clusters(rows)
    cluster_sizes = Counter(label for _, label in expected)
    assert actual == [
        (id_, label, cluster_sizes[label], id_ == label) for id_, label in expected
    ]
    assert [row[3] for row in actual[-5:]] == [True, True, True, False, True]


def test_verification_scales_linearly_for_skewed_groups(spark, monkeypatch):
    base = generate_text(1, 200)
    passage = generate_text(2, 120)
    member_counts = []
    near_duplicates = [f"{base} end{i}" for i in range(600)]
    variant = " ".join([*base.split()[:165], generate_text(3, 35)])
    near_duplicates += [
        f"{apply_random_edits(variant, 1, i)} end{i}" for i in range(600)
    ]
    shared_prefix_texts = [
        f"{passage} {generate_text(1000 + i, 60)}" for i in range(600)
    ]
    original_verify = near_dedup._verify

    def verify_spy(members_df, *args):
        member_counts.append(members_df.count())
        return original_verify(members_df, *args)

    monkeypatch.setattr(near_dedup, "_verify", verify_spy)
    docs_df = make_documents(spark, enumerate(near_duplicates + shared_prefix_texts))
    clusters_df = near_duplicate_classes(docs_df, block=BlockSize(texts=64))
    assert Counter(collect_sorted(clusters_df, "class_size")) == {
        (600,): 1200,
        (1,): 600,
    }
    assert sum(member_counts) < 5 * 1800


def test_keeps_one_row_per_cluster_for_edge_cases(spark):
    rows = [
        *edge_case_rows(),
        (9005, apply_random_edits(generate_text(904, 60_000), 300, 1)),
        (1, "?!"),
        (2, "..."),
        (3, "?!"),
    ]
    deduped = collect_sorted(drop_near_duplicates(make_documents(spark, rows)))
    assert [row[0] for row in deduped] == [None, 1, 2, 9001, 9003, 9003, 9004]
    assert {row[2:] for row in deduped} == {CLASHING_NAMES} and deduped[3][1] is None


def test_dropping_few_duplicates_does_not_shuffle_documents(spark):
    rows = [
        (1, generate_text(1, 90)),
        (2, f"{generate_text(1, 90)} more"),
        (3, generate_text(3, 90)),
    ]
    deduped_df = drop_near_duplicates(
        make_df(spark, "doc_id long, text string", [*rows, rows[1]])
    )
    assert "hashpartitioning" not in deduped_df._jdf.queryExecution().toString()
    assert collect_sorted(deduped_df) == [rows[0], rows[2]]


def test_empty_input_returns_no_clusters(spark):
    assert near_duplicate_classes(make_documents(spark, [])).collect() == []


def test_connected_components_of_path_and_star_graphs_with_small_tasks(spark):
    edges = (
        [(n, n + 1) for n in range(100)]
        + [(500, n) for n in range(501, 560)]
        + [(900, 901)]
    )
    actual = collect_sorted(
        connected_components(make_df(spark, "one long, other long", edges), 40)
    )
    assert sorted(Counter(component for _, component in actual).values()) == [
        2,
        60,
        101,
    ]
    assert all(dict(actual)[src] == dict(actual)[dst] for src, dst in edges)


def test_job_matches_brute_force_on_sample_data(spark):
    data_dir = sample_tables_path("sf0.001")
    rows = collect_sorted(
        spark.read.parquet(f"{data_dir}/documents.parquet"), "doc_id", "text"
    )
    actual = collect_sorted(
        duplicates.near_dedup(spark, data_dir), "doc_id", "class_id"
    )
    assert actual == brute_force_clusters(rows)
