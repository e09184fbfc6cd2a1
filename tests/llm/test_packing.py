"""Test bin completion against brute force, and packed sequences against the reference tokenizer."""

import random
import struct
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from furrow.llm.bin_completion import (
    _UnpackedItems,
    best_fit_decreasing,
    complete_bins,
    bin_count_lower_bound,
)
from furrow.llm.packing import assemble_sequences, pack_pieces, tokenize_into_pieces
from furrow.llm.queries.tokens import BYTE_TOKENIZER, WORD_TOKENIZER, best_fit_packing
from furrow.llm.tokenizing import get_tokenizer_path
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents,
    reference_token_ids,
    edge_case_rows,
)
from tests.support import make_df, sample_tables_path


def brute_force_min_bins(sizes, capacity):
    """Return the minimum number of bins by trying every item in every bin."""
    states = {()}
    for size in sizes:
        states = {
            tuple(sorted((*loads[:i], load + size, *loads[i + 1 :])))
            for loads in states
            for i, load in enumerate((*loads, 0))
            if load + size <= capacity
        }
    return min(map(len, states))


def expected_pieces(rows, capacity):
    for doc_id, text in rows:
        ids = [*reference_token_ids(BYTE_TOKENIZER, text), 2]
        for index, end in enumerate(sorted(range(len(ids), 0, -capacity))):
            piece = ids[max(end - capacity, 0) : end]
            yield doc_id, index, end - len(piece), len(piece), struct.pack(
                f"<{len(piece)}I", *piece
            )


def sequence_token_counts(packed_rows):
    """Return the token count per sequence, asserting that its pieces are contiguous."""
    token_counts = defaultdict(int)
    for piece in sorted(packed_rows, key=lambda piece: piece.offset):
        assert piece.offset == token_counts[piece.sequence_id]
        token_counts[piece.sequence_id] += piece.length
    return token_counts


@settings(max_examples=400, deadline=None)
@given(st.lists(st.integers(1, 30) | st.integers(6, 14), max_size=11))
def test_bin_completion_is_optimal_on_small_inputs(sizes):
    bins = complete_bins(sizes, 30, max_steps=100_000)
    assert sorted(size for items in bins for size in items) == sorted(sizes)
    assert all(sum(items) <= 30 for items in bins)
    assert (
        bin_count_lower_bound(sizes, 30) <= len(bins) == brute_force_min_bins(sizes, 30)
    )


def test_bin_completion_beats_best_fit_and_falls_back_at_step_limit():
    sizes = [51, 27, 26, 23, 23] * 60
    assert len(best_fit_decreasing(sizes, 100)) == 110
    assert len(complete_bins(sizes, 100, max_steps=100_000)) == 90
    assert len(complete_bins(sizes, 100, max_steps=5)) == 110


def test_repair_reaches_lower_bound_when_backtracking_cannot():
    lengths = np.random.default_rng(6).lognormal(6.15, 0.5, 12_000).astype(int)
    sizes = np.maximum(lengths % 1024, 1).tolist()
    bins = complete_bins(sizes, 1024, max_steps=1_000_000)
    assert sorted(size for items in bins for size in items) == sorted(sizes)
    assert max(map(sum, bins)) == 1024
    assert len(bins) == bin_count_lower_bound(sizes, 1024)
    assert len(best_fit_decreasing(sizes, 1024)) > len(bins) + 40


def test_bin_completion_handles_thousands_of_items_per_bin():
    sizes = [2040, 1080, 1040, 920, 920] * 6 + [1] * 7980
    assert len(complete_bins(sizes, 4000, max_steps=1_000_000)) == 11
    assert (
        len(
            next(_UnpackedItems([1] * 4000, 100_000, even_first=True).fillings(4000, 0))
        )
        == 4000
    )


def test_packing_preserves_document_token_ids(spark):
    boundary_rows = [
        (100, "a" + " a" * 62),
        (101, "a" + " a" * 63),
        (102, "a" + " a" * 126),
    ]
    rows = [*enumerate(EDGE_CASE_TEXTS), *boundary_rows, *edge_case_rows()]
    pieces_df = tokenize_into_pieces(
        make_documents(spark, rows), get_tokenizer_path(BYTE_TOKENIZER), 64, end_id=2
    )
    packed_df = pack_pieces(pieces_df, 64, shard_pieces=8)
    packed_rows = packed_df.collect()
    assert Counter(tuple(piece)[:5] for piece in packed_rows) == Counter(
        expected_pieces(rows, 64)
    )
    assert max(sequence_token_counts(packed_rows).values()) == 64
    sequences = {
        row.sequence_id: row.token_ids
        for row in assemble_sequences(packed_df).collect()
    }
    for piece in packed_rows:
        assert sequences[piece.sequence_id][4 * piece.offset :].startswith(
            piece.token_ids
        )


def test_packs_efficiently_with_skewed_lengths_and_column_name_collisions(spark):
    rng = random.Random(1)
    lengths = [40] * 1000 + [rng.randint(1, 100) for _ in range(2000)]
    schema = "length int, size string, number string, offset string"
    pieces_df = make_df(spark, schema, [(length, "s", "n", "o") for length in lengths])
    packed_rows = pack_pieces(pieces_df, 100, shard_pieces=1000).collect()
    assert {(piece.size, piece.number) for piece in packed_rows} == {("s", "n")}
    assert len(packed_rows) == 3000
    assert len(sequence_token_counts(packed_rows)) < 1.01 * len(
        best_fit_decreasing(lengths, 100)
    )


def test_empty_input_returns_no_pieces(spark):
    pieces_df = tokenize_into_pieces(
        make_documents(spark, []), get_tokenizer_path(BYTE_TOKENIZER), 64, end_id=2
    )
    assert pack_pieces(pieces_df, 64).collect() == []


@pytest.mark.parametrize("length", [None, 0, 101])
def test_rejects_invalid_lengths(spark, length):
    with pytest.raises(Exception, match="must be from 1 to 100"):
        pack_pieces(make_df(spark, "length int", [(length,)]), 100)


def test_rejects_normalising_tokenizer(spark):
    with pytest.raises(ValueError, match="not a plain byte-level"):
        tokenize_into_pieces(
            make_documents(spark, []), get_tokenizer_path(WORD_TOKENIZER), 64, end_id=2
        )


def test_job_packs_sample_data_at_least_as_well_as_best_fit(spark):
    data_dir = sample_tables_path("sf0.001")
    rows = (
        spark.read.parquet(f"{data_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        (*piece[:4], zlib.crc32(piece[4])) for piece in expected_pieces(rows, 1024)
    ]
    packed_rows = best_fit_packing(spark, data_dir).collect()
    assert sorted(tuple(piece)[:5] for piece in packed_rows) == sorted(expected)
    token_counts = sequence_token_counts(packed_rows)
    assert max(token_counts.values()) <= 1024
    assert len(token_counts) <= len(
        best_fit_decreasing([piece[3] for piece in expected], 1024)
    )
