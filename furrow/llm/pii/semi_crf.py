"""A semi-Markov conditional random field (Sarawagi and Cohen, 2004) over candidate segments.

A labelling segments a line into bounded-length entities and single non-entity tokens (label 0).
Its score sums each entity's span-level feature weights and the transitions between adjacent
entities.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from operator import itemgetter

import numpy as np

from furrow.llm.batches import find_run_starts
from furrow.llm.pii.segments import (
    FEATURE_SLOTS,
    KINDS,
    MAX_TOKENS,
    Candidates,
    Lattice,
)
from furrow.llm.spans import Span

_NUM_LABELS = len(KINDS) + 1
_TOKENS_PER_STEP = 768
_LEARNING_RATE = 0.3
_logsumexp = np.logaddexp.reduce


@dataclass(frozen=True)
class TrainingBatch:
    """Candidate segments for a mini-batch of lines, with gold labels and transition counts."""

    lines: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    features: np.ndarray
    labels: np.ndarray
    transitions: np.ndarray


@dataclass(frozen=True)
class SemiCrf:
    """A semi-Markov CRF for labelling PII segments.

    `weights` has one column per PII kind, and one row per feature slot followed by one transition
    row per preceding kind.
    """

    weights: np.ndarray

    @classmethod
    def untrained(cls) -> SemiCrf:
        """Return a zero-initialised model, which predicts no entities."""
        return cls(np.zeros((FEATURE_SLOTS + len(KINDS), len(KINDS)), np.float32))

    @property
    def transitions(self) -> np.ndarray:
        """The transition score matrix, indexed by previous label and next label."""
        return np.pad(self.weights[FEATURE_SLOTS:].astype(float), (1, 0))

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Return each segment's score for each PII kind."""
        scores = np.zeros((len(features), len(KINDS)))
        for feature_indices in features.T:
            scores += self.weights[feature_indices]
        return scores

    def decode(self, candidates: Iterable[Candidates]) -> list[tuple[int, int, int]]:
        """Return the entities of the best labelling as (start token, end token, label) tuples.

        Runs Viterbi decoding over segment ends. Segments that cannot outscore non-entity text
        under any transitions are pruned, which does not affect the result.
        """
        transitions, viable_segments = self.transitions, []
        for batch in candidates:
            scores = self.scores(batch.features)
            row, kind = np.nonzero(scores + 2 * transitions.max() > 0)
            columns = (
                batch.starts[row] + batch.lengths[row],
                batch.starts[row],
                kind + 1,
            )
            viable_segments += zip(
                *(column.tolist() for column in columns), scores[row, kind].tolist()
            )
        viable_segments.sort()
        ends = [end for end, *_ in viable_segments]
        # Each path is a tuple of (score, last entity, backpointer to the preceding path).
        segment_paths = []
        best_prefixes = [(0.0, None, None)]
        for end, start, label, score in viable_segments:
            first_adjacent = bisect_left(ends, start)
            predecessors = [
                (best_prefixes[first_adjacent][0], best_prefixes[first_adjacent])
            ]
            for path in segment_paths[first_adjacent : bisect_left(ends, start + 1)]:
                predecessors.append((path[0] + transitions[path[1][2], label], path))
            prefix_score, backpointer = max(predecessors, key=itemgetter(0))
            segment_paths.append(
                (prefix_score + score, (start, end, label), backpointer)
            )
            best_prefixes.append(
                max(best_prefixes[-1], segment_paths[-1], key=itemgetter(0))
            )
        entities, path = [], best_prefixes[-1]
        while path[1]:
            entities.append(path[1])
            path = path[2]
        return entities[::-1]

    def gradient(self, batch: TrainingBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the sparse gradient of a batch's loss as weight row indices and values."""
        marginals, expected_transitions = self._expectations(batch)
        errors = marginals - (batch.labels[:, None] == np.arange(1, _NUM_LABELS))
        rows, inverse_indices = np.unique(batch.features, return_inverse=True)
        feature_errors = np.repeat(errors, batch.features.shape[1], axis=0)
        gradients = np.stack(
            [
                np.bincount(inverse_indices.ravel(), column)
                for column in feature_errors.T
            ],
            axis=1,
        )
        return (
            np.append(rows, FEATURE_SLOTS + np.arange(len(KINDS))),
            np.vstack([gradients, (expected_transitions - batch.transitions)[1:, 1:]]),
        )

    def trained(self, batches: Sequence[TrainingBatch], epochs: int) -> SemiCrf:
        """Return a copy trained with Adagrad to maximise the batches' conditional likelihood."""
        model = SemiCrf(self.weights.copy())
        squared_grad_sums = np.full(self.weights.shape, 0.1, np.float32)
        for batch in list(batches) * epochs:
            rows, gradients = model.gradient(batch)
            squared_grad_sums[rows] += gradients**2
            model.weights[rows] -= (
                _LEARNING_RATE * gradients / np.sqrt(squared_grad_sums[rows])
            )
        return model

    def _expectations(self, batch: TrainingBatch) -> tuple[np.ndarray, np.ndarray]:
        """Compute per-kind candidate marginals and expected transition counts by forward-backward."""
        line = batch.lines
        start = batch.starts
        end = batch.starts + batch.lengths
        n_lines = line.max() + 1
        n_tokens = end.max()
        transitions = self.transitions
        scores = np.full((n_lines, n_tokens, MAX_TOKENS, _NUM_LABELS), -np.inf)
        scores[:, :, 0, 0] = 0
        scores[line, start, batch.lengths - 1, 1:] = candidate_scores = self.scores(
            batch.features
        )

        alpha, beta = np.full((2, n_lines, n_tokens + MAX_TOKENS, _NUM_LABELS), -np.inf)
        alpha_start, beta_start = np.empty((2, n_lines, n_tokens, _NUM_LABELS))
        alpha[:, 0, 0] = beta[:, n_tokens] = 0
        for pos in range(n_tokens):
            alpha_start[:, pos] = _logsumexp(
                alpha[:, pos, :, None] + transitions, axis=1
            )
            lookahead = alpha[:, pos + 1 : pos + 1 + MAX_TOKENS]
            np.logaddexp(
                lookahead, alpha_start[:, pos, None] + scores[:, pos], out=lookahead
            )
        for pos in reversed(range(n_tokens)):
            lookahead = beta[:, pos + 1 : pos + 1 + MAX_TOKENS]
            beta_start[:, pos] = _logsumexp(scores[:, pos] + lookahead, axis=1)
            beta[:, pos] = _logsumexp(transitions + beta_start[:, pos, None], axis=2)

        log_partition = beta[:, 0, 0]
        context_scores = (
            alpha_start[line, start, 1:]
            + beta[line, end, 1:]
            - log_partition[line, None]
        )
        normalised_alpha = alpha[:, :n_tokens] - log_partition[:, None, None]
        transition_marginals = np.exp(
            normalised_alpha[..., None] + transitions + beta_start[:, :, None]
        )
        return np.exp(context_scores + candidate_scores), transition_marginals.sum(
            axis=(0, 1)
        )


def iter_training_batches(
    lattice: Lattice, gold_spans: Sequence[Sequence[Span]]
) -> Iterator[TrainingBatch]:
    """Yield the lattice's lines as mini-batches. Gold spans within a text must not overlap."""
    candidate_batches = list(lattice.candidates())
    if not any(len(batch.starts) for batch in candidate_batches):
        return
    starts, lengths, features = (
        np.concatenate([getattr(batch, name) for batch in candidate_batches])
        for name in ("starts", "lengths", "features")
    )
    order = np.argsort(starts, kind="stable")
    starts = starts[order]
    lengths = lengths[order]
    features = features[order]
    gold_starts, gold_ends, gold_labels = lattice.segments_of(gold_spans)
    end_by_start, label_by_start = np.zeros((2, len(lattice.tokens) + 1), np.int64)
    end_by_start[gold_starts], label_by_start[gold_starts] = gold_ends, gold_labels
    labels = np.where(
        end_by_start[starts] == starts + lengths, label_by_start[starts], 0
    )
    prev_labels = np.zeros(len(lattice.tokens), np.int64)
    prev_labels[(starts + lengths)[labels > 0]] = labels[labels > 0]

    breaks = np.flatnonzero(lattice.is_break)
    line_starts = breaks[np.searchsorted(breaks, starts) - 1] + 1
    for low, high in pairwise(
        [*find_run_starts(line_starts // _TOKENS_PER_STEP), len(starts)]
    ):
        batch_slice = slice(low, high)
        transition_counts = np.zeros((_NUM_LABELS, _NUM_LABELS))
        np.add.at(
            transition_counts,
            (prev_labels[starts[batch_slice]], labels[batch_slice]),
            1,
        )
        line_indices = np.unique(line_starts[batch_slice], return_inverse=True)[1]
        relative_starts = starts[batch_slice] - line_starts[batch_slice]
        yield TrainingBatch(
            line_indices,
            relative_starts,
            lengths[batch_slice],
            features[batch_slice],
            labels[batch_slice],
            transition_counts,
        )
