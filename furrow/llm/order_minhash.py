"""Order MinHash sketches (Marçais et al., 2019) and banded alignment, on arrays of word hashes."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from xxhash import xxh32_intdigest

from furrow.llm.batches import (
    to_list_array,
    sizes_to_offsets,
    get_positions_in_runs,
    splitmix64_mix,
)
from furrow.llm.words import make_word_mapper

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_ROUNDING_TOLERANCE = 1e-9


def make_word_hasher() -> Callable[[pa.Array], pa.ListArray]:
    """Return a function that maps texts to the 32-bit hashes of their words."""

    def hash_words(words: pa.Array) -> pa.ListArray:
        word_bytes = words.cast(pa.binary()).to_numpy(zero_copy_only=False)
        hashes = np.fromiter(map(xxh32_intdigest, word_bytes), np.uint32, len(words))
        return to_list_array(np.arange(len(words) + 1), hashes.view(np.int32))

    return make_word_mapper(hash_words)


@dataclass(frozen=True)
class SimilaritySettings:
    """Similarity thresholds and LSH parameters for near-duplicate detection.

    Near duplicates must match in both content and order. For content, the Jaccard similarity of
    their shingles, each labelled with its occurrence number, must be at least `shingle_similarity`.
    For order, 1 - (word edit distance / longer length) must be at least `edit_similarity`. A text
    shorter than `shingle_words` counts as a single shingle.

    In each of the `tables`, a text's bucket key combines its `picks` lowest-hash shingles in text
    order. A pair with similarity s whose shared shingles are in the same order collides in a table
    with probability s ** picks, so the defaults miss 3 pairs per million at s = 0.8.
    """

    shingle_words: int = 5
    shingle_similarity: float = 0.8
    edit_similarity: float = 0.8
    picks: int = 4
    tables: int = 24

    @cached_property
    def _multipliers(self) -> np.ndarray:
        return splitmix64_mix(
            np.arange(1, self.tables + 1, dtype=np.uint64) * _HASH_MULTIPLIER
        ) | np.uint64(1)

    def shingles(self, word_hashes: np.ndarray) -> np.ndarray:
        """Return shingle hashes in text order, made unique by their occurrence numbers."""
        word_hashes = word_hashes.astype(np.uint64)
        n_shingles = max(len(word_hashes) - self.shingle_words + 1, 1)
        hashes = word_hashes[:n_shingles].copy()
        for shift in range(1, min(self.shingle_words, len(word_hashes))):
            hashes *= _HASH_MULTIPLIER
            hashes += word_hashes[shift : shift + n_shingles]
        hashes *= _HASH_MULTIPLIER
        sorted_hashes = np.sort(hashes)
        if (sorted_hashes[1:] == sorted_hashes[:-1]).any():
            hashes[np.argsort(hashes, kind="stable")] += get_positions_in_runs(
                sorted_hashes
            ).astype(np.uint64)
        return splitmix64_mix(hashes)

    def buckets(self, word_hashes: np.ndarray) -> np.ndarray:
        """Return a text's bucket key for each table, or an empty array if it has no words."""
        if not len(word_hashes):
            return np.empty(0, np.int64)
        shingles = self.shingles(word_hashes)
        sketch_size = min(self.picks, len(shingles))
        batch_size = max(1, (1 << 20) // len(shingles))
        positions = np.empty((self.tables, sketch_size), np.int64)
        for offset in range(0, self.tables, batch_size):
            permuted_hashes = (
                self._multipliers[offset : offset + batch_size, None] * shingles
            )
            positions[offset : offset + batch_size] = permuted_hashes.argpartition(
                sketch_size - 1, axis=1
            )[:, :sketch_size]
        keys = self._multipliers
        for selected_shingles in shingles[np.sort(positions, axis=1)].T:
            keys = keys * _HASH_MULTIPLIER + selected_shingles
        return keys.view(np.int64)

    def links(
        self,
        texts: Sequence[np.ndarray],
        cluster_ids: np.ndarray,
        is_query: np.ndarray,
        is_candidate: np.ndarray,
    ) -> Iterator[tuple[int, int]]:
        """Yield pairs of cluster ids linked by a query text and a near-duplicate candidate text.

        Texts already in the same cluster are not compared, so there are fewer edges than texts,
        and a block of near duplicates needs only one alignment per text.
        """
        shingles = [self.shingles(word_hashes) for word_hashes in texts]
        sizes = np.array([len(text_shingles) for text_shingles in shingles])
        _, shingle_ids, counts = np.unique(
            np.concatenate(shingles), return_inverse=True, return_counts=True
        )
        is_shared = counts[shingle_ids] > 1
        offsets = sizes_to_offsets(is_shared)[sizes_to_offsets(sizes)]
        shingle_ids = shingle_ids[is_shared]
        text_indices = np.repeat(np.arange(len(texts)), np.diff(offsets))
        cluster_ids = cluster_ids.copy()
        is_pending = is_candidate.copy()
        in_query = np.zeros(len(counts), bool)
        for query in np.flatnonzero(is_query):
            is_pending[query] = False
            query_shingles = shingle_ids[offsets[query] : offsets[query + 1]]
            is_eligible = is_pending & (cluster_ids != cluster_ids[query])
            if (
                len(query_shingles) + _ROUNDING_TOLERANCE
                < self.shingle_similarity * sizes[query]
                or not is_eligible.any()
            ):
                continue
            in_query[query_shingles] = True
            overlap = np.bincount(
                text_indices[in_query[shingle_ids]], minlength=len(texts)
            )
            in_query[query_shingles] = False
            is_eligible &= overlap + _ROUNDING_TOLERANCE >= self.shingle_similarity * (
                sizes + sizes[query] - overlap
            )
            for candidate in np.flatnonzero(is_eligible):
                if cluster_ids[candidate] != cluster_ids[query] and self._aligns(
                    texts[query], texts[candidate]
                ):
                    yield cluster_ids[query], cluster_ids[candidate]
                    cluster_ids[cluster_ids == cluster_ids[candidate]] = cluster_ids[
                        query
                    ]

    def _aligns(self, source: np.ndarray, target: np.ndarray) -> bool:
        max_edits = int(
            (1 - self.edit_similarity) * max(len(source), len(target))
            + _ROUNDING_TOLERANCE
        )
        return is_within_edit_distance(source, target, max_edits)


def is_within_edit_distance(
    source: np.ndarray, target: np.ndarray, max_edits: int
) -> bool:
    """Return whether the Levenshtein distance between the arrays is at most `max_edits`.

    For each edit count, tracks the furthest row reached on every diagonal in the band that can
    still reach the final cell (Ukkonen, 1985). Input values must be 32-bit integers.
    """
    final_diagonal = len(target) - len(source)
    if abs(final_diagonal) > max_edits:
        return False
    # Distinct sentinels guarantee that every run of matching words terminates.
    padded_source = np.append(source.astype(np.int64), 1 << 40)
    padded_target = np.append(target.astype(np.int64), 1 << 41)
    centre = max_edits + 1
    furthest_rows = np.full(2 * centre + 1, -(1 << 40))
    furthest_rows[centre] = -1
    for edits in range(max_edits + 1):
        low = max(-edits, final_diagonal - (max_edits - edits), -len(source))
        high = min(edits, final_diagonal + (max_edits - edits), len(target))
        diagonals = np.arange(low, high + 1)
        prev_rows = furthest_rows[centre + low - 1 : centre + high + 2]
        rows = np.maximum(
            np.maximum(prev_rows[1:-1], prev_rows[2:]) + 1, prev_rows[:-2]
        )
        rows = np.minimum(rows, np.minimum(len(source), len(target) - diagonals))
        for band_idx in np.flatnonzero(
            padded_source[rows] == padded_target[rows + diagonals]
        ).tolist():
            row = int(rows[band_idx])
            rows[band_idx] += _common_prefix_length(
                padded_source[row:], padded_target[row + low + band_idx :]
            )
        furthest_rows[centre + low : centre + high + 1] = rows
        if furthest_rows[centre + final_diagonal] == len(source):
            return True
    return False


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    window_size = 256
    while True:
        window_size = min(window_size, len(left), len(right))
        is_mismatch = left[:window_size] != right[:window_size]
        first_mismatch = int(is_mismatch.argmax())
        if is_mismatch[first_mismatch]:
            return first_mismatch
        window_size *= 8
