"""Cross-polytope hashing with Hadamard pseudo-rotations and multiprobe (Andoni et al., 2015)."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_ROTATION_ROUNDS = 3


def hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Walsh-Hadamard transform to each column in O(d log d) time."""
    dimension, num_vectors = columns.shape
    for level in range(dimension.bit_length() - 1):
        halves = columns.reshape(dimension >> level + 1, 2, num_vectors << level)
        columns = np.stack(
            [halves[:, 0] + halves[:, 1], halves[:, 0] - halves[:, 1]], axis=1
        )
    return columns.reshape(dimension, num_vectors) / dimension**0.5


@dataclass(frozen=True)
class CrossPolytopeHash:
    """LSH tables with 2 ** `bits` buckets each. The high bits of a bucket id identify its table.

    Each hash function rotates a unit vector and selects the nearest signed axis. A table
    concatenates enough hashes to fill its bits, so the last hash may use fewer axes.
    """

    bits: int
    axes: tuple[int, ...]
    signs: np.ndarray

    @classmethod
    def draw(
        cls, dimension: int, tables: int, bits: int, seed: int
    ) -> CrossPolytopeHash:
        """Generate random hash tables for vectors with at most `dimension` components."""
        padded_dim = 1 << (dimension - 1).bit_length()
        full_hashes, remaining_bits = divmod(bits, padded_dim.bit_length())
        axes = (padded_dim,) * full_hashes + (
            (1 << remaining_bits - 1,) if remaining_bits else ()
        )
        shape = (tables, len(axes), _ROTATION_ROUNDS, padded_dim, 1)
        return cls(
            bits, axes, np.random.default_rng(seed).choice(np.float32([-1, 1]), shape)
        )

    @property
    def tables(self) -> int:
        """The number of hash tables."""
        return len(self.signs)

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's bucket id in every table. Vectors must be non-zero."""
        unit_vectors = self._units(vectors)
        buckets = np.tile(np.arange(self.tables), (len(vectors), 1))
        for table in range(self.tables):
            for projections in self._closeness(unit_vectors, table):
                buckets[:, table] *= projections.shape[1]
                buckets[:, table] += projections.argmax(axis=1)
        return buckets

    def probes(self, vectors: np.ndarray, num_probes: int) -> np.ndarray:
        """Return the `num_probes` buckets per table most likely to hold each vector's neighbours.

        A bucket's score is the sum of the vector's projections onto the bucket's signed axes.
        """
        unit_vectors = self._units(vectors)
        table_probes = []
        for table in range(self.tables):
            buckets = np.full((len(vectors), 1), table)
            scores = np.zeros((len(vectors), 1), np.float32)
            for projections in self._closeness(unit_vectors, table):
                num_vertices = projections.shape[1]
                scores = (scores[:, :, None] + projections[:, None, :]).reshape(
                    len(vectors), -1
                )
                k = min(num_probes, scores.shape[1])
                top_k = np.argpartition(scores, -k, axis=1)[:, -k:]
                scores = np.take_along_axis(scores, top_k, axis=1)
                buckets = (
                    np.take_along_axis(buckets, top_k // num_vertices, 1) * num_vertices
                    + top_k % num_vertices
                )
            table_probes.append(buckets)
        return np.sort(np.hstack(table_probes), axis=1)

    def _units(self, vectors: np.ndarray) -> np.ndarray:
        scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
        unit_vectors = np.zeros((self.signs.shape[3], len(vectors)), np.float32)
        unit_vectors[: vectors.shape[1]] = scaled.T / np.linalg.norm(scaled, axis=1)
        return unit_vectors

    def _closeness(self, unit_vectors: np.ndarray, table: int) -> Iterator[np.ndarray]:
        """Yield the rotated vectors' projections onto the signed axes, for each hash in a table."""
        for rotation_signs, num_axes in zip(self.signs[table], self.axes, strict=True):
            rotated = unit_vectors
            for signs in rotation_signs:
                rotated = hadamard_transform(rotated * signs)
            yield np.hstack([rotated[:num_axes].T, -rotated[:num_axes].T])
