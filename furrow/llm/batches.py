"""Arrow helpers for the code that runs inside tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import wraps
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from furrow.session import limit_arrow_batches

SLICE_BYTES = 3 << 20
MEMO_BYTES = 4 << 20

BatchTransform = Callable[[Iterator], Iterator]


def map_batches(rows: DataFrame, task: BatchTransform, schema: str) -> DataFrame:
    """As `mapInArrow`, for rows as wide as texts, in little memory outside the executor's heap.

    A batch lies in two of the JVM's native buffers and again in Python, so it is cut to the size
    of a slice before it is sent. That lowers a setting of the session.
    """
    limit_arrow_batches(rows.sparkSession, SLICE_BYTES)
    return rows.mapInArrow(releasing_memory(task), schema)


def releasing_memory(task: BatchTransform) -> BatchTransform:
    """The same task, but when it ends, the memory that it freed goes back to the system.

    Workers outlive their tasks, and neither Arrow's allocator nor the C library's can use what the
    other keeps in reserve. Over several stages, a worker would grow to the sum of their peaks.
    """

    @wraps(task)
    def run(batches: Iterator) -> Iterator:
        yield from task(batches)
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()

    return run


def bounded_slices(
    batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """The rows in slices in which `column` holds at most `limit` bytes or items, plus one row.

    Working arrays are many times the size of their text, so this is what bounds a task's memory.
    """
    for batch in batches:
        size_of = (
            pc.list_value_length
            if pa.types.is_list(batch[column].type)
            else pc.binary_length
        )
        sizes = size_of(batch[column]).fill_null(0).to_numpy()
        firsts = find_run_starts(sizes_to_offsets(sizes)[:-1] // limit)
        for first, end in pairwise([*firsts, len(batch)]):
            yield batch.slice(first, end - first)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where items of these sizes start when laid end to end, followed by their total."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """The positions at which a run of equal values begins."""
    return np.flatnonzero(
        np.concatenate([[len(values) > 0], values[1:] != values[:-1]])
    )


def get_positions_in_runs(values: np.ndarray) -> np.ndarray:
    """For each value, the number of equal values directly before it."""
    starts = find_run_starts(values)
    return np.arange(len(values)) - np.repeat(
        starts, np.diff(starts, append=len(values))
    )


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Unsigned 64-bit values through the SplitMix64 finaliser, which is a bijection."""
    values = (values ^ values >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> np.uint64(31)


def to_list_array(offsets: np.ndarray, values: pa.Array | np.ndarray) -> pa.ListArray:
    """The lists that `offsets` cut out of `values`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def get_list_offsets(lists: pa.ListArray) -> np.ndarray:
    """Where each list starts in `lists.flatten()`, followed by the total length."""
    offsets = lists.offsets.to_numpy()
    return offsets - offsets[0]


def to_numpy_views(lists: pa.ListArray) -> list[np.ndarray]:
    """Lists of numbers as views of one NumPy array."""
    values = lists.flatten().to_numpy()
    return [
        values[start:end] for start, end in pairwise(get_list_offsets(lists).tolist())
    ]


def to_binary_array(offsets: np.ndarray, data: np.ndarray) -> pa.BinaryArray:
    """The byte strings that byte `offsets` cut out of the memory of `data`, without a copy."""
    buffers = [None, pa.array(offsets, pa.int32()).buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def get_binary_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The byte offsets and the bytes of non-null strings; the inverse of `as_binary`."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64)[strings.offset :][: len(strings) + 1]
    return (
        offsets - offsets[0],
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
    )


class CachedExpander:
    """Replaces every string in lists of strings by the items that `expand` gives for it.

    Words repeat, so `expand` is shown only the distinct strings that are new. Up to `limit` bytes
    of them are remembered from call to call; the commonest are among the first to arrive.
    """

    def __init__(
        self, expand: Callable[[pa.Array], pa.ListArray], limit: int = MEMO_BYTES
    ):
        self._expand, self._limit = expand, limit
        self._known = pa.array([], pa.string())
        self._answers: list[pa.ListArray] = []

    def __call__(self, lists: pa.ListArray) -> pa.ListArray:
        coded = lists.flatten().cast(pa.string()).dictionary_encode()
        # What is remembered is hashed anew in each call, so a small call consults little of it.
        known = self._known[: 4 * len(coded)]
        new, places = _find_new_values_and_indices(known, coded.dictionary)
        old = [answers[: len(known)] for answers in self._answers]
        answers = pa.concat_arrays([*old, self._expand(new)])
        if len(answers) > len(self._known) and known.nbytes + new.nbytes <= self._limit:
            self._known, self._answers = pa.concat_arrays([known, new]), [answers]
        expanded = answers.take(places.take(coded.indices))
        return to_list_array(
            get_list_offsets(expanded)[get_list_offsets(lists)], expanded.flatten()
        )


def _find_new_values_and_indices(
    known: pa.Array, distinct: pa.Array
) -> tuple[pa.Array, pa.Array]:
    """Those of `distinct` that `known` lacks, and where all of them lie once those are appended."""
    # A hash table is many times the size of its strings, so none is built of all that is known.
    met = pc.index_in(known, distinct)
    places = np.full(len(distinct), -1, np.int32)
    places[met.drop_null().to_numpy()] = np.flatnonzero(met.is_valid())
    new = np.flatnonzero(places < 0)
    places[new] = len(known) + np.arange(len(new))
    return distinct.take(new), pa.array(places)
