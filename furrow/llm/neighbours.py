"""Approximate nearest neighbours by inner product: multiprobe cross-polytope LSH, exact reranking.

Every row is hashed into every table. The number of buckets a query must probe depends on the data,
so each search calibrates it first: brute force gives the ground truth for a bounded sample of the
queries, and the probe count is increased until that sample reaches the target recall.

Adjacent buckets are grouped into cells, and a query is routed once to each cell it probes. A skewed
cell is salted into a grid of blocks, so hot buckets do not increase task size and no candidate is
dropped.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_max,
    array_min,
    broadcast,
    ceil,
    col,
    count,
    dense_rank,
    desc,
    explode,
    greatest,
    lit,
    pmod,
    row_number,
    sequence,
    shiftright,
    size,
    xxhash64,
)
from pyspark.sql.types import FloatType

from furrow.llm.batches import (
    to_list_array,
    bounded_slices,
    get_positions_in_runs,
    find_run_starts,
)
from furrow.llm.cross_polytope import CrossPolytopeHash
from furrow.operators.relational import lookup
from furrow.session import materialise

_MATCHES_SCHEMA = "query_id long, vec_id long, score double"
_MAX_WORKING_ELEMENTS = 1 << 20


@dataclass(frozen=True)
class SearchSettings:
    """Index layout, target recall, and per-task block size in vector components."""

    tables: int = 4
    bucket_rows: int = 64
    recall: float = 0.96
    sample_queries: int = 256
    block_components: int = 1 << 21
    seed: int = 0


@dataclass(frozen=True)
class SearchResult:
    """The neighbours found, the probe count per table, and the recall measured on the sample."""

    neighbours: DataFrame
    probes: int
    sample_recall: float


def select_usable_vectors(vectors_df: DataFrame) -> DataFrame:
    """Return `vec_id` and `embedding` for valid rows, deduplicated by id.

    Drops rows with a null id and vectors that are null, empty, all zero, or contain a null or
    non-finite component. For duplicate ids, keeps the smallest vector in array sort order.
    """
    unique_df, duplicates_df = _split_by_key_frequency(
        _filter_valid_vectors(vectors_df), "vec_id", 1
    )
    return unique_df.union(duplicates_df.groupBy("vec_id").agg(F.min("embedding")))


def _split_by_key_frequency(
    df: DataFrame, key: str, max_count: int
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those whose key occurs at most `max_count` times and the rest.

    Only keys are aggregated, so vectors are not shuffled as long as the set of frequent keys is
    small enough for Spark to broadcast.
    """
    frequent_keys_df = materialise(
        df.groupBy(key).count().where(col("count") > max_count).select(key)
    )
    return lookup(df, frequent_keys_df, [key], "left_anti"), lookup(
        df, frequent_keys_df, [key], "left_semi"
    )


def _filter_valid_vectors(vectors_df: DataFrame) -> DataFrame:
    is_float = vectors_df.schema["embedding"].dataType.elementType == FloatType()
    typed_df = vectors_df.select(
        col("vec_id").cast("long"),
        col("embedding").cast("array<float>" if is_float else "array<double>"),
    )
    # Spark sorts NaN above infinity, so one upper bound excludes both.
    max_abs = greatest(array_max("embedding"), -array_min("embedding"))
    has_no_nulls = size(array_compact("embedding")) == size("embedding")
    return typed_df.where(
        col("vec_id").isNotNull() & has_no_nulls & (max_abs > 0) & (max_abs < math.inf)
    )


@dataclass(frozen=True)
class VectorIndex:
    """An LSH index of valid vectors and their buckets, stored in the session's shared directory.

    Shorter vectors are treated as zero-padded. Extra columns are ignored, and empty input produces
    an index that returns no matches.
    """

    rows: DataFrame
    dimension: int
    hashing: CrossPolytopeHash
    settings: SearchSettings

    @classmethod
    def build(
        cls, vectors_df: DataFrame, settings: SearchSettings = SearchSettings()
    ) -> VectorIndex:
        """Build an index from `vec_id` and `embedding`, sizing the hash tables by row count."""
        row_count, max_length = (
            _filter_valid_vectors(vectors_df)
            .agg(count("*"), F.max(size("embedding")))
            .first()
        )
        dimension = max_length or 1
        bits = max(1, (row_count // settings.bucket_rows).bit_length())
        hasher = CrossPolytopeHash.draw(dimension, settings.tables, bits, settings.seed)

        def add_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in bounded_slices(batches, "embedding", _MAX_WORKING_ELEMENTS):
                buckets = hasher.buckets(_to_matrix(batch["embedding"], dimension))
                offsets = np.arange(len(batch) + 1) * hasher.tables
                yield batch.append_column(
                    "buckets", to_list_array(offsets, buckets.ravel())
                )

        valid_df = select_usable_vectors(vectors_df)
        hashed_df = valid_df.mapInArrow(
            add_buckets, f"{valid_df.schema.toDDL()}, buckets array<long>"
        )
        index_df = materialise(hashed_df.withColumn("digest", xxhash64("embedding")))
        return cls(index_df, dimension, hasher, settings)

    def search(self, queries_df: DataFrame, k: int) -> SearchResult:
        """Find each valid query's approximate top `k` by inner product, excluding its own id.

        Result rows have `query_id`, `rank` (1-based, ties broken by smaller id), `vec_id` and
        `score`, the double-precision inner product. Queries with fewer than `k` matches are retried
        with more probes, so they return fewer only if the index has no more rows.
        """
        queries_df = materialise(select_usable_vectors(queries_df))
        index_df = self._contenders(k)
        initial_probes, recall = self._calibrate(index_df, queries_df, k)
        n_probes, completed_dfs = initial_probes, []
        while True:
            matches_df = materialise(
                _top_k_matches(self._probe(index_df, queries_df, n_probes, k), k)
            )
            completed_ids_df = matches_df.where(col("rank") == k).select("query_id")
            queries_df = queries_df.join(
                completed_ids_df, col("vec_id") == col("query_id"), "left_anti"
            )
            if n_probes >= 1 << self.hashing.bits or queries_df.isEmpty():
                break
            completed_dfs.append(
                matches_df.join(completed_ids_df, "query_id", "left_semi")
            )
            queries_df = materialise(queries_df)
            n_probes = n_probes * 8
        for completed_df in completed_dfs:
            matches_df = matches_df.unionByName(completed_df)
        return SearchResult(matches_df, initial_probes, recall)

    def _contenders(self, k: int) -> DataFrame:
        """Return the index rows, dropping duplicate vectors that can never rank in the top `k`."""
        rare_df, frequent_df = _split_by_key_frequency(self.rows, "digest", k + 1)
        duplicate_rank = row_number().over(
            Window.partitionBy("embedding").orderBy("vec_id")
        )
        capped_df = (
            frequent_df.withColumn("copy", duplicate_rank)
            .where(col("copy") <= k + 1)
            .drop("copy")
        )
        return rare_df.union(materialise(capped_df)).drop("digest")

    def _calibrate(
        self, index_df: DataFrame, queries_df: DataFrame, k: int
    ) -> tuple[int, float]:
        """Return the probes per table needed for the target recall, and the sample's recall."""
        sample_order = xxhash64("vec_id", lit(self.settings.seed))
        sample = (
            queries_df.orderBy(sample_order)
            .limit(self.settings.sample_queries)
            .toArrow()
        )
        query_ids = sample["vec_id"].to_numpy()
        query_vectors = _to_matrix(sample["embedding"], self.dimension)
        dimension = self.dimension

        def search_brute_force(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in bounded_slices(batches, "embedding", _MAX_WORKING_ELEMENTS):
                block = batch["vec_id"].to_numpy(), _to_matrix(
                    batch["embedding"], dimension
                )
                all_pairs = [(np.arange(len(query_ids)), slice(0, len(batch)))]
                yield from _rerank(
                    query_ids, query_vectors, *block, all_pairs, k
                ).to_batches()

        exact_matches_df = broadcast(
            _top_k_matches(index_df.mapInArrow(search_brute_force, _MATCHES_SCHEMA), k)
        )
        ground_truth = (
            index_df.join(exact_matches_df, "vec_id")
            .select("query_id", "buckets")
            .collect()
        )
        true_buckets = {query_id: [] for query_id in query_ids.tolist()}
        for query_id, buckets in ground_truth:
            true_buckets[query_id].append(buckets)
        n_probes = 1
        while ground_truth:
            hits = 0
            for offset, probed_buckets in _iter_probe_batches(
                self.hashing, query_vectors, n_probes
            ):
                for query_id, buckets in zip(
                    query_ids[offset:].tolist(), probed_buckets.tolist()
                ):
                    is_missed = set(buckets).isdisjoint
                    hits += sum(
                        not is_missed(neighbour_buckets)
                        for neighbour_buckets in true_buckets[query_id]
                    )
            if hits >= min(self.settings.recall, 1) * len(ground_truth):
                return n_probes, hits / len(ground_truth)
            n_probes = math.ceil(n_probes * 1.2)
        return n_probes, 1.0

    def _probe(
        self, index_df: DataFrame, queries_df: DataFrame, n_probes: int, k: int
    ) -> DataFrame:
        """Return each query's top `k` matches in each block it probes."""
        hasher, dimension = self.hashing, self.dimension
        rows_per_block = max(1, self.settings.block_components // dimension)
        queries_per_block = max(1, rows_per_block // 4)
        cell_bits = min(
            hasher.bits, (rows_per_block // self.settings.bucket_rows // 4).bit_length()
        )

        def route_queries(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in bounded_slices(batches, "embedding", _MAX_WORKING_ELEMENTS):
                vectors = _to_matrix(batch["embedding"], dimension)
                for offset, probed_buckets in _iter_probe_batches(
                    hasher, vectors, n_probes
                ):
                    cells = probed_buckets >> cell_bits
                    starts = np.flatnonzero(np.diff(cells, axis=1, prepend=-1))
                    routed = batch.take(offset + starts // probed_buckets.shape[1])
                    routed = routed.append_column(
                        "cell", pa.array(cells.ravel()[starts])
                    )
                    buckets = to_list_array(
                        np.append(starts, probed_buckets.size), probed_buckets.ravel()
                    )
                    yield routed.append_column("buckets", buckets)

        def rerank_block(queries: pa.Table, entries: pa.Table) -> pa.Table:
            entries = entries.sort_by("bucket")
            ids_and_vectors = [
                array
                for table in (queries, entries)
                for array in (
                    table["vec_id"].to_numpy(),
                    _to_matrix(table["embedding"], dimension),
                )
            ]
            return _rerank(
                *ids_and_vectors,
                _group_by_bucket(queries["buckets"], entries["bucket"].to_numpy()),
                k,
            )

        routed_schema = f"{queries_df.schema.toDDL()}, cell long, buckets array<long>"
        routed_df = materialise(queries_df.mapInArrow(route_queries, routed_schema))
        entries_df = index_df.select(
            "vec_id", "embedding", explode("buckets").alias("bucket")
        )
        entries_df = entries_df.withColumn("cell", shiftright("bucket", cell_bits))
        query_splits_df = routed_df.groupBy("cell").agg(
            ceil(count("*") / queries_per_block).alias("across")
        )
        entry_splits_df = entries_df.groupBy("cell").agg(
            ceil(count("*") / rows_per_block).alias("down")
        )
        grid_df = materialise(query_splits_df.join(entry_splits_df, "cell"))

        def group_by_block(df: DataFrame, salt_col: str, replica_col: str):
            return (
                df.join(grid_df, "cell")
                .withColumn(salt_col, pmod(xxhash64("vec_id"), col(salt_col)))
                .withColumn(
                    replica_col, explode(sequence(lit(0), col(replica_col) - 1))
                )
                .groupBy("cell", "across", "down")
            )

        blocks = group_by_block(routed_df, "across", "down").cogroup(
            group_by_block(entries_df, "down", "across")
        )
        return blocks.applyInArrow(rerank_block, _MATCHES_SCHEMA)


def _top_k_matches(matches_df: DataFrame, k: int) -> DataFrame:
    """Return the top `k` distinct matches per query. The limit also applies to each task's output."""
    rank = dense_rank().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    ranked_df = matches_df.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked_df.where(col("rank") <= k).distinct()


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dimension: int) -> np.ndarray:
    """Convert vectors to a float64 matrix, zero-padding or truncating each row to `dimension`.

    Truncation is safe because the extra components would only be multiplied by zero.
    """
    vectors = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), max(dimension, lengths.max(initial=0))))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix[:, :dimension]


def _iter_probe_batches(
    hasher: CrossPolytopeHash, vectors: np.ndarray, n_probes: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the start offset and the buckets to probe for each batch of vectors."""
    batch_size = max(1, _MAX_WORKING_ELEMENTS // (n_probes * hasher.signs.shape[3]))
    directions = np.where(vectors.any(axis=1, keepdims=True), vectors, 1)
    for offset in range(0, len(vectors), batch_size):
        yield offset, hasher.probes(directions[offset : offset + batch_size], n_probes)


def _group_by_bucket(
    probed_buckets: pa.ChunkedArray, row_buckets: np.ndarray
) -> Iterator[tuple[np.ndarray, slice]]:
    """Yield each non-empty probed bucket's query indices and its slice of sorted `row_buckets`."""
    probed_buckets = probed_buckets.combine_chunks()
    bucket_ids = probed_buckets.flatten().to_numpy()
    order = np.argsort(bucket_ids, kind="stable")
    bucket_ids = bucket_ids[order]
    query_indices = probed_buckets.value_parent_indices().to_numpy()[order]
    for start, end in pairwise([*find_run_starts(bucket_ids), len(bucket_ids)]):
        low, high = np.searchsorted(
            row_buckets, [bucket_ids[start], bucket_ids[start] + 1]
        )
        if low < high:
            yield query_indices[start:end], slice(low, high)


def _rerank(
    query_ids: np.ndarray,
    query_vectors: np.ndarray,
    row_ids: np.ndarray,
    row_vectors: np.ndarray,
    candidates: Iterable[tuple[np.ndarray, slice]],
    k: int,
) -> pa.Table:
    """Return each query's top `k` candidates by inner product.

    Matrix products shortlist the rows within rounding error of the top `k`. These are rescored by
    summing in component order, so a pair has the same score in every block and equal vectors tie.
    """
    error_scale = (
        2
        * row_vectors.shape[1]
        * np.finfo(float).eps
        * np.abs(row_vectors).max(initial=0)
    )
    tolerance = error_scale * np.abs(query_vectors).sum(axis=1)
    top_scores = np.full((len(query_vectors), k), -np.inf)
    shortlist = [(np.empty(0, int), np.empty(0, int), np.empty(0))]
    for query_indices, row_slice in candidates:
        batch_size = max(1, _MAX_WORKING_ELEMENTS // (row_slice.stop - row_slice.start))
        for offset in range(0, len(query_indices), batch_size):
            batch = query_indices[offset : offset + batch_size]
            is_not_self = query_ids[batch, None] != row_ids[row_slice]
            scores = np.where(
                is_not_self, query_vectors[batch] @ row_vectors[row_slice].T, -np.inf
            )
            top_scores[batch] = np.partition(
                np.hstack([top_scores[batch], scores]), -k, axis=1
            )[:, -k:]
            query_idx, row_idx = np.nonzero(
                is_not_self
                & ~(scores < (top_scores[batch, 0] - tolerance[batch])[:, None])
            )
            shortlist.append(
                (
                    batch[query_idx],
                    row_slice.start + row_idx,
                    scores[query_idx, row_idx],
                )
            )
    query_idx, row_idx, approx_scores = map(np.concatenate, zip(*shortlist))
    keep_mask = ~(approx_scores < (top_scores[:, 0] - tolerance)[query_idx])
    query_idx = query_idx[keep_mask]
    row_idx = row_idx[keep_mask]
    scores = np.zeros(len(query_idx))
    for query_components, row_components in zip(
        query_vectors.T.copy(), row_vectors.T.copy(), strict=True
    ):
        scores += query_components[query_idx] * row_components[row_idx]
    order = np.lexsort((row_ids[row_idx], -scores, query_idx))
    order = order[get_positions_in_runs(query_idx[order]) < k]
    return pa.table(
        {
            "query_id": query_ids[query_idx[order]],
            "vec_id": row_ids[row_idx[order]],
            "score": scores[order],
        }
    )
