"""Near-duplicate clustering, with Order MinHash for candidates and banded alignment to verify them.

1. Sketch every row without a shuffle, and collapse identical texts into one node.
2. Re-read only the texts that share a bucket, as arrays of word hashes.
3. Verify buckets in blocks of bounded size, each of which emits a spanning forest.
4. Run an exact second pass on hot buckets, which span several blocks: compare the members outside
   the largest class against every block, unless their shingle counts rule out a match.

Buckets and candidate lists are never truncated, and no step enumerates all pairs in a group.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    bool_and,
    bool_or,
    ceil,
    coalesce,
    col,
    concat,
    count,
    explode,
    first,
    greatest,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from furrow.llm.batches import (
    to_list_array,
    bounded_slices,
    to_numpy_views,
    map_batches,
    sizes_to_offsets,
)
from furrow.llm.components import connected_components, relabel_with_components
from furrow.llm.corpus import (
    content_hash,
    select_id_and_text,
    to_keyed_rows,
    deduplicate_by_key,
    sanitise_text,
)
from furrow.llm.order_minhash import SimilaritySettings, make_word_hasher
from furrow.operators.relational import lookup
from furrow.operators.sieve import BloomFilter
from furrow.session import materialise

# A large duplicate group creates a hot bucket in every hash table. This many buckets per node are
# enough to connect the group; the exact second pass covers the rest.
_MAX_INITIAL_HOT_BUCKETS = 3


@dataclass(frozen=True)
class BlockSize:
    """Limits on how much a task verifies at once. These do not affect results."""

    texts: int = 256
    words: int = 400_000

    def blocks_needed(self) -> Column:
        """Return an aggregate for the number of blocks needed by a group of rows with `n_words`."""
        load_factor = greatest(count("*") / self.texts, F.sum("n_words") / self.words)
        return ceil(least(load_factor, count("*") / 2))


def near_duplicate_classes(
    docs: DataFrame,
    likeness: SimilaritySettings = SimilaritySettings(),
    block: BlockSize = BlockSize(),
) -> DataFrame:
    """Return `doc_id`, `class_id`, `class_size` and a `kept` flag for every row.

    A class is a connected component of near duplicates, as defined by `likeness`. Its id is its
    smallest `doc_id`, and that row is kept. Words are case-insensitive runs of letters and digits,
    and texts are never truncated.

    Null text is treated as empty, and a text without words matches only identical texts. Null ids
    rank last, and exactly one row is kept on a tie, such as between identical rows. Other columns
    are ignored, and empty input returns no rows.
    """
    return _assign_duplicate_classes(docs, likeness, block).drop("address")


def drop_near_duplicates(
    docs: DataFrame,
    likeness: SimilaritySettings = SimilaritySettings(),
    block: BlockSize = BlockSize(),
) -> DataFrame:
    """Return the rows that `near_duplicate_classes` keeps, with all of their columns.

    Documents are checked against a Bloom filter of the keys to drop, so retained texts are not
    shuffled, apart from a few false positives.
    """
    duplicate_keys = materialise(
        _assign_duplicate_classes(docs, likeness, block)
        .groupBy(_row_key(col("doc_id"), col("address")).alias("key"))
        .agg(bool_and("kept").alias("all_stay"), bool_or("kept").alias("one_stays"))
        .where("NOT all_stay")
    )
    rows = to_keyed_rows(docs, _document_key())
    bloom_filter = BloomFilter.of(duplicate_keys, ["key"])
    deduplicated = bloom_filter.passed(rows).union(
        bloom_filter.caught(rows).join(duplicate_keys, "key", "left_anti")
    )
    keep_one_keys = duplicate_keys.where("one_stays")
    if not keep_one_keys.isEmpty():
        deduplicated = deduplicated.union(
            deduplicate_by_key(docs, _document_key(), materialise(keep_one_keys))
        )
    return deduplicated.select("row.*")


def _assign_duplicate_classes(
    docs: DataFrame, likeness: SimilaritySettings, block: BlockSize
) -> DataFrame:
    """Compute the `near_duplicate_classes` output plus each text's content hash, `address`."""
    sketches = materialise(
        _compute_sketches(docs, likeness).withColumn(
            "number", monotonically_increasing_id()
        )
    )
    precedence = struct(
        isnull("doc_id").alias("unnamed"), "doc_id", "address", "number"
    )
    texts = materialise(
        sketches.groupBy("address").agg(
            F.min(precedence).alias("best"),
            count("*").alias("copies"),
            first("n_words").alias("n_words"),
            first("buckets").alias("buckets"),
        )
    ).withColumn("node", col("best.number"))
    members = materialise(_find_candidate_buckets(texts, block))
    words = materialise(
        _load_word_hashes(docs, texts.join(members, "node", "left_semi"))
    )

    edges = materialise(_verify(_build_initial_blocks(members), words, likeness))
    components = connected_components(edges)
    hot_members = members.where("blocks > 1").withColumn("component", col("node"))
    if not hot_members.isEmpty():
        remaining_blocks = _build_remaining_blocks(
            relabel_with_components(hot_members, "component", components),
            words,
            likeness,
            block,
        )
        components = connected_components(
            edges.union(materialise(_verify(remaining_blocks, words, likeness)))
        )

    labelled = relabel_with_components(texts, "node", components)
    classes = labelled.groupBy("node").agg(
        F.min("best").alias("keeper"), F.sum("copies").alias("class_size")
    )
    classes_by_hash = lookup(labelled, classes, ["node"]).select(
        "address", "keeper", "class_size"
    )
    return sketches.join(classes_by_hash, "address").select(
        "address",
        "doc_id",
        col("keeper.doc_id").alias("class_id"),
        "class_size",
        (col("number") == col("keeper.number")).alias("kept"),
    )


def _compute_sketches(docs: DataFrame, likeness: SimilaritySettings) -> DataFrame:
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hash_words = make_word_hasher()
        for batch in bounded_slices(batches):
            words = hash_words(batch["text"])
            buckets = [likeness.buckets(text) for text in to_numpy_views(words)]
            offsets = sizes_to_offsets([len(doc_buckets) for doc_buckets in buckets])
            yield (
                batch.drop_columns("text")
                .append_column("n_words", words.value_lengths())
                .append_column(
                    "buckets", to_list_array(offsets, np.concatenate(buckets))
                )
            )

    hashed_docs = select_id_and_text(docs).withColumn(
        "address", content_hash(col("text"))
    )
    schema = "doc_id long, address binary, n_words int, buckets array<long>"
    return map_batches(hashed_docs, sketch_batches, schema)


def _find_candidate_buckets(texts: DataFrame, block: BlockSize) -> DataFrame:
    """Return members of non-singleton buckets, deduplicating single-block buckets by membership."""
    members = texts.select("node", "n_words", explode("buckets").alias("bucket"))
    bucket_stats = members.groupBy("bucket").agg(
        count("*").alias("size"),
        bit_xor(xxhash64("node")).alias("roster"),
        block.blocks_needed().alias("blocks"),
    )
    distinct_buckets = (
        bucket_stats.where("size > 1")
        .groupBy("size", "roster", "blocks", when(col("blocks") > 1, col("bucket")))
        .agg(F.min("bucket").alias("bucket"))
    )
    return members.join(distinct_buckets.select("bucket", "blocks"), "bucket")


def _row_key(doc_id: Column, text_hash: Column) -> Column:
    return concat(text_hash, coalesce(doc_id.cast("string"), lit("")).cast("binary"))


def _document_key() -> Column:
    return _row_key(col("doc_id").cast("long"), content_hash(sanitise_text()))


def _load_word_hashes(docs: DataFrame, texts: DataFrame) -> DataFrame:
    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hash_words = make_word_hasher()
        for batch in bounded_slices(batches):
            yield pa.record_batch(
                {"node": batch["node"], "words": hash_words(batch["text"])}
            )

    key = _row_key(col("best.doc_id"), col("best.address"))
    target_keys = materialise(texts.select("node", key.alias("key")))
    matched_docs = deduplicate_by_key(
        select_id_and_text(docs), _document_key(), target_keys
    ).join(target_keys, "key")
    return map_batches(
        matched_docs.select("node", "row.text"),
        hash_batches,
        "node long, words array<int>",
    )


def _hash_to_block(blocks: str) -> Column:
    return pmod(xxhash64("bucket", "node"), col(blocks))


def _explode_block_indices(blocks: str) -> Column:
    return explode(sequence(lit(0), col(blocks) - 1))


def _assign_to_blocks(
    members: DataFrame, grid_row: Column, grid_column: Column, asks: bool, answers: bool
) -> DataFrame:
    """Assign members to blocks in their bucket's comparison grid."""
    return members.select(
        "bucket",
        grid_row.alias("grid_row"),
        grid_column.alias("grid_column"),
        "node",
        "component",
        lit(asks).alias("asks"),
        lit(answers).alias("answers"),
    )


def _build_initial_blocks(members: DataFrame) -> DataFrame:
    bucket_rank = row_number().over(
        Window.partitionBy("node").orderBy(xxhash64("node", "bucket"))
    )
    hot_members = members.where("blocks > 1").withColumn("turn", bucket_rank)
    sampled = hot_members.where(col("turn") <= _MAX_INITIAL_HOT_BUCKETS).drop("turn")
    selected = (
        members.where("blocks = 1").union(sampled).withColumn("component", col("node"))
    )
    return _assign_to_blocks(
        selected, _hash_to_block("blocks"), lit(0), asks=True, answers=True
    )


def _build_remaining_blocks(
    hot_members: DataFrame,
    words: DataFrame,
    likeness: SimilaritySettings,
    block: BlockSize,
) -> DataFrame:
    """Build blocks covering every pair in the hot buckets that could still merge two classes."""
    hot_members = materialise(hot_members)
    multi_class_buckets = (
        hot_members.groupBy("bucket")
        .agg(_has_several_classes())
        .where("several_classes")
    )
    members = materialise(
        lookup(hot_members, multi_class_buckets, ["bucket"], "left_semi")
    )
    members = materialise(_prune_unmatchable_members(members, words, likeness))

    largest_classes = (
        members.groupBy("bucket", "component")
        .count()
        .groupBy("bucket")
        .agg(F.max(struct("count", "component"))["component"].alias("component"))
    )
    queries = materialise(
        lookup(members, largest_classes, ["bucket", "component"], "left_anti")
    )
    grid_rows = queries.groupBy("bucket").agg(block.blocks_needed().alias("grid_rows"))
    grid_columns = members.groupBy("bucket").agg(
        block.blocks_needed().alias("grid_columns")
    )
    grid = materialise(grid_rows.join(grid_columns, "bucket"))
    query_coords = _hash_to_block("grid_rows"), _explode_block_indices("grid_columns")
    candidate_coords = _explode_block_indices("grid_rows"), _hash_to_block(
        "grid_columns"
    )
    return _assign_to_blocks(
        queries.join(grid, "bucket"), *query_coords, asks=True, answers=False
    ).union(
        _assign_to_blocks(
            members.join(grid, "bucket"), *candidate_coords, asks=False, answers=True
        )
    )


def _prune_unmatchable_members(
    members: DataFrame, words: DataFrame, likeness: SimilaritySettings
) -> DataFrame:
    """Drop members that share too few shingles with other classes to reach the threshold.

    This eliminates buckets of unrelated texts that only share a passage.
    """

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_slices(batches, "words", limit=1 << 20):
            shingles = [
                likeness.shingles(text) for text in to_numpy_views(batch["words"])
            ]
            row_idx = np.repeat(
                np.arange(len(batch)), [len(doc_shingles) for doc_shingles in shingles]
            )
            signed_hashes = pa.array(np.concatenate(shingles).view(np.int64))
            yield batch.drop_columns("words").take(row_idx).append_column(
                "shingle", signed_hashes
            )

    texts = members.select("node", "component").distinct().join(words, "node")
    shingles = map_batches(
        texts, explode_shingles, "node long, component long, shingle long"
    )
    shared_shingles = (
        shingles.groupBy("shingle").agg(_has_several_classes()).where("several_classes")
    )
    shared_counts = (
        lookup(shingles, materialise(shared_shingles), ["shingle"], "left_semi")
        .groupBy("node")
        .count()
    )

    num_shingles = greatest(col("n_words") - likeness.shingle_words + 1, lit(1))
    max_overlap = col("count") + 1e-6
    threshold = likeness.shingle_similarity
    candidates = materialise(
        members.join(shared_counts, "node").where(
            max_overlap >= threshold * num_shingles
        )
    )
    min_sizes = candidates.groupBy("bucket").agg(F.min(num_shingles).alias("smallest"))
    can_match = max_overlap >= threshold / (1 + threshold) * (
        num_shingles + col("smallest")
    )
    return (
        lookup(candidates, min_sizes, ["bucket"])
        .where(can_match)
        .select(*members.columns)
    )


def _has_several_classes() -> Column:
    return (F.min("component") < F.max("component")).alias("several_classes")


def _verify(
    placed: DataFrame, words: DataFrame, likeness: SimilaritySettings
) -> DataFrame:
    def verify_block(block: pa.Table) -> pa.Table:
        texts = to_numpy_views(block["words"].combine_chunks())
        member_columns = (
            block[name].to_numpy() for name in ("component", "asks", "answers")
        )
        edges = np.array(
            list(likeness.links(texts, *member_columns)), np.int64
        ).reshape(-1, 2)
        return pa.table({"one": edges[:, 0], "other": edges[:, 1]})

    blocks = placed.join(words, "node").groupBy("bucket", "grid_row", "grid_column")
    return blocks.applyInArrow(verify_block, "one long, other long")
