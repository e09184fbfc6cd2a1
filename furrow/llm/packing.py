"""Pack documents into fixed-length training sequences, splitting as few as possible.

`tokenize_into_pieces` tokenises and splits documents, `pack_pieces` assigns each piece a sequence
and offset, and `assemble_sequences` concatenates the token ids.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    raise_error,
    struct,
    when,
)

from furrow.llm.batches import (
    bounded_slices,
    get_list_offsets,
    map_batches,
    sizes_to_offsets,
    get_positions_in_runs,
)
from furrow.llm.bin_completion import complete_bins
from furrow.llm.corpus import select_id_and_text
from furrow.llm.tokenizing import (
    make_chunk_encoder,
    pack_token_ids,
    broadcast_byte_level_tokenizer,
    split_chunks,
)
from furrow.session import materialise

_PIECES_SCHEMA = "doc_id long, piece int, start long, length long, token_ids binary"
_PLACEMENTS_SCHEMA = "number long, sequence_id long, offset long"


def tokenize_into_pieces(
    docs_df: DataFrame, tokenizer_file: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenise each document, append `end_id`, and split into pieces of at most `capacity` tokens.

    Only documents exceeding `capacity` are split, and only the first piece can be short. Returns
    `doc_id`, `piece` (0-based), `start` (token offset in the document), `length` and `token_ids`.

    Null or empty text produces one piece containing only `end_id`. Rows with null or duplicate ids
    are kept. Extra columns are ignored, and empty input produces no pieces.
    """
    tokenizer_broadcast = broadcast_byte_level_tokenizer(
        docs_df.sparkSession, tokenizer_file
    )

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encode = make_chunk_encoder(tokenizer_broadcast.value)
        for batch in bounded_slices(batches):
            encoded = encode(split_chunks(batch["text"]))
            offsets = get_list_offsets(encoded)
            token_ids = np.insert(encoded.flatten().to_numpy(), offsets[1:], end_id)
            n_full_pieces, remainders = np.divmod(
                np.diff(offsets).astype(np.int64), capacity
            )
            row_indices = np.repeat(np.arange(len(batch)), n_full_pieces + 1)
            piece_indices = get_positions_in_runs(row_indices)
            ends = remainders[row_indices] + 1 + piece_indices * capacity
            lengths = np.minimum(ends, capacity)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": ends - lengths,
                    "length": lengths,
                    "token_ids": pack_token_ids(sizes_to_offsets(lengths), token_ids),
                }
            )

    return map_batches(select_id_and_text(docs_df), tokenize_and_split, _PIECES_SCHEMA)


def pack_pieces(
    pieces_df: DataFrame,
    capacity: int,
    shard_pieces: int = 16_384,
    max_steps: int = 1_000_000,
) -> DataFrame:
    """Bin-pack rows by `length`, assigning each a `sequence_id` and a contiguous `offset`.

    Full-length pieces are not shuffled. The rest are hash-partitioned into shards of about
    `shard_pieces` rows, so each shard reflects the corpus's length distribution and no length or
    document causes skew. Each shard is packed by bin completion, with at most `max_steps` per
    search. Row payloads are not sent to Python, so they do not affect a shard's memory use.

    Duplicate rows are treated as separate pieces. All columns are preserved, except that existing
    `sequence_id` and `offset` columns are replaced. The job fails if a length is null or outside
    the range 1 to `capacity`.
    """
    length = col("length").cast("long")
    validated_length = when(length.between(1, capacity), length).otherwise(
        raise_error(lit(f"A piece's length must be from 1 to {capacity}"))
    )
    # Sequence ids reuse the generated piece ids, so these must stay stable across task retries.
    numbered_df = materialise(
        pieces_df.drop("sequence_id", "offset").select(
            struct("*").alias("row"),
            validated_length.alias("size"),
            monotonically_increasing_id().alias("number"),
        )
    )
    full_df = numbered_df.where(col("size") == capacity).select(
        "row", col("number").alias("sequence_id"), lit(0).cast("long").alias("offset")
    )
    short_df = numbered_df.where(col("size") < capacity)
    n_shards = max(1, -(-short_df.count() // shard_pieces))

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("size", "ascending"), ("number", "ascending")])
        bins = complete_bins(shard["size"].to_pylist(), capacity, max_steps)
        sizes = np.concatenate(bins)
        counts = [len(bin_items) for bin_items in bins]
        ordered_pieces = shard.take(np.argsort(np.argsort(sizes, kind="stable")))
        first_in_bin = np.repeat(sizes_to_offsets(counts)[:-1], counts)
        starts = sizes_to_offsets(sizes)[:-1]
        return pa.table(
            {
                "number": ordered_pieces["number"],
                "sequence_id": ordered_pieces["number"].take(first_in_bin),
                "offset": starts - starts[first_in_bin],
            }
        )

    sharded_df = short_df.select(
        "number", "size", pmod(F.hash("number"), lit(n_shards)).alias("shard")
    )
    placements_df = (
        sharded_df.repartitionById(n_shards, "shard")
        .groupBy("shard")
        .applyInArrow(pack_shard, _PLACEMENTS_SCHEMA)
    )
    packed_df = short_df.join(placements_df, "number").select(*full_df.columns)
    return full_df.unionByName(packed_df).select("row.*", "sequence_id", "offset")


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence with its `length`, `token_ids`, and document ids and offsets."""
    sorted_parts = array_sort(collect_list(struct("offset", "doc_id", "token_ids")))
    sequences_df = packed_df.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), sorted_parts.alias("parts")
    )
    return sequences_df.select(
        "sequence_id",
        "length",
        aggregate("parts.token_ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "token_ids"
        ),
        col("parts.doc_id").alias("doc_ids"),
        col("parts.offset").alias("offsets"),
    )
