"""Update token counts incrementally after edits, without re-encoding whole documents.

Each document has a segment tree. A leaf covers a short run of whole pre-tokens, and every node
stores the character and token counts of its subtree. An edit locates the affected leaves by
character offset, with one character of context on each side. Only those leaves are re-encoded, and
their ancestors' sums are updated. Leaf boundaries never split a pre-token, so counts are exact.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    floor,
    lit,
    octet_length,
    sort_array,
    struct,
)

from furrow.llm.batches import (
    CachedExpander,
    to_list_array,
    bounded_slices,
    get_list_offsets,
    sizes_to_offsets,
    get_positions_in_runs,
)
from furrow.llm.corpus import select_id_and_text
from furrow.llm.tokenizing import (
    make_chunk_encoder,
    broadcast_byte_level_tokenizer,
    split_chunks,
)
from furrow.operators.ordered import OrderedGroups
from furrow.operators.relational import lookup
from furrow.session import materialise

LEAF_CHUNKS = 32

# Estimated size of an edit, excluding its replacement text.
_EDIT_OVERHEAD_BYTES = 64
_TREES_SCHEMA = "doc_id long, text string, tree binary, n_tokens long"
_EDITED_TREES_SCHEMA = (
    f"{_TREES_SCHEMA}, n_tokens_before long, n_edits long, n_chars_encoded long"
)

Leaves = np.ndarray


class TokenTree:
    """A segment tree of character and token counts, padded with empty leaves to a power of two.

    Node 1 is the root, and node i has children 2i and 2i + 1.
    """

    def __init__(self, serialised: bytes):
        self._load(serialised)

    @staticmethod
    def build(leaves: Leaves) -> bytes:
        """Build a serialised tree from a (2, n) array of per-leaf character and token counts."""
        width = 1 << max(leaves.shape[1] - 1, 0).bit_length()
        sums = np.zeros((2, 2 * width), np.int32)
        sums[:, width : width + leaves.shape[1]] = leaves
        while width > 1:
            level = sums[:, width : 2 * width]
            width = width // 2
            sums[:, width : 2 * width] = level[:, ::2] + level[:, 1::2]
        return sums.tobytes()

    def stored(self) -> bytes:
        """Serialise the tree to bytes."""
        return self._chars.tobytes() + self._tokens.tobytes()

    @property
    def n_tokens(self) -> int:
        """The total number of tokens in the text."""
        return self._tokens[1]

    def region(self, start: int, end: int) -> tuple[range, int, int]:
        """Return the leaves affected by editing [start, end) and the character range they cover."""
        last_char = self._chars[1] - 1
        first_leaf, first_offset = self._leaf_at(min(max(start - 1, 0), last_char))
        last_leaf, last_offset = self._leaf_at(min(end, last_char))
        return (
            range(first_leaf, last_leaf + 1),
            first_offset,
            last_offset + self._chars[last_leaf],
        )

    def replace(self, nodes: range, leaves: Leaves) -> None:
        """Replace the leaves at `nodes`, rebuilding the tree only if the new leaves do not fit."""
        width = len(self._chars) // 2
        if leaves.shape[1] > len(nodes):
            old_sums = np.array([self._chars, self._tokens])
            spliced = np.hstack(
                [old_sums[:, width : nodes.start], leaves, old_sums[:, nodes.stop :]]
            )
            self._load(self.build(spliced[:, spliced[0] > 0]))
            return
        for sums, values in zip(
            (self._chars, self._tokens), leaves.tolist(), strict=True
        ):
            low, high = nodes[0], nodes[-1]
            sums[low : high + 1] = array("i", values + [0] * (len(nodes) - len(values)))
            while low > 1:
                low, high = low // 2, high // 2
                for node in range(low, high + 1):
                    sums[node] = sums[2 * node] + sums[2 * node + 1]

    def _load(self, serialised: bytes) -> None:
        mid = len(serialised) // 2
        self._chars, self._tokens = array("i", serialised[:mid]), array(
            "i", serialised[mid:]
        )

    def _leaf_at(self, char_offset: int) -> tuple[int, int]:
        """Return the node index and start offset of the leaf containing `char_offset`."""
        node, start, width = 1, 0, len(self._chars) // 2
        while node < width:
            node *= 2
            if char_offset >= start + self._chars[node]:
                node, start = node + 1, start + self._chars[node]
        return node, start


def build_token_trees(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return `doc_id`, `text`, `tree` and `n_tokens` for every row, without a shuffle.

    Null text becomes an empty string with no tokens. Null and duplicate ids pass through, other
    columns are ignored, and empty input produces no rows.
    """
    tokenizer_bc = broadcast_byte_level_tokenizer(docs.sparkSession, tokenizer_path)

    def build_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = make_chunk_encoder(tokenizer_bc.value)
        for batch in bounded_slices(batches):
            leaves_per_doc = _build_leaves(batch["text"], encode)
            trees = pa.array(map(TokenTree.build, leaves_per_doc), pa.binary())
            token_counts = pa.array(
                (leaves[1].sum() for leaves in leaves_per_doc), pa.int64()
            )
            yield batch.append_column("tree", trees).append_column(
                "n_tokens", token_counts
            )

    return select_id_and_text(docs).mapInArrow(build_trees, _TREES_SCHEMA)


def apply_edits(
    trees: DataFrame, edits: DataFrame, tokenizer_path: str, script_bytes: int = 4 << 20
) -> DataFrame:
    """Apply `edits` and return the updated trees, which can be persisted and edited again.

    Each edit has a `doc_id` and a `step`, and replaces the characters in [`start`, `end`) with its
    `replacement`. A document's edits are ordered by step, with ties broken by start, end and
    replacement, and each applies to the result of the previous one. Adds the columns
    `n_tokens_before`, `n_edits` and `n_chars_encoded` (the number of characters re-encoded).

    Offsets are clamped to the text. A null end is an insertion and a null replacement is a
    deletion. Edits are deduplicated, and those with a null start or no matching id are ignored.
    Rows that share an id each receive all edits for that id.

    Edits are applied in batches of about `script_bytes` per document; the few documents over that
    limit are processed separately in multiple passes. Trees are not shuffled as long as Spark can
    broadcast the edits.
    """
    tokenizer_bc = broadcast_byte_level_tokenizer(trees.sparkSession, tokenizer_path)

    def update_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = make_chunk_encoder(tokenizer_bc.value)
        for batch in bounded_slices(batches):
            texts = batch["text"].to_pylist()
            token_trees = [
                TokenTree(serialised) for serialised in batch["tree"].to_pylist()
            ]
            scripts = [script or [] for script in batch["script"].to_pylist()]
            n_chars_encoded = _apply_edit_scripts(texts, token_trees, scripts, encode)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "text": pa.array(texts, pa.string()),
                    "tree": [tree.stored() for tree in token_trees],
                    "n_tokens": [tree.n_tokens for tree in token_trees],
                    "n_tokens_before": batch["n_tokens_before"],
                    "n_edits": pc.add(
                        batch["n_edits"], [len(script) for script in scripts]
                    ),
                    "n_chars_encoded": pc.add(
                        batch["n_chars_encoded"], n_chars_encoded
                    ),
                }
            )

    def apply_edit_batch(docs: DataFrame, doc_edits: DataFrame) -> DataFrame:
        scripts = doc_edits.groupBy("doc_id").agg(
            sort_array(collect_set("edit")).alias("script")
        )
        return lookup(docs, materialise(scripts), ["doc_id"]).mapInArrow(
            update_trees, _EDITED_TREES_SCHEMA
        )

    edit_struct = struct(
        "step",
        col("start").cast("long").alias("start"),
        coalesce("end", "start").cast("long").alias("end"),
        coalesce("replacement", lit("")).alias("replacement"),
    )
    doc_edits = edits.dropna(subset=["doc_id", "start"]).select(
        "doc_id", edit_struct.alias("edit")
    )
    initial_metrics = (
        "n_tokens AS n_tokens_before",
        "0L AS n_edits",
        "0L AS n_chars_encoded",
    )
    docs = trees.selectExpr("doc_id", "text", "tree", "n_tokens", *initial_metrics)
    script_sizes = doc_edits.groupBy("doc_id").agg(
        F.sum(_estimate_edit_bytes()).alias("bytes")
    )
    oversized = materialise(script_sizes.where(col("bytes") > script_bytes))
    if oversized.isEmpty():
        return apply_edit_batch(docs, doc_edits)

    single_pass_docs = apply_edit_batch(
        *(lookup(df, oversized, ["doc_id"], "left_anti") for df in (docs, doc_edits))
    )
    docs, doc_edits = (
        lookup(df, oversized, ["doc_id"], "left_semi") for df in (docs, doc_edits)
    )
    for edit_batch in _iter_edit_batches(doc_edits, script_bytes):
        docs = materialise(apply_edit_batch(docs, edit_batch))
    return single_pass_docs.union(docs)


def _estimate_edit_bytes() -> Column:
    return octet_length("edit.replacement").cast("long") + _EDIT_OVERHEAD_BYTES


def _iter_edit_batches(doc_edits: DataFrame, script_bytes: int) -> Iterator[DataFrame]:
    """Yield deduplicated edits in order, in batches of about `script_bytes` per document."""
    ordered_edits = OrderedGroups.of(doc_edits.distinct(), ["doc_id"], ["edit"])
    with_offsets = ordered_edits.with_totals({"before": _estimate_edit_bytes()}).rows
    batched = materialise(
        with_offsets.withColumn("turn", floor(col("before") / script_bytes))
    )
    for batch_id in range(batched.agg(F.max("turn")).first()[0] + 1):
        yield batched.where(col("turn") == batch_id)


def _apply_edit_scripts(
    texts: list[str],
    trees: Sequence[TokenTree],
    scripts: Sequence[list[dict]],
    encode: CachedExpander,
) -> list[int]:
    """Edit texts and trees in place and return the number of characters re-encoded per text.

    Each encoder call handles one edit from every text that has edits remaining.
    """
    n_chars_encoded, active_rows, edit_index = [0] * len(texts), range(len(texts)), 0
    while active_rows := [row for row in active_rows if edit_index < len(scripts[row])]:
        node_ranges, regions = [], []
        for row in active_rows:
            text, edit = texts[row], scripts[row][edit_index]
            start = min(max(edit["start"], 0), len(text))
            end = min(max(edit["end"], start), len(text))
            nodes, region_start, region_end = trees[row].region(start, end)
            region = (
                text[region_start:start] + edit["replacement"] + text[end:region_end]
            )
            texts[row] = text[:region_start] + region + text[region_end:]
            n_chars_encoded[row] += len(region)
            node_ranges.append(nodes)
            regions.append(region)
        for row, nodes, leaves in zip(
            active_rows, node_ranges, _build_leaves(pa.array(regions), encode)
        ):
            trees[row].replace(nodes, leaves)
        edit_index += 1
    return n_chars_encoded


def _build_leaves(texts: pa.Array, encode: CachedExpander) -> list[Leaves]:
    """Compute per-leaf character and token counts for each text.

    The last leaf holds up to twice `LEAF_CHUNKS` chunks, so a leaf can grow without splitting.
    """
    chunks = split_chunks(texts)
    flat_chunks = chunks.flatten()
    offsets = get_list_offsets(chunks)
    token_offsets = get_list_offsets(
        encode(to_list_array(np.arange(len(flat_chunks) + 1), flat_chunks))
    )
    char_offsets = sizes_to_offsets(pc.utf8_length(flat_chunks).to_numpy())
    text_indices = np.repeat(np.arange(len(texts)), np.diff(offsets))
    positions = get_positions_in_runs(text_indices)
    can_start_leaf = (positions == 0) | (
        positions + LEAF_CHUNKS <= np.diff(offsets)[text_indices]
    )
    boundaries = np.append(
        np.flatnonzero((positions % LEAF_CHUNKS == 0) & can_start_leaf),
        len(flat_chunks),
    )
    leaves = np.diff([char_offsets[boundaries], token_offsets[boundaries]])
    return [
        leaves[:, start:end]
        for start, end in pairwise(np.searchsorted(boundaries, offsets).tolist())
    ]
