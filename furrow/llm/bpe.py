"""Byte-pair encoding and decoding with the vocabulary and merges of a `tokenizers` file.

The symbols of many words are stored in one flat array. In each round, every word merges its
lowest-ranked pair, and ranks are looked up by binary search in the sorted array of pair keys. Only
the normaliser and the pre-tokenizer come from the `tokenizers` library, because their results
depend on its Unicode tables.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit
from tokenizers import Tokenizer

from furrow.llm.batches import (
    CachedExpander,
    to_list_array,
    bounded_slices,
    get_list_offsets,
    sizes_to_offsets,
    get_positions_in_runs,
    get_binary_buffers,
    find_run_starts,
)
from furrow.llm.corpus import select_id_and_text
from furrow.llm.tokenizing import (
    TOKEN_ID_DTYPE,
    pack_token_ids,
    validate_added_tokens,
    split_chunks,
)

_NO_MERGE = np.iinfo(np.int32).max
_CHUNKS_PER_ARRAY = 16_384
# Sample text used to detect tokenizers whose words can span whitespace.
_CHUNK_BOUNDARY_TEST_TEXT = "It's a\nb  c.\n\n1 22,\t\n d !\n"

# Byte-level vocabularies map these bytes to themselves, and the rest to code points from U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


@dataclass(frozen=True)
class MergeTable:
    """BPE merge rules: sorted pair keys, their ranks, and the merged token id for each rank."""

    pair_keys: np.ndarray
    pair_ranks: np.ndarray
    products: np.ndarray

    @classmethod
    def of(cls, merges: list[tuple[int, int, int]]) -> MergeTable:
        """Build the table from (left, right, merged) token ids, given in rank order."""
        rank_by_token = {
            merged_id: rank for rank, (_, _, merged_id) in enumerate(merges)
        }
        for rank, (left, right, _) in enumerate(merges):
            if max(rank_by_token.get(left, -1), rank_by_token.get(right, -1)) >= rank:
                raise ValueError(f"Merge {rank} uses a symbol that a later merge makes")
        left, right, merged_ids = np.array(merges, np.int32).reshape(-1, 3).T
        # Append a sentinel so that searching for a larger key stays in bounds.
        keys = np.append(_pack_pair_keys(left, right), np.iinfo(np.int64).max)
        order = np.argsort(keys)
        return cls(keys[order], order.astype(np.int32), merged_ids)

    def merge(
        self, symbols: np.ndarray, word_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply merges until none remain. `word_ids` holds each symbol's word index, ascending."""
        positions = np.arange(len(symbols))
        output = symbols.copy()
        is_final = np.zeros(len(symbols), bool)
        all_word_ids = word_ids
        symbols, ranks = symbols.copy(), self._ranks_at(positions, symbols, word_ids)
        while len(symbols):
            starts = find_run_starts(word_ids)
            sizes = np.diff(starts, append=len(word_ids))
            min_ranks = np.repeat(np.minimum.reduceat(ranks, starts), sizes)
            is_active = min_ranks != _NO_MERGE
            done = np.flatnonzero(~is_active)
            output[positions[done]], is_final[positions[done]] = symbols[done], True

            # Where the selected pairs overlap, as in "aaa", merge every other one.
            left_idx = np.flatnonzero((ranks == min_ranks) & is_active)
            left_idx = left_idx[
                get_positions_in_runs(left_idx - np.arange(len(left_idx))) % 2 == 0
            ]
            symbols[left_idx] = self.products[ranks[left_idx]]
            is_active[left_idx + 1], ranks[left_idx] = False, -1
            active = np.flatnonzero(is_active)
            symbols = symbols[active]
            word_ids = word_ids[active]
            positions = positions[active]
            ranks = ranks[active]

            merged = np.flatnonzero(ranks < 0)
            changed = np.concatenate([merged[merged > 0] - 1, merged])
            ranks[changed] = self._ranks_at(changed, symbols, word_ids)
        return output[is_final], all_word_ids[is_final]

    def _ranks_at(
        self, left_idx: np.ndarray, symbols: np.ndarray, word_ids: np.ndarray
    ) -> np.ndarray:
        ranks = np.full(len(left_idx), _NO_MERGE, np.int32)
        right_idx = np.minimum(left_idx + 1, len(symbols) - 1)
        pairs = np.flatnonzero(
            (right_idx > left_idx) & (word_ids[left_idx] == word_ids[right_idx])
        )
        keys = _pack_pair_keys(symbols[left_idx[pairs]], symbols[right_idx[pairs]])
        key_idx = np.searchsorted(self.pair_keys, keys)
        ranks[pairs] = np.where(
            self.pair_keys[key_idx] == keys, self.pair_ranks[key_idx], _NO_MERGE
        )
        return ranks


def _pack_pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right


class BpeCodec:
    """Encodes and decodes Arrow arrays inside a task, matching the `tokenizers` library.

    Special tokens are recognised in the text but never added around it. Truncation and padding
    settings are ignored. Tokenizer configs that need unsupported features are rejected.
    """

    def __init__(self, config_json: str):
        config = json.loads(config_json)
        model = config["model"]
        decoder = config["decoder"]
        unsupported = (
            "dropout",
            "unk_token",
            "continuing_subword_prefix",
            "byte_fallback",
        )
        if model["type"] != "BPE" or any(
            model.get(name) for name in (*unsupported, "ignore_merges")
        ):
            raise ValueError("Only plain BPE models are supported")
        if not config["pre_tokenizer"] or decoder and decoder["type"] != "ByteLevel":
            raise ValueError(
                "A pre-tokenizer is needed, and no decoder but the byte-level one"
            )
        validate_added_tokens(config)

        vocab = model["vocab"]
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self._merges = MergeTable.of(
            [(vocab[left], vocab[right], vocab[left + right]) for left, right in pairs]
        )
        self._inner_symbols = _build_symbol_table(vocab, "")
        self._last_symbols = _build_symbol_table(
            vocab, model.get("end_of_word_suffix") or ""
        )
        self._added = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self._added, key=len, reverse=True)
        self._added_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._spellings = _spellings({**vocab, **self._added}, as_bytes=bool(decoder))
        self._separator = b"" if decoder else b" "

        empty_model = {"type": "BPE", "vocab": {}, "merges": []}
        preprocessor = Tokenizer.from_str(
            json.dumps({**config, "model": empty_model, "added_tokens": []})
        )
        self._normalise = (
            preprocessor.normalizer.normalize_str if config["normalizer"] else str
        )
        self._split = preprocessor.pre_tokenizer.pre_tokenize_str
        self._encode_chunks = CachedExpander(self._encode_each)
        sample = pa.array([_CHUNK_BOUNDARY_TEST_TEXT])
        if self.encode(sample) != self._encode_each(sample):
            raise ValueError("The tokenizer's words reach across white space")

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode non-null texts as lists of token ids."""
        return self._encode_chunks(split_chunks(texts))

    def decode(self, offsets: np.ndarray, ids: np.ndarray) -> pa.Array:
        """Decode each sequence of `ids` delimited by `offsets`. Unknown ids are skipped."""
        token_bytes = self._spellings.take(np.minimum(ids, len(self._spellings) - 1))
        if token_bytes.null_count:
            offsets = sizes_to_offsets(np.asarray(token_bytes.is_valid()))[offsets]
        joined = pc.binary_join(
            to_list_array(offsets, token_bytes.drop_null()), self._separator
        )
        return pa.array(
            [data.decode(errors="replace") for data in joined.to_pylist()], pa.string()
        )

    def _encode_each(self, chunks: pa.Array) -> pa.ListArray:
        starts = range(0, max(len(chunks), 1), _CHUNKS_PER_ARRAY)
        batches = (
            chunks[start : start + _CHUNKS_PER_ARRAY].to_pylist() for start in starts
        )
        return pa.concat_arrays([self._encode_together(batch) for batch in batches])

    def _encode_together(self, chunks: list[str]) -> pa.ListArray:
        words, chunk_starts, added_ids = [], [], {}
        for chunk in chunks:
            chunk_starts.append(len(words))
            for part in self._added_pattern.split(chunk):
                if part in self._added:
                    added_ids[len(words)] = self._added[part]
                    words.append(part[0])
                else:
                    words += [word for word, _ in self._split(self._normalise(part))]
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        word_ends = np.cumsum(sizes) - 1
        code_points = np.frombuffer("".join(words).encode("utf-32-le"), "<i4")
        symbols = self._inner_symbols.take(code_points, mode="clip")
        symbols[word_ends] = self._last_symbols.take(
            code_points[word_ends], mode="clip"
        )
        symbols[word_ends[list(added_ids)]] = list(added_ids.values())
        word_ids = np.repeat(np.arange(len(words), dtype=np.int32), sizes)
        ids, word_ids = self._merges.merge(
            symbols[symbols >= 0], word_ids[symbols >= 0]
        )
        return to_list_array(
            np.searchsorted(word_ids, [*chunk_starts, len(words)]), ids
        )


def _build_symbol_table(vocab: dict[str, int], suffix: str) -> np.ndarray:
    """Map each code point to the id of that character plus `suffix`. Ends in -1 (unknown)."""
    char_ids = {
        ord(token[0]): id_ for token, id_ in vocab.items() if token[1:] == suffix
    }
    table = np.full(max(char_ids, default=0) + 2, -1, np.int32)
    table[list(char_ids)] = list(char_ids.values())
    return table


def _spellings(vocab: dict[str, int], as_bytes: bool) -> pa.BinaryArray:
    """Map each token id to its decoded bytes. The array ends in a null for unknown ids."""
    non_printable = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
    char_to_byte = {chr(byte): byte for byte in _PRINTABLE_BYTES}
    char_to_byte |= {
        chr(0x100 + offset): byte for offset, byte in enumerate(non_printable)
    }
    token_bytes = [None] * (max(vocab.values()) + 2)
    for token, id_ in vocab.items():
        is_byte_level = as_bytes and char_to_byte.keys() >= set(token)
        token_bytes[id_] = (
            bytes(map(char_to_byte.get, token)) if is_byte_level else token.encode()
        )
    return pa.array(token_bytes, pa.binary())


def _broadcast_tokenizer_config(df: DataFrame, tokenizer_file: str):
    config_json = Path(tokenizer_file).read_text(encoding="utf-8")
    BpeCodec(config_json)
    return df.sparkSession.sparkContext.broadcast(config_json)


def encode_documents(
    docs: DataFrame, tokenizer_file: str, decode: bool = False
) -> DataFrame:
    """Return `doc_id`, `n_tokens` and `token_ids` for every row, without a shuffle.

    With `decode`, the same task also decodes the ids into a `decoded` column, which shows the
    text as a model will see it. A null or empty text has no tokens. Null and duplicate document
    ids pass through, other columns are ignored, and empty input returns no rows.
    """
    broadcast_config = _broadcast_tokenizer_config(docs, tokenizer_file)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = BpeCodec(broadcast_config.value)
        for batch in bounded_slices(batches):
            encoded = codec.encode(batch["text"])
            offsets = get_list_offsets(encoded)
            ids = encoded.flatten().to_numpy()
            columns = {
                "doc_id": batch["doc_id"],
                "n_tokens": np.diff(offsets).astype(np.int64),
                "token_ids": pack_token_ids(offsets, ids),
            }
            if decode:
                columns["decoded"] = codec.decode(offsets, ids)
            yield pa.record_batch(columns)

    schema = "doc_id long, n_tokens long, token_ids binary"
    return select_id_and_text(docs).mapInArrow(
        encode_batches, f"{schema}, decoded string" if decode else schema
    )


def decode_documents(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """Return `doc_id` and `decoded` for every row. Null `token_ids` decode to an empty string."""
    broadcast_config = _broadcast_tokenizer_config(encoded, tokenizer_file)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = BpeCodec(broadcast_config.value)
        for batch in bounded_slices(batches, "token_ids"):
            offsets, data = get_binary_buffers(batch["token_ids"])
            if (offsets % TOKEN_ID_DTYPE.itemsize).any():
                raise ValueError("token_ids must hold whole 32-bit ids")
            texts = codec.decode(
                offsets // TOKEN_ID_DTYPE.itemsize, data.view(TOKEN_ID_DTYPE)
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], "decoded": texts})

    rows = encoded.select(
        col("doc_id").cast("long"), coalesce("token_ids", lit(b"")).alias("token_ids")
    )
    return rows.mapInArrow(decode_batches, "doc_id long, decoded string")
