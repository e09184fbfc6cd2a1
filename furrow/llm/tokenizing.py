"""Load tokenizer files and split text at boundaries that preserve its tokenization.

Token ids are passed between operators as binary values of little-endian unsigned 32-bit integers,
the format that training data loaders memory-map.
"""

from __future__ import annotations

import json
import os
from array import array
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from furrow.llm.batches import (
    CachedExpander,
    to_binary_array,
    to_list_array,
    sizes_to_offsets,
    get_binary_buffers,
)

TOKEN_ID_DTYPE = np.dtype("<u4")

_CHUNKS_PER_CALL = 128
_IS_WHITESPACE_END_BYTE = np.isin(
    np.arange(256),
    [char.encode()[-1] for char in map(chr, range(0x3001)) if char.isspace()],
)


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def split_chunks(texts: pa.Array) -> pa.ListArray:
    """Split texts before every space or line feed that is guaranteed not to follow whitespace.

    With the standard split patterns, no pre-token or lookahead crosses such a boundary, so a text's
    tokens are the concatenation of its chunks' tokens. A chunk is usually one word.
    """
    offsets, data = get_binary_buffers(texts)
    is_boundary = _find_chunk_boundaries(data)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_list_array(
        np.searchsorted(boundaries, offsets),
        to_binary_array(boundaries, data).view(pa.string()),
    )


def _find_chunk_boundaries(data: np.ndarray) -> np.ndarray:
    preceding_indices = np.flatnonzero((data[1:] == ord(" ")) | (data[1:] == ord("\n")))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[preceding_indices + 1] = ~_IS_WHITESPACE_END_BYTE[
        data[preceding_indices]
    ]
    return is_boundary


def pack_token_ids(offsets: np.ndarray, ids: np.ndarray) -> pa.BinaryArray:
    """Pack each slice of `ids` between consecutive `offsets` into one binary value."""
    return to_binary_array(
        offsets.astype(np.int64) * TOKEN_ID_DTYPE.itemsize, ids.astype(TOKEN_ID_DTYPE)
    )


def validate_added_tokens(config: dict) -> None:
    """Raise ValueError if an added token could cross a `split_chunks` boundary."""
    for token in config["added_tokens"]:
        has_options = any(
            token[name] for name in ("lstrip", "rstrip", "single_word", "normalized")
        )
        if has_options or token["content"].split() != [token["content"]]:
            raise ValueError(
                f"The added token {token['content']!r} is not matched literally"
            )


def broadcast_byte_level_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a byte-level `tokenizers` JSON file. Raise ValueError for other tokenizer types."""
    tokenizer_json = Path(path).read_text(encoding="utf-8")
    config = json.loads(tokenizer_json)
    required_settings = {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "use_regex": True,
    }
    pre_tokenizer = config["pre_tokenizer"] or {}
    if config["normalizer"] or not required_settings.items() <= pre_tokenizer.items():
        raise ValueError(f"{path} is not a plain byte-level tokenizer")
    validate_added_tokens(config)
    return spark.sparkContext.broadcast(tokenizer_json)


def make_chunk_encoder(tokenizer_json: str) -> CachedExpander:
    """Create a cached encoder that maps lists of chunks to token ids using `tokenizers`."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    added_tokens = tokenizer.get_added_tokens_decoder()
    token_byte_lengths = np.zeros(tokenizer.get_vocab_size(), np.int64)
    for token, token_id in tokenizer.get_vocab().items():
        token_byte_lengths[token_id] = len(
            token.encode() if token_id in added_tokens else token
        )

    def encode(chunks: pa.Array) -> pa.ListArray:
        # Concatenate chunks at safe boundaries: per-call overhead costs as much as encoding a word.
        offsets, data = get_binary_buffers(chunks)
        must_split = ~_find_chunk_boundaries(data)[offsets]
        must_split[::_CHUNKS_PER_CALL] = True
        ids = array("i")
        for text in (
            to_binary_array(offsets[must_split], data).view(pa.string()).to_pylist()
        ):
            ids.extend(
                tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
            )
        ids = np.array(ids, np.int32)
        return to_list_array(
            np.searchsorted(sizes_to_offsets(token_byte_lengths[ids]), offsets), ids
        )

    return CachedExpander(encode)
