"""Word tokenisation shared by the classifier and near-duplicate detection."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
import pyarrow.compute as pc

from furrow.llm.batches import (
    CachedExpander,
    to_list_array,
    get_list_offsets,
    sizes_to_offsets,
)

_WORD_SEPARATOR = r"[^\p{L}\p{M}\p{N}]+"


def split_words(texts: pa.Array) -> pa.ListArray:
    """Split each text into lowercase alphanumeric tokens."""
    tokens = pc.split_pattern_regex(pc.utf8_lower(texts), _WORD_SEPARATOR)
    is_word = pc.binary_length(tokens.flatten()).to_numpy() > 0
    return to_list_array(
        sizes_to_offsets(is_word)[get_list_offsets(tokens)],
        tokens.flatten().filter(is_word),
    )


def make_word_mapper(
    map_words: Callable[[pa.Array], pa.ListArray],
) -> Callable[[pa.Array], pa.ListArray]:
    """Return a function that flat-maps `map_words` over each text's words, preserving order."""

    def expand(strings: pa.Array) -> pa.ListArray:
        words = split_words(strings)
        items = map_words(words.flatten())
        return to_list_array(
            get_list_offsets(items)[get_list_offsets(words)], items.flatten()
        )

    cached_expand = CachedExpander(expand)
    return lambda texts: cached_expand(pc.ascii_split_whitespace(texts))
