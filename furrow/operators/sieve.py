"""Bloom filter used to avoid shuffling rows that a join or deduplication would not affect."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    col,
    lit,
    shiftright,
    shiftrightunsigned,
    xxhash64,
    zeroifnull,
)

from furrow.session import materialise, small_splits

# Caps the broadcast at 2**20 64-bit words, regardless of the number of keys.
_SLOT_BITS = 20
_BITS_PER_KEY = 4

_HASH = "_sieve_hash"
_SLOT = "_sieve_slot"
_WORD = "_sieve_word"
_CAUGHT = "_sieve_caught"


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter of keys, stored as a bounded-size table and applied with a broadcast join.

    There are no false negatives, even for null keys, but false positives are possible, so matches
    need an exact check. More keys raise the false positive rate without affecting correctness.
    Key columns must have the same types in every DataFrame used to build or probe the filter.
    """

    words: DataFrame
    keys: tuple[str, ...]

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str]) -> BloomFilter:
        """Build a Bloom filter of all keys in `df`."""
        return cls(_build_bitset(df.select(xxhash64(*keys).alias(_HASH))), tuple(keys))

    @classmethod
    def of_repeats(
        cls, df: DataFrame, keys: Sequence[str], earlier: DataFrame | None = None
    ) -> BloomFilter:
        """Build a Bloom filter of the keys in `df` that are duplicated or also appear in `earlier`.

        Only hashes are shuffled. When `df` is small, most of `earlier` is filtered out first.
        """
        if earlier is not None:
            df = df.select(*keys).union(cls.of(df, keys).caught(earlier.select(*keys)))
        hash_counts = df.groupBy(xxhash64(*keys).alias(_HASH)).count()
        with small_splits(df.sparkSession):
            return cls(_build_bitset(hash_counts.where("count > 1")), tuple(keys))

    def marked(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add a boolean column indicating whether the row's key might be in the filter."""
        key_hash = xxhash64(*self.keys)
        mask = _bit_mask(key_hash)
        return (
            df.join(broadcast(self.words), _slot_index(key_hash) == col(_SLOT), "left")
            .withColumn(
                output_col, mask.bitwiseAND(bitwise_not(zeroifnull(_WORD))) == 0
            )
            .drop(_SLOT, _WORD)
        )

    def caught(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key might be in the filter."""
        return self.marked(df, _CAUGHT).where(_CAUGHT).drop(_CAUGHT)

    def passed(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is definitely not in the filter."""
        return self.marked(df, _CAUGHT).where(~col(_CAUGHT)).drop(_CAUGHT)


def _build_bitset(hashes: DataFrame) -> DataFrame:
    slots = hashes.groupBy(_slot_index(col(_HASH)).alias(_SLOT))
    return materialise(slots.agg(bit_or(_bit_mask(col(_HASH))).alias(_WORD)))


def _slot_index(key_hash: Column) -> Column:
    return shiftrightunsigned(key_hash, 64 - _SLOT_BITS)


def _bit_mask(key_hash: Column) -> Column:
    """Build a 64-bit mask, using the hash's lowest `_BITS_PER_KEY` 6-bit groups as bit positions."""
    one = lit(1).cast("bigint")
    positions = (
        shiftright(key_hash, 6 * n).bitwiseAND(63) for n in range(_BITS_PER_KEY)
    )
    bits = (
        call_function("shiftleft", one, position.cast("int")) for position in positions
    )
    return reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)
