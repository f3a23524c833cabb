"""A blocked Bloom filter that is built and probed with built-in functions only.

The layout is that of Putze, Sanders and Singler (2007): a key picks one block the size of a cache line, and sets
one bit in each of that block's eight words, so a probe touches memory once.
"""

from __future__ import annotations

import json
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    call_function,
    col,
    explode,
    forall,
    from_json,
    getbit,
    lit,
    pmod,
    xxhash64,
)

from fixcast.llm.columns import let

_WORDS_PER_BLOCK = 8
_BLOCK_BYTES = 8 * _WORDS_PER_BLOCK
# About one false positive in a thousand probes.
_BYTES_PER_KEY = 2


@dataclass(frozen=True)
class BlockedBloomFilter:
    words: list[int]

    @classmethod
    def of(cls, keys: DataFrame, n_keys: int, max_bytes: int) -> BlockedBloomFilter:
        """The filter of the column ``key``. It never outgrows ``max_bytes``; it only lets more keys pass."""
        n_blocks = max(
            1,
            min(
                math.ceil(n_keys * _BYTES_PER_KEY / _BLOCK_BYTES),
                max_bytes // _BLOCK_BYTES,
            ),
        )
        lanes = keys.select(
            _hash_key(col("key"), n_blocks).alias("hashes"),
            explode(_lane_indices()).alias("lane"),
        )
        word, bit = _bit_position(lanes.hashes, lanes.lane)
        mask = call_function("shiftleft", lit(1).cast("long"), bit)
        filled = dict(lanes.groupBy(word).agg(bit_or(mask)).collect())
        return cls(
            [filled.get(index, 0) for index in range(n_blocks * _WORDS_PER_BLOCK)]
        )

    def might_contain(self, key: Column) -> Column:
        """True for every key of the filter, and for few others."""
        words = from_json(lit(json.dumps(self.words)), "array<bigint>")

        def is_set(hashes: Column, lane: Column) -> Column:
            word, bit = _bit_position(hashes, lane)
            return getbit(words[word], bit) == 1

        n_blocks = len(self.words) // _WORDS_PER_BLOCK
        return let(
            _hash_key(key, n_blocks),
            lambda hashes: forall(_lane_indices(), lambda lane: is_set(hashes, lane)),
        )


def _lane_indices() -> Column:
    return lit(list(range(_WORDS_PER_BLOCK)))


def _hash_key(key: Column, n_blocks: int) -> Column:
    """A key's block, and a second hash that picks its bits there."""
    return array(pmod(xxhash64(key), lit(n_blocks)), xxhash64(lit(1), key))


def _bit_position(hashes: Column, lane: Column) -> tuple[Column, Column]:
    """The word, and the bit in it, that a key owns in one lane of its block."""
    bit = call_function("shiftright", hashes[1], 6 * lane).bitwiseAND(63).cast("int")
    return hashes[0].cast("int") * _WORDS_PER_BLOCK + lane, bit
