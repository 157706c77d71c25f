"""A Bloom filter of join keys that can be broadcast even when the table itself is far too large.

This is a split block Bloom filter, as in Parquet: each key hashes to one block and sets one bit in
each of its words. Building it takes a single aggregation, and probing it a single broadcast join.
"""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txrisk.sources.scratch import materialize

_WORDS_PER_BLOCK = 8

# A block takes 88 bytes as a broadcast row, so this keeps the filter within 64 MiB.
_MAX_BLOCKS = 750_000

# The false positive rate is about 1 in 1,000 at 32 keys per block, and about 1 in 3 at 128.
_KEYS_PER_BLOCK = 32
MAX_USEFUL_KEYS = 128 * _MAX_BLOCKS


class KeyBloomFilter:
    """Bloom filter of the keys in ``rows``, sized for about ``key_count``. Null is a valid key."""

    def __init__(self, rows: DataFrame, keys: Sequence[str], key_count: int):
        self._keys = list(keys)
        self._block_count = min(key_count // _KEYS_PER_BLOCK + 1, _MAX_BLOCKS)
        words = (
            F.bit_or(mask).alias(f"word_{n}") for n, mask in enumerate(self._bits(rows))
        )
        blocks = rows.groupBy(self._block(rows).alias("block")).agg(*words)
        self._blocks = materialize(blocks, "key_filter")

    def split(self, facts: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``facts`` into possible matches and definite non-matches, without a shuffle.

        The key columns must have the same types as those used to build the filter.
        """
        blocks = self._blocks
        masks = enumerate(self._bits(facts))
        might_contain = reduce(
            and_, (blocks[f"word_{n}"].bitwiseAND(mask) != 0 for n, mask in masks)
        )
        probed = facts.join(
            F.broadcast(blocks), self._block(facts) == blocks["block"], "left"
        )
        candidates = probed.filter(might_contain)
        unmatched = probed.filter(~might_contain.eqNullSafe(True))
        return candidates.select(facts["*"]), unmatched.select(facts["*"])

    def _block(self, rows: DataFrame) -> Column:
        return F.pmod(self._hash(rows, seed=0), F.lit(self._block_count))

    def _bits(self, rows: DataFrame) -> list[Column]:
        """Return a single-bit mask per block word, each chosen by six bits of a second key hash."""
        key_hash = self._hash(rows, seed=1)
        one = F.lit(1).cast("bigint")
        positions = (
            F.shiftright(key_hash, 6 * n).bitwiseAND(63)
            for n in range(_WORDS_PER_BLOCK)
        )
        return [
            F.call_function("shiftleft", one, position.cast("int"))
            for position in positions
        ]

    def _hash(self, rows: DataFrame, seed: int) -> Column:
        return F.xxhash64(F.lit(seed), *(rows[key] for key in self._keys))
