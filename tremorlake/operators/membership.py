"""Bloom filters for prefiltering a large table before joining it to a smaller one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

# Only non-zero words are broadcast: at most this many pairs of bigints, regardless of the number of keys.
_MAX_WORDS = 1 << 22
_KEYS_PER_WORD = 4

MAX_FILTER_KEYS = 32 * _MAX_WORDS
"""The key count at which the false positive rate reaches about 40%."""


class BloomFilter:
    """A bounded-size Bloom filter over the 64-bit ``key_hash`` of a DataFrame's rows. Applying it needs no shuffle.

    With ten million keys, the false positive rate is about 1 in 150. Pass the key ``count`` to get a smaller filter.
    """

    def __init__(self, df: DataFrame, key_hash: Column, count: int = MAX_FILTER_KEYS):
        word_index = pmod(key_hash, min(count // _KEYS_PER_WORD + 1, _MAX_WORDS))
        mask = _bit_mask(key_hash, 52).bitwiseOR(_bit_mask(key_hash, 58))
        self._filled = broadcast(
            df.groupBy(word_index.alias("_cell")).agg(bit_or(mask).alias("_bits"))
        )
        self._in_cell = word_index == col("_cell")
        self._is_set = col("_bits").bitwiseAND(mask).eqNullSafe(mask)

    def passing(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key matches the filter, including false positives."""
        return df.join(self._filled, self._in_cell & self._is_set, "left_semi")

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into possible matches and definite non-matches. Each result scans ``df`` separately."""
        # Semi and anti joins would be pushed below the projection of a computed key, re-evaluating it for every bit.
        joined = df.join(self._filled, self._in_cell, "left")
        return joined.filter(self._is_set).drop("_cell", "_bits"), joined.filter(
            ~self._is_set
        ).drop("_cell", "_bits")


def prefilter_by_keys(df: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Return the rows whose ``key`` is in ``batch``, plus any false positives, without shuffling ``df``."""
    return BloomFilter(batch, xxhash64(key)).passing(df)


def _bit_mask(key_hash: Column, shift: int) -> Column:
    bit_index = shiftright(key_hash, shift).bitwiseAND(63).cast("int")
    return call_function("shiftleft", lit(1).cast("long"), bit_index)
