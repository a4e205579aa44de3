"""Bloom filters for pruning rows with non-matching keys without shuffling them."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from erario.functions.bits import bit_mask
from erario.sources.scratch import materialize

FILTER_WORDS = 1 << 20
_BITS_PER_KEY = 4


@dataclass(frozen=True)
class KeyFilter:
    """A Bloom filter over the ``key`` columns, stored as a table of at most ``size`` 64-bit words.

    It can be broadcast regardless of key count. There are no false negatives, but the false
    positive rate grows as it fills, so an exact check must follow. Nulls are treated as values.
    Probed rows must have the same key column types as the rows the filter was built from.
    """

    key: Sequence[str]
    words: DataFrame
    size: int

    @classmethod
    def of(
        cls, df: DataFrame, key: Sequence[str], size: int = FILTER_WORDS
    ) -> "KeyFilter":
        """Build a filter from the keys in ``df``."""
        word_index, mask = _place(key, size)
        return cls(
            key,
            df.groupBy(word_index.alias("_word")).agg(bit_or(mask).alias("_bits")),
            size,
        )

    def stored(self) -> "KeyFilter":
        """Return a materialized copy of the filter to avoid recomputing it."""
        return replace(self, words=materialize(self.words))

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into candidate matches and definite non-matches."""
        word_index, mask = _place(self.key, self.size)
        joined = df.join(broadcast(self.words), word_index == col("_word"), "left")
        may_match = col("_bits").bitwiseAND(mask).eqNullSafe(mask)
        candidates = joined.filter(may_match)
        unmatched = joined.filter(~may_match)
        return candidates.drop("_word", "_bits"), unmatched.drop("_word", "_bits")


def _place(key: Sequence[str], size: int) -> tuple[Column, Column]:
    """Derive a key's word index and bit mask from different bits of a single hash."""
    key_hash = xxhash64(*key)
    masks = [bit_mask(shiftright(key_hash, 6 * n)) for n in range(_BITS_PER_KEY)]
    word_index = shiftrightunsigned(key_hash, 6 * _BITS_PER_KEY) % size
    return word_index, reduce(lambda acc, mask: acc.bitwiseOR(mask), masks)
