"""A blocked Bloom filter, built and probed with built-in functions.

A key sets one bit in each of the eight words of one 512-bit block, so a probe reads one cache line
(Putze, Sanders and Singler, 2007).
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    call_function,
    col,
    collect_list,
    flatten,
    forall,
    get,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from erario.llm.expressions import let
from erario.sources.scratch import materialize

MAX_BYTES = 32 << 20
_WORDS_PER_BLOCK = 8
_BITS_PER_KEY = 16


@dataclass(frozen=True)
class BlockedBloomFilter:
    """``blocks`` blocks, whose words are one array in the single row of ``stored``."""

    stored: DataFrame
    blocks: int

    @classmethod
    def build(
        cls, rows: DataFrame, key: str, max_bytes: int = MAX_BYTES
    ) -> "BlockedBloomFilter":
        """A filter of the ``key`` column, with about one false hit in a thousand.

        Every task receives the filter, so it never exceeds ``max_bytes``. A list that would need
        more only makes false hits more frequent.
        """
        wanted = math.ceil(rows.count() * _BITS_PER_KEY / (64 * _WORDS_PER_BLOCK))
        blocks = max(1, min(wanted, max_bytes // (8 * _WORDS_PER_BLOCK)))
        hashed = xxhash64(key)
        names = [f"word_{word}" for word in range(_WORDS_PER_BLOCK)]
        marks = rows.select(
            pmod(hashed, blocks),
            *[_bit_mask(hashed, lit(w)) for w in range(_WORDS_PER_BLOCK)],
        )
        blanks = rows.sparkSession.range(blocks).select(
            "id", *[lit(0)] * _WORDS_PER_BLOCK
        )
        by_block = marks.union(blanks).toDF("block", *names).groupBy("block")
        filled = by_block.agg(array(*map(bit_or, names)).alias("words"))
        in_order = sort_array(collect_list(struct("block", "words")))
        return cls(
            materialize(filled.agg(flatten(in_order["words"]).alias("words"))), blocks
        )

    def with_possible_hits(self, rows: DataFrame, name: str, keys: Column) -> DataFrame:
        """Add ``name``: those of a row's ``keys`` that may be in the filter. None in it is lost."""

        def probe(words: Column, hashed: Column) -> Column:
            block_start = (pmod(hashed, self.blocks) * _WORDS_PER_BLOCK).cast("int")
            return forall(
                sequence(lit(0), lit(_WORDS_PER_BLOCK - 1)),
                lambda word: get(words, block_start + word).bitwiseAND(
                    _bit_mask(hashed, word)
                )
                != 0,
            )

        def sift(words: Column) -> Column:
            return F.filter(
                keys, lambda key: let(xxhash64(key), lambda h: probe(words, h))
            )

        # A subquery's value reaches each task once, and rows only refer to it.
        return rows.withColumn(name, self.stored.scalar()).withColumn(
            name, let(col(name), sift)
        )


def _bit_mask(hashed: Column, word: Column) -> Column:
    place = pmod(xxhash64(hashed, word), 64).cast("int")
    return call_function("shiftleft", lit(1).cast("long"), place)
