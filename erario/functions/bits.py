"""Bitmap helpers for integer sets, with 64 consecutive integers per word."""

from pyspark.sql import Column
from pyspark.sql.functions import call_function, lit, shiftright

BITS_PER_WORD = 64


def word_index(value: Column) -> Column:
    """Return the index of the bitmap word that contains ``value``."""
    return shiftright(value, 6)


def bit_mask(value: Column) -> Column:
    """Return a 64-bit mask with only the bit for ``value`` set."""
    bit_offset = value.bitwiseAND(BITS_PER_WORD - 1).cast("int")
    return call_function("shiftleft", lit(1).cast("bigint"), bit_offset)
