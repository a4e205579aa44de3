"""Funding-source labels, item descriptions and the character sets they arrive in."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    char_length,
    coalesce,
    col,
    decode,
    encode,
    instr,
    is_valid_utf8,
    lit,
    make_valid_utf8,
    nullif,
    octet_length,
    regexp_replace,
    stack,
    substr,
    substring_index,
    trim,
    try_validate_utf8,
    upper,
    when,
)

# A label reads "<id> - <name>", and total lines carry the marker in their item.
LABEL_SEPARATOR = " - "
TOTAL_MARKER = "TOTAL"
SUBTOTAL_MARKER = "SUBTOTAL"

LATIN1 = "ISO-8859-1"
REPLACEMENT_CHARACTER = "�"


def source_id(label: Column) -> Column:
    """The label up to its first separator, or all of it if it has none."""
    return substring_index(label, LABEL_SEPARATOR, 1)


def source_name(label: Column) -> Column:
    """The label after its first separator, which may hold more separators. Null if it has none."""
    # With a branch that can't be null, a test for a name reduces to the cheap test for a separator.
    known = coalesce(label, lit(""))
    name = substr(known, instr(known, LABEL_SEPARATOR) + len(LABEL_SEPARATOR))
    return when(label.contains(LABEL_SEPARATOR), name)


def is_total_line(item: Column) -> Column:
    """Whether the item holds the total marker, in upper case. A null item does not."""
    return item.isNotNull() & item.contains(TOTAL_MARKER)


def is_line_item(item: Column) -> Column:
    """Whether a row is a real booking: it has an item, and is not a total line."""
    return item.isNotNull() & ~item.contains(TOTAL_MARKER)


def has_replacement_characters(text: Column) -> Column:
    """Whether a decoder gave up on some bytes of the text. Null text has lost nothing."""
    return text.isNotNull() & text.contains(REPLACEMENT_CHARACTER)


def unpivot_fields(names: list[str]) -> Column:
    """Generator: one row with the name and the value of each of a row's named text columns."""
    return stack(
        lit(len(names)), *[part for name in names for part in (lit(name), col(name))]
    )


def read_as_latin1(content: Column) -> Column:
    """Decode bytes as Latin-1, which accepts every byte."""
    return decode(content, LATIN1)


def read_as_utf8(content: Column) -> Column:
    """Decode bytes as UTF-8, with one U+FFFD for each maximal ill-formed subpart."""
    return make_valid_utf8(content.cast("string"))


def latin1_bytes(text: Column) -> Column:
    """The bytes behind text that was decoded as Latin-1."""
    return encode(text, LATIN1)


def detect_charset(content: Column) -> Column:
    """The narrowest of ``ascii``, ``utf8`` and ``latin1`` in which the bytes are valid."""
    text = content.cast("string")
    return (
        when(~is_valid_utf8(text), "latin1")
        .when(char_length(text) == octet_length(content), "ascii")
        .otherwise("utf8")
    )


def repair_mojibake(text: Column) -> Column:
    """The original of UTF-8 text that was decoded as Latin-1. Null for any other text."""
    original = when(
        ~text.rlike(r"[^\x00-\xFF]"),
        try_validate_utf8(latin1_bytes(text).cast("string")),
    )
    return nullif(original, text)


def normalize_text(text: Column) -> Column:
    """Text without the differences of case and spacing that typists introduce."""
    return upper(regexp_replace(trim(text), " {2,}", " "))
