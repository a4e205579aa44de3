"""Split a column of CSV text into records and fields.

Spark's CSV reader takes paths and assumes one column order for all files. Deliveries are stored
as table rows, each with its own header, so they are parsed with these expressions instead.

Fields are delimited by commas and records by LF or CRLF. A field that starts with a double quote
may contain commas, line breaks and doubled quotes, and extends to the end of the text if the quote
is unterminated. Backslashes, and quotes in any other position, are treated as literals.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    nullif,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_substr,
    replace,
    when,
)

# All quantifiers are possessive, so matching runs in linear time and cannot overflow the stack.
QUOTED_CONTENT = r'[^"]*+(?:""[^"]*+)*+'
_QUOTED = rf'"{QUOTED_CONTENT}"?+'
_AT_FIELD_START = r"(?<![^,\n])"
_RECORD = rf'(?:[^"\r\n]++|{_AT_FIELD_START}{_QUOTED}|"|\r(?!\n))++'
_FIELD = rf"(?:{_QUOTED})?+[^,]*+"
_QUOTED_FIELD = rf'(?s)^"({QUOTED_CONTENT})"?+(.*+)'


def split_records(text: Column) -> Column:
    """Split CSV text into records, preserving order and dropping line endings and empty lines."""
    return regexp_extract_all(text, lit(_RECORD), 0)


def first_record(text: Column) -> Column:
    """Return the first record without splitting the rest, or null if there are no records."""
    return regexp_substr(text, lit(_RECORD))


def leading_records(text: Column, count: int) -> Column:
    """Return the first ``count`` records without splitting the rest."""
    return split_records(
        regexp_extract(text, rf"\A(?:(?:\r?\n)*+{_RECORD}){{0,{count}}}+", 0)
    )


def split_fields(record: Column) -> Column:
    """Split a record into raw fields, preserving quotes."""
    return regexp_extract_all(concat(lit(","), record), lit(f",({_FIELD})"), 1)


def field_value(field: Column) -> Column:
    """Unquote and unescape a raw field, returning null if the result is empty."""
    quote = lit('"')
    without_quotes = replace(field, quote, lit(""))
    unescaped = concat(
        replace(regexp_extract(field, _QUOTED_FIELD, 1), lit('""'), quote),
        regexp_extract(field, _QUOTED_FIELD, 2),
    )
    value = (
        when(~field.startswith(quote), field)
        .when(octet_length(field) - octet_length(without_quotes) <= 2, without_quotes)
        .otherwise(unescaped)
    )
    return nullif(value, lit(""))
