"""Parse prices from the exchange-rate service's JSON responses."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    get,
    lit,
    md5,
    regexp_replace,
    schema_of_variant,
    try_element_at,
    when,
)

from erario.functions.money import RATE_TYPE

# Price fields of a quote. Each can be a JSON string or number, hence the variant type.
PRICE_FIELDS = ("bid", "ask", "high", "low")
QUOTE_SCHEMA = ", ".join(f"{field} variant" for field in PRICE_FIELDS)

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_ENDS_WITH_OBJECT = r"\}\s*\]\s*\z"
_PLAIN_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\z"
# The parser converts numbers to doubles, which can turn a value just below a rounding tie into one.
# Truncating to 13 significant digits prevents this, and a rate needs only 11.
_LONG_FRACTION = r"(?<![0-9.])(?=[0-9]*+\.)([0.]*+[1-9][0-9.]{12}[0-9])[0-9]++(?!\.)"


def parse_last_quote(body: Column) -> Column:
    """Parse the last element of a response body as a quote.

    Returns null unless the body is a single well-formed JSON array that ends with an object.
    ``from_json`` ignores trailing content, so the body is wrapped in an array with its own hash as
    a sentinel. A body cannot forge its hash, so the sentinel is second only after a single value.
    """
    sentinel = md5(body)
    truncated = regexp_replace(body, _LONG_FRACTION, "$1")
    envelope = from_json(
        concat(lit("["), truncated, lit(',["'), sentinel, lit('"]]')),
        "array<array<string>>",
        _STRICT_JSON,
    )
    is_single_array = get(envelope, 1) == array(sentinel)
    last_element = try_element_at(get(envelope, 0), lit(-1))
    return when(
        body.rlike(_ENDS_WITH_OBJECT) & is_single_array,
        from_json(last_element, QUOTE_SCHEMA, _STRICT_JSON),
    )


def price_as_rate(price: Column) -> Column:
    """Convert a price to an exchange rate rounded to four decimal places.

    Returns null unless it is a JSON number or plain decimal string in the range (0, 10^6).
    """
    text = price.try_cast("string")
    is_numeric = (schema_of_variant(price) != "STRING") | text.rlike(_PLAIN_DECIMAL)
    rate = when(is_numeric, text.try_cast(RATE_TYPE))
    return when(rate > 0, rate)
