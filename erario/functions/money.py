"""Exact monetary arithmetic with half-up rounding (ties round away from zero).

Stored and reported amounts are decimals. For row-level processing between the scan and the first
aggregation, USD amounts are represented as ``bigint`` cents, which is significantly faster.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, col, expr, lit, when

USD_TYPE = "decimal(18,2)"
BRL_TYPE = "decimal(20,2)"
TOTAL = "decimal(30,2)"
RATE_TYPE = "decimal(10,4)"

# BRL per USD, for analyses that use a fixed exchange rate.
FIXED_RATE = Decimal("5.1945")

# Optional sign and digits with at most one comma. Allows Unicode padding and dots in any position.
_GENERAL_AMOUNT_PATTERN = (
    r"(?U)^\s*+(\.*+[+-]?+(?=[.,]*+[0-9])[0-9.]*+,?+[0-9.]*+)\s*+\z"
)
# Fast path: nearly all amounts have exactly two decimals, so stripping separators yields cents.
_COMMON_AMOUNT_PATTERN = r"^ *+-?+[0-9.]{1,16}+,[0-9][0-9] *+\z"


def validate_rate(rate: Decimal) -> Decimal:
    """Return ``rate``, or raise unless it lies in (0, 10^6) at four decimals, like stored rates."""
    value = Decimal(rate)
    if value.is_nan() or not Decimal("0.00005") <= value < Decimal("999999.99995"):
        raise ValueError(
            f"a rate must lie above zero and below one million, not at {rate}"
        )
    return rate


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Return the exact quotient truncated toward zero, as a ``bigint``."""
    return call_function("div", dividend, lit(divisor))


def parse_cents(text: str) -> Column:
    """Parse a column of Brazilian-format amounts, such as ``" 1.234,56 "``, into integer cents.

    Returns null for malformed values and for amounts of 10^16 or more.
    """
    trimmed = f"regexp_extract({text}, r'{_GENERAL_AMOUNT_PATTERN}', 1)"
    return expr(f"""
        CASE WHEN {text} RLIKE r'{_COMMON_AMOUNT_PATTERN}'
            THEN bigint(replace(replace({text}, '.', ''), ',', ''))
        WHEN {text} RLIKE r'{_GENERAL_AMOUNT_PATTERN}'
            THEN bigint(100 * try_cast(replace(replace({trimmed}, '.', ''), ',', '.') AS {USD_TYPE}))
        END""")


def is_unparseable(text: str) -> Column:
    """Return whether a value fails to parse as an amount. Null counts as missing, not invalid."""
    return (
        col(text).isNotNull()
        & ~col(text).rlike(_COMMON_AMOUNT_PATTERN)
        & parse_cents(text).isNull()
    )


def to_dollars(cents: Column) -> Column:
    """Convert integer cents to a decimal USD amount."""
    return (cents * Decimal("0.01")).cast(USD_TYPE)


def to_reais(cents: str, rate: Decimal) -> Column:
    """Convert a column of USD cents to BRL, rounding each row to two decimal places."""
    return expr(
        f"CAST({cents} * (CAST({validate_rate(rate)} AS {RATE_TYPE}) * 0.01) AS {BRL_TYPE})"
    )


def sum_in_reais(cents: str, rate: Decimal | str) -> Column:
    """Sum ``to_reais`` over a column of cents, returning null if all amounts are null.

    ``rate`` is a number or the name of a grouping column. It has four decimal places, so only an
    amount's last four digits can produce fractional cents. Those are converted and rounded per
    row. Whole hundreds of dollars are summed before conversion, in two seven-digit parts, which
    avoids ``bigint`` overflow for nearly a trillion rows of the largest parseable amount.
    """
    rate = (
        f"CAST({rate if isinstance(rate, str) else validate_rate(rate)} AS {RATE_TYPE})"
    )
    hundreds = f"{cents} DIV 10000"
    hundreds_sum = (
        f"sum({hundreds} DIV 10000000) * 10000000BD + sum({hundreds} % 10000000)"
    )
    rounding_offset = f"if({cents} < 0, -5000, 5000)"
    return expr(f"""
        CAST(
            CAST({hundreds_sum} AS decimal(27,0)) * CAST(100 * {rate} AS decimal(10,2))
            + 0.01 * sum(({cents} % 10000 * bigint(10000 * {rate}) + {rounding_offset}) DIV 10000)
        AS {TOTAL})""")


def sum_in_dollars(cents: str) -> Column:
    """Sum a column of cents as USD, returning null if all amounts are null."""
    return sum_in_reais(cents, Decimal(1))


def total(amount: Column | str) -> Column:
    """Sum decimal amounts, returning null if all amounts are null."""
    return F.sum(amount).cast(TOTAL)


def zero_if_null(amount: Column | str) -> Column:
    """Replace a null amount with zero and cast to ``TOTAL``."""
    return coalesce(amount, lit(0)).cast(TOTAL)


def sum_or_zero(amount: Column | str) -> Column:
    """Sum decimal amounts, returning zero if all amounts are null."""
    return zero_if_null(F.sum(amount))


def difference(left_column: str, right_column: str) -> Column:
    """Subtract the right total from the left, returning null if either is null."""
    return (col(left_column) - col(right_column)).cast(TOTAL)


def gross_margin() -> Column:
    """Return a source's total collected minus total spent. This is an amount, not a ratio."""
    return difference("total_collected", "total_spent")


def to_cents(amount: Column) -> Column:
    """Convert a total to integer cents for exact arithmetic."""
    return (amount.cast(TOTAL) * 100).cast("decimal(30,0)")


def exact_mean(amount_sum: Column, amount_count: Column) -> Column:
    """Divide a sum by its count, rounding once to cents. Returns null if the count is zero.

    ``avg`` keeps only six decimal places, so double rounding can be off by a cent. This uses
    integer division on cents instead, after adding half of the divisor.
    """
    cents = to_cents(amount_sum)
    count = when(amount_count > 0, amount_count)
    numerator = 2 * cents + when(cents < 0, -count).otherwise(count)
    return ((numerator - numerator % (2 * count)) / (200 * count)).cast(BRL_TYPE)
