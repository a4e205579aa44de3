"""Date and timestamp arithmetic in UTC, independent of the session time zone."""

from datetime import date, datetime, time, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    lit,
    month,
    pmod,
    unix_micros,
    year,
)

from erario.functions.money import integer_divide

_MICROS_PER_SECOND = 1_000_000
_MICROS_PER_DAY = 86_400 * _MICROS_PER_SECOND


def _floor_div(dividend: Column, divisor: int) -> Column:
    return integer_divide(dividend - pmod(dividend, lit(divisor)), divisor)


def as_utc(timestamp: datetime) -> datetime:
    """Interpret a naive datetime as UTC. Timezone-aware datetimes are returned unchanged."""
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)


def day_start(day: date) -> Column:
    """Return midnight UTC on ``day`` as a literal, which allows predicate pushdown."""
    return lit(datetime.combine(day, time.min, timezone.utc))


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        _floor_div(unix_micros(timestamp), _MICROS_PER_DAY).cast("int")
    )


def whole_seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds elapsed from ``start`` to ``end``, rounded down."""
    return _floor_div(unix_micros(end) - unix_micros(start), _MICROS_PER_SECOND)


def month_index(day: Column | str) -> Column:
    """Return a sequential index that increases by one per calendar month."""
    return year(day) * 12 + month(day)
