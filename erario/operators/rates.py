"""Exchange rates parsed from stored rate API responses."""

from collections.abc import Callable
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    date_sub,
    datediff,
    explode,
    last,
    last_day,
    lead,
    lit,
    sequence,
    struct,
    when,
)

from erario.functions.money import validate_rate
from erario.functions.quotes import PRICE_FIELDS, parse_last_quote, price_as_rate
from erario.operators.cleaning import filter_without_pushdown

# Ledgers are recorded in USD and reported in BRL, converted at the closing bid on this date.
LEDGER_PAIR = "USD-BRL"
RATE_DATE = date(2022, 6, 22)


class MissingRateError(LookupError):
    """Raised when no valid response provides the exchange rate a job requires."""


def parse_responses(responses_df: DataFrame) -> DataFrame:
    """Add the prices from each response's last quote, and a ``reason`` for invalid responses."""
    parsed_df = responses_df.withColumn("_quote", parse_last_quote(col("body")))
    prices_df = parsed_df.withColumns(
        {name: price_as_rate(col("_quote")[name]) for name in PRICE_FIELDS}
    )
    reason = (
        when(col("http_status").isNull(), "no_answer")
        .when(col("http_status") != 200, "http_error")
        .when(col("_quote").isNull(), "no_quote")
        .when(col("bid").isNull(), "bad_bid")
    )
    return prices_df.withColumn("reason", reason).drop("_quote")


def get_unusable_responses(responses_df: DataFrame) -> DataFrame:
    """Return the responses with no valid rate, along with the failure reason."""
    return filter_without_pushdown(
        parse_responses(responses_df), col("reason").isNotNull()
    )


def get_daily_quotes(responses_df: DataFrame) -> DataFrame:
    """Return the id and prices of the most recently fetched valid response per pair and date."""
    valid_df = filter_without_pushdown(
        parse_responses(responses_df), col("reason").isNull()
    )
    return (
        valid_df.groupBy("pair", "quote_date")
        .agg(F.max(struct("fetched_at", "response_id", *PRICE_FIELDS)).alias("latest"))
        .select("pair", "quote_date", "latest.*")
    )


def get_daily_rates(responses_df: DataFrame) -> DataFrame:
    """Return one rate for each currency pair and date with a valid response."""
    return get_daily_quotes(responses_df).select(
        "pair", "quote_date", col("bid").alias("rate"), "response_id"
    )


def get_prices_for_date(
    responses_df: DataFrame, quote_date: date, pair: str = LEDGER_PAIR
) -> dict[str, Decimal]:
    """Return a pair's valid prices on a date, keyed by field name. Empty if there is no rate."""
    filtered_df = responses_df.filter(
        (col("pair") == pair) & (col("quote_date") == quote_date)
    )
    quotes = get_daily_quotes(filtered_df).collect()
    return {
        name: quote[name]
        for quote in quotes
        for name in PRICE_FIELDS
        if quote[name] is not None
    }


def require_rate(
    responses_df: DataFrame, quote_date: date, pair: str = LEDGER_PAIR
) -> Decimal:
    """Return a pair's rate on a date, or raise. Jobs call this first to fail before any write."""
    prices = get_prices_for_date(responses_df, quote_date, pair)
    if not prices:
        raise MissingRateError(f"no usable {pair} rate for {quote_date}")
    return prices["bid"]


def resolve_rate(
    override: Decimal | None, load_responses: Callable[[], DataFrame], quote_date: date
) -> Decimal:
    """Return the validated ``override``, loading the stored rate only if none is provided."""
    return (
        require_rate(load_responses(), quote_date)
        if override is None
        else validate_rate(override)
    )


def forward_fill_rates(rates_df: DataFrame) -> DataFrame:
    """Forward-fill rates for every day between each pair's first and last quote date."""
    next_quote_date = lead("quote_date").over(
        Window.partitionBy("pair").orderBy("quote_date")
    )
    fill_end_date = coalesce(date_sub(next_quote_date, 1), "quote_date")
    return (
        rates_df.withColumn("_last_day", fill_end_date)
        .withColumn("calendar_date", explode(sequence("quote_date", "_last_day")))
        .select(
            "pair",
            "calendar_date",
            "quote_date",
            "rate",
            datediff("calendar_date", "quote_date").alias("age_days"),
        )
    )


def get_month_end_rates(
    months_df: DataFrame, rates_df: DataFrame, pair: str = LEDGER_PAIR
) -> DataFrame:
    """Return the pair's latest rate on or before the end of each distinct ``fiscal_month``.

    The as-of join unions month ends and quote dates into a single window partition, which stays
    small because its size is bounded by the number of calendar days.
    """
    pair_rates_df = rates_df.filter(col("pair") == pair).select(
        "pair", col("quote_date").alias("day"), "rate"
    )
    month_ends_df = (
        months_df.select("fiscal_month")
        .distinct()
        .withColumns({"pair": lit(pair), "day": last_day("fiscal_month")})
    )
    as_of_window = Window.partitionBy("pair").orderBy(
        "day", asc_nulls_first("fiscal_month")
    )
    return (
        pair_rates_df.unionByName(month_ends_df, allowMissingColumns=True)
        .select(
            "fiscal_month",
            last("rate", ignorenulls=True).over(as_of_window).alias("rate"),
        )
        .filter(col("fiscal_month").isNotNull())
    )
