"""Jobs that measure how the choice of exchange rate affects totals."""

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, broadcast, col, inline, lit, struct

from erario.functions.money import FIXED_RATE, RATE_TYPE, sum_in_reais, difference
from erario.functions.quotes import PRICE_FIELDS
from erario.operators import rates
from erario.operators.consolidation import consolidate_lines
from erario.plans.books import Books


def fx_daily_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily rates, forward-filled over weekends, holidays and failed requests."""
    return rates.forward_fill_rates(
        rates.get_daily_rates(Books(spark, data_dir).fx_responses())
    )


def convert_at_month_end_rate(
    spark: SparkSession, data_dir: str, *, rate: Decimal = FIXED_RATE
) -> DataFrame:
    """Compare totals of current lines converted at month-end rates and at the fixed ``rate``."""
    books = Books(spark, data_dir, rate)
    # Safe to broadcast: one row per calendar month, regardless of the number of lines.
    month_end_rates = broadcast(
        rates.get_month_end_rates(
            books.loads(), rates.get_daily_rates(books.fx_responses())
        )
    )
    return (
        books.current_lines()
        .join(month_end_rates, "fiscal_month")
        .groupBy("ledger", "fiscal_month", "source_name", "rate")
        .agg(
            sum_in_reais("usd_cents", "rate").alias("at_month_rate"),
            sum_in_reais("usd_cents", rate).alias("at_fixed_rate"),
        )
        .withColumn("fx_effect", difference("at_month_rate", "at_fixed_rate"))
    )


def fx_quote_sensitivity(
    spark: SparkSession, data_dir: str, *, rate_date: date = rates.RATE_DATE
) -> DataFrame:
    """Compute consolidated totals at the day's bid, ask, high and low, skipping invalid rates.

    Rounding is applied per line, so totals can't be rescaled. Lines are converted at all rates in
    a single scan.
    """
    books = Books(spark, data_dir)
    prices = rates.get_prices_for_date(books.fx_responses(), rate_date)
    total_exprs = [
        struct(
            lit(basis).alias("basis"),
            lit(prices.get(basis)).cast(RATE_TYPE).alias("rate"),
            sum_in_reais("usd_cents", prices.get(basis, Decimal(1))).alias("amount"),
        )
        for basis in PRICE_FIELDS
    ]
    source_totals = (
        books.lines()
        .groupBy("ledger", "source_id", "source_name")
        .agg(array(*total_exprs).alias("totals"))
        .select("ledger", "source_id", "source_name", inline("totals"))
        .filter(col("rate").isNotNull())
    )
    return consolidate_lines(source_totals, within=("basis", "rate"))
