"""Approximate aggregations with error bounds, for when exact results need a costly shuffle."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from erario.functions.money import FIXED_RATE
from erario.operators import sketches
from erario.plans.books import Books


def approx_amount_quartiles(
    spark: SparkSession,
    data_dir: str,
    *,
    rank_error: float = 0.002,
    rate: Decimal = FIXED_RATE
) -> DataFrame:
    """Estimate the quartiles and the 99th percentile of line amounts for every source name."""
    return sketches.estimate_amount_quantiles(
        Books(spark, data_dir, rate).lines(), rank_error
    )


def approx_distinct_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct item and source name counts in current lines by month, year and overall."""
    books = Books(spark, data_dir)
    return sketches.estimate_distinct_counts_by_period(books.lines(), books.loads())


def approx_frequent_items(
    spark: SparkSession, data_dir: str, *, support: float = 0.002, error: float = 0.001
) -> DataFrame:
    """Estimate which items have a relative frequency of at least ``support`` in each ledger."""
    return sketches.estimate_frequent_items(
        Books(spark, data_dir).lines(), support, error
    )
