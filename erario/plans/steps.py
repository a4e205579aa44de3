"""Run individual cleaning and consolidation steps to trace how a value was derived."""

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from erario.functions.money import FIXED_RATE
from erario.ledgers import EXPENSES, LINE_KEY, RECORD_FIELDS, REVENUES
from erario.operators import cleaning, consolidation
from erario.operators.exports import (
    parse_export_lines,
    parse_export_records,
    parse_named_columns,
)
from erario.operators.questions import aggregate_measure_by_name
from erario.operators.rates import RATE_DATE, require_rate
from erario.plans.books import Books


def show_export_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the accepted files as Latin-1 and flag the last record of each file."""
    records = parse_export_records(Books(spark, data_dir).export_files())
    return records.select("file_id", "ledger", "line_no", *RECORD_FIELDS, "is_last")


def show_named_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records of all export files, dropping columns that have no header."""
    return parse_named_columns(Books(spark, data_dir).export_files())


def show_export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records of the accepted files, dropping each file's footer by position."""
    lines = parse_export_lines(Books(spark, data_dir).export_files())
    return lines.select("file_id", "ledger", "line_no", *RECORD_FIELDS)


def show_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw rows with total lines filtered out."""
    return cleaning.drop_total_lines(Books(spark, data_dir).raw())


def show_split_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ledger's distinct source labels with their row count and parsed id and name."""
    label_counts = (
        Books(spark, data_dir).raw().groupBy("ledger", "source_label").count()
    )
    return cleaning.split_source_label(
        label_counts.withColumnRenamed("count", "row_count")
    )


def show_converted_amounts(
    spark: SparkSession, data_dir: str, *, rate_date: date = RATE_DATE
) -> DataFrame:
    """Return each line's amount in USD and in BRL, using the stored rate for ``rate_date``."""
    rate = require_rate(Books(spark, data_dir).fx_responses(), rate_date)
    return (
        Books(spark, data_dir, rate).lines().select(*LINE_KEY, "amount_usd", "amount")
    )


def show_expense_totals(
    spark: SparkSession, data_dir: str, *, rate: Decimal = FIXED_RATE
) -> DataFrame:
    """Return total spending per source id and name, before the join with revenue."""
    return consolidation.expense_totals(Books(spark, data_dir, rate).trusted(EXPENSES))


def show_revenue_totals(
    spark: SparkSession, data_dir: str, *, rate: Decimal = FIXED_RATE
) -> DataFrame:
    """Return total revenue per source name, before the join with spending."""
    return consolidation.revenue_totals(Books(spark, data_dir, rate).trusted(REVENUES))


def show_sorted_consolidated(
    spark: SparkSession, data_dir: str, *, rate: Decimal = FIXED_RATE
) -> DataFrame:
    """Return the refined table sorted by spending, then revenue, in descending order."""
    return consolidation.sort_consolidated(Books(spark, data_dir, rate).consolidated())


def show_ranking_inputs(
    spark: SparkSession,
    data_dir: str,
    *,
    measure: str = "total_spent",
    rate: Decimal = FIXED_RATE
) -> DataFrame:
    """Return each consolidated name's display value and ranking sum for a top-five report."""
    return aggregate_measure_by_name(
        Books(spark, data_dir, rate).consolidated(), measure
    )
