"""Raw-to-trusted transformations, using projections and filters that run in the scan stage."""

from datetime import datetime
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    current_timestamp,
    explode,
    lit,
    when,
)

from erario.functions import text
from erario.functions.dates import as_utc
from erario.functions.money import sum_in_reais, parse_cents, to_dollars, to_reais
from erario.ledgers import Ledger


def with_load_timestamp(df: DataFrame, run_time: datetime | None = None) -> DataFrame:
    """Add a constant ``loaded_at`` column set to ``run_time``, defaulting to the current time."""
    timestamp = current_timestamp() if run_time is None else lit(as_utc(run_time))
    return df.withColumn("loaded_at", timestamp)


def drop_total_lines(raw: DataFrame) -> DataFrame:
    """Drop total lines, subtotal lines and rows without an item."""
    return raw.filter(text.is_line_item(col("item")))


def split_source_label(raw: DataFrame) -> DataFrame:
    """Add ``source_id`` and ``source_name``, neither trimmed nor case-folded."""
    label = col("source_label")
    return raw.withColumns(
        {"source_id": text.source_id(label), "source_name": text.source_name(label)}
    )


def parse_amounts(raw: DataFrame) -> DataFrame:
    """Add ``usd_cents`` and ``amount_usd``, null where ``amount_text`` can't be parsed."""
    with_cents = raw.withColumn("usd_cents", parse_cents("amount_text"))
    return with_cents.withColumn("amount_usd", to_dollars(col("usd_cents")))


def convert_currency(lines: DataFrame, rate: Decimal) -> DataFrame:
    """Add ``amount``, converted from dollars to reais and rounded per line before aggregation."""
    return lines.withColumn("amount", to_reais("usd_cents", rate))


def parse_raw_lines(raw: DataFrame, rate: Decimal) -> DataFrame:
    """Add the source id, source name and amount in both currencies, without dropping rows."""
    return convert_currency(parse_amounts(split_source_label(raw)), rate)


def clean_lines(raw: DataFrame, rate: Decimal) -> DataFrame:
    """Filter raw rows to line items and parse them, preserving all raw columns."""
    return parse_raw_lines(drop_total_lines(raw), rate)


def to_trusted(raw: DataFrame, ledger: Ledger, rate: Decimal) -> DataFrame:
    """Clean a ledger's raw rows and project them to its trusted table schema."""
    return clean_lines(raw, rate).select(
        "source_id",
        "source_name",
        "item",
        col("amount").alias(ledger.measure),
        "loaded_at",
    )


def sum_lines(lines: DataFrame, rate: Decimal, *group_cols: Column | str) -> DataFrame:
    """Aggregate cleaned lines into ``line_count``, ``known_amounts`` and ``amount`` per group.

    Any operator that sums ``amount`` returns the same result on these pre-aggregated rows.
    """
    return lines.groupBy(*group_cols).agg(
        count("*").alias("line_count"),
        count("usd_cents").alias("known_amounts"),
        sum_in_reais("usd_cents", rate).alias("amount"),
    )


def filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Filter on expensive columns, such as parsed amounts, without predicate pushdown.

    Spark pushes a regular filter below the projection by inlining the expressions it references,
    so every row would be parsed twice. Exploding a conditional single-element array keeps the same
    rows and is not pushed down.
    """
    return df.withColumn("_kept", explode(when(condition, array(lit(1))))).drop("_kept")
