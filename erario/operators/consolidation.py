"""Aggregate totals per funding source and join the two ledgers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc, col, desc_nulls_last

from erario.functions.money import total, sum_or_zero
from erario.ledgers import EXPENSES, LEDGERS, REVENUES, Ledger
from erario.operators.groups import join_group_aggregates
from erario.operators.ordering import number_rows


def select_ledger(lines: DataFrame, ledger: Ledger) -> DataFrame:
    """Filter to one ledger's rows and rename ``amount`` to that ledger's measure column."""
    return lines.filter(ledger.owns_row()).withColumnRenamed("amount", ledger.measure)


def ledger_totals() -> list[Column]:
    """Return the ``total_spent`` and ``total_collected`` aggregates, each defaulting to zero."""
    return [
        sum_or_zero(ledger.only("amount")).alias(ledger.total) for ledger in LEDGERS
    ]


def expense_totals(expenses: DataFrame, within: tuple[str, ...] = ()) -> DataFrame:
    """Sum spending per source id and name."""
    by_source = expenses.groupBy(*within, "source_id", "source_name")
    return by_source.agg(total("spent").alias("total_spent"))


def revenue_totals(revenues: DataFrame, within: tuple[str, ...] = ()) -> DataFrame:
    """Sum revenue per source name, regardless of source id."""
    return revenues.groupBy(*within, "source_name").agg(
        total("collected").alias("total_collected")
    )


def join_totals(
    spent: DataFrame, collected: DataFrame, within: tuple[str, ...] = ()
) -> DataFrame:
    """Join both ledgers' totals on exact source name, since their source ids differ.

    Names that are null or appear in only one ledger are dropped. Expense ids that share a name
    each get that name's full revenue.
    """
    named_revenues = collected.filter(col("source_name").isNotNull())
    return join_group_aggregates(spent, named_revenues, [*within, "source_name"])


def consolidate(
    expenses: DataFrame, revenues: DataFrame, within: tuple[str, ...] = ()
) -> DataFrame:
    """Build the refined table from both trusted ledgers, optionally grouped by ``within``."""
    joined = join_totals(
        expense_totals(expenses, within), revenue_totals(revenues, within), within
    )
    return joined.select(
        *within, "source_id", "source_name", "total_spent", "total_collected"
    )


def consolidate_lines(lines: DataFrame, within: tuple[str, ...] = ()) -> DataFrame:
    """Apply ``consolidate`` to a single table of both ledgers' lines or their partial sums."""
    return consolidate(
        select_ledger(lines, EXPENSES), select_ledger(lines, REVENUES), within
    )


def sort_consolidated(consolidated: DataFrame) -> DataFrame:
    """Sort the refined table by descending spending and add a ``sort_order`` row number."""
    order = [
        desc_nulls_last("total_spent"),
        desc_nulls_last("total_collected"),
        asc("source_id"),
        asc("source_name"),
    ]
    return number_rows(consolidated, order, "sort_order").orderBy("sort_order")
