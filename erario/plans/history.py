"""Ledger history jobs: restatements, source renames and point-in-time totals."""

from collections.abc import Sequence
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode

from erario.functions.money import FIXED_RATE
from erario.ledgers import EXPENSES
from erario.operators.cleaning import sum_lines
from erario.operators.consolidation import ledger_totals
from erario.operators.periods import name_versions
from erario.operators.restatements import (
    diff_load_versions,
    filter_lines_as_of,
    split_amounts_by_status,
)
from erario.plans.books import Books
from erario.sources.warehouse import Table, Warehouse

NAME_HISTORY = Table(
    "refined",
    "source_name_history",
    "The name that each funding-source id carried, from one fiscal month up to another.",
    "source_id string, version_no int, source_name string, valid_from date, valid_to date",
)

HALF_YEAR_CUTOFFS = (
    date(2022, 1, 1),
    date(2022, 7, 1),
    date(2023, 1, 1),
    date(2023, 7, 1),
    date(2024, 1, 1),
)


def restatement_changes(
    spark: SparkSession, data_dir: str, *, rate: Decimal = FIXED_RATE
) -> DataFrame:
    """Return what each restated export added, removed or changed, by source and item."""
    views = Books(spark, data_dir, rate)
    return diff_load_versions(views.lines(), views.loads())


def source_name_history(
    spark: SparkSession, data_dir: str, *, output_root: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 history of each source id's most frequent name on expense lines.

    A version is valid from its first month (inclusive) to the next version's (exclusive).
    """
    lines = Books(spark, data_dir).current_lines(EXPENSES)
    return Warehouse(spark, output_root).replace(NAME_HISTORY, name_versions(lines))


def source_totals_as_known(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoffs: Sequence[date] = HALF_YEAR_CUTOFFS,
    rate: Decimal = FIXED_RATE,
) -> DataFrame:
    """Compute point-in-time totals per source name as of the start of each cutoff day.

    Later exports and restatements never change a cutoff's rows. All cutoffs share one scan.
    """
    views = Books(spark, data_dir, rate)
    as_of_lines = filter_lines_as_of(views.lines(), views.loads(), cutoffs)
    return (
        sum_lines(as_of_lines, rate, "ledger", "source_name", "cutoffs")
        .withColumn("cutoff", explode("cutoffs"))
        .groupBy("cutoff", "source_name")
        .agg(*ledger_totals())
    )


def source_overstatement(
    spark: SparkSession, data_dir: str, *, rate: Decimal = FIXED_RATE
) -> DataFrame:
    """Split each source name's total into its current amount and a full load's overstatement.

    The refined table sums every raw row. This job splits that ``amount`` into duplicates from
    retried loads (``repeated``) and the remaining lines of ``superseded``, ``unlogged`` and
    current loads.
    """
    views = Books(spark, data_dir, rate)
    return split_amounts_by_status(views.lines(), views.loads(), rate)
