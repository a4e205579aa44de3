"""Reports by unit and period, based only on the latest export per unit, ledger and month."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    grouping,
    lit,
    struct,
    when,
)

from erario.functions.money import FIXED_RATE, zero_if_null, total
from erario.ledgers import EXPENSES, LEDGERS, REVENUES
from erario.operators import periods
from erario.operators.consolidation import consolidate, ledger_totals, select_ledger
from erario.operators.graphs import sum_over_descendants
from erario.operators.ordering import dense_ranks
from erario.operators.questions import with_gross_margin
from erario.plans.books import Books

# Grouping columns for each reporting grain.
GRAINS = {
    "all": [],
    "year": ["fiscal_year"],
    "kind": ["fiscal_year", "unit_kind"],
    "unit": ["fiscal_year", "unit_kind", "unit_id"],
    "source": ["fiscal_year", "source_name"],
}

_TOTALS = [ledger.total for ledger in LEDGERS]


def consolidate_per_budget(
    spark: SparkSession, data_dir: str, *, rate: Decimal = FIXED_RATE
) -> DataFrame:
    """Consolidate and rank funding sources within each unit's yearly budget."""
    budget_key = ("unit_id", "fiscal_year")
    rank_columns = {
        "collected_rank": "total_collected",
        "spent_rank": "total_spent",
        "margin_rank": "gross_margin",
    }
    views = Books(spark, data_dir, rate)
    spent = views.current_sums(*budget_key, "source_id", "source_name", ledger=EXPENSES)
    collected = views.current_sums(*budget_key, "source_name", ledger=REVENUES)
    consolidated = consolidate(
        select_ledger(spent, EXPENSES), select_ledger(collected, REVENUES), budget_key
    )
    ranked = dense_ranks(with_gross_margin(consolidated), rank_columns, budget_key)
    return ranked.withColumns({name: col(name).cast("int") for name in rank_columns})


def monthly_source_balance(
    spark: SparkSession, data_dir: str, *, rate: Decimal = FIXED_RATE
) -> DataFrame:
    """Compute monthly spending, revenue and year-to-date margin per source name."""
    sums = Books(spark, data_dir, rate).current_sums("source_name", "fiscal_month")
    return periods.monthly_balance(sums)


def source_year_over_year(
    spark: SparkSession, data_dir: str, *, rate: Decimal = FIXED_RATE
) -> DataFrame:
    """Compare totals per source name year over year, including new and ended sources."""
    sums = Books(spark, data_dir, rate).current_sums("source_name", "fiscal_year")
    return periods.year_over_year(sums)


def deficit_streaks(
    spark: SparkSession,
    data_dir: str,
    *,
    min_months: int = 3,
    rate: Decimal = FIXED_RATE
) -> DataFrame:
    """Find units that ran a deficit for at least ``min_months`` consecutive months."""
    return periods.find_deficit_streaks(
        Books(spark, data_dir, rate).report_sums(), min_months
    )


def revenue_concentration(
    spark: SparkSession, data_dir: str, *, rate: Decimal = FIXED_RATE
) -> DataFrame:
    """Measure the concentration of each unit's yearly revenue across funding sources.

    ``concentration`` is the Herfindahl-Hirschman index (sum of squared shares): 1 for a single
    source, 1/n for n equal sources. Only named sources with positive net revenue are included.
    """
    amount = col("amount")
    collected = F.sum(amount).cast("double")
    sums = Books(spark, data_dir, rate).current_sums(
        "unit_id", "fiscal_year", "source_name", ledger=REVENUES
    )
    return (
        sums.filter(col("source_name").isNotNull() & (amount > 0))
        .groupBy("unit_id", "fiscal_year")
        .agg(
            count("*").alias("source_count"),
            total(amount).alias("total_collected"),
            F.min(struct(-amount, "source_name"))["source_name"].alias("main_source"),
            (F.max(amount).cast("double") / collected).alias("main_share"),
            (F.sum(F.pow(amount, 2)) / F.pow(collected, 2)).alias("concentration"),
        )
    )


def budget_rollup(
    spark: SparkSession, data_dir: str, *, rate: Decimal = FIXED_RATE
) -> DataFrame:
    """Roll up both ledgers overall, by year, and within each year by unit kind, unit and source.

    ``grain`` identifies each row's grouping set, which distinguishes a null kind or name in the
    data from a rolled-up column.
    """
    views = Books(spark, data_dir, rate)
    dimensions = ["fiscal_year", "unit_kind", "unit_id", "source_name"]
    # A shuffle join keeps the base aggregation and the grouping sets in separate tasks' memory.
    unit_kinds = views.units().select("unit_id", "unit_kind").hint("shuffle_hash")
    base_sums = (
        views.current_sums("fiscal_year", "unit_id", "source_name")
        .join(unit_kinds, "unit_id", "left")
        .withColumn("counted_unit", col("unit_id"))
    )
    grouping_flags = array(*[grouping(column) == 1 for column in dimensions])
    grain = coalesce(
        *[
            when(
                grouping_flags == lit([column not in keys for column in dimensions]),
                name,
            )
            for name, keys in GRAINS.items()
        ]
    )
    return (
        base_sums.groupingSets(list(GRAINS.values()), *dimensions)
        .agg(
            grain.alias("grain"),
            *ledger_totals(),
            count_distinct("counted_unit").alias("unit_count"),
        )
        .filter(col("unit_count") > 0)
        .select("grain", *dimensions, *_TOTALS, "unit_count")
    )


def rollup_unit_hierarchy(
    spark: SparkSession, data_dir: str, *, rate: Decimal = FIXED_RATE
) -> DataFrame:
    """Roll up both ledgers for each unit, including all of its descendants."""
    views = Books(spark, data_dir, rate)
    unit_totals = views.report_sums().groupBy("unit_id").agg(*ledger_totals())
    zero_filled_totals = {name: zero_if_null(name) for name in _TOTALS}
    units = (
        views.units()
        .join(unit_totals, "unit_id", "left")
        .withColumns({"covered_units": lit(1).cast("bigint"), **zero_filled_totals})
    )
    sums = sum_over_descendants(
        units, "unit_id", "parent_id", ["covered_units", *_TOTALS]
    )
    return sums.withColumns(zero_filled_totals)
