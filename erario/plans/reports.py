"""Reports for the eight budget questions, plus funding source and item reports across all loads.

The six top-five reports cover source names present in both ledgers. They rank each name by the
sum of its consolidated rows, include ties, and also show the value of a single row.
"""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc, bool_and, col, lit, when

from erario.functions.money import FIXED_RATE, TOTAL, total
from erario.ledgers import EXPENSES, REVENUES, Ledger
from erario.operators import questions
from erario.operators.cleaning import sum_lines
from erario.operators.consolidation import consolidate, ledger_totals
from erario.operators.groups import join_group_aggregates
from erario.operators.identities import name_presence
from erario.operators.ordering import dense_ranks, running_totals, top_ranks
from erario.operators.questions import (
    TOP_COUNT,
    get_top_ranked_sources,
    with_gross_margin,
)
from erario.plans.books import Books
from erario.sources.scratch import materialize
from erario.sources.warehouse import Table, Warehouse

REPORT_PACK = Table(
    "reports",
    "budget_questions",
    "The answers to the eight budget questions, from one state of the ledgers.",
    "question int, source_name string, amount decimal(30,2), place bigint",
    partition_by="question",
    key=("question", "source_name"),
)


def top_sources_collected(
    spark: SparkSession,
    data_dir: str,
    *,
    count: int = TOP_COUNT,
    rate: Decimal = FIXED_RATE,
) -> DataFrame:
    """Return the funding sources with the highest revenue (question 1)."""
    consolidated = Books(spark, data_dir, rate).consolidated()
    return get_top_ranked_sources(consolidated, questions.MOST_COLLECTED, count)


def top_sources_spent(
    spark: SparkSession,
    data_dir: str,
    *,
    count: int = TOP_COUNT,
    rate: Decimal = FIXED_RATE,
) -> DataFrame:
    """Return the funding sources with the highest spending (question 2)."""
    consolidated = Books(spark, data_dir, rate).consolidated()
    return get_top_ranked_sources(consolidated, questions.MOST_SPENT, count)


def best_margin_sources(
    spark: SparkSession,
    data_dir: str,
    *,
    count: int = TOP_COUNT,
    rate: Decimal = FIXED_RATE,
) -> DataFrame:
    """Return the funding sources with the highest gross margin (question 3)."""
    consolidated = Books(spark, data_dir, rate).consolidated()
    return get_top_ranked_sources(consolidated, questions.BEST_MARGIN, count)


def bottom_sources_collected(
    spark: SparkSession,
    data_dir: str,
    *,
    count: int = TOP_COUNT,
    rate: Decimal = FIXED_RATE,
) -> DataFrame:
    """Return the funding sources with the lowest revenue (question 4)."""
    consolidated = Books(spark, data_dir, rate).consolidated()
    return get_top_ranked_sources(consolidated, questions.LEAST_COLLECTED, count)


def bottom_sources_spent(
    spark: SparkSession,
    data_dir: str,
    *,
    count: int = TOP_COUNT,
    rate: Decimal = FIXED_RATE,
) -> DataFrame:
    """Return the funding sources with the lowest spending (question 5)."""
    consolidated = Books(spark, data_dir, rate).consolidated()
    return get_top_ranked_sources(consolidated, questions.LEAST_SPENT, count)


def worst_margin_sources(
    spark: SparkSession,
    data_dir: str,
    *,
    count: int = TOP_COUNT,
    rate: Decimal = FIXED_RATE,
) -> DataFrame:
    """Return the funding sources with the lowest gross margin (question 6)."""
    consolidated = Books(spark, data_dir, rate).consolidated()
    return get_top_ranked_sources(consolidated, questions.WORST_MARGIN, count)


def _build_mean_report(books: Books, ledger: Ledger) -> DataFrame:
    means = questions.rank_mean_line_amounts(
        books.sums("source_name", ledger=ledger)
    ).orderBy("place")
    return means.select(
        "source_name",
        col("amount").alias(f"avg_{ledger.measure}"),
        col("place").alias("sort_order"),
    )


def avg_collected_per_source(
    spark: SparkSession, data_dir: str, *, rate: Decimal = FIXED_RATE
) -> DataFrame:
    """Return the mean revenue line amount per source name, highest first (question 7)."""
    return _build_mean_report(Books(spark, data_dir, rate), REVENUES)


def avg_spent_per_source(
    spark: SparkSession, data_dir: str, *, rate: Decimal = FIXED_RATE
) -> DataFrame:
    """Return the mean expense line amount per source name, highest first (question 8)."""
    return _build_mean_report(Books(spark, data_dir, rate), EXPENSES)


def publish_report_pack(
    spark: SparkSession,
    data_dir: str,
    *,
    output_root: str | None = None,
    rate: Decimal = FIXED_RATE,
) -> DataFrame:
    """Compute all eight reports in one scan of the raw tables and publish them atomically.

    The output is partitioned by question. Readers see the previous version until the write commits.
    """
    sums = Books(spark, data_dir, rate).sums("source_id", "source_name")
    return Warehouse(spark, output_root).replace(
        REPORT_PACK, questions.answer_all_questions(sums)
    )


def source_drilldown(
    spark: SparkSession,
    data_dir: str,
    *,
    source_id: str = "001",
    rate: Decimal = FIXED_RATE,
) -> DataFrame:
    """Return the consolidated rows for ``source_id``, using an exact string match."""
    views = Books(spark, data_dir, rate)
    # The label predicate is redundant, but unlike the id predicate it is pushed down to the scan.
    expenses = views.lines(EXPENSES).filter(
        col("source_label").startswith(source_id) & (col("source_id") == source_id)
    )
    expense_totals = materialize(sum_lines(expenses, rate, "source_id", "source_name"))
    revenues = join_group_aggregates(
        views.lines(REVENUES), expense_totals, ["source_name"], "left_semi"
    )
    revenue_totals = sum_lines(revenues, rate, "source_name")
    return consolidate(
        expense_totals.withColumnRenamed("amount", "spent"),
        revenue_totals.withColumnRenamed("amount", "collected"),
    )


def source_gross_margin(
    spark: SparkSession, data_dir: str, *, rate: Decimal = FIXED_RATE
) -> DataFrame:
    """Return each consolidated source with its gross margin and a deficit flag."""
    margins = with_gross_margin(Books(spark, data_dir, rate).consolidated())
    return margins.withColumn("in_deficit", col("gross_margin") < 0)


def rank_all_sources(
    spark: SparkSession, data_dir: str, *, rate: Decimal = FIXED_RATE
) -> DataFrame:
    """Rank every consolidated source name by revenue, by spending and by margin, highest first."""
    measures = {
        "collected": "total_collected",
        "spent": "total_spent",
        "margin": "gross_margin",
    }
    totals_by_name = (
        with_gross_margin(Books(spark, data_dir, rate).consolidated())
        .groupBy("source_name")
        .agg(*[total(column).alias(f"{name}_sum") for name, column in measures.items()])
    )
    return dense_ranks(
        totals_by_name, {f"{name}_rank": f"{name}_sum" for name in measures}
    )


def consolidate_all_sources(
    spark: SparkSession, data_dir: str, *, rate: Decimal = FIXED_RATE
) -> DataFrame:
    """Aggregate both ledgers by source name, keeping unmatched names and counting revenue once.

    Unlike the refined table, the result reconciles with the full ledger totals.
    """
    presence = (
        when(bool_and(EXPENSES.owns_row()), "expenses_only")
        .when(bool_and(REVENUES.owns_row()), "revenues_only")
        .otherwise("both")
    )
    grouped = Books(spark, data_dir, rate).sums("source_name").groupBy("source_name")
    return with_gross_margin(grouped.agg(presence.alias("presence"), *ledger_totals()))


def source_item_statement(
    spark: SparkSession, data_dir: str, *, rate: Decimal = FIXED_RATE
) -> DataFrame:
    """Break down each consolidated source name's totals by expense and revenue item."""
    sums = Books(spark, data_dir, rate).sums("source_name", "item")
    items = materialize(
        sums.select("source_name", "ledger", "item", "line_count", "amount")
    )
    matched_names = name_presence(items).filter(col("in_expenses") & col("in_revenues"))
    return items.join(materialize(matched_names), "source_name", "left_semi")


def top_items_per_source(
    spark: SparkSession,
    data_dir: str,
    *,
    count: int = TOP_COUNT,
    rate: Decimal = FIXED_RATE,
) -> DataFrame:
    """Return the largest expense and revenue items per source name, including ties."""
    sums = Books(spark, data_dir, rate).sums("source_name", "item")
    named_source_sums = sums.filter(col("source_name").isNotNull())
    items = named_source_sums.select("ledger", "source_name", "item", "amount")
    return top_ranks(
        items, "amount", count, "item_rank", within=["ledger", "source_name"]
    )


def expense_item_pareto(
    spark: SparkSession,
    data_dir: str,
    *,
    major_share: Decimal = Decimal("0.8"),
    rate: Decimal = FIXED_RATE,
) -> DataFrame:
    """Sort expense items by spending and flag the top items that account for ``major_share``.

    An item is major if the cumulative share of the preceding items is below that threshold. Items
    without positive net spending are excluded.
    """
    spent = col("spent")
    running_spent = col("running_spent").cast(TOTAL)
    sums = Books(spark, data_dir, rate).sums("item", ledger=EXPENSES)
    items = materialize(
        sums.select("item", col("amount").alias("spent")).filter(spent > 0)
    )
    grand_total = lit(items.agg(total(spent)).first()[0]).cast(TOTAL)
    ranked_items = running_totals(
        items,
        [spent.desc(), asc("item")],
        {"sort_order": lit(1), "running_spent": spent},
    )
    return ranked_items.withColumns(
        {
            "running_spent": running_spent,
            "running_share": running_spent.cast("double") / grand_total.cast("double"),
            "is_major": running_spent - spent < grand_total * lit(major_share),
        }
    ).orderBy("sort_order")
