"""Reconcile subtotals against the line items they cover."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, when

from erario.functions.money import sum_in_dollars, parse_cents, to_dollars, sum_or_zero
from erario.functions.text import SUBTOTAL_MARKER, is_line_item
from erario.ledgers import LINE_KEY, LOAD_KEY
from erario.operators.key_filters import KeyFilter
from erario.operators.repeats import PAGE_LINES, deduplicate_lines

_SECTION_KEY = ["load_id", "ledger", "source_label"]


def compare_subtotals(raw: DataFrame, page_lines: int = PAGE_LINES) -> DataFrame:
    """Return each subtotal with the count and sum of its line items, and whether it balances.

    A subtotal covers the line items with the same load and source label since that label's
    previous subtotal. Duplicate rows are counted once.
    """
    rows = deduplicate_lines(
        _filter_sections_with_subtotals(raw), page_lines, gather_pages=True
    )
    partial_sums = _assign_subtotals_across_pages(_assign_subtotals_within_pages(rows))
    return (
        partial_sums.groupBy(*_SECTION_KEY, "inner_closer", "closer")
        .agg(
            F.max("stated_usd").alias("stated_usd"),
            F.sum("covered_lines").alias("covered_lines"),
            sum_or_zero("lines_usd").alias("lines_usd"),
        )
        .filter(col("closer").isNotNull())
        .select(
            *LOAD_KEY,
            col("closer").alias("line_no"),
            "stated_usd",
            "covered_lines",
            "lines_usd",
            (col("stated_usd") == col("lines_usd")).alias("balanced"),
        )
    )


def _filter_sections_with_subtotals(raw: DataFrame) -> DataFrame:
    """Return subtotals and line items from the few sections that contain a subtotal."""
    item = col("item")
    is_subtotal = item.startswith(SUBTOTAL_MARKER)
    # False positives are harmless: lines in those sections are never assigned a subtotal.
    section_filter = KeyFilter.of(raw.filter(is_subtotal), _SECTION_KEY).stored()
    rows, _ = section_filter.split(raw.filter(is_subtotal | is_line_item(item)))
    cents = parse_cents("amount_text").alias("cents")
    return rows.select(
        *LINE_KEY, "source_label", is_subtotal.alias("is_subtotal"), cents
    )


def _assign_subtotals_within_pages(rows: DataFrame) -> DataFrame:
    """Sum each page's lines by ``closer``, the line number of the page's next subtotal, if any."""
    is_subtotal = col("is_subtotal")
    cents = col("cents")
    lookahead = Window.partitionBy(*_SECTION_KEY, "page").orderBy(desc("line_no"))
    return (
        rows.withColumn(
            "closer", F.min(when(is_subtotal, col("line_no"))).over(lookahead)
        )
        .withColumn("line_cents", when(~is_subtotal, cents))
        .groupBy(*_SECTION_KEY, "page", "closer")
        .agg(
            to_dollars(F.max(when(is_subtotal, cents))).alias("stated_usd"),
            count_if(~is_subtotal).alias("covered_lines"),
            sum_in_dollars("line_cents").alias("lines_usd"),
        )
    )


def _assign_subtotals_across_pages(partial_sums: DataFrame) -> DataFrame:
    """Assign each page's unmatched trailing lines to the next subtotal on a later page.

    Only a page's first subtotal and trailing sum share the section's window partition, so it holds
    at most two rows per page. Every other subtotal (``inner_closer``) gets its own partition.
    """
    subtotal_no = col("closer")
    first_on_page = F.min(subtotal_no).over(Window.partitionBy(*_SECTION_KEY, "page"))
    lookahead = Window.partitionBy(*_SECTION_KEY, "inner_closer").orderBy(
        desc("page"), subtotal_no.desc_nulls_first()
    )
    return partial_sums.withColumn(
        "inner_closer", when(subtotal_no > first_on_page, subtotal_no)
    ).withColumn("closer", F.min(subtotal_no).over(lookahead))
