"""Audit analytics: outlier detection, monetary unit sampling and Benford's law tests."""

import math
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    col,
    count_if,
    lit,
    substring,
    transform,
    zip_with,
)

from erario.functions.money import (
    sum_in_reais,
    integer_divide,
    to_cents,
    to_reais,
    total,
)
from erario.ledgers import LINE_KEY
from erario.operators.cleaning import filter_without_pushdown
from erario.operators.ordering import running_totals
from erario.operators.quantiles import BucketedValues, lower_median
from erario.operators.repeats import (
    PAGE_KEY,
    PAGE_LINES,
    get_page_number,
    deduplicate_lines,
)
from erario.sources.scratch import materialize


def _select_payments(lines: DataFrame, rate: Decimal, *columns: str) -> DataFrame:
    """Select the key, ``columns`` and ``usd_cents`` of lines worth at least one cent in reais."""
    min_cents = math.ceil(Decimal("0.5") / rate)
    projected = lines.select(*LINE_KEY, *columns, "usd_cents")
    return filter_without_pushdown(projected, col("usd_cents") >= min_cents)


def outliers_by_item(
    lines: DataFrame, rate: Decimal, min_peers: int, factor: Decimal
) -> DataFrame:
    """Return payments above ``factor`` times the exact median for their item.

    Only items with at least ``min_peers`` payments after deduplication are considered. Currency
    conversion preserves ordering, so medians are computed on USD cents.
    """
    payments = materialize(deduplicate_lines(_select_payments(lines, rate, "item")))
    amounts = BucketedValues(payments, ["item"], "usd_cents", resolution=4)
    histogram = (
        amounts.histogram()
        .withColumn("peers", F.sum("band_count").over(Window.partitionBy("item")))
        .filter(col("peers") >= min_peers)
    )
    medians = amounts.values_at({"median": lower_median}, histogram).select(
        "item",
        to_reais("median", rate).alias("median_spent"),
        col("value_count").alias("peer_count"),
    )
    return (
        payments.withColumn("spent", to_reais("usd_cents", rate))
        .join(materialize(medians), "item")
        .filter(col("spent") > col("median_spent") * lit(factor))
        .select("load_id", "line_no", "item", "spent", "median_spent", "peer_count")
    )


def monetary_unit_sample(
    lines: DataFrame, rate: Decimal, sample_size: int, page_lines: int = PAGE_LINES
) -> DataFrame:
    """Sample payments at ``sample_size`` evenly spaced points on the running total.

    Payments are deduplicated and ordered by load and line number; ``hits`` counts the points that
    fall within each one. Running totals are computed over page sums first, then per line only on
    pages that contain a sampling point.
    """
    if sample_size < 1:
        raise ValueError("the sample needs at least one point")
    pages = materialize(
        deduplicate_lines(_select_payments(lines, rate), page_lines)
        .groupBy(*PAGE_KEY)
        .agg(sum_in_reais("usd_cents", rate).alias("page_sum"))
    )
    total_cents = to_cents(lit(pages.agg(total("page_sum")).first()[0]))

    def count_points_up_to(amount: Column) -> Column:
        # Point k lies at (2k - 1) * T / 2n, so floor((2n * x + T) / 2T) points lie at or below x.
        return integer_divide(
            to_cents(amount) * (2 * sample_size) + total_cents, 2 * total_cents
        )

    def count_hits(start: Column, end: Column) -> Column:
        return (count_points_up_to(end) - count_points_up_to(start)).cast("int")

    sampled_pages = materialize(
        running_totals(pages, PAGE_KEY, {"page_end": col("page_sum")})
        .withColumn("page_start", col("page_end") - col("page_sum"))
        .filter(count_hits(col("page_start"), col("page_end")) > 0)
        .select(*PAGE_KEY, "page_start")
    )
    # At most `sample_size` loads are sampled. An IN filter lets the second scan skip most data.
    load_ids = ",".join(
        str(load_id) for (load_id,) in sampled_pages.select("load_id").collect()
    )
    candidate_lines = (
        lines.filter(f"load_id IN ({load_ids or 'NULL'})")
        .withColumn("page", get_page_number(page_lines))
        .join(sampled_pages, PAGE_KEY)
    )
    payments = _select_payments(
        candidate_lines, rate, "page_start", "source_name", "item"
    )
    page_running_total = F.sum("spent").over(
        Window.partitionBy(*PAGE_KEY).orderBy("line_no")
    )
    return (
        deduplicate_lines(payments, page_lines, gather_pages=True)
        .withColumn("spent", to_reais("usd_cents", rate))
        .withColumn("line_end", col("page_start") + page_running_total)
        .withColumn("hits", count_hits(col("line_end") - col("spent"), col("line_end")))
        .filter(col("hits") > 0)
        .select("load_id", "line_no", "source_name", "item", "spent", "hits")
    )


def first_digit_test(
    lines: DataFrame, group_cols: Sequence[str], cents_col: str
) -> DataFrame:
    """Compare the first digits of each group's non-zero amounts against Benford's law.

    Returns Pearson's ``chi_square``, the ``mean_deviation`` of the nine digit proportions, and the
    digit that most exceeds its expected proportion.
    """
    first_digit = substring(F.abs(cents_col).cast("string"), 1, 1).cast("int")
    counts = array(*[count_if(col("digit") == digit) for digit in range(1, 10)])
    expected = lit([math.log10(1 + 1 / digit) for digit in range(1, 10)])
    line_count = col("line_count")

    def sum_array(terms: Column) -> Column:
        return aggregate(terms, lit(0.0), lambda acc, term: acc + term)

    return (
        lines.withColumn("digit", first_digit)
        .groupBy(*group_cols)
        .agg(count_if(col("digit") > 0).alias("line_count"), counts.alias("counts"))
        .filter(line_count > 0)
        .withColumn(
            "gaps",
            zip_with("counts", expected, lambda count, prob: count / line_count - prob),
        )
        .withColumn(
            "terms", zip_with("gaps", expected, lambda diff, prob: diff * diff / prob)
        )
        .select(
            *group_cols,
            line_count,
            (line_count * sum_array(col("terms"))).alias("chi_square"),
            (sum_array(transform("gaps", F.abs)) / 9).alias("mean_deviation"),
            array_position("gaps", array_max("gaps"))
            .cast("int")
            .alias("overused_digit"),
        )
    )
