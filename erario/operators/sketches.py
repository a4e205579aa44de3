"""Single-pass estimates from mergeable sketches, whose size doesn't grow with the row count."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    count,
    get,
    greatest,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from erario.operators.groups import join_group_aggregates
from erario.operators.restatements import filter_current_lines
from erario.sources.scratch import materialize

QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}

# The quantile sketch stores doubles, which preserve cent precision only below this limit.
_EXACT_DOUBLE_LIMIT = 10**13

# 2^14 HyperLogLog registers: about 0.8% standard error, using at most 16 KiB per group.
_DISTINCT_COUNT_BITS = 14

# Pre-merge item sketches in this many groups so no single task merges one from every scan task.
_MERGE_GROUPS = 512


def estimate_amount_quantiles(lines: DataFrame, rank_error: float) -> DataFrame:
    """Return the count and approximate quantiles of non-null amounts per ledger and source name.

    Each estimate is an actual amount from its group, and its rank is off by at most ``rank_error``
    times the group's count.
    """
    group_key = ["ledger", "source_name"]
    quantiles = percentile_approx(
        "amount", list(QUANTILES.values()), math.ceil(2 / rank_error)
    )
    estimates = materialize(
        lines.groupBy(*group_key)
        .agg(count("amount").alias("line_count"), quantiles.alias("quantiles"))
        .filter(F.col("line_count") > 0)
        .select(
            *group_key,
            "line_count",
            *[
                get("quantiles", index).alias(name)
                for index, name in enumerate(QUANTILES)
            ],
        )
    )
    is_imprecise = greatest(*[F.abs(name) for name in QUANTILES]) >= _EXACT_DOUBLE_LIMIT
    if estimates.filter(is_imprecise).isEmpty():
        return estimates

    # Replace estimates that lost cent precision with the nearest actual amount in the group.
    amounts = lines.select(*group_key, "amount").dropna(subset="amount")
    nearest_amounts = [
        F.min(struct(F.abs(F.col("amount") - F.col(name)), "amount"))["amount"].alias(
            name
        )
        for name in QUANTILES
    ]
    corrected = (
        join_group_aggregates(amounts, estimates.filter(is_imprecise), group_key)
        .groupBy(*group_key, "line_count")
        .agg(*nearest_amounts)
    )
    return estimates.filter(~is_imprecise).unionByName(corrected)


def estimate_distinct_counts_by_period(lines: DataFrame, loads: DataFrame) -> DataFrame:
    """Estimate distinct items and source names in the current lines by month, year and overall.

    Sketches are built once per month, then unioned for the yearly and overall estimates.
    """
    # Hashes are cheaper to join than strings, and the sketch would ignore empty strings.
    columns = {"item_estimate": F.col("item"), "source_estimate": F.col("source_name")}
    hashes = {
        name: when(col.isNotNull(), xxhash64(col)) for name, col in columns.items()
    }
    current = filter_current_lines(lines.withColumns(hashes), loads)
    sketches = [
        hll_sketch_agg(name, _DISTINCT_COUNT_BITS).alias(name) for name in columns
    ]
    period_key = ["ledger", "fiscal_year", "fiscal_month"]
    monthly_sketches = current.groupBy(*period_key).agg(
        count("*").alias("line_count"), *sketches
    )
    grain = (
        when(grouping("fiscal_year") == 1, "all")
        .when(grouping("fiscal_month") == 1, "year")
        .otherwise("month")
    )
    return (
        monthly_sketches.groupingSets(
            [period_key, period_key[:2], period_key[:1]], *period_key
        )
        .agg(
            grain.alias("grain"),
            F.sum("line_count").alias("line_count"),
            *[hll_sketch_estimate(hll_union_agg(name)).alias(name) for name in columns],
        )
        .select(
            "ledger", "grain", "fiscal_year", "fiscal_month", "line_count", *columns
        )
    )


def estimate_frequent_items(
    lines: DataFrame, support: float, error: float
) -> DataFrame:
    """Find items on at least a ``support`` fraction of each ledger's lines, with estimated counts.

    No item with a frequency below ``support - error`` is returned. Estimates are within ``error``
    times the ledger's line count, regardless of row order.
    """
    if not 0 < error < support <= 1:
        raise ValueError("the error must be positive and below the support")
    # A sketch with m counters is off by at most 3.5 / m of the line count: here, under error / 2.
    num_counters = math.ceil(8 / error)
    threshold = support - error / 2
    accumulate = call_function(
        "approx_top_k_accumulate", F.col("item"), lit(num_counters)
    )
    combine = call_function("approx_top_k_combine", F.col("summary"), lit(num_counters))
    max_items = math.ceil(1 / threshold)
    top_items = call_function(
        "approx_top_k_estimate", F.col("summary"), lit(2 * max_items)
    )
    return (
        lines.withColumn("merge_group", spark_partition_id() % _MERGE_GROUPS)
        .groupBy("ledger", "merge_group")
        .agg(count("*").alias("ledger_lines"), accumulate.alias("summary"))
        .groupBy("ledger")
        .agg(F.sum("ledger_lines").alias("ledger_lines"), combine.alias("summary"))
        .select(
            "ledger", inline(top_items).alias("item", "line_estimate"), "ledger_lines"
        )
        .filter(F.col("line_estimate") >= F.col("ledger_lines") * threshold)
    )
