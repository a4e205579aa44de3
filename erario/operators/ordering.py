"""Distributed row numbers, running totals and ranks for data too large to sort in one task.

A window function processes each window partition in a single task, and an unpartitioned window
moves the whole table to one task. These operators compute the same results across the cluster.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    collect_list,
    dense_rank,
    desc,
    lit,
    posexplode,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from erario.sources.scratch import materialize

# Maximum number of rows per group to rank with a regular window function.
WINDOW_ROW_LIMIT = 100_000


def running_totals(
    df: DataFrame,
    order_by: Sequence[Column | str],
    totals: Mapping[str, Column],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add a cumulative sum, including the current row, for each entry of ``totals``.

    ``order_by`` must be unique in each ``within`` group, and values must not be null. Rows are
    range-partitioned evenly, regardless of group size. Sums are computed per partition and then
    offset by the group's total in the preceding partitions.
    """
    # Range boundaries are sampled, so materialize the rows with their partition id to pin them.
    partitioned_df = materialize(
        df.repartitionByRange(*within, *order_by).withColumns(
            {
                "_slice": spark_partition_id(),
                "_group": struct(lit(0).alias("all"), *within),
            }
        )
    )
    preceding_window = (
        Window.partitionBy("_group")
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offset_cols = {name: f"_before_{name}" for name in totals}
    # Only a partition's first group can start in an earlier one: at most one row per partition remains.
    offsets_df = (
        partitioned_df.groupBy("_group", "_slice")
        .agg(*[F.sum(value).alias(offset_cols[name]) for name, value in totals.items()])
        .withColumns(
            {name: F.sum(name).over(preceding_window) for name in offset_cols.values()}
        )
        .dropna()
    )
    partition_window = (
        Window.partitionBy("_group", "_slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    cumulative_sums = [
        (
            F.sum(value).over(partition_window) + coalesce(offset_cols[name], lit(0))
        ).alias(name)
        for name, value in totals.items()
    ]
    joined_df = partitioned_df.join(broadcast(offsets_df), ["_group", "_slice"], "left")
    return joined_df.select(*df.columns, *cumulative_sums)


def number_rows(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add a 1-based row number, ordered by ``order_by``, as ``output_col``."""
    return running_totals(df, order_by, {output_col: lit(1)}, within)


def number_summary(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str,
    within: Sequence[str] = (),
    window_row_limit: int = WINDOW_ROW_LIMIT,
) -> DataFrame:
    """Like ``number_rows``, for aggregated results that are often small but have no size bound.

    The rows are counted first. Up to ``window_row_limit`` rows are numbered in a single partition,
    so neither the window nor a subsequent sort needs a shuffle.
    """
    df = materialize(df)
    if df.count() > window_row_limit:
        return number_rows(df, order_by, output_col, within)
    row_number = F.row_number().over(Window.partitionBy(*within).orderBy(*order_by))
    return df.coalesce(1).withColumn(output_col, row_number.cast("bigint"))


def dense_ranks(
    df: DataFrame,
    measures: Mapping[str, str],
    within: Sequence[str] = (),
    window_row_limit: int = WINDOW_ROW_LIMIT,
) -> DataFrame:
    """Add a dense rank for each entry of ``measures``, which maps output column to ranked column.

    The highest value has rank 1, ties share a rank, no rank is skipped and null values get a null
    rank. All measures must have the same type, and the ``within`` columns must not be null.
    """
    df = materialize(df)
    if (
        within
        and df.groupBy(*within)
        .count()
        .filter(col("count") > window_row_limit)
        .isEmpty()
    ):
        for rank_col, measure in measures.items():
            rank = dense_rank().over(Window.partitionBy(*within).orderBy(desc(measure)))
            df = df.withColumn(
                rank_col, when(col(measure).isNotNull(), rank).cast("bigint")
            )
        return df

    values_df = df.unpivot(list(within), list(measures.values()), "_measure", "_value")
    ranked_df = materialize(
        number_rows(
            values_df.dropna().distinct(),
            [desc("_value")],
            "_rank",
            [*within, "_measure"],
        )
    )
    input_cols = df.columns
    for rank_col, measure in measures.items():
        rank_lookup_df = ranked_df.filter(col("_measure") == measure).select(
            *within, col("_value").alias(measure), col("_rank").alias(rank_col)
        )
        df = df.join(rank_lookup_df, [*within, measure], "left")
    return df.select(*input_cols, *measures)


def top_ranks(
    df: DataFrame,
    measure: str,
    n: int,
    rank_col: str,
    *,
    highest: bool = True,
    within: Sequence[str] = (),
) -> DataFrame:
    """Return the rows with the top ``n`` distinct values, adding their dense rank as ``rank_col``.

    Ties can yield more than ``n`` rows, and null values are excluded. Only distinct values are
    ranked, and each task emits only its local top values, so neither a large group nor a large
    number of ties ends up in a single task.
    """
    df = df.filter(col(measure).isNotNull())
    values_df = df.select(*within, measure).distinct()
    sort_order = desc(measure) if highest else asc(measure)
    if within:
        rank = F.row_number().over(Window.partitionBy(*within).orderBy(sort_order))
        top_values_df = values_df.withColumn(rank_col, rank).filter(col(rank_col) <= n)
    else:
        sorted_values = sort_array(collect_list(measure), asc=not highest)
        top_values_df = broadcast(
            values_df.orderBy(sort_order)
            .limit(n)
            .select(posexplode(sorted_values).alias(rank_col, measure))
            .withColumn(rank_col, col(rank_col) + 1)
        )
    return df.join(top_values_df, [*within, measure]).select(*df.columns, rank_col)
