"""Data profiling: column statistics and the last rows of each group."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    coalesce,
    col,
    desc,
    get,
    getbit,
    inline,
    isnull,
    lit,
    row_number,
    sqrt,
    struct,
    try_divide,
    var_pop,
)
from pyspark.sql.types import NumericType

from erario.functions.bits import BITS_PER_WORD, bit_mask, word_index
from erario.operators.groups import join_group_aggregates
from erario.operators.quantiles import BucketedValues, nearest_rank
from erario.sources.scratch import materialize

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def profile_columns(
    tables: Mapping[str, DataFrame], label: str = "table_name"
) -> DataFrame:
    """Return one row of statistics per table and column, with the table name in column ``label``.

    Every column gets non-null and null counts. Numeric columns also get the mean, sample standard
    deviation, min, max and exact quartiles; other columns get the min and max as strings. At least
    one of the tables must have a numeric column.
    """
    key_cols = [label, "column_name"]
    labelled_dfs = {
        name: df.withColumn(label, lit(name)) for name, df in tables.items()
    }
    basic_stats_df = reduce(
        DataFrame.union,
        [
            _compute_basic_stats(df).withColumn(label, lit(name))
            for name, df in tables.items()
        ],
    )
    numeric_df = reduce(
        DataFrame.union,
        [
            df.unpivot(label, _numeric_columns(df), "column_name", "number")
            for df in labelled_dfs.values()
            if _numeric_columns(df)
        ],
    )
    values = BucketedValues(numeric_df, key_cols, "number", resolution=256)
    histogram_df = materialize(
        values.histogram(
            F.sum("number").alias("band_sum"),
            var_pop("number").alias("band_variance"),
            F.min("number").alias("band_min"),
            F.max("number").alias("band_max"),
        )
    )
    positions = {name: nearest_rank(quantile) for name, quantile in QUARTILES.items()}
    stats_df = _compute_moments(histogram_df, key_cols).join(
        values.values_at(positions, histogram_df), key_cols
    )
    value_count = coalesce("value_count", "text_count")
    return basic_stats_df.join(stats_df, key_cols, "left").select(
        *key_cols,
        value_count.alias("value_count"),
        (col("row_count") - value_count).alias("null_count"),
        "min_text",
        "max_text",
        "mean",
        "stddev",
        "min_amount",
        *QUARTILES,
        "max_amount",
    )


def _numeric_columns(df: DataFrame) -> list[str]:
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def _compute_basic_stats(df: DataFrame) -> DataFrame:
    """Return one row per column with the row count, plus count, min and max if it is non-numeric."""
    numeric_cols = _numeric_columns(df)
    column_stats = []
    for name in df.columns:
        value = lit(None).cast("string") if name in numeric_cols else col(name)
        column_stats.append(
            struct(
                lit(name).alias("column_name"),
                F.count("*").alias("row_count"),
                F.count(value).alias("text_count"),
                F.min(value).cast("string").alias("min_text"),
                F.max(value).cast("string").alias("max_text"),
            )
        )
    return df.agg(array(*column_stats).alias("columns")).select(inline("columns"))


def _compute_moments(histogram_df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Merge bucket statistics. Total variance is within-bucket plus between-bucket variance."""
    count = col("band_count")
    group_window = Window.partitionBy(*key_cols)
    mean = F.sum("band_sum").over(group_window).cast("double") / F.sum(count).over(
        group_window
    )
    mean_diff = col("band_sum").cast("double") / count - col("mean")
    sum_of_squares = F.sum(count * (col("band_variance") + mean_diff * mean_diff))
    return (
        histogram_df.withColumn("mean", mean)
        .groupBy(*key_cols, "mean")
        .agg(
            sqrt(try_divide(sum_of_squares, F.sum(count) - 1)).alias("stddev"),
            F.min("band_min").alias("min_amount"),
            F.max("band_max").alias("max_amount"),
        )
    )


def get_last_rows_per_group(
    df: DataFrame, group_cols: Sequence[str], position_col: str, n: int
) -> DataFrame:
    """Return the distinct rows at the ``n`` highest positions in each group.

    Positions are integers, and nulls sort lowest. Each group's cutoff is computed from positions
    alone, so the rows are filtered rather than sorted. No single task receives all of a skewed
    group or every copy of a heavily duplicated row. Scans ``df`` twice.
    """
    if n < 1:
        return df.limit(0)
    cutoffs_df = _get_tail_start_positions(df, group_cols, position_col, n).hint(
        "shuffle_hash"
    )
    is_in_tail = isnull("_start") | (col(position_col) >= col("_start"))
    return (
        join_group_aggregates(df, cutoffs_df, group_cols, "left")
        .filter(is_in_tail)
        .drop("_start")
        .distinct()
    )


def _get_tail_start_positions(
    df: DataFrame, group_cols: Sequence[str], position_col: str, n: int
) -> DataFrame:
    """Return the ``n``-th highest distinct position per group, omitting groups with fewer."""
    position = col(position_col)
    bit_count = F.bit_count("_bits")
    remaining = col("_wanted")
    desc_window = Window.partitionBy(*group_cols).orderBy(desc("_word"))
    running_count = F.sum(bit_count).over(
        desc_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    bit_indexes_desc = lit(list(reversed(range(BITS_PER_WORD))))
    set_bits = F.filter(bit_indexes_desc, lambda bit: getbit("_bits", bit) == 1)
    start = col("_word") * BITS_PER_WORD + get(set_bits, (remaining - 1).cast("int"))
    return (
        df.filter(position.isNotNull())
        .groupBy(*group_cols, word_index(position).alias("_word"))
        .agg(bit_or(bit_mask(position)).alias("_bits"))
        .withColumns(
            {
                "_rank": row_number().over(desc_window),
                "_wanted": n - running_count + bit_count,
            }
        )
        .filter((col("_rank") <= n) & remaining.between(1, bit_count))
        .select(*group_cols, start.alias("_start"))
    )
