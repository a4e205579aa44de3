"""Add group aggregates to rows without shuffling a skewed group into a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lit,
    pmod,
    spark_partition_id,
    when,
)

from erario.sources.scratch import materialize

# Groups with more rows than this are treated as skewed and split across tasks.
SKEW_THRESHOLD_ROWS = 500_000
_SALT_BUCKETS = 1 << 16


def join_group_aggregates(
    df: DataFrame, agg_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``agg_df``, which has one row per key, onto rows whose keys may be heavily skewed.

    The join is null-safe to match ``groupBy`` semantics. The null-safe comparison also gives the
    join its own shuffles: adaptive query execution won't split a hot key in a join that shares a
    shuffle with an upstream or downstream aggregation.
    """
    key_aliases = {key: f"_fact_{key}" for key in keys}
    condition = [col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()]
    return df.join(agg_df.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Add aggregates of each row's group, as a window over ``keys`` would. Reads ``df`` twice."""
    return join_group_aggregates(df, df.groupBy(*keys).agg(*aggregates), keys)


def with_nested_sums(
    df: DataFrame,
    levels: Sequence[tuple[Sequence[str], Mapping[str, Column]]],
    skew_threshold: int = SKEW_THRESHOLD_ROWS,
) -> DataFrame:
    """Add sums at nested grouping levels, shuffling the rows only once.

    Each level specifies its additional grouping keys and the values to sum. Regular groups use
    window functions. The few skewed groups are pre-aggregated and broadcast, so their rows can be
    salted by the next level's keys and spread across tasks. ``df`` is read several times.
    """
    outer_keys = list(levels[0][0])
    groupings = [
        [key for cols, _ in levels[: i + 1] for key in cols] for i in range(len(levels))
    ]
    salts = [*(F.hash(*keys) for keys in groupings[1:]), spark_partition_id()]
    salted = df.withColumns({"_share": lit(None).cast("int"), "_crowded": lit(True)})
    skewed_totals = []
    for keys, (_, sums), salt in zip(groupings, levels, salts):
        totals = [F.sum(value).alias(f"_all_{name}") for name, value in sums.items()]
        groups = salted.filter("_crowded").groupBy(*keys)
        group_stats = groups.agg(
            (count("*") > skew_threshold).alias("_crowded"), *totals
        )
        skewed_groups = materialize(group_stats.filter("_crowded"))
        if skewed_groups.isEmpty():
            break
        skewed_totals.append(skewed_groups.drop("_crowded"))
        skew_flags = broadcast(skewed_groups.select(*keys, "_crowded"))
        salted = join_group_aggregates(
            salted.drop("_crowded"), skew_flags, keys, "left"
        ).withColumn(
            "_share",
            when(col("_crowded"), pmod(salt, _SALT_BUCKETS)).otherwise(col("_share")),
        )

    partition_cols = [*outer_keys, "_share"] if skewed_totals else outer_keys
    # Sort once by the most granular window's keys to avoid a separate sort for each window.
    sort_cols = [*partition_cols, *groupings[-1][len(outer_keys) :]]
    summed = (
        salted.drop("_crowded")
        .repartition(*partition_cols)
        .sortWithinPartitions(*sort_cols)
    )
    for keys, (_, sums) in zip(groupings, levels):
        window = Window.partitionBy(*partition_cols, *keys[len(outer_keys) :])
        summed = summed.withColumns(
            {name: F.sum(v).over(window) for name, v in sums.items()}
        )
    for keys, (_, sums), skewed_groups in zip(groupings, levels, skewed_totals):
        summed = join_group_aggregates(summed, broadcast(skewed_groups), keys, "left")
        summed = summed.withColumns(
            {name: coalesce(f"_all_{name}", name) for name in sums}
        )
    return summed.select(*df.columns, *[name for _, sums in levels for name in sums])
