"""Connected components and hierarchy rollups in a logarithmic number of iterations."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
    zeroifnull,
)

from erario.operators.groups import join_group_aggregates
from erario.sources.scratch import materialize


def with_components(df: DataFrame, node_col: str, edges: DataFrame) -> DataFrame:
    """Add ``component``, the representative node of each row's connected component.

    ``edges`` has two node columns. Each iteration merges neighbours, removing a constant fraction
    of the remaining nodes on average. A node's neighbours are never collected into a single task.
    """
    merges, _ = contract_graph(edges)
    return apply_merges(df, node_col, merges)


def contract_graph(
    edges: DataFrame, leave: int = 0
) -> tuple[list[DataFrame], DataFrame]:
    """Merge neighbours until at most ``leave`` edges remain, and return the merges and those edges.

    Each merge maps a ``node`` to the ``component`` that represents it in the next iteration.
    """
    merges = []
    edges = materialize(_distinct_links(edges))
    while edges.count() > leave:
        merge = materialize(_merge_neighbours(edges, seed=len(merges)))
        merges.append(merge)
        remapped = edges.join(merge.toDF("low", "a"), "low").join(
            merge.toDF("high", "b"), "high"
        )
        edges = materialize(_distinct_links(remapped.select("a", "b")))
    return merges, edges


def apply_merges(
    df: DataFrame, node_col: str, merges: Sequence[DataFrame]
) -> DataFrame:
    """Add ``component`` by mapping ``node_col`` through all ``merges`` in order."""
    df = df.withColumn("component", col(node_col))
    if not merges:
        return df
    return _apply_merge(
        df, reduce(lambda acc, merge: _apply_merge(merge, acc), reversed(merges))
    )


def _distinct_links(edges: DataFrame) -> DataFrame:
    endpoints = edges.columns
    ordered = edges.select(
        least(*endpoints).alias("low"), greatest(*endpoints).alias("high")
    )
    return ordered.filter(col("low") != col("high")).distinct()


def _merge_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Map each ``node`` in ``edges`` to a ``component`` that it shares with some of its neighbours.

    Nodes are ranked by a seeded hash. Each selects its minimum-rank neighbour, then maps to that
    neighbour or that neighbour's own selection, whichever has the smaller rank. A star of any size
    contracts to one node in a single iteration.
    """

    def hash_rank(node_col: str) -> Column:
        return struct(
            xxhash64(lit(seed), node_col).alias("draw"), col(node_col).alias("node")
        )

    symmetric_edges = edges.toDF("node", "other").union(edges.select("high", "low"))
    one_hop = symmetric_edges.groupBy("node").agg(
        F.min(hash_rank("other"))["node"].alias("pick")
    )
    two_hop = join_group_aggregates(
        one_hop, one_hop.toDF("pick", "next_pick"), ["pick"]
    )
    representative = least(hash_rank("pick"), hash_rank("next_pick"))["node"]
    return two_hop.select("node", representative.alias("component"))


def _apply_merge(df: DataFrame, merge: DataFrame) -> DataFrame:
    """Remap each row's ``component`` through ``merge``, leaving unmatched components unchanged."""
    merged = df.join(merge.toDF("component", "_merged"), "component", "left")
    return merged.withColumn("component", coalesce("_merged", "component")).select(
        *df.columns
    )


def sum_over_descendants(
    nodes: DataFrame, node_col: str, parent_col: str, value_cols: Sequence[str]
) -> DataFrame:
    """Sum ``value_cols`` over each node and all of its descendants.

    A node with a null or unknown parent is a root. Cycles are allowed: every node still counts
    once, so all nodes in a cycle get the sums over the cycle and its descendants.

    Each iteration doubles the depth that the sums cover and keeps one row per node.
    """
    state = initial_state = materialize(
        nodes.select(
            col(node_col).alias("node"),
            col(parent_col).alias("ancestor"),
            col(node_col).alias("lowest"),
            lit(True).alias("reached"),
            *value_cols,
        )
    )
    while True:
        state = materialize(_pointer_jump(state, value_cols))
        if state.filter("unsettled").isEmpty():
            break

    # After convergence, only cycle nodes are still `reached`. Recompute their overcounted sums.
    cycle_nodes = state.filter("reached").select("node", col("lowest").alias("loop"))
    cycle_sums = (
        state.select("node", "ancestor")
        .join(cycle_nodes.withColumnRenamed("node", "ancestor"), "ancestor")
        .join(initial_state.select("node", *value_cols), "node")
        .groupBy("loop")
        .agg(*[F.sum(name).alias(name) for name in value_cols])
    )
    cyclic = join_group_aggregates(cycle_nodes, cycle_sums, ["loop"]).select(
        "node", *value_cols
    )
    acyclic = state.filter(~col("reached")).select("node", *value_cols)
    return acyclic.union(cyclic).withColumnRenamed("node", node_col)


def _pointer_jump(state: DataFrame, value_cols: Sequence[str]) -> DataFrame:
    """Run one pointer-jumping step, doubling the distance d that ``state`` covers.

    Invariant: each row holds the sums over the nodes fewer than d levels below its node, the
    ``ancestor`` d levels up, and the ``lowest`` id on the path to that ancestor.
    """
    descendant_sums = (
        state.filter(col("ancestor").isNotNull())
        .groupBy(col("ancestor").alias("node"))
        .agg(struct(*[F.sum(name).alias(name) for name in value_cols]).alias("below"))
    )
    ancestor_state = state.select(
        col("node").alias("ancestor"), struct("ancestor", "lowest").alias("above")
    )
    # Nodes with no remaining ancestor join on their own id to avoid skew on a null join key.
    state = state.withColumn("ancestor", coalesce("ancestor", "node"))
    reached = col("below").isNotNull()
    min_id = least("lowest", "above.lowest")
    has_changed = (reached != col("reached")) | (reached & (min_id != col("lowest")))
    return (
        state.join(descendant_sums, "node", "left")
        .join(ancestor_state, "ancestor", "left")
        .select(
            "node",
            col("above.ancestor").alias("ancestor"),
            min_id.alias("lowest"),
            reached.alias("reached"),
            has_changed.alias("unsettled"),
            *[
                (col(name) + zeroifnull(col("below")[name])).alias(name)
                for name in value_cols
            ],
        )
    )
