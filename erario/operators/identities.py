"""Entity resolution for funding sources and items that were renamed, recoded or mistyped."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    col,
    count,
    count_if,
    explode,
    greatest,
    monotonically_increasing_id,
    regexp_replace,
    struct,
    upper,
    when,
)

from erario.functions.money import total
from erario.functions.text import normalize_text
from erario.ledgers import EXPENSES, REVENUES
from erario.operators.consolidation import ledger_totals
from erario.operators.graphs import with_components
from erario.operators.groups import join_group_aggregates, with_group_aggregates
from erario.operators.matching import find_nearest_matches
from erario.operators.spelling import build_one_edit_edges
from erario.sources.scratch import materialize


def name_presence(lines: DataFrame) -> DataFrame:
    """Return one row per non-null source name, with ``in_expenses`` and ``in_revenues`` flags."""
    named_lines = lines.filter(col("source_name").isNotNull())
    return named_lines.groupBy("source_name").agg(
        bool_or(EXPENSES.owns_row()).alias("in_expenses"),
        bool_or(REVENUES.owns_row()).alias("in_revenues"),
    )


def find_key_conflicts(lines: DataFrame) -> DataFrame:
    """Return source (id, name) pairs whose id has multiple names or whose name has multiple ids."""
    pairs = materialize(
        lines.filter(col("source_name").isNotNull())
        .groupBy("source_id", "source_name")
        .agg(
            count_if(EXPENSES.owns_row()).alias("expense_lines"),
            count_if(REVENUES.owns_row()).alias("revenue_lines"),
        )
    )
    repeats_revenue = (F.sum("revenue_lines") > 0) & (
        count_if(col("expense_lines") > 0) > 1
    )
    ids = pairs.groupBy("source_id").agg(count("*").alias("names_of_id"))
    names = pairs.groupBy("source_name").agg(
        count("*").alias("ids_of_name"), repeats_revenue.alias("repeats_revenue")
    )
    with_counts = join_group_aggregates(
        join_group_aggregates(pairs, ids, ["source_id"]), names, ["source_name"]
    )
    return with_counts.filter(greatest("names_of_id", "ids_of_name") > 1).select(
        "source_id",
        "source_name",
        "names_of_id",
        "ids_of_name",
        "expense_lines",
        "revenue_lines",
        "repeats_revenue",
    )


def suggest_matches(lines: DataFrame, max_distance: int) -> DataFrame:
    """For each name in only one ledger, suggest the nearest name in the other, ignoring case."""
    names = materialize(
        name_presence(lines)
        .filter(col("source_name") != "")
        .withColumn("text", upper("source_name"))
    )
    # `scope` is the ledger to search for a match.
    unmatched = names.filter(col("in_expenses") != col("in_revenues")).select(
        when(col("in_expenses"), EXPENSES.name)
        .otherwise(REVENUES.name)
        .alias("ledger"),
        when(col("in_expenses"), REVENUES.name).otherwise(EXPENSES.name).alias("scope"),
        "source_name",
        "text",
    )
    source_ledgers = array(
        when(col("in_expenses"), EXPENSES.name), when(col("in_revenues"), REVENUES.name)
    )
    targets = names.select(
        explode(array_compact(source_ledgers)).alias("scope"),
        "text",
        col("source_name").alias("label"),
    )
    matches = find_nearest_matches(unmatched, targets, max_distance)
    return unmatched.join(matches, ["scope", "text"], "left").select(
        "ledger", "source_name", col("label").alias("suggested_name"), "distance"
    )


def resolve_source_identities(lines: DataFrame) -> DataFrame:
    """Return each source (id, name) pair with its resolved identity and that identity's totals.

    Pairs that share an id or a name, directly or transitively, resolve to the same identity.
    """
    pairs = materialize(
        lines.filter((col("source_id") != "") & (col("source_name") != ""))
        .groupBy("source_id", "source_name")
        .agg(*ledger_totals())
    )
    edges = with_group_aggregates(
        pairs, ["source_name"], F.min("source_id").alias("first_id")
    )
    clustered = materialize(
        with_components(pairs, "source_id", edges.select("source_id", "first_id"))
    )
    identity_aggs = {
        "identity_id": F.min("source_id"),
        "pair_count": count("*"),
        "identity_spent": total("total_spent"),
        "identity_collected": total("total_collected"),
    }
    resolved = with_group_aggregates(
        clustered,
        ["component"],
        *[value.alias(name) for name, value in identity_aggs.items()]
    )
    return resolved.select("source_id", "source_name", *identity_aggs)


def cluster_spelling_variants(lines: DataFrame) -> DataFrame:
    """Return each distinct item with its cluster's size and most frequent spelling.

    Items share an edge if, ignoring case and spacing, they are at most one edit apart and contain
    the same digits, so "lot 12" does not match "lot 13". Clusters are the connected components.
    """
    items = materialize(
        lines.groupBy("item")
        .agg(count("*").alias("line_count"))
        .withColumn("text", normalize_text(col("item")))
    )
    # Each string fans out into many patterns, so repartition even a small table across all cores.
    num_partitions = max(
        len(items.inputFiles()), lines.sparkSession.sparkContext.defaultParallelism
    )
    texts = items.select("text").distinct().repartition(num_partitions)
    # Use compact numeric node ids instead of strings, and materialize them so they stay stable.
    nodes = materialize(texts.withColumn("node", monotonically_increasing_id()))
    edges = build_one_edit_edges(
        nodes.withColumn("family", regexp_replace("text", "[^0-9]+", ""))
    )
    clustered = materialize(items.join(with_components(nodes, "node", edges), "text"))
    most_frequent = F.min(struct(-col("line_count"), "item"))["item"]
    return with_group_aggregates(
        clustered,
        ["component"],
        most_frequent.alias("usual_item"),
        count("*").alias("group_size"),
    ).select("item", "line_count", "usual_item", "group_size")
