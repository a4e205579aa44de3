"""Prune candidate pairs in large spherical caps and partition the remaining comparisons into tasks.

Each vector's ``crowds`` column lists the large caps that contain it, largest first. The first is
its *home* cap. Near duplicates share dozens of caps, so two rules avoid redundant comparisons:

* Vectors with the same home cap are resolved there and skipped in every other cap.
* Vectors within half the threshold angle of a centroid all link, by the triangle inequality. Those
  around a home cap's centroid form its *core* and need no pairwise comparison with each other.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from erario.llm.expressions import let
from erario.operators.groups import with_group_aggregates
from erario.operators.lookups import prepare_lookup_table

# Well above the rounding error of a cosine, so every pair in a core meets the threshold.
_COSINE_MARGIN = 1e-9


def with_cap_cores(nodes: DataFrame, threshold: float, tile_size: int) -> DataFrame:
    """Add each vector's ``home`` cap and an ``in_core`` flag for membership in that cap's core.

    A cap that fits in one tile has no core. The centroid affects only performance, not results.
    """
    nodes = nodes.withColumn("home", col("crowds")[0]["cap"])
    unit_vector = _l2_normalize(col("vector"))
    axis_sums = sort_array(collect_list(struct("axis", "total")))["total"]
    centroids = (
        nodes.filter(col("crowds")[0]["members"] > tile_size)
        .select("home", posexplode(unit_vector).alias("axis", "value"))
        .groupBy("home", "axis")
        .agg(F.sum("value").alias("total"))
        .groupBy("home")
        .agg(axis_sums.alias("sums"))
        .select("home", _l2_normalize(col("sums")).alias("centre"))
    )
    half_angle_cosine = math.sqrt((1 + threshold) / 2)
    is_near_centroid = (
        _dot(unit_vector, col("centre")) >= half_angle_cosine + _COSINE_MARGIN
    )
    return (
        nodes.join(prepare_lookup_table(centroids, 8 * size("centre")), "home", "left")
        .withColumn(
            "in_core", coalesce(isnotnull("centre") & is_near_centroid, lit(False))
        )
        .drop("centre")
    )


def links_within_cores(nodes: DataFrame) -> DataFrame:
    """Return each core ``node``, its core's representative (``other``) and in-core ``n_links``."""
    members = nodes.filter("in_core").select("home", "node", "copies")
    cores = with_group_aggregates(
        members,
        ["home"],
        F.min("node").alias("other"),
        F.sum("copies").alias("core_copies"),
    )
    return cores.select(
        "node", "other", (col("core_copies") - col("copies")).alias("n_links")
    )


def assign_tiles(nodes: DataFrame, tile_size: int) -> DataFrame:
    """Return one row per vector and tile. A tile pairs partitions ``low`` and ``high`` of a cap.

    A pair is already resolved if the vectors share one of their ``earlier`` caps. A ``bloc`` is a
    group of vectors with the same first ``earlier`` cap. The largest bloc in each cap gets its own
    partitions, which are compared only with the partitions of the remaining members.
    """
    num_resolved_caps = greatest("rank", col("in_core").cast("int"))
    memberships = (
        nodes.select("*", posexplode("crowds").alias("rank", "crowd"))
        .withColumn("earlier", F.slice("crowds.cap", 1, num_resolved_caps))
        .withColumn("bloc", when(num_resolved_caps > 0, col("home")))
        .select("crowd.*", "node", "vector", "copies", "earlier", "bloc")
    )
    largest_blocs = (
        memberships.filter((col("members") > tile_size) & isnotnull("bloc"))
        .groupBy("cap", "bloc")
        .count()
        .filter(2 * col("count") > tile_size)
        .groupBy("cap")
        .agg(F.max(struct("count", "bloc")).alias("largest"))
    )

    in_bloc = col("bloc") == col("largest.bloc")
    bloc_size = zeroifnull("largest.count")
    num_bloc_parts = ceil(bloc_size / tile_size)
    num_other_parts = ceil((col("members") - bloc_size) / tile_size)
    node_hash = xxhash64("node")
    bloc_part = when(in_bloc, num_other_parts + pmod(node_hash, num_bloc_parts))
    num_paired_parts = when(in_bloc, num_other_parts).otherwise(
        num_other_parts + num_bloc_parts
    )
    return (
        memberships.join(prepare_lookup_table(largest_blocs), "cap", "left")
        .withColumn("part", bloc_part.otherwise(pmod(node_hash, num_other_parts)))
        .withColumn(
            "facing",
            explode(when(num_paired_parts > 0, sequence(lit(0), num_paired_parts - 1))),
        )
        .withColumns(
            {"low": least("part", "facing"), "high": greatest("part", "facing")}
        )
        .select("cap", "low", "high", "part", "node", "vector", "copies", "earlier")
    )


def _l2_normalize(vector: Column) -> Column:
    """L2-normalize ``vector``, first scaling by its maximum absolute value to avoid overflow."""

    def divide(values: Column, divisor: Column) -> Column:
        return let(
            divisor, lambda d: transform(values, lambda value: try_divide(value, d))
        )

    doubles = vector.cast("array<double>")
    scaled = divide(doubles, greatest(array_max(doubles), -array_min(doubles)))
    return let(scaled, lambda values: divide(values, sqrt(_dot(values, values))))


def _dot(left: Column, right: Column) -> Column:
    products = zip_with(left, right, lambda a, b: a * b)
    return aggregate(products, lit(0.0), lambda acc, x: acc + x)
