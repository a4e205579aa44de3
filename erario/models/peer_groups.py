"""Cluster budget units by the mix of sources that fund their spending."""

import json
from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_max,
    array_min,
    array_position,
    array_repeat,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    flatten,
    from_json,
    get,
    lit,
    posexplode,
    sort_array,
    sqrt,
    struct,
    transform,
    zeroifnull,
    zip_with,
)

from erario.functions.money import to_cents, total
from erario.ledgers import EXPENSES
from erario.operators.cleaning import sum_lines, filter_without_pushdown
from erario.operators.ordering import number_rows
from erario.plans.books import Books
from erario.sources.scratch import materialize

# A source is common if at least 1 in N units uses it.
COMMON_SOURCE_ONE_IN = 10

# Clustering has converged once at most this fraction of units is closer to another centroid.
MISPLACED_SHARE = 0.005
# After MAX_PASSES iterations, accept up to TOLERATED_SHARE misassigned units, or fail the job.
MAX_PASSES = 100
TOLERATED_SHARE = 0.02

Profile = list[float]


class ClusterConvergenceError(RuntimeError):
    """Raised when the final iteration leaves an empty cluster or too many misassigned units."""


def funding_profiles(payments: DataFrame) -> DataFrame:
    """Return each unit's ``total_spent`` and ``profile``, its vector of shares per common source.

    Element 0 is the combined share of all other sources. The number of common sources is at most
    ten times the average number of sources per unit, so the vector does not grow with the unit count.
    """
    spending = materialize(
        payments.groupBy("unit_id", "source_id").agg(total("amount").alias("spent"))
    )
    unit_count = spending.select("unit_id").distinct().count()
    units_per_source = (
        spending.filter(col("source_id").isNotNull()).groupBy("source_id").count()
    )
    common_sources = units_per_source.filter(
        col("count") * COMMON_SOURCE_ONE_IN >= unit_count
    ).select("source_id")
    source_indices = materialize(number_rows(common_sources, ["source_id"], "place"))
    max_index = source_indices.count()

    def zero_pad_share(entry: Column, index: Column) -> Column:
        num_zeros = entry["place"] - coalesce(
            get("parts", index - 1)["place"] + 1, lit(0)
        )
        share = entry["cents"] / col("total_cents")
        return array_append(array_repeat(lit(0.0), num_zeros.cast("int")), share)

    trailing_zeros = array_repeat(
        lit(0.0), (max_index - array_max("parts.place")).cast("int")
    )
    profile = concat(flatten(transform("parts", zero_pad_share)), trailing_zeros)
    cents = to_cents(col("spent")).cast("double").alias("cents")
    return (
        spending.join(source_indices, "source_id", "left")
        .groupBy("unit_id", zeroifnull("place").alias("place"))
        .agg(total("spent").alias("spent"))
        .groupBy("unit_id")
        .agg(
            total("spent").alias("total_spent"),
            to_cents(total("spent")).cast("double").alias("total_cents"),
            sort_array(collect_list(struct("place", cents))).alias("parts"),
        )
        .select("unit_id", "total_spent", profile.alias("profile"))
    )


def _squared_distance(centre: Profile) -> Column:
    # A single JSON literal is much faster to build than an array with one literal per element.
    centroid = from_json(lit(json.dumps(centre)), "array<double>")
    squared_diffs = zip_with(
        "profile", centroid, lambda share, mean: (share - mean) * (share - mean)
    )
    return aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x)


def _centroid_distances(centroids: Sequence[Profile]) -> Column:
    """Return an array of squared distances from the unit's profile to each centroid."""
    return array(*map(_squared_distance, centroids))


def _reassign_clusters(
    profiles: DataFrame, centroids: Sequence[Profile]
) -> tuple[DataFrame, list[Profile]]:
    """Assign each unit to its nearest centroid. Return the units and the recomputed centroids.

    Adds ``cluster_id`` (the smallest unit id in the cluster) and the squared distances to the
    unit's ``own`` recomputed centroid and to the ``nearest`` one.
    """
    assigned = profiles.withColumn(
        "to_centres", _centroid_distances(centroids)
    ).withColumn("centre", array_position("to_centres", array_min("to_centres")))
    cluster_stats = (
        assigned.select(
            "centre", "unit_id", posexplode("profile").alias("place", "share")
        )
        .groupBy("centre", "place")
        .agg(F.min("unit_id").alias("unit_id"), avg("share").alias("share"))
        .groupBy("centre")
        .agg(
            F.min("unit_id"),
            sort_array(collect_list(struct("place", "share")))["share"],
        )
    )
    nonempty_clusters, cluster_ids, new_centroids = map(
        list, zip(*sorted(cluster_stats.collect()))
    )
    cluster_index = (array_position(lit(nonempty_clusters), col("centre")) - 1).cast(
        "int"
    )
    units = assigned.withColumn("to_means", _centroid_distances(new_centroids)).select(
        *profiles.columns,
        get(lit(cluster_ids), cluster_index).cast("bigint").alias("cluster_id"),
        get("to_means", cluster_index).alias("own"),
        array_min("to_means").alias("nearest"),
    )
    return materialize(units), new_centroids


def cluster_profiles(profiles: DataFrame, clusters: int, seed: int) -> DataFrame:
    """Group units into ``clusters`` non-empty clusters, capped at the number of distinct profiles.

    k-means can leave a cluster empty or stop before converging, so its result is then refined.
    """
    profiles = materialize(profiles)
    centroids = [
        row.profile for row in profiles.select("profile").distinct().take(clusters + 1)
    ]
    if not centroids:
        placeholder_columns = {"cluster_id": col("unit_id"), "distance": lit(0.0)}
        return profiles.withColumns(placeholder_columns).drop("profile")
    num_clusters = min(clusters, len(centroids))
    if 1 < num_clusters < len(centroids):
        vectors = profiles.select(array_to_vector("profile").alias("features"))
        model = KMeans(k=num_clusters, maxIter=MAX_PASSES, seed=seed).fit(vectors)
        centroids = [centroid.tolist() for centroid in model.clusterCenters()]
    return refine_clusters(profiles, centroids[:num_clusters], num_clusters)


def refine_clusters(
    profiles: DataFrame, centroids: list[Profile], wanted: int
) -> DataFrame:
    """Reassign units until there are ``wanted`` non-empty clusters and the assignments converge.

    An empty cluster is reseeded with the unit farthest from its own centroid.
    """
    misassigned_rate_expr = avg((col("own") > col("nearest")).cast("int"))
    for _ in range(MAX_PASSES):
        units, centroids = _reassign_clusters(profiles, centroids)
        misassigned_rate = (
            units.agg(misassigned_rate_expr).first()[0]
            if len(centroids) == wanted
            else 1.0
        )
        if misassigned_rate <= MISPLACED_SHARE:
            break
        if len(centroids) < wanted:
            centroids.append(units.orderBy(desc("own"), "unit_id").first().profile)
    if misassigned_rate > TOLERATED_SHARE:
        raise ClusterConvergenceError(
            f"{wanted} peer groups had not settled in {MAX_PASSES} passes"
        )
    return units.select(
        "unit_id", "total_spent", "cluster_id", sqrt("own").alias("distance")
    )


def cluster_units_by_funding(
    spark: SparkSession, data_dir: str, *, clusters: int = 6, seed: int = 1
) -> DataFrame:
    """Cluster units with a similar mix of funding sources into peer groups.

    Each cluster is identified by its smallest unit id, and ``distance`` is the Euclidean distance
    from a unit's profile to its centroid. Only current expense lines with positive amounts are used.
    """
    views = Books(spark, data_dir)
    payments = filter_without_pushdown(
        views.current_lines(EXPENSES), col("usd_cents") > 0
    )
    spending = sum_lines(payments, views.rate, "unit_id", "source_id")
    return cluster_profiles(funding_profiles(spending), clusters, seed)
