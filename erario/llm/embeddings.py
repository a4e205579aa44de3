"""Find near-duplicate embeddings by bucketing them into spherical caps and verifying candidates."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    coalesce,
    col,
    collect_list,
    exists,
    forall,
    lit,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
    zeroifnull,
)

from erario.llm.cap_filters import CapFilters, normalize_rows
from erario.llm.components import connected_components, with_component_ids
from erario.llm.crowded_caps import assign_tiles, links_within_cores, with_cap_cores
from erario.operators.groups import join_group_aggregates
from erario.sources.scratch import materialize
from erario.sources.workers import ship_package

_SMALL_BUCKET_SIZE = 16
_VECTOR_BATCH_SIZE = 1024
_LINKS_SCHEMA = "node long, other long, n_links long"


def embedding_groups(
    vectors: DataFrame,
    *,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    threshold: float = 0.9,
    miss_rate: float = 0.001,
    tile_size: int = 512,
    seed: int = 0,
) -> DataFrame:
    """Group near duplicates, returning each row's id, ``n_links``, ``component_id`` and ``kept``.

    Rows are linked if their cosine similarity, in double precision, is at least ``threshold``. The
    false negative rate is about ``miss_rate`` at the threshold, much lower for more similar pairs,
    and zero for identical vectors. ``n_links`` counts the other directly linked rows,
    ``component_id`` is the minimum id in the connected component, and ``kept`` flags the rows with
    that id.

    Identical vectors are deduplicated before the search. Large caps are compared in tiles of about
    ``tile_size`` vectors per side, which emit counts and one link per vector instead of all pairs.
    A large, tight cluster of near duplicates is verified against its centroid in linear time.

    Vectors that are null, empty or zero, or contain a null or non-finite element, are never linked.
    Vectors of different dimensions are never linked to each other. Duplicate rows and ids count as
    separate rows. A row with a null id can be linked, but never supplies a ``component_id`` and is
    not kept. Empty input gives an empty result. All other columns are dropped.
    """
    if not (0 < threshold <= 1 and 0 < miss_rate < 1):
        raise ValueError("threshold and miss_rate must lie between 0 and 1")
    ship_package(vectors.sparkSession)
    df = vectors.select(col(id_column).alias("id"), col(vector_column).alias("vector"))
    is_finite = forall("vector", lambda x: F.abs(x) < float("inf"))
    is_valid = coalesce(is_finite & exists("vector", lambda x: x != 0), lit(False))

    nodes = materialize(
        df.filter(is_valid)
        .groupBy("vector")
        .agg(F.min("id").alias("first_id"), F.count("*").alias("copies"))
        .withColumn("node", monotonically_increasing_id())
    )
    filters = {
        dimension: CapFilters.design(dimension, count, threshold, miss_rate, seed)
        for dimension, count in nodes.groupBy(size("vector")).count().collect()
    }
    links = materialize(
        _find_verified_links(
            nodes, _find_shared_caps(nodes, filters), threshold, tile_size
        )
    )

    degrees = links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    node_stats = (
        with_component_ids(
            nodes.select("node", "first_id"), links.select("node", "other")
        )
        .join(nodes.drop("first_id"), "node")
        .join(degrees, "node", "left")
        .withColumn("n_links", zeroifnull("n_links") + col("copies") - 1)
    )
    valid_df = join_group_aggregates(df.filter(is_valid), node_stats, ["vector"])
    invalid_df = df.filter(~is_valid).select("id", lit(0), "id")
    return (
        valid_df.select("id", "n_links", "component_id")
        .union(invalid_df)
        .withColumn("kept", coalesce(col("id") == col("component_id"), lit(False)))
        .withColumnRenamed("id", id_column)
    )


def _find_shared_caps(nodes: DataFrame, filters: dict[int, CapFilters]) -> DataFrame:
    """Return a row per ``node`` and ``cap`` with multiple ``members``. Only ids are shuffled."""

    def assign_caps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_dimension(batches):
            unit_vectors = _to_normalized_matrix(batch["vector"])
            row_idx, filter_ids = filters[unit_vectors.shape[1]].decode(unit_vectors)
            cap_ids = filter_ids * len(filters) + sorted(filters).index(
                unit_vectors.shape[1]
            )
            yield pa.record_batch(
                [batch["node"].take(row_idx), cap_ids], names=["node", "cap"]
            )

    postings = materialize(
        nodes.select("node", "vector").mapInArrow(assign_caps, "node long, cap long")
    )
    cap_sizes = (
        postings.groupBy("cap").agg(F.count("*").alias("members")).filter("members > 1")
    )
    return materialize(join_group_aggregates(postings, cap_sizes, ["cap"]))


def _find_verified_links(
    nodes: DataFrame, caps: DataFrame, threshold: float, tile_size: int
) -> DataFrame:
    """Return links from ``node`` to ``other``, each adding ``n_links`` to the node's degree.

    Each pair is counted once: in its largest shared cap, or as an individual candidate pair if it
    shares only small caps.
    """
    is_small = col("members") <= _SMALL_BUCKET_SIZE
    caps_by_size = sort_array(collect_list(struct("members", "cap")), asc=False)
    large_caps = (
        caps.filter(~is_small).groupBy("node").agg(caps_by_size.alias("crowds"))
    )
    nodes_with_caps = materialize(
        nodes.drop("first_id").join(large_caps, "node", "left")
    )

    small_caps = caps.filter(is_small).select("cap", "node")
    endpoints = nodes_with_caps.select(
        "node", "vector", "copies", col("crowds.cap").alias("caps")
    )
    candidate_pairs = (
        small_caps.join(small_caps.toDF("cap", "other"), "cap")
        .filter("node < other")
        .select("node", "other")
        .distinct()
        .join(endpoints, "node")
        .join(
            endpoints.toDF("other", "other_vector", "other_copies", "other_caps"),
            "other",
        )
        .filter(~coalesce(arrays_overlap("caps", "other_caps"), lit(False)))
        .drop("caps", "other_caps")
    )

    large_cap_nodes = materialize(
        with_cap_cores(nodes_with_caps.dropna(subset="crowds"), threshold, tile_size)
    )
    tiles = assign_tiles(large_cap_nodes, tile_size).groupBy("cap", "low", "high")
    return (
        candidate_pairs.mapInArrow(
            partial(_verify_pairs, threshold=threshold), _LINKS_SCHEMA
        )
        .union(
            tiles.applyInArrow(
                lambda tile: _verify_tile(tile, threshold), _LINKS_SCHEMA
            )
        )
        .union(links_within_cores(large_cap_nodes))
    )


def _verify_pairs(
    batches: Iterator[pa.RecordBatch], threshold: float
) -> Iterator[pa.RecordBatch]:
    for batch in _rebatch_by_dimension(batches):
        cosine = np.vecdot(
            _to_normalized_matrix(batch["vector"]),
            _to_normalized_matrix(batch["other_vector"]),
        )
        matches = batch.filter(cosine >= threshold)
        for columns in (["node", "other", "other_copies"], ["other", "node", "copies"]):
            yield matches.select(columns).rename_columns(["node", "other", "n_links"])


def _verify_tile(tile: pa.Table, threshold: float) -> pa.Table:
    """Compare two partitions of a large cap, or one partition with itself."""
    node_ids, copies, part_ids = (
        tile[name].to_numpy() for name in ("node", "copies", "part")
    )
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    left = np.flatnonzero(part_ids == low)
    right = np.flatnonzero(part_ids == high)
    unit_vectors = _to_normalized_matrix(tile["vector"].combine_chunks())

    resolved_caps = tile["earlier"].combine_chunks()
    caps, cap_idx = np.unique(resolved_caps.flatten().to_numpy(), return_inverse=True)
    membership = np.zeros((len(node_ids), len(caps)), np.float32)
    membership[
        np.repeat(np.arange(len(node_ids)), resolved_caps.value_lengths()), cap_idx
    ] = 1
    is_match = (membership[left] @ membership[right].T == 0) & (
        unit_vectors[left] @ unit_vectors[right].T >= threshold
    )

    left_idx, right_idx = np.nonzero(np.triu(is_match, 1) if low == high else is_match)
    left, right = left[left_idx], right[right_idx]
    degrees = np.bincount(left, copies[right], len(node_ids))
    degrees += np.bincount(right, copies[left], len(node_ids))
    linked_idx, root_idx = connected_components(left, right)
    n_links = degrees[linked_idx].astype(np.int64)
    return pa.table(
        {"node": node_ids[linked_idx], "other": node_ids[root_idx], "n_links": n_links}
    )


def _rebatch_by_dimension(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Split the rows into small batches whose vectors all have the same dimension."""
    for batch in batches:
        dimensions = batch["vector"].value_lengths().to_numpy()
        for dimension in np.unique(dimensions):
            dimension_batch = batch.filter(dimensions == dimension)
            for start in range(0, len(dimension_batch), _VECTOR_BATCH_SIZE):
                yield dimension_batch.slice(start, _VECTOR_BATCH_SIZE)


def _to_normalized_matrix(vectors: pa.ListArray) -> np.ndarray:
    return normalize_rows(vectors.flatten().to_numpy().reshape(len(vectors), -1))
