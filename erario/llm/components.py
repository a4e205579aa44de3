"""Group near duplicates into connected components."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erario.operators.graphs import contract_graph, apply_merges
from erario.operators.groups import with_group_aggregates
from erario.sources.scratch import materialize
from erario.sources.workers import ship_package

LINKS_PER_TASK = 1_000_000


def with_component_ids(
    nodes: DataFrame, links: DataFrame, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Add ``component_id``, the minimum ``first_id`` in the connected component of each ``node``.

    ``links`` is a two-column edge list. The graph is contracted in a logarithmic number of
    distributed passes until at most ``links_per_task`` links (16 bytes each) remain. A single task
    then resolves those.
    """
    ship_package(nodes.sparkSession)
    merges, remaining_links = contract_graph(links, leave=links_per_task)
    final_merge = remaining_links.repartition(1).mapInArrow(
        _resolve_local_components, "node long, component long"
    )
    labeled_nodes = materialize(apply_merges(nodes, "node", [*merges, final_merge]))
    component_id = F.min("first_id").alias("component_id")
    return with_group_aggregates(labeled_nodes, ["component"], component_id).drop(
        "component"
    )


def _resolve_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if all_batches := list(batches):
        endpoints = [
            column.to_numpy() for column in pa.Table.from_batches(all_batches).columns
        ]
        yield pa.record_batch(
            list(connected_components(*endpoints)), names=["node", "component"]
        )


def connected_components(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the linked nodes in ascending order and the minimum node in each one's component.

    The resulting pairs preserve the connectivity of the input links, with one row per node.
    """
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return nodes, nodes[parent]
