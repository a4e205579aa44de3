"""Connected components by breadth-first search, as a reference for the distributed version."""

from collections import defaultdict


def find_min_reachable_ids(ids, edges):
    """For each index in ``ids``, return the minimum non-null ID in its connected component."""
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    min_ids = {}
    for start in range(len(ids)):
        if start not in min_ids:
            visited, frontier = set(), {start}
            while frontier:
                visited |= frontier
                frontier = (
                    set().union(*(neighbours[node] for node in frontier)) - visited
                )
            non_null_ids = [ids[node] for node in visited if ids[node] is not None]
            min_ids |= dict.fromkeys(visited, min(non_null_ids, default=None))
    return [min_ids[node] for node in range(len(ids))]
