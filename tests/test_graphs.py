"""Tests for connected components and hierarchical rollups on long chains, stars and cycles."""

import random
from collections import Counter, defaultdict
from itertools import pairwise

from erario.operators.graphs import sum_over_descendants, with_components
from tests import brute_force
from tests.building import make_df
from tests.comparing import rows


def test_components_match_brute_force(spark):
    rng = random.Random(8)
    chain_edges = list(pairwise(range(600)))
    star_edges = [(1000, leaf) for leaf in range(600, 1400)]
    random_edges = [
        (rng.randrange(1400, 2000), rng.randrange(1400, 2000)) for _ in range(330)
    ]
    edges = chain_edges + star_edges + random_edges + random_edges[:20] + [(2001, 2001)]
    nodes = range(2010)

    nodes_by_component = defaultdict(set)
    components_df = with_components(
        spark.range(len(nodes)), "id", make_df(spark, edges, "a bigint, b bigint")
    )
    for node, component in rows(components_df):
        nodes_by_component[component].add(node)
    expected = brute_force.find_connected_components(nodes, edges).values()
    assert set(map(frozenset, nodes_by_component.values())) == set(
        map(frozenset, expected)
    )


def test_sums_over_descendants_match_brute_force(spark):
    rng = random.Random(9)
    parents = {0: None, **{node + 1: node for node in range(150)}}
    for cycle in (range(200, 201), range(210, 212), range(220, 284), range(300, 337)):
        members = rng.sample(cycle, len(cycle))
        parents.update(pairwise([*members, members[0]]))
    parents[400] = 404_404
    for node in range(401, 900):
        parents[node] = rng.choice([node - 1, rng.choice(list(parents))])

    expected = Counter()
    for node in parents:
        ancestor, visited = node, set()
        while ancestor in parents and ancestor not in visited:
            visited.add(ancestor)
            expected[ancestor] += node + 1
            ancestor = parents[ancestor]
    node_rows = [(node, parent, node + 1) for node, parent in parents.items()]
    nodes_df = make_df(spark, node_rows, "id bigint, parent bigint, value bigint")
    assert rows(sum_over_descendants(nodes_df, "id", "parent", ["value"])) == sorted(
        expected.items()
    )


def test_isolated_cycle_counts_each_node_once(spark):
    nodes_df = make_df(
        spark,
        [(n, (n + 1) % 9, 1) for n in range(9)],
        "id int, parent int, value bigint",
    )
    assert rows(sum_over_descendants(nodes_df, "id", "parent", ["value"])) == [
        (n, 9) for n in range(9)
    ]
