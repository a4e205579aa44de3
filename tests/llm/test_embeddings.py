"""Test spherical cap filters and embedding groups against brute-force references."""

import math
from dataclasses import replace
from itertools import combinations

import numpy as np
import pytest

from erario.llm import cap_filters, queries
from erario.llm.cap_filters import CapFilters, normalize_rows
from erario.llm.crowded_caps import assign_tiles, links_within_cores, with_cap_cores
from erario.llm.embeddings import embedding_groups
from erario.llm.tables import SCHEMAS
from tests.llm.corpora import sort_rows, write_corpus
from tests.llm.graphs import find_min_reachable_ids


def make_vectors_at_cosine(vectors, cosine, rng):
    orthogonal = rng.standard_normal(vectors.shape)
    orthogonal = normalize_rows(
        orthogonal - vectors * np.vecdot(orthogonal, vectors)[:, None]
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def make_embedding_rows(*matrices):
    vectors = [row for matrix in matrices for row in matrix.astype(np.float32).tolist()]
    return [(len(vectors) - i, vector, i % 3) for i, vector in enumerate(vectors)]


def reference_groups(rows):
    unit_vectors = {
        i: np.array(vector) / math.hypot(*vector)
        for i, (_, vector, _) in enumerate(rows)
        if vector
        and None not in vector
        and all(map(math.isfinite, vector))
        and any(vector)
    }
    same_dim_pairs = [
        (a, b)
        for a, b in combinations(unit_vectors, 2)
        if len(unit_vectors[a]) == len(unit_vectors[b])
    ]
    edges = [
        (a, b) for a, b in same_dim_pairs if unit_vectors[a] @ unit_vectors[b] >= 0.9
    ]
    degrees = np.bincount(np.ravel(edges), minlength=len(rows)).tolist()
    ids = [row[0] for row in rows]
    groups = zip(ids, degrees, find_min_reachable_ids(ids, edges))
    return [
        (vec_id, degree, min_id, vec_id is not None and vec_id == min_id)
        for vec_id, degree, min_id in groups
    ]


def test_list_decoding_returns_exactly_the_matching_filters():
    filters = replace(
        CapFilters.design(64, 100, 0.9, 0.01, seed=1), words=9, height=0.25, codes=2
    )
    unit_vectors = normalize_rows(np.random.default_rng(0).standard_normal((40, 64)))
    directions = [
        (
            first[:, :, None, None] + second[:, None, :, None] + third[:, None, None, :]
        ).reshape(64, -1)
        for first, second, third in cap_filters._codeword_directions(filters)
    ]
    expected = set(
        zip(*np.nonzero(unit_vectors @ np.hstack(directions) >= filters.height))
    )
    assert len(expected) > 400 and set(zip(*filters.decode(unit_vectors))) == expected


@pytest.mark.parametrize(
    ("dimension", "vectors"), [(3, 10), (64, 50_000), (64, 10**7), (384, 10**5)]
)
def test_pairs_at_threshold_share_a_filter_at_any_scale(dimension, vectors):
    filters = CapFilters.design(dimension, vectors, 0.9, 0.001, seed=0)
    rng = np.random.default_rng(9)
    base = normalize_rows(rng.standard_normal((1000, dimension)))
    caps = [
        set(zip(*filters.decode(side)))
        for side in (base, make_vectors_at_cosine(base, 0.9, rng))
    ]
    assert len({pair for pair, _ in caps[0] & caps[1]}) >= 990
    assert len(caps[0]) < 150 * len(base)


def test_groups_match_brute_force_on_edge_case_vectors(spark, tmp_path):
    rng = np.random.default_rng(1)
    base = normalize_rows(rng.standard_normal((40, 64)))
    neighbours = make_vectors_at_cosine(base[:20], 0.93, rng)
    rows = make_embedding_rows(
        base,
        7 * neighbours,
        make_vectors_at_cosine(neighbours, 0.93, rng),
        make_vectors_at_cosine(base[20:], 0.8999, rng),
    )
    invalid = [
        None,
        [],
        [0.0, 0.0],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    low_dim = [
        [1.0, 0.0],
        [3e38, 1e37],
        [1e-40, -0.0],
        [0.0, 1.0],
        [-1.0, 0.0],
        [2.0],
        [5.0],
    ]
    rows += [
        (200 + i, vector, None) for i, vector in enumerate(invalid + invalid + low_dim)
    ]
    rows += [
        rows[0],
        (None, rows[1][1], 0),
        (None, None, None),
        (rows[2][0], [0.0, 0.0, 1.0], 0),
    ]
    actual = queries.embedding_duplicates(
        spark, write_corpus(tmp_path, embeddings=rows)
    )
    assert sort_rows(actual.collect()) == sort_rows(reference_groups(rows))


def test_tiling_counts_each_pair_once_in_large_cluster(spark, many_partitions):
    rng = np.random.default_rng(2)
    centre = normalize_rows(rng.standard_normal((1, 64)))
    cluster = make_vectors_at_cosine(centre.repeat(150, axis=0), 0.985, rng)
    rows = make_embedding_rows(
        cluster, centre.repeat(100, axis=0), rng.standard_normal((100, 64))
    )
    actual = embedding_groups(
        spark.createDataFrame(rows, SCHEMAS["embeddings"]), tile_size=32
    )
    assert sort_rows(actual.collect()) == sort_rows(reference_groups(rows))


def test_overlapping_dense_and_sparse_clusters_match_brute_force(spark):
    rng = np.random.default_rng(4)
    centre = normalize_rows(rng.standard_normal((1, 64)))
    neighbour = make_vectors_at_cosine(centre, 0.91, rng)
    cluster_specs = [
        (centre, 0.995),
        (centre, 0.9747),
        (centre, 0.95),
        (neighbour, 0.99),
    ]
    clusters = [
        make_vectors_at_cosine(centroid.repeat(90, axis=0), cosine, rng)
        for centroid, cosine in cluster_specs
    ]
    rows = make_embedding_rows(
        *clusters,
        clusters[0][:9],
        1e30 * clusters[2][:9],
        rng.standard_normal((50, 64)),
    )
    vectors = spark.createDataFrame(rows, SCHEMAS["embeddings"])
    actual = embedding_groups(vectors, tile_size=48, miss_rate=1e-7)
    assert sort_rows(actual.collect()) == sort_rows(reference_groups(rows))


@pytest.mark.parametrize(
    ("cosine", "rows_each", "in_core"), [(0.99, 0, 400), (0.9, 20, 0)]
)
def test_cluster_spanning_many_caps_is_compared_at_most_once(
    spark, cosine, rows_each, in_core
):
    rng = np.random.default_rng(5)
    cluster = make_vectors_at_cosine(
        normalize_rows(rng.standard_normal((1, 64))).repeat(400, 0), cosine, rng
    )
    caps = [(400, cap) for cap in reversed(range(30))]
    nodes = spark.createDataFrame(
        [(node, vector, 1, caps) for node, vector, _ in make_embedding_rows(cluster)],
        "node long, vector array<float>, copies long, crowds array<struct<members long, cap long>>",
    )
    nodes_with_cores = with_cap_cores(nodes, 0.9, tile_size=20)
    assert assign_tiles(nodes_with_cores, tile_size=20).count() == 400 * rows_each
    assert [row.n_links for row in links_within_cores(nodes_with_cores).collect()] == [
        399
    ] * in_core


def test_recall_just_above_threshold(spark):
    rng = np.random.default_rng(3)
    base = normalize_rows(rng.standard_normal((1500, 64)))
    rows = make_embedding_rows(base, make_vectors_at_cosine(base, 0.9001, rng))
    actual = embedding_groups(
        spark.createDataFrame(rows, SCHEMAS["embeddings"])
    ).collect()
    assert {row.n_links for row in actual} <= {0, 1}
    assert sum(row.n_links for row in actual) >= 0.99 * len(rows)
