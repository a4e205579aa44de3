"""Test SimHash duplicate groups against brute-force fingerprints and edges."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import lit, xxhash64
from xxhash import xxh64_intdigest

from erario.llm import queries, simhash
from erario.llm.components import with_component_ids
from erario.llm.tables import SCHEMAS
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    sort_rows,
    prose,
    read_corpus_rows,
    write_corpus,
)
from tests.llm.graphs import find_min_reachable_ids


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_groups(rows):
    fingerprints = [reference_fingerprint(row[1]) for row in rows]
    pairs = combinations(range(len(rows)), 2)
    edges = [
        (a, b) for a, b in pairs if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    ]
    ids = [row[0] for row in rows]
    return zip(
        ids, map("{:016x}".format, fingerprints), find_min_reachable_ids(ids, edges)
    )


def test_groups_match_brute_force(spark, tmp_path, sample_dir):
    long_text = prose(1, 70_000)
    near_duplicates = [prose(2, 900).replace("the", "a", edits) for edits in range(30)]
    rows = make_documents(
        [
            *EDGE_CASE_TEXTS,
            long_text,
            long_text + " more",
            *near_duplicates,
            "two  words",
            "a b c d",
        ]
    )
    rows += [
        rows[-1],
        (None, near_duplicates[0], None, None, None),
        (None, "nameless", None, None, None),
    ]
    rows += [
        (doc_id + 40, *rest)
        for doc_id, *rest in read_corpus_rows(sample_dir, "documents")
    ]
    result_df = queries.simhash_duplicates(
        spark, write_corpus(tmp_path, documents=rows)
    )
    assert sort_rows(result_df.collect()) == sort_rows(reference_groups(rows))


def test_single_shingle_fingerprint_matches_spark_xxhash64(spark):
    expected = spark.range(1).select(xxhash64(lit("é b c"))).first()[0]
    assert simhash.fingerprint("é\tB  c".encode(), 3) == expected


@pytest.mark.parametrize(
    ("max_distance", "bucket_limit"), [(2, 256), (2, 12), (3, 150), (0, 4)]
)
def test_splitting_oversized_buckets_preserves_components(
    spark, max_distance, bucket_limit
):
    rng = random.Random(5)
    base_hash = rng.getrandbits(64)
    bit_flips = (rng.sample(range(20, 64), rng.randint(3, 5)) for _ in range(1200))
    nodes = np.array(
        sorted({base_hash ^ sum(1 << bit for bit in bits) for bits in bit_flips}),
        np.uint64,
    )
    expected_edges = np.argwhere(
        np.bitwise_count(nodes[:, None] ^ nodes) <= max_distance
    ).tolist()
    nodes = nodes.view(np.int64).tolist()

    nodes_df = spark.createDataFrame([(node,) for node in nodes], "node long")
    edges = simhash.hamming_links(nodes_df, max_distance, bucket_limit).collect()
    node_index = {node: i for i, node in enumerate(nodes)}
    actual_edges = [(node_index[a], node_index[b]) for a, b in edges]
    assert find_min_reachable_ids(nodes, actual_edges) == find_min_reachable_ids(
        nodes, expected_edges
    )


@pytest.mark.parametrize("fingerprints", [1, 10**7, 10**11])
def test_every_bit_pair_is_excluded_by_at_least_one_mask(fingerprints):
    masks = simhash._refine_masks(0, simhash._block_count(fingerprints, 2), 2)
    assert all(
        2 ** ((mask % (1 << 64)).bit_count() + 1) >= fingerprints for mask in masks
    )
    for a, b in combinations(range(64), 2):
        assert any(mask & (1 << a | 1 << b) == 0 for mask in masks)


@pytest.mark.parametrize("links_per_task", [0, 40, 10_000])
def test_components_are_independent_of_contraction_threshold(spark, links_per_task):
    ids = random.Random(3).sample(range(1000), 200)
    edges = [(i, i + 1) for i in range(150) if i % 60] + [
        (160, i) for i in range(161, 190)
    ]
    result_df = with_component_ids(
        spark.createDataFrame(list(enumerate(ids)), "node long, first_id long"),
        spark.createDataFrame(edges, "a long, b long"),
        links_per_task,
    )
    assert [
        row.component_id for row in result_df.orderBy("node").collect()
    ] == find_min_reachable_ids(ids, edges)


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_deduplication_keeps_exactly_one_row_per_group(
    spark, configured, broadcast_bytes
):
    configured({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rows = [
        (5, prose(1), "en", "b", 1),
        (5, prose(1), "en", "a", 1),
        (5, prose(1), "en", "a", 1),
        (None, prose(1), "en", "a", 1),
        (9, prose(1).upper(), "en", "a", 1),
        (9, prose(2), "en", "a", 1),
        (None, prose(3), None, None, None),
        (11, None, None, None, None),
        (12, "", None, None, None),
    ]
    docs_df = spark.createDataFrame(rows, SCHEMAS["documents"])
    deduped_df = simhash.drop_near_duplicates(docs_df, broadcast_bytes=broadcast_bytes)
    assert sort_rows(deduped_df.collect()) == sort_rows(
        [rows[1], rows[5], rows[6], rows[7]]
    )


def test_small_duplicate_set_is_dropped_without_shuffling_texts(spark, configured):
    configured({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rows = make_documents([prose(1), prose(2), prose(1).upper(), prose(2)])
    deduped_df = simhash.drop_near_duplicates(
        spark.createDataFrame(rows, SCHEMAS["documents"])
    )
    assert not re.search(
        r"\bExchange ", deduped_df._jdf.queryExecution().executedPlan().toString()
    )
    assert sort_rows(deduped_df.collect()) == sort_rows(rows[:2])
