"""SimHash near-duplicate detection, with pigeonhole blocking for candidate generation.

When split into more blocks than the maximum Hamming distance, two fingerprints within that distance
match on at least one block (Manku, Jain and Das Sarma, 2007). Only such candidates are compared.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bitwise_not,
    col,
    collect_set,
    explode,
    isnull,
    lit,
    row_number,
    size,
    struct,
    to_json,
    xxhash64,
)
from xxhash import xxh64_intdigest

from erario.llm.components import connected_components, with_component_ids
from erario.llm.expressions import (
    nested_literal,
    unique_column_name,
    text_bytes,
    text_or_empty,
)
from erario.llm.workers import map_slices
from erario.operators.groups import join_group_aggregates
from erario.operators.lookups import BROADCAST_BYTES, prepare_lookup_table
from erario.sources.scratch import materialize
from erario.sources.workers import ship_package, iter_slice_bounds

BUCKET_LIMIT = 256
_HASH_SEED = 42
_IDENTITY_BYTES = 48
_SHINGLE_BATCH_SIZE = 65_535
_FINGERPRINT_BATCH_SIZE = 20_000


def simhash_groups(
    docs: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = 3,
    max_distance: int = 2,
) -> DataFrame:
    """Return the id, 64-bit ``fingerprint`` and ``component_id`` of each document.

    Documents are linked if their fingerprints differ in at most ``max_distance`` bits. The
    component id is the smallest id in the connected component. No link is missed, and no text is
    shuffled.

    Null texts and texts without words have fingerprint zero and are linked as usual. Texts are not
    truncated. Duplicate rows and ids are preserved. Rows with a null id are linked but never supply
    the component id. Empty input gives an empty result. Other columns are dropped.
    """
    keyed_df = docs.select(
        col(id_column).alias("key"), text_or_empty(text_column).alias("text")
    )
    fingerprints = materialize(_compute_fingerprints(keyed_df, shingle_words))
    grouped_df = join_group_aggregates(
        fingerprints, _group_by_fingerprint(fingerprints, max_distance), ["node"]
    )
    renames = {"key": id_column, "node": "fingerprint"}
    return grouped_df.select(*renames, "component_id").withColumnsRenamed(renames)


def drop_near_duplicates(
    docs: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = 3,
    max_distance: int = 2,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Keep exactly one row per ``simhash_groups`` component, preserving all columns.

    The row with the smallest id is kept, with nulls sorted last. Ties are broken by row content,
    so the result is deterministic.

    Texts are shuffled once if the list of rows to drop exceeds ``broadcast_bytes``, or if some rows
    have the same id and text. Otherwise they are filtered without a shuffle.
    """
    text = text_or_empty(text_column)
    row_key = struct(
        isnull(id_column).alias("unnamed"),
        col(id_column).alias("id"),
        xxhash64(text).alias("content"),
    )
    keyed_df = docs.select(row_key.alias("key"), text.alias("text"))
    fingerprints = materialize(
        _compute_fingerprints(keyed_df, shingle_words).groupBy("key", "node").count()
    )
    representatives = _group_by_fingerprint(fingerprints, max_distance).filter(
        "first_id = component_id"
    )
    key_column = unique_column_name(docs, "key")
    keys_to_drop = fingerprints.select(col("key").alias(key_column)).join(
        representatives.select(col("first_id").alias(key_column)),
        key_column,
        "left_anti",
    )
    keys_to_drop = prepare_lookup_table(
        keys_to_drop,
        _IDENTITY_BYTES + text_bytes(col(key_column)["id"]),
        broadcast_bytes,
    )

    unique_docs = docs.withColumn(key_column, row_key)
    if not fingerprints.filter("count > 1").isEmpty():
        unique_docs = _deduplicate_by_key(unique_docs, key_column, text_column)
    return unique_docs.join(keys_to_drop, key_column, "left_anti").drop(key_column)


def _deduplicate_by_key(
    docs: DataFrame, key_column: str, text_column: str
) -> DataFrame:
    # Spark also applies the window group limit before the shuffle, so duplicates don't cause skew.
    rank_column = unique_column_name(docs, "place")
    ranked_df = docs.withColumn(
        rank_column, to_json(struct("*").dropFields(text_column))
    )
    ranked_df = ranked_df.withColumn(
        rank_column,
        row_number().over(Window.partitionBy(key_column).orderBy(rank_column)),
    )
    return ranked_df.filter(col(rank_column) == 1).drop(rank_column)


def _compute_fingerprints(keyed_df: DataFrame, shingle_words: int) -> DataFrame:
    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        encoded = texts.cast(pa.large_binary()).to_pylist()
        return pa.array(
            [fingerprint(text, shingle_words) for text in encoded], pa.int64()
        )

    node = map_slices(keyed_df.sparkSession, col("text"), fingerprint_batch, "long")
    return keyed_df.select("key", node.alias("node"))


def _group_by_fingerprint(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Assign a component id to each distinct fingerprint, so duplicates add no extra work."""
    nodes = materialize(
        fingerprints.groupBy("node").agg(F.min("key").alias("first_id"))
    )
    return with_component_ids(nodes, hamming_links(nodes.select("node"), max_distance))


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the signed SimHash of UTF-8 text by a bitwise majority vote of its shingle hashes.

    Only A to Z are lowercased, and words are split on ASCII whitespace only. A text shorter than
    ``shingle_words`` is treated as a single shingle.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = map(xxh64_intdigest, shingles, repeat(_HASH_SEED))
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), "<u8")):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(batch)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), "little", signed=True
    )


def hamming_links(
    fingerprints: DataFrame, max_distance: int, bucket_limit: int = BUCKET_LIMIT
) -> DataFrame:
    """Return edges that give the same connected components as all pairs within ``max_distance``.

    The distinct fingerprints in ``node`` are bucketed by their bits under a mask. A bucket with
    more than ``bucket_limit`` members is split on blocks of its remaining bits, without losing any
    pairs. This bounds the work per fingerprint, even in a very large near-duplicate cluster.
    """
    if not 0 <= max_distance < 32:
        raise ValueError("max_distance must be between 0 and 31")
    ship_package(fingerprints.sparkSession)
    members = fingerprints.select("node", lit(0).cast("long").alias("mask"))
    masks, num_blocks, finalized = (
        [0],
        _block_count(fingerprints.count(), max_distance),
        [],
    )
    while True:
        refined_masks = {
            mask: _refine_masks(mask, num_blocks, max_distance) for mask in masks
        }
        next_masks = nested_literal(refined_masks, "map<string, array<long>>")[
            col("mask").cast("string")
        ]
        members = members.select("node", explode(next_masks).alias("mask"))
        members = members.withColumn("bits", col("node").bitwiseAND(col("mask")))
        can_split = bit_count(bitwise_not("mask")) > max_distance
        bucket_sizes = members.groupBy("mask", "bits").count()
        oversized = materialize(
            bucket_sizes.filter((col("count") > bucket_limit) & can_split)
        )
        masks = oversized.agg(collect_set("mask")).first()[0]
        if not masks:
            break
        finalized.append(members.join(oversized, ["mask", "bits"], "left_anti"))
        members = materialize(members.join(oversized, ["mask", "bits"], "left_semi"))
        num_blocks = max_distance + 1

    buckets = reduce(DataFrame.unionByName, [*finalized, members]).groupBy(
        "mask", "bits"
    )
    candidates = buckets.agg(collect_set("node").alias("nodes")).filter(
        size("nodes") > 1
    )
    verify = partial(_verify_buckets, max_distance=max_distance)
    return candidates.select("nodes").mapInArrow(verify, "node long, other long")


def _block_count(num_fingerprints: int, max_distance: int) -> int:
    """Return the fewest blocks that make bucket collisions of unrelated fingerprints unlikely."""
    required_bits = math.log2(max(num_fingerprints, 1))
    for num_blocks in range(max_distance + 1, max_distance + 4):
        if 64 * (num_blocks - max_distance) / num_blocks >= required_bits:
            break
    return num_blocks


def _refine_masks(mask: int, num_blocks: int, max_distance: int) -> list[int]:
    """Extend ``mask`` with combinations of blocks of its unmasked bits.

    Any pair within ``max_distance`` that matches on ``mask`` matches on at least one extension.
    """
    free_bits = [
        1 << bit if bit < 63 else -(1 << 63) for bit in range(64) if not mask >> bit & 1
    ]
    block_masks = [sum(free_bits[block::num_blocks]) for block in range(num_blocks)]
    return [
        mask + sum(subset)
        for subset in combinations(block_masks, num_blocks - max_distance)
    ]


def _verify_buckets(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Compute Hamming distances within each bucket and emit one edge per linked fingerprint."""
    for batch in batches:
        buckets = batch["nodes"]
        sizes = buckets.value_lengths().to_numpy()
        for start, stop in iter_slice_bounds(sizes, _FINGERPRINT_BATCH_SIZE):
            nodes = buckets[start:stop].flatten().to_numpy()
            bucket_end = np.repeat(np.cumsum(sizes[start:stop]), sizes[start:stop])
            indices, edges = np.arange(len(nodes)), []
            for offset in range(1, sizes[start:stop].max()):
                indices = indices[indices + offset < bucket_end[indices]]
                pairs = np.stack([nodes[indices], nodes[indices + offset]])
                distance = np.bitwise_count((pairs[0] ^ pairs[1]).view(np.uint64))
                edges.append(pairs[:, distance <= max_distance])
            yield pa.record_batch(
                list(connected_components(*np.hstack(edges))), names=["node", "other"]
            )
