"""Exact nearest-neighbour matching by edit distance, using blocking to avoid a cross join.

If two strings are at most k edits apart and one is split into k + 1 segments, at least one segment
appears unchanged in the other, near its original position (Li, Deng, Wang and Feng, "Pass-Join",
VLDB 2011). Only strings that share such a segment need to be compared.

Names often share long common phrases, which skews the block sizes. After removing the shared
segment, the remainders are still at most k edits apart, so an oversized block is split repeatedly,
where its strings vary most, until its probe or target side is small. Remainders too short to split
are matched by wildcard patterns instead. Blocking never discards the nearest target.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    ceil,
    char_length,
    col,
    concat,
    count_if,
    explode,
    get,
    getbit,
    greatest,
    least,
    left,
    levenshtein,
    lit,
    percentile,
    posexplode,
    sequence,
    split,
    struct,
    substr,
    when,
    xxhash64,
)

from erario.operators.groups import join_group_aggregates
from erario.sources.scratch import materialize

# A block is compared pairwise once its probe or target side has at most this many strings.
SMALL_SIDE_LIMIT = 128

_BLOCK_KEY = ["scope", "block", "size"]
_ENTRY_COLUMNS = [*_BLOCK_KEY, "is_target", "label", "text"]


def find_nearest_matches(
    probes: DataFrame,
    targets: DataFrame,
    max_distance: int,
    small_side: int = SMALL_SIDE_LIMIT,
) -> DataFrame:
    """Return the nearest target for each probe that has one within ``max_distance``.

    ``probes`` has ``scope`` and ``text`` columns; ``targets`` also has ``label``. Strings are only
    matched within the same scope. The result has ``scope``, ``text``, ``distance`` and the
    ``label`` of the nearest target. Ties are broken by the smallest label.
    """
    probes = probes.select("scope", "text").distinct()
    targets = materialize(
        targets.groupBy("scope", "text").agg(F.min("label").alias("label"))
    )
    return _nearest_within(probes, targets, max_distance, small_side)


def _nearest_within(
    probes: DataFrame,
    targets: DataFrame,
    limit: int,
    small_side: int,
    may_narrow: bool = True,
) -> DataFrame:
    entries = _length_blocks(probes, targets, limit)
    candidate_dfs, oversized_counts = [], []
    while True:
        entries = materialize(_flag_oversized_blocks(entries, small_side))
        candidate_dfs.append(entries.filter(~col("crowded")).select(*_ENTRY_COLUMNS))
        is_splittable = col("size") > limit
        counts = dict(
            entries.filter("crowded").groupBy(is_splittable).count().collect()
        )
        if counts.get(False):
            candidate_dfs.append(
                _wildcard_blocks(entries.filter(col("crowded") & ~is_splittable))
            )
        oversized_df = entries.filter(col("crowded") & is_splittable)
        oversized_counts.append(counts.get(True, 0))
        if oversized_counts[-1] == 0:
            return _compare(reduce(DataFrame.unionByName, candidate_dfs), limit)
        if may_narrow and limit > 1 and oversized_counts[-1] > oversized_counts[0]:
            break
        entries = _split_blocks(oversized_df, limit)

    # Splitting left more rows in oversized blocks, so the strings are similar and most probes have
    # many matches. A lower limit resolves those far more cheaply; only the rest need the full limit.
    matched_df = materialize(_nearest_within(probes, targets, limit - 1, small_side))
    unmatched_df = probes.join(matched_df, ["scope", "text"], "left_anti")
    return matched_df.union(
        _nearest_within(unmatched_df, targets, limit, small_side, may_narrow=False)
    )


def _length_blocks(probes: DataFrame, targets: DataFrame, limit: int) -> DataFrame:
    """Build the initial blocks: targets of one length, and probes within ``limit`` of that length.

    ``rest`` is the remainder of an entry's text that its block has not matched yet, and ``size`` is
    the remainder length of the block's targets.
    """
    length = char_length("text")
    candidate_sizes = sequence(greatest(length - limit, lit(0)), length + limit)
    probes_df = probes.withColumn("size", explode(candidate_sizes)).withColumn(
        "is_target", lit(False)
    )
    targets_df = targets.withColumns({"size": length, "is_target": lit(True)})
    return targets_df.unionByName(probes_df, allowMissingColumns=True).withColumns(
        {"block": lit(0).cast("bigint"), "rest": col("text")}
    )


def _flag_oversized_blocks(entries: DataFrame, small_side: int) -> DataFrame:
    """Drop blocks with no probes or no targets, and flag those over ``small_side`` on both sides."""
    min_side_count = least(count_if("is_target"), count_if(~col("is_target")))
    blocks_df = (
        entries.groupBy(*_BLOCK_KEY)
        .agg(min_side_count.alias("smaller_side"))
        .filter(col("smaller_side") > 0)
        .select(*_BLOCK_KEY, (col("smaller_side") > small_side).alias("crowded"))
    )
    return join_group_aggregates(entries, blocks_df, _BLOCK_KEY)


def _choose_segment_bounds(targets: DataFrame, limit: int) -> DataFrame:
    """Return each block's bounds for ``limit + 1`` non-empty segments of similar variability."""
    chars_df = targets.select(
        *_BLOCK_KEY, posexplode(split("rest", "")).alias("place", "letter")
    )
    variability_df = (
        chars_df.groupBy(*_BLOCK_KEY, "place", "letter")
        .count()
        .groupBy(*_BLOCK_KEY, "place")
        .agg((F.sum("count") - F.max("count")).alias("dissenters"))
    )
    fractions = lit([segment / (limit + 1) for segment in range(limit + 1)])
    percentiles_df = variability_df.groupBy(*_BLOCK_KEY).agg(
        percentile("place", fractions, col("dissenters")).alias("balance_points")
    )
    bounds = [lit(0)]
    for segment in range(1, limit + 1):
        ideal_start = ceil(get("balance_points", segment)).cast("int")
        max_start = col("size") - (limit + 1 - segment)
        bounds.append(greatest(bounds[-1] + 1, least(ideal_start, max_start)))
    return percentiles_df.select(*_BLOCK_KEY, array(*bounds, col("size")).alias("cuts"))


def _split_blocks(oversized_df: DataFrame, limit: int) -> DataFrame:
    """Assign each entry to one sub-block for every segment it could share with a match."""
    bounds_df = _choose_segment_bounds(oversized_df.filter("is_target"), limit)
    remainder = col("rest")
    segment = col("piece")
    start = col("start")
    width = col("width")
    # Some unchanged segment has at most `segment` edits before it and `limit - segment` after it.
    length_diff = char_length(remainder) - col("size")
    probe_shifts = sequence(
        greatest(-segment, length_diff - (limit - segment)),
        least(segment, length_diff + (limit - segment)),
    )
    shifts = when(col("is_target"), lit([0])).otherwise(probe_shifts)
    return (
        join_group_aggregates(oversized_df, bounds_df, _BLOCK_KEY)
        .withColumn("piece", explode(lit(list(range(limit + 1)))))
        .withColumn("shift", explode(shifts))
        .withColumn("start", get("cuts", segment) + col("shift"))
        .withColumn("width", get("cuts", segment + 1) - get("cuts", segment))
        .filter((start >= 0) & (start + width <= char_length(remainder)))
        .select(
            "scope",
            "text",
            "label",
            "is_target",
            xxhash64("block", segment, substr(remainder, start + 1, width)).alias(
                "block"
            ),
            (col("size") - width).alias("size"),
            concat(left(remainder, start), substr(remainder, start + width + 1)).alias(
                "rest"
            ),
        )
    )


def _wildcard_blocks(oversized_df: DataFrame) -> DataFrame:
    """Replace oversized blocks of short remainders with single-target blocks.

    An alignment preserves some characters of a target's remainder and treats the others as
    wildcards. Among targets with the same characters at the preserved positions, only the one with
    the smallest label can be the best match. A probe is assigned to a block for each combination of
    a position mask and a subsequence of its characters with the matching length.
    """

    def explode_bitmasks(length: Column) -> Column:
        return explode(sequence(lit(0), F.pow(lit(2), length).cast("int") - 1))

    selected_chars = F.filter(
        split("rest", ""), lambda _, pos: getbit("chosen", pos) == 1
    )
    masked_df = oversized_df.withColumn("chosen", explode_bitmasks(char_length("rest")))
    targets = (
        masked_df.filter("is_target")
        .withColumn("block", xxhash64("block", "chosen", selected_chars))
        .groupBy(*_BLOCK_KEY, "is_target")
        .agg(F.min(struct("label", "text")).alias("best"))
        .select(*_BLOCK_KEY, "is_target", "best.*")
    )
    probes = (
        masked_df.filter(~col("is_target"))
        .withColumn("places", explode_bitmasks(col("size")))
        .filter(bit_count("places") == bit_count("chosen"))
        .withColumn("block", xxhash64("block", "places", selected_chars))
    )
    return targets.union(probes.select(*_ENTRY_COLUMNS))


def _compare(entries: DataFrame, limit: int) -> DataFrame:
    probes = entries.filter(~col("is_target")).select(*_BLOCK_KEY, "text")
    targets = entries.filter("is_target").select(
        *_BLOCK_KEY, col("text").alias("target"), "label"
    )
    return (
        probes.join(targets, _BLOCK_KEY)
        .withColumn("distance", levenshtein("text", "target", limit))
        .filter(col("distance") >= 0)
        .groupBy("scope", "text")
        .agg(F.min(struct("distance", "label")).alias("nearest"))
        .select("scope", "text", "nearest.*")
    )
