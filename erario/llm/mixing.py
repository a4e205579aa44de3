"""Mix sources to target weights with Poisson resampling, without UDFs."""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    element_at,
    exp,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    sequence,
    shiftrightunsigned,
    sqrt,
    struct,
    to_json,
    transform,
    try_divide,
    when,
    xxhash64,
)

from erario.llm.expressions import (
    nested_literal,
    let,
    prefix_scan,
    unique_column_name,
    text_bytes,
)
from erario.operators.lookups import prepare_lookup_table
from erario.sources.scratch import materialize

COPIES_PER_TASK = 256


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str, float] | None = None,
    *,
    exponent: float = 0.5,
    epochs: float = 1.0,
    size_column: str | None = None,
    source_column: str = "source",
    id_column: str = "doc_id",
    text_column: str = "text",
    seed: int = 0,
) -> DataFrame:
    """Replicate each document a Poisson-distributed number of times and shuffle the result.

    In expectation, the output is ``epochs`` times the input size, split between sources in
    proportion to ``weights``. Sources missing from ``weights`` are dropped. By default, a source's
    weight is its size raised to ``exponent``, which upsamples small sources. Size is the document
    count, or the sum of ``size_column`` with null and negative values treated as zero.

    Adds ``repeat_rate`` (the source's mean number of copies), ``copy`` (a zero-based index) and
    ``shuffle_key`` (in [0, 1)), by which the output is globally sorted. Sampling hashes the seed,
    id and text, so it is deterministic across reruns, task retries and input partitionings.

    A null source is treated as a separate source. Null ids and texts are sampled normally.
    Duplicate rows are sampled independently, so they neither bias the mix nor cause task skew.
    Sources of size zero get no copies, and empty input gives empty output.
    """
    if not 0 <= epochs < math.inf or not all(
        0 <= w < math.inf for w in (weights or {}).values()
    ):
        raise ValueError("epochs and weights must be finite and not negative")
    size = greatest(col(size_column), lit(0)) if size_column else lit(1)
    sizes = docs.groupBy(col(source_column).alias("source")).agg(
        F.sum(size).alias("size")
    )
    rates = _compute_sampling_rates(materialize(sizes), weights, exponent, epochs)

    join_key, cdf_column, hash_column = (
        unique_column_name(docs, name) for name in ("source", "law", "identity")
    )
    cdfs = rates.select(
        col("source").alias(join_key), _poisson_cdf(col("rate")).alias(cdf_column)
    )
    cdf_bytes = 8 * F.size(col(cdf_column)["cumulative"])
    cdfs = prepare_lookup_table(cdfs, extra_bytes=cdf_bytes + text_bytes(col(join_key)))
    hashed_docs = _with_row_hash(docs, hash_column, id_column, text_column, seed)
    joined = hashed_docs.join(cdfs, col(source_column).eqNullSafe(col(join_key)))
    joined = joined.withColumn("repeat_rate", col(cdf_column)["rate"])

    # If any source is heavily upsampled, repartition before replicating to avoid skew.
    skip_repartition = rates.filter(col("rate") > COPIES_PER_TASK).isEmpty()
    n_copies = _inverse_cdf(col(cdf_column), _hash_to_uniform(col(hash_column)))
    copies = (
        _replicate(
            joined,
            n_copies,
            "copy",
            spread_by=None if skip_repartition else hash_column,
        )
        .withColumn("shuffle_key", _hash_to_uniform(xxhash64(hash_column, "copy")))
        .drop(join_key, cdf_column, hash_column)
    )
    # Keys are uniform, so equal-width ranges give balanced partitions without a sampling pass.
    n_partitions = _shuffle_partitions(docs)
    partition_id = (col("shuffle_key") * n_partitions).cast("int")
    return copies.repartitionById(n_partitions, partition_id).sortWithinPartitions(
        "shuffle_key"
    )


def _with_row_hash(
    docs: DataFrame, hash_column: str, id_column: str, text_column: str, seed: int
) -> DataFrame:
    """Add ``hash_column``, a distinct hash for each row that is independent of partitioning.

    Only rows with duplicate ids are shuffled. Identical rows are counted first, then numbered.
    """
    row_hash = xxhash64(lit(seed), id_column, text_column)
    join_key = unique_column_name(docs, "shared")
    index_column = unique_column_name(docs, "repeat")
    id_counts = docs.groupBy(col(id_column).alias(join_key)).count()
    duplicate_ids = prepare_lookup_table(
        id_counts.filter("count > 1").select(join_key), text_bytes(col(join_key))
    )
    if duplicate_ids.isEmpty():
        return docs.withColumn(hash_column, row_hash)

    same_id = col(id_column).eqNullSafe(col(join_key))
    row_counts = (
        docs.join(duplicate_ids, same_id, "left_semi")
        .select(struct("*").alias("row"))
        .groupBy("row")
        .count()
        .withColumn(hash_column, xxhash64(lit(seed), to_json("row")))
    )
    numbered = _replicate(row_counts, col("count"), index_column, spread_by=hash_column)
    unique_docs = docs.join(duplicate_ids, same_id, "left_anti").withColumn(
        hash_column, row_hash
    )
    return unique_docs.union(
        numbered.select("row.*", xxhash64(hash_column, index_column))
    )


def _replicate(
    df: DataFrame, n_copies: Column, index_column: str, spread_by: str | None
) -> DataFrame:
    """Repeat each row ``n_copies`` times, numbering the copies from 0 in ``index_column``.

    If ``spread_by`` names a column, repartition by it and the batch start so that a row's copies
    are generated in small batches across many tasks.
    """
    last_index = unique_column_name(df, "last")
    batch_start = unique_column_name(df, "first")
    starts = when(
        col(last_index) >= 0, sequence(lit(0), last_index, lit(COPIES_PER_TASK))
    )
    batches = df.withColumn(last_index, n_copies - 1).withColumn(
        batch_start, explode(starts)
    )
    if spread_by:
        batches = batches.repartition(_shuffle_partitions(df), spread_by, batch_start)
    indices = sequence(
        batch_start, least(col(batch_start) + (COPIES_PER_TASK - 1), last_index)
    )
    return batches.withColumn(index_column, explode(indices)).drop(
        last_index, batch_start
    )


def _shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _compute_sampling_rates(
    sizes: DataFrame,
    weights: Mapping[str, float] | None,
    exponent: float,
    epochs: float,
) -> DataFrame:
    """Return each ``source`` in the mix with the sampling ``rate`` that gives its target share."""
    if weights is None:
        weight = F.pow("size", lit(exponent))
    else:
        weight = nested_literal(dict(weights), "map<string, double>")[
            col("source").cast("string")
        ]
    weighted = sizes.withColumn("weight", when(col("size") > 0, weight))
    total_size, total_weight = weighted.agg(F.sum("size"), F.sum("weight")).first()
    size_per_weight = epochs * float(total_size) / total_weight if total_weight else 0.0
    rate = try_divide(col("weight") * size_per_weight, "size")
    return weighted.filter("weight > 0").select("source", rate.alias("rate"))


def _poisson_cdf(rate: Column) -> Column:
    """Tabulate the Poisson CDF for mean ``rate`` in ``cumulative``, starting at count ``lowest``.

    The table covers ten standard deviations on each side; the remaining tail mass is below the
    resolution of a 53-bit draw. Probability masses are computed relative to that of the lowest
    count to avoid underflow at large rates.
    """
    margin = 10 * sqrt(rate) + 12
    min_count = greatest(floor(rate - margin), lit(0))
    log_ratios = transform(
        sequence(min_count, when(rate > 0, ceil(rate + margin)).otherwise(0)),
        lambda count: when(count > min_count, log(rate / count)).otherwise(0.0),
    )
    masses = transform(prefix_scan(log_ratios), lambda log_mass: exp(log_mass))
    cumulative = let(
        prefix_scan(masses),
        lambda sums: transform(sums, lambda x: x / element_at(sums, -1)),
    )
    return struct(
        rate.alias("rate"), min_count.alias("lowest"), cumulative.alias("cumulative")
    )


def _inverse_cdf(cdf: Column, draw: Column) -> Column:
    """Return the smallest count whose cumulative probability exceeds ``draw``."""
    offset = let(draw, lambda u: F.size(F.filter(cdf["cumulative"], lambda p: p <= u)))
    return cdf["lowest"] + offset


def _hash_to_uniform(hash_value: Column) -> Column:
    return shiftrightunsigned(hash_value, 11) / float(1 << 53)
