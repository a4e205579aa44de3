"""Match strings at edit distance 1 without pairwise comparisons."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    char_length,
    col,
    explode,
    least,
    left,
    lit,
    sequence,
    sqrt,
    substr,
    xxhash64,
)

from erario.operators.groups import join_group_aggregates


def build_one_edit_edges(texts: DataFrame) -> DataFrame:
    """Build graph edges that connect all strings at edit distance 1 within a ``family``.

    ``texts`` must have distinct rows of ``node``, ``family`` and ``text``. Two strings differ by
    one insertion, deletion or substitution if and only if they share a pattern with a single
    wildcard, which either replaces a character or is inserted. Each node matching a pattern is
    linked to the smallest matching node, so there are no more edges than generated patterns. The
    number of matches per pattern is bounded by the alphabet size.
    """
    pattern_window = Window.partitionBy("outer_hash", "inner_hash")
    return (
        _hash_wildcard_patterns(texts)
        .select("node", F.min("node").over(pattern_window).alias("first_node"))
        .filter(col("node") != col("first_node"))
    )


def _hash_wildcard_patterns(texts: DataFrame) -> DataFrame:
    """Return 128-bit hashes of the wildcard patterns that each string may share with another.

    A pattern of length n is split into chunks of length sqrt(n). A chunk's context (the text before
    and after it) is hashed once for all its wildcard positions, which keeps strings with thousands
    of characters cheap. Chunks with a unique context are pruned before wildcards are generated.
    """
    text = col("text")
    size = col("size")
    width = col("width")
    start = col("start")
    replaced = col("replaced")
    chunk = col("chunk")
    pos = col("at")
    context = [
        "family",
        size,
        left(text, start),
        substr(text, start + width + replaced),
    ]
    chunks = (
        texts.withColumn("replaced", explode(lit([0, 1])))
        .withColumn("size", char_length(text) + 1 - replaced)
        .filter(size > 0)
        .withColumn("width", ceil(sqrt(size)).cast("int"))
        .withColumn("start", explode(sequence(lit(0), size - 1, width)))
        .select(
            "node",
            "replaced",
            xxhash64(lit(1), *context).alias("outer_hash"),
            xxhash64(lit(2), *context).alias("seed"),
            substr(text, start + 1, width - 1 + replaced).alias("chunk"),
            least(width, size - start).alias("places"),
        )
    )
    shared_contexts = chunks.groupBy("outer_hash").count().filter(col("count") > 1)
    inner_hash = xxhash64(
        "seed", pos, left(chunk, pos), substr(chunk, pos + 1 + replaced)
    )
    return (
        join_group_aggregates(chunks, shared_contexts, ["outer_hash"], "left_semi")
        .withColumn("at", explode(sequence(lit(0), col("places") - 1)))
        .select("node", "outer_hash", inner_hash.alias("inner_hash"))
    )
