"""Size-aware broadcast joins for lookup tables that are usually small but unbounded."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, lit, zeroifnull

from erario.sources.scratch import materialize

BROADCAST_BYTES = 64 << 20
_BYTES_PER_FIELD = 24


def prepare_lookup_table(
    df: DataFrame,
    extra_bytes: Column | None = None,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Materialize ``df`` for the right side of a join and broadcast it if it is small enough.

    Tables with an estimated size up to ``broadcast_bytes`` are broadcast to avoid shuffling the
    left side. Above that, Spark shuffles both sides and splits hot keys. ``extra_bytes`` is the
    size of a row's strings and arrays.
    """
    materialized = materialize(df)
    row_bytes = lit(_BYTES_PER_FIELD * len(df.columns))
    if extra_bytes is not None:
        row_bytes += zeroifnull(extra_bytes)
    estimated_bytes = materialized.agg(F.sum(row_bytes)).first()[0] or 0
    return (
        broadcast(materialized) if estimated_bytes <= broadcast_bytes else materialized
    )
