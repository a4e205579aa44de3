"""Apply Python functions to a text column in size-bounded Arrow slices."""

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from erario.sources.workers import ship_package, iter_slice_bounds

_SLICE_BYTES = 1 << 20


def map_slices(
    spark: SparkSession,
    column: Column,
    func: Callable[[pa.Array], pa.Array],
    data_type: str,
) -> Column:
    """Apply ``func`` to a string or binary column in slices of about 1 MB, never splitting a value.

    Slicing limits memory use: Spark's batches are much larger, and intermediate arrays take many
    times the size of the input text.
    """
    ship_package(spark)

    @arrow_udf(data_type)
    def compute_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            sizes = pc.binary_length(batch).fill_null(0).to_numpy()
            for start, stop in iter_slice_bounds(sizes, _SLICE_BYTES):
                yield func(batch[start:stop])

    return compute_slices(column)
