"""Build small configuration and lookup DataFrames without a Python worker."""

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit
from pyspark.sql.types import ArrayType, StructType


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from rows of strings, numbers and nulls, as one literal in the plan."""
    row_type = StructType.fromDDL(schema)
    rows_json = json.dumps(
        [dict(zip(row_type.names, row, strict=True)) for row in rows]
    )
    parsed = from_json(lit(rows_json), ArrayType(row_type))
    return spark.range(1, numPartitions=1).select(inline(parsed))
