"""Batch and streaming readers for the input tables, with explicit schemas.

An input folder holds each table as ``<name>.parquet``, either a single file or a folder of files.
"""

import re
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from erario.ledgers import LEDGERS, Ledger
from erario.sources.files import Location
from erario.sources.plain_files import (
    list_plain_files,
    read_ranges,
    to_whole_file_ranges,
)

_RAW_LINES_SCHEMA = (
    "load_id bigint, line_no int, source_label string, item string, amount_text string, "
    "loaded_at timestamp"
)
SCHEMAS = {
    "export_files": (
        "file_id bigint, ledger string, unit_id bigint, fiscal_month date, exported_at timestamp, "
        "file_name string, file_bytes binary"
    ),
    "raw_expenses": _RAW_LINES_SCHEMA,
    "raw_revenues": _RAW_LINES_SCHEMA,
    "export_loads": (
        "load_id bigint, ledger string, unit_id bigint, fiscal_month date, exported_at timestamp"
    ),
    "budget_units": "unit_id bigint, parent_id bigint, unit_name string, unit_kind string",
    "fx_responses": (
        "response_id bigint, pair string, quote_date date, fetched_at timestamp, http_status int, "
        "body string"
    ),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a batch DataFrame."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a stream of its existing and newly arriving files."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # A literal path must be a folder, whereas a glob also matches a single-file table.
    return reader.parquet(f"{escape_glob_path(data_dir)}/{{{name}.parquet}}")


def escape_glob_path(path: str) -> str:
    """Escape glob metacharacters so that Spark treats the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def union_ledgers(get_ledger_df: Callable[[Ledger], DataFrame]) -> DataFrame:
    """Union the rows of both ledgers, adding a leading ``ledger`` column."""
    ledger_dfs = [
        get_ledger_df(ledger).select(lit(ledger.name).alias("ledger"), "*")
        for ledger in LEDGERS
    ]
    return reduce(DataFrame.unionByName, ledger_dfs)


def read_export_files(
    spark: SparkSession, data_dir: str, ledger: Ledger | None = None
) -> DataFrame:
    """Read the ``export_files`` table for one or both ledgers, falling back to plain files."""
    ledger_filter = ledger.owns_row() if ledger else lit(True)
    if (Location(spark, data_dir) / "export_files.parquet").exists():
        return read_table(spark, data_dir, "export_files").filter(ledger_filter)
    files_df = read_ranges(
        to_whole_file_ranges(list_plain_files(spark, data_dir).filter(ledger_filter))
    )
    return files_df.select(StructType.fromDDL(SCHEMAS["export_files"]).names)
