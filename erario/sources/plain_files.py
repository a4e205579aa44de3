"""Read plain export files recursively from the ``expenses`` and ``revenues`` directories.

Spark's built-in file sources skip empty files and names that start with ``_`` or ``.``. Every
delivered file must be ingested, so tasks read them through Arrow instead.

Paths may encode file metadata, as in ``expenses/unit_id=7/fiscal_month=2024-01/file_id=12.csv``.
"""

import hashlib
import re
from collections import Counter
from collections.abc import Iterator
from datetime import date
from typing import Any

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType, StructField, StructType

from erario.ledgers import LEDGERS
from erario.sources.files import Location
from erario.sources.workers import resolve_filesystem, ship_package, iter_slice_bounds

_LISTING_SCHEMA = (
    "file_id bigint, ledger string, unit_id bigint, fiscal_month date, exported_at timestamp, "
    "file_name string, size_bytes bigint, path string"
)
_BYTES_PER_TASK = 128 << 20
_BYTES_PER_BATCH = 8 << 20


def list_plain_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all export files with their metadata, ``size_bytes`` and ``path``.

    Unless encoded in the path, the file id is a hash of the path relative to ``data_dir``, and unit
    and month are null. ``exported_at`` is the file's modification time.
    """
    ledger_dirs = [Location(spark, data_dir) / ledger.name for ledger in LEDGERS]
    if not (
        existing_uris := [folder.uri() for folder in ledger_dirs if folder.exists()]
    ):
        raise FileNotFoundError(f"{data_dir} holds no export files")
    files = [file for folder in existing_uris for file in _iter_files(folder)]
    for file_id, count in Counter(file["file_id"] for file in files).most_common(1):
        if count > 1:
            raise ValueError(f"{count} files have the id {file_id}")
    schema = StructType.fromDDL(_LISTING_SCHEMA)
    return spark.createDataFrame(
        pa.Table.from_pylist(files, to_arrow_schema(schema)), schema
    )


def _iter_files(folder: str) -> Iterator[dict[str, Any]]:
    filesystem, root = resolve_filesystem(folder)
    ledger = folder.rpartition("/")[2]
    for entry in filesystem.get_file_info(fs.FileSelector(root, recursive=True)):
        if not entry.is_file:
            continue
        rel_path = entry.path.removeprefix(root)
        ids = {
            name: int(n)
            for name, n in re.findall(r"\b(file_id|unit_id)=(-?\d+)", rel_path)
        }
        month_match = re.search(r"\bfiscal_month=(\d{4}-\d\d)", rel_path)
        digest = hashlib.sha256(f"{ledger}{rel_path}".encode()).digest()
        yield {
            "file_id": int.from_bytes(digest[:8], signed=True),
            **ids,
            "ledger": ledger,
            "fiscal_month": month_match and date.fromisoformat(f"{month_match[1]}-01"),
            "exported_at": entry.mtime,
            "file_name": entry.base_name,
            "size_bytes": entry.size,
            "path": folder + rel_path,
        }


def to_whole_file_ranges(files: DataFrame) -> DataFrame:
    """Add ``part_offset`` and ``part_length`` for a single byte range covering each file."""
    start = lit(0).cast("bigint")
    return files.withColumns({"part_offset": start, "part_length": col("size_bytes")})


def repartition_ranges(ranges: DataFrame) -> DataFrame:
    """Repartition byte ranges, scaling the partition count with their total size."""
    spark = ranges.sparkSession
    ship_package(spark)
    total_bytes = ranges.agg(F.sum("part_length")).first()[0] or 0
    return ranges.repartition(
        max(spark.sparkContext.defaultParallelism, total_bytes // _BYTES_PER_TASK)
    )


def read_ranges(ranges: DataFrame) -> DataFrame:
    """Read each byte range into a ``file_bytes`` column, after the final shuffle."""

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in iter_slice_bounds(
                batch["part_length"].to_numpy(), _BYTES_PER_BATCH
            ):
                chunk = batch[start:stop]
                yield chunk.append_column(
                    "file_bytes", pa.array(iter_range_bytes(chunk), pa.binary())
                )

    schema = StructType([*ranges.schema, StructField("file_bytes", BinaryType())])
    return repartition_ranges(ranges).mapInArrow(read_partition, schema)


def iter_range_bytes(ranges: pa.RecordBatch) -> Iterator[bytes]:
    """Yield the contents of each byte range in order."""
    for part in ranges.select(["path", "part_offset", "part_length"]).to_pylist():
        filesystem, path = resolve_filesystem(part["path"])
        with filesystem.open_input_file(path) as file:
            content = file.read_at(part["part_length"], part["part_offset"])
        if len(content) < part["part_length"]:
            raise OSError(f"{part['path']} has become shorter since it was listed")
        yield content
