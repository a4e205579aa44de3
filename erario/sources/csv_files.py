"""Split CSV files of any size into parts aligned to record boundaries.

Whether a newline ends a record depends on all preceding quotes, so blocks are scanned in parallel,
once for each of the three possible initial parser states. Chaining these small results from the
first block onward resolves each block's actual state and its first record boundary.
"""

import re
from collections.abc import Iterator
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, explode, least, lit, sequence

from erario.functions.csv_text import QUOTED_CONTENT
from erario.sources.plain_files import (
    iter_range_bytes,
    read_ranges,
    repartition_ranges,
    to_whole_file_ranges,
)
from erario.sources.scratch import materialize

PART_BYTES = 16 << 20

# Parser states and the prefix that produces each one. The state after a closing quote is equivalent
# to the start of a field: another quote re-enters quoted text, and any other character does not.
_AT_FIELD_START, _IN_FIELD, _IN_QUOTES = range(3)
_PARSER_STATE_PREFIXES = (b",", b"x", b',"')

_QUOTED_FIELD_PATTERN = f'(?<=[,\n])"{QUOTED_CONTENT}"'
_QUOTED_FIELD = re.compile(_QUOTED_FIELD_PATTERN.encode())
_TO_RECORD_END = re.compile(f'(?:[^"\n]++|{_QUOTED_FIELD_PATTERN}?+|")*+'.encode())
_TO_LAST_QUOTES = re.compile(
    rf'(?:[^"]++|{_QUOTED_FIELD_PATTERN}(?!\Z)|(?<![,\n])")*+'.encode()
)


def read_in_parts(files: DataFrame, part_bytes: int = PART_BYTES) -> DataFrame:
    """Read ``files`` in parts of about ``part_bytes``, adding ``part_offset`` and ``file_bytes``.

    Concatenating a file's parts in order reproduces it exactly. Even an empty file has one part.
    """
    size = col("size_bytes")
    offset = col("part_offset")
    large_files = files.filter(size > part_bytes)
    blocks = large_files.withColumn(
        "part_offset", explode(sequence(lit(0), size - 1, lit(part_bytes)))
    ).select("path", offset, least(size - offset, lit(part_bytes)).alias("part_length"))
    parts = (
        repartition_ranges(blocks)
        .mapInArrow(
            _scan_blocks, "path string, offset bigint, readings array<array<bigint>>"
        )
        .groupBy("path")
        .applyInArrow(
            _compute_part_ranges, "path string, part_offset bigint, part_end bigint"
        )
    )
    ranges = (
        large_files.join(materialize(parts), "path")
        .filter(offset < size)
        .withColumn("part_length", coalesce("part_end", size) - offset)
        .drop("part_end")
    )
    return read_ranges(
        to_whole_file_ranges(files.filter(size <= part_bytes)).unionByName(ranges)
    )


def _scan_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        scan_results = [
            [
                _scan_block_with_prefix(prefix, block)
                for prefix in _PARSER_STATE_PREFIXES
            ]
            for block in iter_range_bytes(batch)
        ]
        yield pa.record_batch(
            {
                "path": batch["path"],
                "offset": batch["part_offset"],
                "readings": scan_results,
            }
        )


def _scan_block_with_prefix(prefix: bytes, block: bytes) -> tuple[int | None, int]:
    """Return the offset of the block's first record boundary, if any, and the final parser state."""
    text = prefix + block
    newline_pos = _TO_RECORD_END.match(text).end()
    scan_end = _TO_LAST_QUOTES.match(text).end()
    if scan_end == len(text):
        state = _AT_FIELD_START if text.endswith((b",", b"\n")) else _IN_FIELD
    else:
        state = _AT_FIELD_START if _QUOTED_FIELD.match(text, scan_end) else _IN_QUOTES
    return newline_pos + 1 - len(prefix) if newline_pos < len(text) else None, state


def _compute_part_ranges(blocks: pa.Table) -> pa.Table:
    starts, state = [0], _AT_FIELD_START
    for block in blocks.select(["offset", "readings"]).sort_by("offset").to_pylist():
        record_end, state = block["readings"][state]
        if record_end and block["offset"]:
            starts.append(block["offset"] + record_end)
    offsets, ends = (
        pa.array(bounds, pa.int64()) for bounds in zip(*pairwise([*starts, None]))
    )
    paths = pa.repeat(blocks["path"][0], len(starts))
    return pa.table({"path": paths, "part_offset": offsets, "part_end": ends})
