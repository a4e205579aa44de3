"""Parse export files, stored one per row, into records.

Files are split in the scan stage. A file's header, record count and records all come from the same
row, so numbering records and identifying the last one need no shuffle or second pass.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_min,
    array_position,
    array_size,
    coalesce,
    col,
    encode,
    exists,
    explode,
    expr,
    get,
    greatest,
    inline,
    isnotnull,
    lit,
    min_by,
    posexplode,
    posexplode_outer,
    struct,
    transform,
    try_element_at,
    when,
)

from erario.functions import csv_text
from erario.functions.text import LATIN1, detect_charset, is_total_line, read_as_latin1
from erario.ledgers import LEDGERS, RECORD_FIELDS
from erario.operators.cleaning import filter_without_pushdown
from erario.operators.lookups import prepare_lookup_table

Decoder = Callable[[Column], Column]


def _expected_headers() -> Column:
    return coalesce(*[ledger.only(lit(list(ledger.headers))) for ledger in LEDGERS])


def _header_names(header_record: Column) -> Column:
    return transform(
        csv_text.split_fields(coalesce(header_record, lit(""))), csv_text.field_value
    )


def _split_files(
    files: DataFrame, decode: Decoder, limit: int | None = None
) -> DataFrame:
    """Add each file's records (optionally the first ``limit``), header and field positions."""
    text = decode(col("file_bytes"))
    records = (
        csv_text.split_records(text)
        if limit is None
        else csv_text.leading_records(text, limit)
    )
    with_records = files.withColumn("_records", records)
    with_header = with_records.withColumn("_header", _header_names(get("_records", 0)))
    expected = [_expected_headers()[index] for index in range(len(RECORD_FIELDS))]
    positions = array(
        *[array_position("_header", name).cast("int") - 1 for name in expected]
    )
    return with_header.withColumns(
        {"_places": positions, "record_count": array_size("_records") - 1}
    )


def _has_required_headers() -> Column:
    return array_min("_places") >= 0


def _get_raw_field(fields: Column, name: str) -> Column:
    return get(fields, get("_places", RECORD_FIELDS.index(name)))


def check_headers(files: DataFrame) -> DataFrame:
    """Add ``missing_headers``, listing which of its ledger's three headers each file lacks."""
    header = _header_names(csv_text.first_record(read_as_latin1(col("file_bytes"))))
    return files.withColumn(
        "missing_headers", array_except(_expected_headers(), header)
    )


def rejected_files(files: DataFrame) -> DataFrame:
    """Return the metadata and ``missing_headers`` of files that fail header validation."""
    checked = check_headers(files).drop("file_bytes")
    return filter_without_pushdown(checked, array_size("missing_headers") > 0)


def parse_export_records(
    files: DataFrame, *, decode: Decoder = read_as_latin1, first: int | None = None
) -> DataFrame:
    """Parse the records after each accepted file's header, optionally up to ``first`` per file.

    Required fields are resolved by header name and kept verbatim; other fields are dropped. Each
    record includes its file's metadata, a 1-based ``line_no`` and an ``is_last`` flag.
    """
    metadata_cols = [name for name in files.columns if name != "file_bytes"]
    data_records = F.slice(
        "_records", 2, col("record_count") if first is None else first
    )
    # Read two extra records: the header, and one lookahead record to detect the end of the file.
    limit = None if first is None else first + 2
    return _explode_records(
        _split_files(files, decode, limit), metadata_cols, data_records, lit(1)
    )


def _explode_records(
    df: DataFrame, metadata_cols: list[str], data_records: Column, first_line_no: Column
) -> DataFrame:
    records = df.select(
        *metadata_cols,
        "_places",
        "record_count",
        first_line_no.alias("_first"),
        posexplode(when(_has_required_headers(), data_records)).alias(
            "_index", "_record"
        ),
    )
    with_fields = records.withColumn(
        "_fields", csv_text.split_fields(col("_record"))
    ).withColumns(
        {name: _get_raw_field(col("_fields"), name) for name in RECORD_FIELDS}
    )
    values = struct(
        *[csv_text.field_value(col(name)).alias(name) for name in RECORD_FIELDS]
    )
    line_no = col("_index") + col("_first")
    # The generator and the null-safe comparison block predicate pushdown to the scan, where Spark
    # would split every file and record again to evaluate downstream filters.
    return with_fields.withColumn("_values", values).select(
        *metadata_cols,
        line_no.alias("line_no"),
        inline(array("_values")),
        line_no.eqNullSafe(col("record_count")).alias("is_last"),
    )


def parse_export_lines(files: DataFrame) -> DataFrame:
    """Parse the records to load, dropping each file's last record regardless of its content."""
    return parse_export_records(files).filter(~col("is_last")).drop("is_last")


def parse_multipart_lines(parts: DataFrame) -> DataFrame:
    """Parse multipart files like ``parse_export_lines``. Each part must contain whole records.

    Field positions and line offsets for large files are joined from one metadata row per part.
    """
    part_key = ["file_id", "part_offset"]
    part_size = array_size("_records")
    file_window = Window.partitionBy("file_id")
    large_file_parts = _split_files(
        parts.filter("part_length < size_bytes"), read_as_latin1
    )
    part_metadata = large_file_parts.select(
        *part_key, "_places", part_size.alias("size")
    ).select(
        *part_key,
        min_by("_places", expr("if(size > 0, part_offset, NULL)"))
        .over(file_window)
        .alias("places"),
        (F.sum("size").over(file_window.orderBy("part_offset")) - col("size")).alias(
            "before"
        ),
        (F.sum("size").over(file_window) - 1).alias("all_records"),
    )
    parsed = _split_files(
        parts.join(prepare_lookup_table(part_metadata), part_key, "left"),
        read_as_latin1,
    )
    parsed = parsed.withColumns(
        {
            "_places": coalesce("places", "_places"),
            "record_count": coalesce("all_records", "record_count"),
        }
    )
    data_records = F.slice(
        "_records", when(col("before") > 0, 1).otherwise(2), part_size
    )
    records = _explode_records(
        parsed, ["file_id"], data_records, greatest("before", lit(1))
    )
    return records.filter(~col("is_last")).drop("is_last")


def extract_multipart_headers(parts: DataFrame) -> DataFrame:
    """Return one row per multipart file, with only its header in ``file_bytes``."""
    first_record = csv_text.first_record(read_as_latin1(col("file_bytes")))
    header = min_by("first", when(isnotnull("first"), col("part_offset")))
    by_file = parts.withColumn("first", first_record).groupBy(
        "file_id", "ledger", "file_name"
    )
    return by_file.agg(encode(coalesce(header, lit("")), LATIN1).alias("file_bytes"))


def parse_named_columns(files: DataFrame) -> DataFrame:
    """Parse each data record into ``headers`` and ``fields`` arrays, dropping unnamed columns.

    Trailing commas produce unnamed columns. All named columns are kept, even for rejected files.
    """
    named_positions = transform(
        "_header", lambda name, index: when(name.isNotNull(), index)
    )
    records = _split_files(files, read_as_latin1).select(
        "file_id",
        array_compact("_header").alias("headers"),
        array_compact(named_positions).alias("_named"),
        F.slice("_records", 2, array_size("_records")).alias("_records"),
    )
    exploded = records.select("*", posexplode_outer("_records")).filter(
        isnotnull("pos")
    )
    fields = transform(
        "_named", lambda index: csv_text.field_value(get("_fields", index))
    )
    return exploded.withColumn(
        "_fields", explode(array(csv_text.split_fields(col("col"))))
    ).select(
        "file_id", (col("pos") + 1).alias("line_no"), "headers", fields.alias("fields")
    )


def validate_files(files: DataFrame) -> DataFrame:
    """Return each file's charset, record count and status (its first failed check, or ``ok``)."""
    last_fields = csv_text.split_fields(try_element_at("_records", lit(-1)))
    is_ragged = exists(
        "_records",
        lambda record: array_size(csv_text.split_fields(record))
        != array_size("_header"),
    )
    status = (
        when(col("record_count") < 0, "empty")
        .when(~_has_required_headers(), "bad_header")
        .when(col("record_count") == 0, "no_records")
        .when(~is_total_line(csv_text.field_value(col("_last_item"))), "no_footer")
        .when(is_ragged, "ragged")
        .otherwise("ok")
    )
    return (
        _split_files(files, read_as_latin1)
        .withColumn("_last_item", _get_raw_field(last_fields, "item"))
        .select(
            "file_id",
            detect_charset(col("file_bytes")).alias("charset"),
            status.alias("status"),
            when(_has_required_headers(), col("record_count"))
            .cast("bigint")
            .alias("record_count"),
        )
    )
