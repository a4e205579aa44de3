"""Preview, profile and audit the encoding of export files and raw tables without building zones."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct

from erario.functions import text
from erario.functions.money import FIXED_RATE
from erario.ledgers import LEDGERS, LINE_KEY, RECORD_FIELDS
from erario.operators import cleaning
from erario.operators.consolidation import consolidate_lines, sort_consolidated
from erario.operators.exports import parse_export_records
from erario.operators.profiling import get_last_rows_per_group, profile_columns
from erario.plans.books import Books
from erario.sources.scratch import materialize

PREVIEW_LINES = 5

_RECORD_COLUMNS = ["file_id", "ledger", "line_no", *RECORD_FIELDS]
_TRUSTED_FIELDS = ["source_id", "source_name", "item", "amount"]


def explore_export_files(
    spark: SparkSession, data_dir: str, *, rate: Decimal = FIXED_RATE
) -> DataFrame:
    """Compute totals per source directly from the export files, sorted by spending descending.

    Records are not filtered by position, so a footer without the total marker counts as a line.
    """
    records = parse_export_records(Books(spark, data_dir).export_files())
    lines = cleaning.clean_lines(records, rate)
    totals = materialize(
        cleaning.sum_lines(lines, rate, "ledger", "source_id", "source_name")
    )
    return sort_consolidated(consolidate_lines(totals))


def preview_export_head(
    spark: SparkSession, data_dir: str, *, count: int = PREVIEW_LINES
) -> DataFrame:
    """Return the first ``count`` records of each accepted file, unmodified."""
    files = Books(spark, data_dir).export_files()
    return parse_export_records(files, first=count).select(*_RECORD_COLUMNS)


def scan_exports_lossy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all export file records as UTF-8, replacing undecodable bytes with U+FFFD."""
    files = Books(spark, data_dir).export_files()
    return parse_export_records(files, decode=text.read_as_utf8).select(
        *_RECORD_COLUMNS
    )


def encoding_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the field values corrupted by UTF-8 decoding, alongside their Latin-1 decoding.

    Files are read once as Latin-1, which preserves every byte, so each field can be re-decoded.
    """
    group_columns = ["ledger", "column_name", "latin1_text"]
    utf8_text = text.read_as_utf8(text.latin1_bytes(col("latin1_text")))
    return (
        parse_export_records(Books(spark, data_dir).export_files())
        .select(
            "ledger",
            "file_id",
            text.unpivot_fields(RECORD_FIELDS).alias("column_name", "latin1_text"),
        )
        .filter(utf8_text.contains(text.REPLACEMENT_CHARACTER))
        .groupBy(*group_columns)
        .agg(
            F.count("*").alias("occurrences"),
            count_distinct("file_id").alias("file_count"),
        )
        .select(
            *group_columns, utf8_text.alias("damaged_text"), "occurrences", "file_count"
        )
    )


def normalize_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw row's amount text and parsed USD amount (null if unparseable)."""
    amounts = cleaning.parse_amounts(Books(spark, data_dir).raw())
    return amounts.select(*LINE_KEY, "amount_text", "amount_usd")


def preview_trusted_tail(
    spark: SparkSession,
    data_dir: str,
    *,
    count: int = PREVIEW_LINES,
    rate: Decimal = FIXED_RATE
) -> DataFrame:
    """Return the last ``count`` cleaned lines per load, to verify that total lines were removed."""
    line_items = cleaning.drop_total_lines(Books(spark, data_dir).raw()).drop(
        "loaded_at"
    )
    last_lines = get_last_rows_per_group(
        line_items, ["load_id", "ledger"], "line_no", count
    )
    return cleaning.parse_raw_lines(last_lines, rate).select(
        *LINE_KEY, *_TRUSTED_FIELDS
    )


def profile_trusted_columns(
    spark: SparkSession, data_dir: str, *, rate: Decimal = FIXED_RATE
) -> DataFrame:
    """Profile both cleaned ledgers: nulls, min/max, mean, stddev and exact quartiles."""
    books = Books(spark, data_dir, rate)
    ledger_dfs = {
        ledger.name: books.lines(ledger).select(*_TRUSTED_FIELDS) for ledger in LEDGERS
    }
    return profile_columns(ledger_dfs, label="ledger")
