"""Maintain the current ledger: the lines of the latest export per unit, ledger and month."""

from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    isnotnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from erario.functions.dates import day_start
from erario.functions.money import FIXED_RATE, zero_if_null, total
from erario.ledgers import LOAD_KEY, REPORT_KEY
from erario.operators.cleaning import clean_lines
from erario.operators.exports import check_headers, parse_export_lines
from erario.operators.restatements import get_latest_exports, require_report_keys
from erario.plans.books import Books
from erario.sources.input_log import iter_pending_batches
from erario.sources.scratch import materialize
from erario.sources.warehouse import Table, Warehouse

# An export is either a logged load or a delivered file, so one of the two ids is null.
_EXPORT_SCHEMA = (
    "ledger string, unit_id bigint, fiscal_month date, load_id bigint, file_id bigint"
)

CURRENT_LINES = Table(
    "trusted",
    "current_lines",
    "The cleaned lines of each report's latest export.",
    f"{_EXPORT_SCHEMA}, line_no int, source_id string, source_name string, item string, "
    "amount decimal(20,2)",
    partition_by="fiscal_month",
    bucket="pmod(unit_id DIV 1024, 4096)",
    key=tuple(REPORT_KEY),
)
CURRENT_EXPORTS = Table(
    "trusted",
    "current_exports",
    "The export in force for each report, also where it has no lines.",
    f"{_EXPORT_SCHEMA}, exported_at timestamp",
    key=tuple(REPORT_KEY),
)
UNMERGED_FILES = Table(
    "quality",
    "unmerged_files",
    "Files of the latest delivery that were kept out of the current ledger, with what they lack.",
    "file_id bigint, ledger string, file_name string, missing_headers array<string>",
)


def _recency_sort_key() -> Column:
    """Return the export sort key. Nulls sort first, so files outrank loads on timestamp ties."""
    return struct("exported_at", "file_id", "load_id")


def _null_id() -> Column:
    return lit(None).cast("bigint")


def _filter_newer_exports(warehouse: Warehouse, incoming: DataFrame) -> DataFrame:
    stored = warehouse.read(CURRENT_EXPORTS).select(
        *REPORT_KEY, _recency_sort_key().alias("stored")
    )
    joined = incoming.join(stored, REPORT_KEY, "left")
    newer = joined.filter(
        col("stored").isNull() | (_recency_sort_key() > col("stored"))
    )
    return materialize(newer.drop("stored"))


def _in_id_range(exports: DataFrame, id_column: str) -> Column:
    """Build an id range filter. Ids increase in arrival order, so scans can skip most rows."""
    min_id, max_id = exports.agg(F.min(id_column), F.max(id_column)).first()
    return col(id_column).between(min_id, max_id)


def _replace_reports(
    warehouse: Warehouse, exports: DataFrame, lines: DataFrame, arranged: bool = False
) -> None:
    """Upsert lines before exports, so a rerun repeats the merge if the job fails in between."""
    if not exports.isEmpty():
        warehouse.open(CURRENT_LINES).upsert(
            lines, replacing=exports, arranged=arranged
        )
        warehouse.open(CURRENT_EXPORTS).upsert(exports)


def upsert_loads(warehouse: Warehouse, loads: DataFrame, lines: DataFrame) -> None:
    """Upsert logged loads into the current ledger, joining their cleaned ``lines`` by load id.

    A load replaces its entire report if it is newer than the stored export, and is ignored
    otherwise. The merge is therefore idempotent and independent of batch order.
    """
    newer = _filter_newer_exports(
        warehouse, get_latest_exports(loads).withColumn("file_id", _null_id())
    )
    _write_loads(warehouse, newer, lines)


def _write_loads(warehouse: Warehouse, loads: DataFrame, lines: DataFrame) -> None:
    """Write the loads and their lines to the current ledger.

    Lines are shuffled only once, by the join, which co-locates them by load and thus by report.
    """
    lines_in_range = lines.filter(_in_id_range(loads, "load_id"))
    matched_lines = lines_in_range.join(loads.hint("shuffle_hash"), LOAD_KEY)
    _replace_reports(warehouse, loads, matched_lines, arranged=True)


def ingest_late_lines(warehouse: Warehouse, books: Books) -> None:
    """Rewrite the current loads that have late-arriving rows in unprocessed raw files."""
    for batch in iter_pending_batches(warehouse, CURRENT_LINES.name, books.data_dir):
        if warehouse.open(CURRENT_EXPORTS).exists():
            loads = warehouse.read(CURRENT_EXPORTS).filter(isnotnull("load_id"))
            if not batch.starts_over:
                loads = loads.join(
                    batch.raw.select(*LOAD_KEY).distinct(), LOAD_KEY, "left_semi"
                )
            _write_loads(warehouse, materialize(loads), books.lines())


def upsert_files(warehouse: Warehouse, files: DataFrame, rate: Decimal) -> DataFrame:
    """Upsert export files into the current ledger and return each report's merge candidate.

    The candidate is the report's latest file with a valid header. It is parsed into lines only if
    it is newer than any stored export for that report.
    """
    checked = materialize(check_headers(files).drop("file_bytes"))
    is_accepted = array_size("missing_headers") == 0
    accepted = checked.filter(is_accepted)
    require_report_keys(accepted)
    warehouse.replace(UNMERGED_FILES, checked.filter(~is_accepted))
    candidates = get_latest_exports(accepted, "file_id").withColumn(
        "load_id", _null_id()
    )

    newer = _filter_newer_exports(warehouse, candidates)
    files_to_merge = files.filter(_in_id_range(newer, "file_id")).join(
        newer, "file_id", "left_semi"
    )
    lines = clean_lines(parse_export_lines(files_to_merge), rate)
    _replace_reports(warehouse, newer, lines.withColumn("load_id", _null_id()))
    return candidates


def _get_merge_outcomes(
    warehouse: Warehouse, loads: DataFrame, candidates: DataFrame
) -> DataFrame:
    logged = loads.select(*REPORT_KEY).distinct().withColumn("logged", lit(True))
    stored = warehouse.read(CURRENT_EXPORTS).select(
        *REPORT_KEY, _recency_sort_key().alias("stored")
    )
    outcome = (
        when(col("file_id").isNull(), "untouched")
        .when(col("stored") > _recency_sort_key(), "stale")
        .when(col("logged").isNull(), "inserted")
        .otherwise("replaced")
    )
    reports = logged.join(candidates, REPORT_KEY, "full").join(stored, REPORT_KEY)
    return reports.select(
        "ledger", "unit_id", "fiscal_month", outcome.alias("outcome"), "file_id"
    )


def upsert_restated_exports(
    spark: SparkSession,
    data_dir: str,
    *,
    output_root: str | None = None,
    backfill_until: date = date(2023, 1, 1),
    rate: Decimal = FIXED_RATE,
) -> DataFrame:
    """Update the current ledger from the load log, replacing earlier exports with restatements.

    Loads exported before ``backfill_until`` are backfilled first, then the rest are merged in.
    Late-arriving lines for a current load are picked up by the next run.
    """
    books = Books(spark, data_dir, rate)
    warehouse = Warehouse(spark, output_root)
    ingest_late_lines(warehouse, books)
    is_backfill = col("exported_at") < day_start(backfill_until)
    for batch_filter in (is_backfill, ~is_backfill):
        upsert_loads(warehouse, books.loads().filter(batch_filter), books.lines())
    return warehouse.read(CURRENT_LINES).drop("file_id")


def merge_new_export_files(
    spark: SparkSession,
    data_dir: str,
    *,
    output_root: str | None = None,
    rate: Decimal = FIXED_RATE,
) -> DataFrame:
    """Merge any pending logged loads, then the export files, into the current ledger.

    Returns each report's merge outcome, with its line count and total amount after the merge. The
    outcome is ``untouched`` if there is no candidate file, ``stale`` if the stored export is newer,
    ``inserted`` if the report is not in the load log, and ``replaced`` otherwise. Reruns return
    the same result.
    """
    books = Books(spark, data_dir, rate)
    warehouse = Warehouse(spark, output_root)
    ingest_late_lines(warehouse, books)
    upsert_loads(warehouse, books.loads(), books.lines())
    candidates = upsert_files(warehouse, books.export_files(), rate)
    outcomes = _get_merge_outcomes(warehouse, books.loads(), candidates)
    report_totals = (
        warehouse.read(CURRENT_LINES)
        .groupBy(*REPORT_KEY)
        .agg(count("*").alias("line_count"), total("amount").alias("amount"))
    )
    return outcomes.join(report_totals, REPORT_KEY, "left").select(
        *outcomes.columns,
        zeroifnull("line_count").alias("line_count"),
        zero_if_null("amount").alias("amount"),
    )
