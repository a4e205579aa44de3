"""Jobs that build the landing, raw, trusted and refined zones individually."""

from datetime import date, datetime, timezone
from decimal import Decimal
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    isnotnull,
    isnull,
    octet_length,
    sha2,
    struct,
    when,
)

from erario.functions.money import FIXED_RATE
from erario.ledgers import EXPENSES, LEDGERS, RECORD_FIELDS, REVENUES, Ledger
from erario.operators import cleaning, exports, rates
from erario.operators.consolidation import consolidate
from erario.operators.repeats import deduplicate_lines
from erario.plans.books import Books
from erario.session import run_concurrently
from erario.sources import zones
from erario.sources.tables import SCHEMAS, union_ledgers
from erario.sources.warehouse import Table, Warehouse

# The default load timestamp is fixed so that runs are reproducible.
# The CLI passes the current time instead.
DEFAULT_RUN_TIME = datetime(2024, 4, 1, tzinfo=timezone.utc)


class UnreadableAmountError(ValueError):
    """Raised in strict mode when a non-null amount cannot be parsed."""


def write_raw(
    warehouse: Warehouse,
    ledger: Ledger,
    files: DataFrame,
    run_time: datetime,
    *,
    in_parts: bool = False,
) -> DataFrame:
    """Overwrite a ledger's raw table with the lines of ``files`` and record rejected files."""
    lines = (
        exports.parse_multipart_lines(files)
        if in_parts
        else exports.parse_export_lines(files)
    )
    rejected = exports.rejected_files(
        exports.extract_multipart_headers(files) if in_parts else files
    )
    raw, _ = run_concurrently(
        warehouse.spark,
        partial(
            warehouse.replace,
            zones.raw(ledger),
            cleaning.with_load_timestamp(lines, run_time),
        ),
        partial(warehouse.replace, zones.rejected_files(ledger), rejected),
    )
    return raw


def write_trusted(
    warehouse: Warehouse,
    ledger: Ledger,
    raw: DataFrame,
    rate: Decimal,
    strict: bool = False,
    traced: bool = False,
) -> DataFrame:
    """Clean ``raw``, overwrite the ledger's trusted table and record lines with no valid amount.

    With ``strict``, an unparseable amount fails the job and leaves the trusted table unchanged.
    With ``traced``, each line keeps its file id for lineage. ``raw`` is scanned once.
    """

    def report_invalid_amounts(invalid_lines: DataFrame) -> None:
        written = warehouse.replace(zones.unreadable_amounts(ledger), invalid_lines)
        if strict and (invalid_row := written.filter(isnotnull("amount_text")).first()):
            raise UnreadableAmountError(
                f"can't read {invalid_row.amount_text!r} in {ledger.name}, "
                f"export {invalid_row.export_id}, line {invalid_row.line_no}"
            )

    export_id = col("file_id" if "file_id" in raw.columns else "load_id").alias(
        "export_id"
    )
    error_record = when(
        isnull("usd_cents"), struct(export_id, "line_no", *RECORD_FIELDS)
    )
    lines = cleaning.clean_lines(raw, rate).withColumnRenamed("amount", ledger.measure)
    table = warehouse.open((zones.traced if traced else zones.trusted)(ledger))
    return table.replace_and_report(lines, error_record, report_invalid_amounts)


def read_lines_with_lineage(warehouse: Warehouse) -> DataFrame:
    """Read both trusted tables with ``file_id``. They must have been written with ``traced``."""
    return union_ledgers(
        lambda ledger: warehouse.read(zones.traced(ledger)).withColumnRenamed(
            ledger.measure, "amount"
        )
    )


def write_consolidated(
    warehouse: Warehouse, expenses: DataFrame, revenues: DataFrame
) -> DataFrame:
    """Overwrite the refined table with the totals of both trusted ledgers."""
    return warehouse.replace(zones.CONSOLIDATED, consolidate(expenses, revenues))


def land_export_files(
    spark: SparkSession, data_dir: str, *, output_root: str | None = None
) -> DataFrame:
    """Archive the export files unchanged in each ledger's landing table and return a manifest.

    Files are upserted by id, and other archived files are retained. Sizes and SHA-256 digests are
    computed from the archived copies, so the manifest reflects what can be restored.
    """
    views = Books(spark, data_dir)
    warehouse = Warehouse(spark, output_root)

    def upsert_files(ledger: Ledger) -> DataFrame:
        landing_table = warehouse.open(zones.landing(ledger))
        landing_table.upsert(views.export_files(ledger), replacing=views.export_files())
        return landing_table.read()

    expenses, revenues = run_concurrently(
        spark, *[partial(upsert_files, ledger) for ledger in LEDGERS]
    )
    return expenses.union(revenues).select(
        "file_id",
        "ledger",
        "file_name",
        octet_length("file_bytes").cast("bigint").alias("size_bytes"),
        sha2("file_bytes", 256).alias("sha256"),
    )


def build_raw_expenses(
    spark: SparkSession,
    data_dir: str,
    *,
    output_root: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Load the expense export files into the raw table as strings, timestamped with ``run_time``.

    The unnamed fourth column and each file's footer total are dropped.
    """
    files = Books(spark, data_dir).export_files(EXPENSES)
    return write_raw(Warehouse(spark, output_root), EXPENSES, files, run_time)


def build_raw_revenues(
    spark: SparkSession,
    data_dir: str,
    *,
    output_root: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Load the revenue export files into the raw table as strings, timestamped with ``run_time``.

    Each file's footer total is dropped.
    """
    files = Books(spark, data_dir).export_files(REVENUES)
    return write_raw(Warehouse(spark, output_root), REVENUES, files, run_time)


def build_fx_rates(
    spark: SparkSession, data_dir: str, *, output_root: str | None = None
) -> DataFrame:
    """Build the daily exchange rate table and quarantine unusable responses."""
    responses = Books(spark, data_dir).fx_responses()
    warehouse = Warehouse(spark, output_root)
    daily_rates, _ = run_concurrently(
        spark,
        partial(warehouse.replace, zones.FX_RATES, rates.get_daily_rates(responses)),
        partial(
            warehouse.replace,
            zones.UNUSABLE_RESPONSES,
            rates.get_unusable_responses(responses),
        ),
    )
    return daily_rates


def _build_trusted(
    books: Books, warehouse: Warehouse, ledger: Ledger, rate_date: date, strict: bool
) -> DataFrame:
    rate = rates.require_rate(books.fx_responses(), rate_date)
    return write_trusted(warehouse, ledger, books.raw_table(ledger), rate, strict)


def build_trusted_expenses(
    spark: SparkSession,
    data_dir: str,
    *,
    output_root: str | None = None,
    rate_date: date = rates.RATE_DATE,
    strict: bool = False,
) -> DataFrame:
    """Clean raw expenses into the trusted table, converting to BRL at the ``rate_date`` rate."""
    warehouse = Warehouse(spark, output_root)
    return _build_trusted(
        Books(spark, data_dir), warehouse, EXPENSES, rate_date, strict
    )


def build_trusted_revenues(
    spark: SparkSession,
    data_dir: str,
    *,
    output_root: str | None = None,
    rate_date: date = rates.RATE_DATE,
    strict: bool = False,
) -> DataFrame:
    """Clean raw revenues into the trusted table, converting to BRL at the ``rate_date`` rate."""
    warehouse = Warehouse(spark, output_root)
    return _build_trusted(
        Books(spark, data_dir), warehouse, REVENUES, rate_date, strict
    )


def build_consolidated(
    spark: SparkSession,
    data_dir: str,
    *,
    output_root: str | None = None,
    rate: Decimal = FIXED_RATE,
) -> DataFrame:
    """Build the refined table of total spending and revenue per funding source."""
    views = Books(spark, data_dir, rate)
    warehouse = Warehouse(spark, output_root)
    return write_consolidated(
        warehouse, views.trusted(EXPENSES), views.trusted(REVENUES)
    )


def deduplicated_raw_table(ledger: Ledger) -> Table:
    """Return the definition of the ledger's deduplicated raw table."""
    description = (
        f"Raw lines of {ledger.name} without the copies that retried loads stored."
    )
    return Table(
        "raw", f"deduplicated_{ledger.name}", description, SCHEMAS[f"raw_{ledger.name}"]
    )


def dedupe_raw_zone(
    spark: SparkSession, data_dir: str, *, output_root: str | None = None
) -> DataFrame:
    """Write new raw tables without the duplicates caused by retried loads.

    Rows with the same content but a different load id or line number are distinct and are kept.
    Pages without duplicates are copied by the task that reads them, avoiding a shuffle.
    """
    views = Books(spark, data_dir)
    warehouse = Warehouse(spark, output_root)

    def write_deduplicated(ledger: Ledger) -> None:
        warehouse.replace(
            deduplicated_raw_table(ledger), deduplicate_lines(views.raw(ledger))
        )

    run_concurrently(
        spark, *[partial(write_deduplicated, ledger) for ledger in LEDGERS]
    )
    return union_ledgers(lambda ledger: warehouse.read(deduplicated_raw_table(ledger)))
