"""File- and load-level data quality checks, including detection of missing exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    datediff,
    last_day,
    sha2,
    struct,
    unhex,
    when,
    year,
    zeroifnull,
)

from erario.functions.dates import utc_day, whole_seconds_between
from erario.functions.money import difference, sum_in_dollars, zero_if_null, to_dollars
from erario.functions.text import is_line_item
from erario.ledgers import LOAD_KEY, REPORT_KEY
from erario.operators.cleaning import parse_amounts
from erario.operators.exports import parse_export_records, validate_files
from erario.operators.groups import with_group_aggregates
from erario.operators.periods import find_coverage_gaps
from erario.operators.quality import compute_line_number_stats
from erario.plans.books import Books
from erario.sources.scratch import materialize
from erario.sources.warehouse import Table, Warehouse

FILE_VALIDATION = Table(
    "quality",
    "file_validation",
    "Each delivered file's character set, record count and first defect.",
    "file_id bigint, charset string, status string, record_count bigint",
)


def validate_export_files(
    spark: SparkSession, data_dir: str, *, output_root: str | None = None
) -> DataFrame:
    """Validate each export file's encoding, header, structure and footer, and write the results.

    The status is the first of ``empty``, ``bad_header``, ``no_records``, ``no_footer`` and
    ``ragged`` that applies, or ``ok``. Malformed file content never fails the job.
    """
    results = validate_files(Books(spark, data_dir).export_files())
    return Warehouse(spark, output_root).replace(FILE_VALIDATION, results)


def reconcile_export_footers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each accepted file's footer (last record) with the sum of its lines, in USD."""
    cents = col("usd_cents")
    is_detail_line = ~col("is_last") & is_line_item(col("item"))
    return (
        parse_amounts(parse_export_records(Books(spark, data_dir).export_files()))
        .withColumn("line_cents", when(is_detail_line, cents))
        .groupBy("file_id")
        .agg(
            to_dollars(F.max(when(col("is_last"), cents))).alias("footer_usd"),
            zero_if_null(sum_in_dollars("line_cents")).alias("lines_usd"),
            count_if(is_detail_line & cents.isNull()).alias("unreadable_lines"),
        )
        .withColumn("difference_usd", difference("footer_usd", "lines_usd"))
        .withColumn("balanced", col("difference_usd") == 0)
    )


def duplicate_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find byte-identical duplicates of earlier files, which a full load would double-count.

    Files are compared by SHA-256 digest, so their content is read once and never shuffled.
    """
    file_digests = materialize(
        Books(spark, data_dir)
        .export_files()
        .select(
            "file_id",
            struct(*REPORT_KEY).alias("report"),
            unhex(sha2("file_bytes", 256)).alias("digest"),
        )
    )
    duplicate_groups = with_group_aggregates(
        file_digests,
        ["digest"],
        F.min(struct("file_id", "report")).alias("original"),
        count("*").alias("copy_count"),
    ).filter(col("copy_count") > 1)
    return duplicate_groups.filter(col("file_id") != col("original.file_id")).select(
        "file_id",
        col("original.file_id").alias("original_file_id"),
        "copy_count",
        (col("report") == col("original.report")).alias("same_report"),
    )


def load_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the load log and raw zone to find empty, unlogged, replayed and partial loads."""
    books = Books(spark, data_dir)
    count_columns = ["row_count", "repeated_rows", "missing_lines"]
    return (
        compute_line_number_stats(books.raw())
        .join(books.loads(), LOAD_KEY, "full")
        .select(
            *LOAD_KEY,
            col("exported_at").isNotNull().alias("logged"),
            *[zeroifnull(name).alias(name) for name in count_columns],
            whole_seconds_between("exported_at", "first_loaded_at").alias(
                "delay_seconds"
            ),
        )
    )


def missing_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranges of consecutive months with no load, per unit and ledger.

    Every unit is expected to report both ledgers for each month in the load log's date range.
    """
    books = Books(spark, data_dir)
    return find_coverage_gaps(books.units(), books.loads())


def export_timeliness(
    spark: SparkSession, data_dir: str, *, due_days: int = 30
) -> DataFrame:
    """Summarize reporting delays and restatements per unit, ledger and fiscal year.

    A report's delay is the number of UTC days from month end to its first export. The report is
    late if the delay exceeds ``due_days``.
    """
    delay = col("delay_days")
    first_export_delay = datediff(
        utc_day(F.min("exported_at")), last_day("fiscal_month")
    )
    return (
        Books(spark, data_dir)
        .loads()
        .groupBy(*REPORT_KEY)
        .agg(first_export_delay.alias("delay_days"), count("*").alias("exports"))
        .groupBy("unit_id", "ledger", year("fiscal_month").alias("fiscal_year"))
        .agg(
            count("*").alias("reports"),
            count_if(delay > due_days).alias("late_reports"),
            count_if(col("exports") > 1).alias("restated_reports"),
            avg(delay).alias("mean_delay_days"),
            F.max(delay).alias("max_delay_days"),
        )
    )
