"""Data-quality checks on raw lines and on the results of cleaning and consolidation."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    regexp_replace,
    translate,
    trim,
    when,
)

from erario.functions import text
from erario.functions.money import (
    FIXED_RATE,
    RATE_TYPE,
    TOTAL,
    sum_in_reais,
    difference,
    sum_in_dollars,
    zero_if_null,
    parse_cents,
)
from erario.operators import quality
from erario.operators.cleaning import parse_amounts, filter_without_pushdown
from erario.operators.repeats import find_duplicate_bookings
from erario.operators.subtotals import compare_subtotals
from erario.plans.books import Books
from erario.sources.tables import SCHEMAS
from erario.sources.warehouse import Table, Warehouse

PASSED_LINES = Table(
    "quality",
    "passed_lines",
    "Raw line items in which screening found no fault.",
    f"ledger string, {SCHEMAS['raw_expenses']}",
)
QUARANTINED_LINES = Table(
    "quality",
    "quarantined_lines",
    "Raw line items that can't be trusted, with all their faults.",
    f"{PASSED_LINES.schema}, reasons string",
)
CHECK_RESULTS = Table(
    "quality",
    "check_results",
    "The outcome of every data-quality check on the raw, trusted and refined tables.",
    "table_name string, check_name string, checked_rows bigint, failed_rows bigint, passed boolean",
)

# Matches a replacement character, or the start of a UTF-8 sequence decoded as Latin-1.
_MOJIBAKE_PATTERN = r"�|[\xC2-\xF4][\x80-\xBF]"
_DECIMAL_POINT_PATTERN = r"\.[0-9]{1,2}[^0-9.,]*\z"


def quarantine_bad_lines(
    spark: SparkSession, data_dir: str, *, output_root: str | None = None
) -> DataFrame:
    """Split raw lines into passed and quarantined tables, and return the quarantined lines.

    A line is quarantined for a missing or malformed source, item or amount, or for containing
    replacement characters. Total lines go to neither table. The raw tables are read once.
    """
    warehouse = Warehouse(spark, output_root)
    warehouse.open(PASSED_LINES).replace_and_divert(
        quality.validate_lines(Books(spark, data_dir).raw()),
        is_unfit=col("reasons") != "",
        divert=lambda invalid_df: warehouse.replace(
            QUARANTINED_LINES, quality.validate_lines(invalid_df)
        ),
    )
    return warehouse.read(QUARANTINED_LINES)


def repair_misread_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """List labels and items decoded with the wrong encoding, and repair them where possible.

    UTF-8 decoded as Latin-1 is ``repaired``. Text with replacement characters is ``lost``.
    """
    stored_text = col("stored_text")
    status = when(text.has_replacement_characters(stored_text), "lost").when(
        col("repaired_text").isNotNull(), "repaired"
    )
    candidates = (
        Books(spark, data_dir)
        .raw()
        .select(
            text.unpivot_fields(["source_label", "item"]).alias(
                "column_name", "stored_text"
            )
        )
        .filter(stored_text.rlike(_MOJIBAKE_PATTERN))
        .groupBy("column_name", "stored_text")
        .agg(count("*").alias("occurrences"))
        .withColumn("repaired_text", text.repair_mojibake(stored_text))
        .select(
            "column_name",
            stored_text,
            status.alias("status"),
            "repaired_text",
            "occurrences",
        )
    )
    return filter_without_pushdown(candidates, col("status").isNotNull())


def double_booked_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the same source, item and non-zero amount on multiple line numbers of one export."""
    return find_duplicate_bookings(Books(spark, data_dir).lines())


def zone_quality_checks(
    spark: SparkSession,
    data_dir: str,
    *,
    output_root: str | None = None,
    rate: Decimal = FIXED_RATE,
) -> DataFrame:
    """Run every data-quality check on the raw, trusted and refined zones, and write the results.

    A failed check is reported as a result row and does not abort the other checks or the job.
    """
    check_results = quality.check_zones(Books(spark, data_dir).raw(), rate)
    return Warehouse(spark, output_root).replace(CHECK_RESULTS, check_results)


def reconcile_zones(
    spark: SparkSession, data_dir: str, *, rate: Decimal = FIXED_RATE
) -> DataFrame:
    """Reconcile raw row counts and amounts by outcome: consolidated, or dropped and why."""
    return quality.reconcile_row_counts(Books(spark, data_dir).raw(), rate)


def total_filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List items containing "total" and flag those the total-line filter likely misclassifies.

    An item is ``suspect`` if it is dropped but has no total or subtotal prefix, or vice versa.
    """
    item = col("item")
    is_dropped = text.is_total_line(item)
    looks_like_total = item.rlike(r"(?i)^ *(sub)?total( |\z)")
    return (
        parse_amounts(Books(spark, data_dir).raw().filter(item.rlike("(?i)total")))
        .groupBy("ledger", "item")
        .agg(
            is_dropped.alias("dropped"),
            looks_like_total.alias("looks_like_total"),
            (is_dropped != looks_like_total).alias("suspect"),
            count("*").alias("row_count"),
            zero_if_null(sum_in_dollars("usd_cents")).alias("amount_usd"),
        )
    )


def amount_notation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile amount formats and the effect of parsing them as Brazilian-format numbers.

    A ``notation`` is the text with each run of digits replaced by 9. US-format amounts parse to
    the wrong value because their decimal point is dropped. ``misread_lines`` counts those with a
    point before their last one or two digits, and ``misread_usd`` is their parsed total minus
    their intended total.
    """
    raw_text = col("amount_text")
    corrected_text = when(
        raw_text.rlike(_DECIMAL_POINT_PATTERN), translate(raw_text, ".,", ",.")
    )
    return (
        Books(spark, data_dir)
        .lines()
        .withColumn("as_meant", corrected_text)
        .withColumn("surplus", col("usd_cents") - parse_cents("as_meant"))
        .groupBy(
            "ledger", regexp_replace(trim(raw_text), "[0-9]+", "9").alias("notation")
        )
        .agg(
            count("*").alias("line_count"),
            count_if(col("usd_cents").isNull()).alias("unreadable_lines"),
            zero_if_null(sum_in_dollars("usd_cents")).alias("amount_usd"),
            count_if(col("surplus") != 0).alias("misread_lines"),
            zero_if_null(sum_in_dollars("surplus")).alias("misread_usd"),
        )
    )


def check_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each subtotal line in the raw zone with the sum of the lines it covers."""
    return compare_subtotals(Books(spark, data_dir).raw())


def rounding_drift(
    spark: SparkSession, data_dir: str, *, rate: Decimal = FIXED_RATE
) -> DataFrame:
    """Compute each source's rounding difference between converting per line and in aggregate."""
    return (
        Books(spark, data_dir, rate)
        .lines()
        .groupBy("ledger", "source_name")
        .agg(
            count("usd_cents").alias("line_count"),
            sum_in_dollars("usd_cents").alias("total_usd"),
            sum_in_reais("usd_cents", rate).alias("rounded_per_line"),
        )
        .filter(col("line_count") > 0)
        .withColumn(
            "rounded_once", (col("total_usd") * lit(rate).cast(RATE_TYPE)).cast(TOTAL)
        )
        .withColumn("drift", difference("rounded_per_line", "rounded_once"))
    )
