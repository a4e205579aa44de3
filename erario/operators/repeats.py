"""Deduplicate rows from retried loads and detect duplicate bookings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    collect_set,
    count,
    count_distinct,
    floor,
    inline,
    struct,
    xxhash64,
    zeroifnull,
)

from erario.functions.bits import bit_mask, word_index
from erario.functions.money import TOTAL, to_dollars
from erario.ledgers import LOAD_KEY
from erario.operators.cleaning import filter_without_pushdown
from erario.operators.key_filters import KeyFilter
from erario.sources.scratch import materialize

# Consecutive line numbers per page. Paging distributes a very large load across tasks.
PAGE_LINES = 4_096
PAGE_KEY = ["load_id", "page", "ledger"]


def get_page_number(page_lines: int = PAGE_LINES) -> Column:
    """Return a row's page number within its load."""
    return floor(col("line_no") / page_lines)


def deduplicate_lines(
    df: DataFrame, page_lines: int = PAGE_LINES, *, gather_pages: bool = False
) -> DataFrame:
    """Deduplicate lines and add a ``page`` column.

    Rows with the same ledger, load and line number must be identical.

    By default, a scan of the keys finds the pages with duplicate line numbers, and only those
    pages are shuffled. With ``gather_pages``, ``df`` is scanned once and all rows are partitioned
    by page, so downstream windows and aggregations over pages need no further shuffle.
    """
    value_columns = [name for name in df.columns if name not in PAGE_KEY]
    paged = df.withColumn("page", get_page_number(page_lines)).select(
        *PAGE_KEY, *value_columns
    )
    if gather_pages:
        return _deduplicate_by_page(paged, value_columns)
    candidates, unique_rows = KeyFilter.of(
        _find_pages_with_duplicates(paged), PAGE_KEY
    ).split(paged)
    return unique_rows.union(_deduplicate_by_page(candidates, value_columns))


def _find_pages_with_duplicates(paged: DataFrame) -> DataFrame:
    """Find pages with more rows than distinct line numbers.

    Line numbers are packed into bitmaps, so each shuffled row covers 64 of them.
    """
    line_no = col("line_no")
    distinct_count = zeroifnull(bit_count(bit_or(bit_mask(line_no))))
    by_word = paged.groupBy(*PAGE_KEY, word_index(line_no).alias("word"))
    return by_word.agg((count("*") > distinct_count).alias("repeats")).filter("repeats")


def _deduplicate_by_page(paged: DataFrame, value_columns: list[str]) -> DataFrame:
    """Deduplicate rows by collecting each page into a set.

    Each task's partial set is bounded by the page size, regardless of the number of duplicates.
    Unlike ``distinct``, this keeps a page's rows together, so output files compress well.
    """
    return (
        paged.groupBy(*PAGE_KEY)
        .agg(collect_set(struct(*value_columns)).alias("_lines"))
        .select(*PAGE_KEY, inline("_lines"))
    )


def find_duplicate_bookings(lines: DataFrame) -> DataFrame:
    """Find bookings whose source, item and non-zero amount appear on multiple lines of a load.

    Almost all bookings are unique, so a first pass shuffles only hashes to rule those out. The
    remaining candidates are then compared on the full key.
    """
    booking_key = [*LOAD_KEY, "source_label", "item", "usd_cents"]
    payments = filter_without_pushdown(
        lines.select(*booking_key, "line_no"), col("usd_cents") != 0
    )
    hashed = payments.withColumn("booking_hash", xxhash64(*booking_key))
    candidate_hashes = (
        hashed.groupBy("booking_hash")
        .agg((F.min("line_no") < F.max("line_no")).alias("is_suspect"))
        .filter("is_suspect")
    )
    dollars = to_dollars(col("usd_cents"))
    return (
        hashed.join(materialize(candidate_hashes), "booking_hash", "left_semi")
        .groupBy(*booking_key)
        .agg(
            count_distinct("line_no").alias("bookings"),
            F.min("line_no").alias("first_line_no"),
        )
        .filter(col("bookings") > 1)
        .select(
            *booking_key[:-1],
            dollars.alias("amount_usd"),
            "bookings",
            "first_line_no",
            (dollars * (col("bookings") - 1)).cast(TOTAL).alias("excess_usd"),
        )
    )
