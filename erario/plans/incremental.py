"""Incremental loads for the trusted and refined zones."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, lit

from erario.functions.dates import day_start, utc_day
from erario.functions.money import FIXED_RATE, sum_in_reais, total, sum_or_zero
from erario.ledgers import EXPENSES, REVENUES
from erario.operators.cleaning import clean_lines
from erario.operators.consolidation import join_totals
from erario.plans.books import Books
from erario.sources import zones
from erario.sources.input_log import iter_pending_batches
from erario.sources.scratch import staged
from erario.sources.warehouse import Table, Warehouse

DAILY_LINES = Table(
    "trusted",
    "daily_lines",
    "Cleaned lines of both ledgers, stored by the UTC day on which they were loaded.",
    "ledger string, source_id string, source_name string, item string, amount decimal(20,2), "
    "loaded_at timestamp, load_date date",
    partition_by="load_date",
)


@dataclass(frozen=True)
class DayRange:
    """An inclusive range of UTC days from ``first`` to ``last``. Either end may be unbounded."""

    first: date | None = None
    last: date | None = None

    @classmethod
    def fromisoformat(cls, text: str) -> "DayRange":
        """Parse ``2023-03-01..2023-03-10``, ``2023-03-01..``, ``..2023-03-10`` or a single day."""
        first, separator, last = text.partition("..")
        bounds = (first, last if separator else first)
        return cls(*[date.fromisoformat(bound) if bound else None for bound in bounds])

    def __contains__(self, day: date) -> bool:
        return (self.first or date.min) <= day <= (self.last or date.max)

    def loaded_rows(self, raw_df: DataFrame) -> DataFrame:
        """Filter to rows loaded within this range. Both bounds are pushed down to the scan."""
        if self.first:
            raw_df = raw_df.filter(col("loaded_at") >= day_start(self.first))
        if self.last:
            raw_df = raw_df.filter(
                col("loaded_at") < day_start(self.last + timedelta(days=1))
            )
        return raw_df


# A typical load sequence: a backfill, an overlapping catch-up and a single-day rerun.
DEFAULT_RUNS = (
    DayRange(last=date(2022, 12, 31)),
    DayRange(first=date(2022, 12, 1)),
    DayRange(date(2023, 3, 10), date(2023, 3, 10)),
)


def replace_load_days(
    warehouse: Warehouse, raw_df: DataFrame, days: DayRange, rate: Decimal
) -> None:
    """Clean the raw rows loaded on ``days`` and overwrite only those trusted-table partitions.

    An existing partition in the range is cleared if the input no longer has lines for it.
    """
    table = warehouse.open(DAILY_LINES)
    lines = clean_lines(days.loaded_rows(raw_df), rate).withColumn(
        "load_date", utc_day("loaded_at")
    )
    existing_partitions = {
        day for day in table.partitions() if date.fromisoformat(day) in days
    }
    table.replace_partitions(lines, existing_partitions)


def load_trusted_daily(
    spark: SparkSession,
    data_dir: str,
    *,
    output_root: str | None = None,
    runs: Sequence[DayRange] = DEFAULT_RUNS,
    rate: Decimal = FIXED_RATE,
) -> DataFrame:
    """Load the trusted zone by load date, one run per date range, and summarize the table.

    Each run overwrites only its own partitions, so overlaps and reruns add no duplicates.
    """
    warehouse = Warehouse(spark, output_root)
    for days in runs:
        replace_load_days(warehouse, Books(spark, data_dir).raw(), days, rate)
    return (
        warehouse.read(DAILY_LINES)
        .groupBy("ledger", "load_date")
        .agg(
            count("*").alias("line_count"),
            count_if(col("amount").isNull()).alias("null_amounts"),
            sum_or_zero("amount").alias("amount"),
        )
    )


class IncrementalConsolidator:
    """Incrementally merges batches of raw rows into the refined table ``name``.

    A state table holds each ledger's running totals, including names with no match in the other
    ledger yet, so a merge never needs to reread the raw rows of earlier batches.
    """

    def __init__(self, warehouse: Warehouse, name: str, rate: Decimal):
        self._rate = rate
        self._refined = warehouse.open(
            Table(
                "refined",
                name,
                "The totals of the batches merged so far, with the time of their latest line.",
                f"{zones.CONSOLIDATED.schema}, last_loaded_at timestamp",
                key=("source_name",),
            )
        )
        self._sides = warehouse.open(
            Table(
                "refined",
                f"{name}_sides",
                "Expenses so far per source id and name, and revenues so far per name.",
                "ledger string, source_id string, source_name string, amount decimal(30,2), "
                "loaded_at timestamp, batch bigint",
                key=("source_name",),
            )
        )

    def read(self) -> DataFrame:
        """Return the refined table as of the last merged batch."""
        return self._refined.read()

    def merge(self, raw_df: DataFrame, batch: int) -> None:
        """Merge a batch of both ledgers' raw rows, upserting the totals for each source.

        Batch numbers must increase. Each table commits the number atomically with the data, so a
        replayed or interrupted batch is applied exactly once. Only data files that contain one of
        the batch's source names are rewritten.
        """
        if not self._sides.has_applied(batch):
            self._add_to_sides(raw_df, batch)
        if not self._refined.has_applied(batch):
            changed_totals = self._sides.read()
            last_batch = self._refined.last_batch()
            if last_batch is not None:
                changed_totals = changed_totals.filter(col("batch") > last_batch)
            self._refined.upsert(
                _consolidate_totals(changed_totals), changed_totals, batch
            )

    def clear(self, batch: int) -> None:
        """Truncate both tables. The truncation has its own batch number and is applied once."""
        for table in (self._sides, self._refined):
            if table.exists() and not table.has_applied(batch):
                table.replace(table.read().limit(0), batch)

    def _add_to_sides(self, raw_df: DataFrame, batch: int) -> None:
        """Upsert the running totals, tagging all rows of each affected name with ``batch``."""
        group_keys = ["ledger", "source_id", "source_name"]
        max_loaded_at = F.max("loaded_at").alias("loaded_at")
        batch_totals = (
            clean_lines(raw_df, self._rate)
            .filter(col("source_name").isNotNull())
            .withColumn("source_id", EXPENSES.only("source_id"))
            .groupBy(*group_keys)
            .agg(sum_in_reais("usd_cents", self._rate).alias("amount"), max_loaded_at)
        )
        with staged(batch_totals, self._sides.location.spark) as new_totals:
            existing = (
                self._sides.read()
                .join(new_totals, "source_name", "left_semi")
                .drop("batch")
            )
            merged = existing.unionByName(new_totals).groupBy(*group_keys)
            merged = merged.agg(
                total("amount").alias("amount"),
                max_loaded_at,
                lit(batch).alias("batch"),
            )
            self._sides.upsert(merged, new_totals, batch)


def _consolidate_totals(totals: DataFrame) -> DataFrame:
    expense_totals = totals.filter(EXPENSES.owns_row()).withColumnRenamed(
        "amount", "total_spent"
    )
    revenue_totals = totals.filter(REVENUES.owns_row()).select(
        "source_name",
        col("amount").alias("total_collected"),
        col("loaded_at").alias("collected_at"),
    )
    last_loaded_at = greatest("loaded_at", "collected_at")
    return join_totals(expense_totals, revenue_totals).withColumn(
        "last_loaded_at", last_loaded_at
    )


def merge_consolidated_increments(
    spark: SparkSession,
    data_dir: str,
    *,
    output_root: str | None = None,
    rate: Decimal = FIXED_RATE,
) -> DataFrame:
    """Update the refined table by merging the raw rows in one batch per load year.

    Later runs on the same warehouse read only new files, including those with late-arriving rows.
    The last batch is replayed, as it would be after a restart, and the replay is a no-op.
    """
    warehouse = Warehouse(spark, output_root)
    consolidator = IncrementalConsolidator(warehouse, "merged_consolidated", rate)
    for input_batch in iter_pending_batches(warehouse, "merged_consolidated", data_dir):
        base_batch_id = input_batch.number * (date.max.year + 1)
        if input_batch.starts_over:
            consolidator.clear(base_batch_id)
        load_years = input_batch.raw.select(F.year(utc_day("loaded_at"))).distinct()
        years = sorted(year for (year,) in load_years.collect())
        for year in years + years[-1:]:
            days = DayRange(date(year, 1, 1), date(year, 12, 31))
            consolidator.merge(days.loaded_rows(input_batch.raw), base_batch_id + year)
    return consolidator.read()
