"""Input tables of a data directory, and the derived views used by most jobs."""

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from erario.functions.money import FIXED_RATE, validate_rate
from erario.ledgers import EXPENSES, REVENUES, Ledger
from erario.operators.cleaning import clean_lines, sum_lines, to_trusted
from erario.operators.consolidation import consolidate, select_ledger
from erario.operators.restatements import filter_current_lines
from erario.sources.tables import union_ledgers, read_export_files, read_table


@dataclass(frozen=True)
class Books:
    """Lazy views of the tables in ``data_dir``, with dollars converted at ``rate``.

    Methods with an optional ``ledger`` cover both ledgers by default.
    """

    spark: SparkSession
    data_dir: str
    rate: Decimal = FIXED_RATE

    def __post_init__(self) -> None:
        validate_rate(self.rate)

    def export_files(self, ledger: Ledger | None = None) -> DataFrame:
        """Read the delivered export files, one row per file."""
        return read_export_files(self.spark, self.data_dir, ledger)

    def loads(self, ledger: Ledger | None = None) -> DataFrame:
        """Read the load log for the raw tables."""
        loads = read_table(self.spark, self.data_dir, "export_loads")
        return loads.filter(ledger.owns_row()) if ledger else loads

    def units(self) -> DataFrame:
        """Read the budget units (reporting entities)."""
        return read_table(self.spark, self.data_dir, "budget_units")

    def fx_responses(self) -> DataFrame:
        """Read the stored responses from the exchange rate service."""
        return read_table(self.spark, self.data_dir, "fx_responses")

    def raw_table(self, ledger: Ledger) -> DataFrame:
        """Read a ledger's raw table as stored."""
        return read_table(self.spark, self.data_dir, f"raw_{ledger.name}")

    def raw(self, ledger: Ledger | None = None) -> DataFrame:
        """Return raw rows with a ``ledger`` column, including total lines and duplicates."""
        if ledger is None:
            return union_ledgers(self.raw_table)
        return self.raw_table(ledger).select(lit(ledger.name).alias("ledger"), "*")

    def lines(self, ledger: Ledger | None = None) -> DataFrame:
        """Return cleaned lines from all loads, with ``amount_usd`` and the converted ``amount``."""
        return clean_lines(self.raw(ledger), self.rate)

    def trusted(self, ledger: Ledger) -> DataFrame:
        """Build a ledger's trusted table from its raw table."""
        return to_trusted(self.raw_table(ledger), ledger, self.rate)

    def sums(self, *by: str, ledger: Ledger | None = None) -> DataFrame:
        """Sum the cleaned lines from all loads, grouped by ledger and the ``by`` columns."""
        return self._sum(self.lines(ledger), by, ledger)

    def consolidated(self) -> DataFrame:
        """Build the refined table of expense and revenue totals per source."""
        spent = self.sums("source_id", "source_name", ledger=EXPENSES)
        collected = self.sums("source_name", ledger=REVENUES)
        return consolidate(
            select_ledger(spent, EXPENSES), select_ledger(collected, REVENUES)
        )

    def current_lines(self, ledger: Ledger | None = None) -> DataFrame:
        """Return cleaned lines from each report's latest export, with unit, month and year."""
        return filter_current_lines(self.lines(ledger), self.loads(ledger))

    def current_sums(self, *by: str, ledger: Ledger | None = None) -> DataFrame:
        """Sum the current lines, grouped by ledger and the ``by`` columns.

        A load has few lines per source, so pre-aggregating before the join isn't worth the extra
        shuffle. Only the required columns are joined, and Spark splits skewed load partitions.
        """
        return self._sum(self.current_lines(ledger), by, ledger)

    def report_sums(self) -> DataFrame:
        """Sum the current lines per report, pre-aggregating by load to avoid shuffling lines."""
        return filter_current_lines(self.sums("load_id"), self.loads())

    def _sum(
        self, lines: DataFrame, by: tuple[str, ...], ledger: Ledger | None
    ) -> DataFrame:
        if ledger is None:
            return sum_lines(lines, self.rate, *by, "ledger")
        return sum_lines(lines, self.rate, *by).withColumn("ledger", lit(ledger.name))
