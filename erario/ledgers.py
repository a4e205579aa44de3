"""Expense and revenue ledger definitions and their key columns."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import col, when

# A report covers one ledger, unit and month. A later export replaces it in full.
REPORT_KEY = ["unit_id", "fiscal_month", "ledger"]
LOAD_KEY = ["ledger", "load_id"]
LINE_KEY = ["ledger", "load_id", "line_no"]

# Column names for the three fields of an exported record, used in the raw zone and downstream.
RECORD_FIELDS = ["source_label", "item", "amount_text"]


@dataclass(frozen=True)
class Ledger:
    """Definition of a budget ledger: its name, measure and CSV export headers."""

    name: str
    measure: str
    headers: tuple[str, str, str]

    @property
    def total(self) -> str:
        """Name of the column that holds a sum of this ledger's amounts."""
        return f"total_{self.measure}"

    def owns_row(self) -> Column:
        """Return a predicate matching this ledger's rows in a table containing both ledgers."""
        return col("ledger") == self.name

    def only(self, value: Column | str) -> Column:
        """Return ``value`` for this ledger's rows and null for all others."""
        return when(self.owns_row(), col(value) if isinstance(value, str) else value)


# CSV headers for the funding source, item and amount, as exported by the budget units.
EXPENSES = Ledger("expenses", "spent", ("Fonte de Recursos", "Despesa", "Liquidado"))
REVENUES = Ledger(
    "revenues", "collected", ("Fonte de Recursos", "Receita", "Arrecadado")
)
LEDGERS = (EXPENSES, REVENUES)
