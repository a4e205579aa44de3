"""Spark pipelines that turn public-budget CSV exports into consolidated reports and audits."""

from erario.ledgers import EXPENSES, LEDGERS, REVENUES, Ledger
from erario.session import build_session

__all__ = ["EXPENSES", "LEDGERS", "REVENUES", "Ledger", "build_session"]
