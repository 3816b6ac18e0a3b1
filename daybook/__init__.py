"""Daybook: exact ledger reports, daily summaries and log retention on Apache Spark."""

from daybook.model import Ledger, Period
from daybook.sources.files import load_ledger
from daybook.sources.warehouse import Warehouse

__all__ = ["Ledger", "Period", "Warehouse", "load_ledger"]
