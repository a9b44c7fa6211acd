"""A bank's data warehouse on PySpark: feed loads, ledger marts, repairs and data-quality checks."""

from tallyhouse.period import Period
from tallyhouse.session import build_session
from tallyhouse.sources.warehouse import Warehouse

__all__ = ["Period", "Warehouse", "build_session"]
