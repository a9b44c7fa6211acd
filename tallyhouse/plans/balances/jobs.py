"""Jobs to repair stored balances, rebuild the balance mart and roll back a repair."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.balances.breaks import Trust, find_days_with_breaks, repair_breaks
from tallyhouse.plans.balances.mart import account_balance_turnover
from tallyhouse.plans.loans.specs import CURRENCY_NAMES
from tallyhouse.session import run_concurrently
from tallyhouse.sources.audit import AuditLog
from tallyhouse.sources.warehouse import STATE, Table, Warehouse, copy_table

ACCOUNTS_TABLE = "rd.account"
BALANCES_TABLE = "rd.account_balance"
BACKUP_TABLE = "rd.copy_account_balance"
BREAKS_TABLE = "dm.account_balance_breaks"
MART_TABLE = "dm.account_balance_turnover"

ALL_REPAIR_PASSES = (Trust.CLOSING_SUM, Trust.OPENING_SUM)


def repair_balances_and_mart(
    spark: SparkSession,
    warehouse_dir: str,
    run_id: str | None = None,
    passes: Sequence[Trust] = ALL_REPAIR_PASSES,
) -> DataFrame:
    """Record the breaks, back up the balances, apply the repair ``passes``, then rebuild and return the mart.

    A repair marker is written in the same step that overwrites the table. A rerun that finds the marker
    only rebuilds the mart, so it never overwrites the backup with already repaired rows.
    To repair with a different trusted side, restore the backup first.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    log = AuditLog(warehouse, "repair_balances", run_id)
    balances = warehouse.table(BALANCES_TABLE)

    def record_breaks() -> None:
        with log.step("list_breaks"):
            warehouse.table(BREAKS_TABLE).replace(
                find_days_with_breaks(balances.read())
            )

    def create_backup() -> None:
        with log.step("back_up_balances"):
            back_up_balances(warehouse)

    if (state := balances.notes.get(STATE)) not in (
        None,
        _format_repair_marker(passes),
    ):
        raise ValueError(f"{BALANCES_TABLE} is already {state}; undo that repair first")
    if state is None:
        run_concurrently(spark, (record_breaks, create_backup))
        with log.step("repair_balances"):
            repair_stored_balances(warehouse, *passes)
    with log.step("rebuild_account_balance_turnover"):
        return rebuild_balance_mart(warehouse).read()


def back_up_balances(warehouse: Warehouse) -> None:
    copy_table(warehouse, BALANCES_TABLE, BACKUP_TABLE)


def repair_stored_balances(warehouse: Warehouse, *passes: Trust) -> Table:
    table = warehouse.table(BALANCES_TABLE)
    table.replace(
        repair_breaks(table.read(), *passes),
        notes={STATE: _format_repair_marker(passes)},
    )
    return table


def restore_balances(warehouse: Warehouse) -> Table:
    """Roll back a repair by restoring the balances from the backup, then drop the backup."""
    restored = copy_table(warehouse, BACKUP_TABLE, BALANCES_TABLE)
    warehouse.table(BACKUP_TABLE).drop()
    return restored


def rebuild_balance_mart(warehouse: Warehouse) -> Table:
    sources = (
        warehouse.table(name).read()
        for name in (ACCOUNTS_TABLE, BALANCES_TABLE, CURRENCY_NAMES.name)
    )
    mart = warehouse.table(MART_TABLE)
    mart.replace(account_balance_turnover(*sources))
    return mart


def _format_repair_marker(passes: Sequence[Trust]) -> str:
    return "repaired trusting " + " and then ".join(
        trusted_side.value for trusted_side in passes
    )
