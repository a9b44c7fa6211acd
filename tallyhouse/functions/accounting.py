"""Monetary arithmetic and chart-of-accounts conventions."""

from __future__ import annotations

from tallyhouse.functions.sql import is_in

AMOUNT = "decimal(18,2)"
TOTAL = "decimal(28,2)"

# Ledger account type codes, in Cyrillic letters: active (assets) and passive (liabilities).
ACTIVE = "А"
PASSIVE = "П"

# Current and legacy numeric codes for the home currency.
HOME_CURRENCY_CODES = ("643", "810")

LEDGER_ACCOUNT_DIGITS = 5


def cast_to_total(amount: str) -> str:
    return f"CAST({amount} AS {TOTAL})"


def total(amount: str, where: str | None = None) -> str:
    """Build an aggregate expression for the exact sum of the amounts, or 0 if there are none."""
    filter_clause = f" FILTER (WHERE {where})" if where else ""
    return cast_to_total(f"coalesce(sum({amount}){filter_clause}, 0)")


def to_home_currency(amount: str, rate: str) -> str:
    """Multiply ``amount`` by a ``decimal(12,6)`` rate, rounding half away from zero to two decimal places."""
    # A higher-precision amount would push the product past 38 digits and cause double rounding.
    product = cast_to_total(
        f"CAST({amount} AS decimal(25,2)) * CAST({rate} AS decimal(12,6))"
    )
    return f"if({rate} = 1, {cast_to_total(amount)}, {product})"


def movement(char_type: str, debit: str, credit: str) -> str:
    """Compute the net balance change. Debits increase active accounts; credits increase passive accounts."""
    return (
        f"CASE {char_type} WHEN '{ACTIVE}' THEN {debit} - {credit} "
        f"WHEN '{PASSIVE}' THEN {credit} - {debit} END"
    )


def is_home_currency(currency_code: str) -> str:
    return is_in(currency_code, HOME_CURRENCY_CODES)


def extract_ledger_account(account_number: str) -> str:
    return f"left({account_number}, {LEDGER_ACCOUNT_DIGITS})"
