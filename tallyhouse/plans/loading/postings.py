"""Validate and deduplicate the posting extract.

Postings have no ID, so they are deduplicated on all raw columns, and the table is always
overwritten with the latest full extract rather than merged.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame

from tallyhouse.functions.dates import parse_date, format_date_variants
from tallyhouse.functions.sql import (
    all_not_null,
    aliased_columns_eval_once,
    is_in,
    literal,
    aliased_columns,
    explode_records,
    record,
)
from tallyhouse.operators.conform import (
    LOADABLE_COLUMN,
    UNPARSEABLE_COLUMN,
    conform,
    is_loadable,
    get_rejected_rows,
)
from tallyhouse.operators.store import quarantine
from tallyhouse.period import Period
from tallyhouse.plans.loading.specs import POSTINGS
from tallyhouse.sources.warehouse import TableMetadata, Table, Warehouse
from tallyhouse.spec import Field

SIDES = ("credit", "debet")

# The raw date string is part of the deduplication key, so it is staged as text and
# stored alongside the parsed date for the continuous load to detect duplicates.
DATE_TEXT_COLUMN = "oper_date_text"
STAGED_TYPES = {**POSTINGS.types, "oper_date": "string"}
STORED_POSTINGS = replace(
    POSTINGS, fields=(*POSTINGS.fields, Field(DATE_TEXT_COLUMN, "string"))
)
PARSED_DATE_COLUMN = "parsed_date"
# 128-bit hash of a clean posting. Identical raw rows have the same hash, regardless of the session time zone.
ROW_HASH_EXPR = f"""substr(unhex(sha2(to_json(struct(
    {DATE_TEXT_COLUMN}, credit_account_rk, debet_account_rk, credit_amount, debet_amount, unix_micros(booked_at) AS booked
)), 256)), 1, 16)"""


def validate_postings(conformed_df: DataFrame) -> DataFrame:
    """Add ``parsed_date`` and ``loadable`` during staging, for reuse by the counts, quarantine and table write."""
    renamed_df = conformed_df.withColumnRenamed("oper_date", DATE_TEXT_COLUMN)
    parsed_df = renamed_df.select(
        "*", *aliased_columns(oper_date=parse_date(DATE_TEXT_COLUMN))
    )
    validated_df = parsed_df.selectExpr(
        "*", f"{is_loadable(POSTINGS)} AS {LOADABLE_COLUMN}"
    )
    return validated_df.withColumnRenamed(
        "oper_date", PARSED_DATE_COLUMN
    ).withColumnRenamed(DATE_TEXT_COLUMN, "oper_date")


def with_parsed_date(raw_df: DataFrame) -> DataFrame:
    """Parse ``oper_date`` and drop rows without a valid date, keeping the raw string as ``oper_date_text``."""
    other_columns = [
        column
        for column in raw_df.columns
        if column not in ("oper_date", PARSED_DATE_COLUMN)
    ]
    if PARSED_DATE_COLUMN not in raw_df.columns:
        raw_df = raw_df.select(
            aliased_columns_eval_once(**{PARSED_DATE_COLUMN: parse_date("oper_date")}),
            "*",
        )
    parsed_df = raw_df.filter(f"{PARSED_DATE_COLUMN} IS NOT NULL")
    return parsed_df.selectExpr(
        f"{PARSED_DATE_COLUMN} AS oper_date",
        *other_columns,
        f"oper_date AS {DATE_TEXT_COLUMN}",
    )


def get_operating_days(raw_df: DataFrame) -> DataFrame:
    """Return the parsed ``oper_date`` for each distinct valid date string in the raw rows."""
    return with_parsed_date(raw_df.select("oper_date").distinct()).select("oper_date")


def filter_valid_postings(df: DataFrame) -> DataFrame:
    """Return the raw or staged rows that have both accounts and a valid date, without deduplicating."""
    if LOADABLE_COLUMN in df.columns:
        df = df.filter(LOADABLE_COLUMN).select(*POSTINGS.columns, PARSED_DATE_COLUMN)
    elif UNPARSEABLE_COLUMN in df.columns:
        df = df.filter(f"{UNPARSEABLE_COLUMN} IS NULL").select(*POSTINGS.columns)
    return with_parsed_date(
        df.filter(all_not_null(f"{side}_account_rk" for side in SIDES))
    )


def filter_by_period(raw_df: DataFrame, period: Period) -> DataFrame:
    """Filter raw rows to ``period``, matching on the unparsed date string to allow predicate pushdown."""
    return raw_df.filter(is_in("oper_date", format_date_variants(period.days())))


def clean_postings(raw_df: DataFrame, period: Period | None = None) -> DataFrame:
    """Return the extract's valid, deduplicated postings, optionally filtered to ``period``."""
    return filter_valid_postings(
        (filter_by_period(raw_df, period) if period else raw_df).distinct()
    )


def get_rejected_postings(df: DataFrame) -> DataFrame:
    """Return the raw or staged rows that :func:`filter_valid_postings` excludes, each with its ``reject_reason``."""
    if LOADABLE_COLUMN in df.columns:
        df = df.filter(f"NOT {LOADABLE_COLUMN}")
    return get_rejected_rows(conform(df, POSTINGS.types), POSTINGS)


def explode_posting_legs(postings_df: DataFrame, *keep_columns: str) -> DataFrame:
    """Explode each posting into two legs with ``keep_columns``, ``side``, ``account_rk``, ``counter_account_rk`` and ``amount``."""
    legs = (
        record(
            side=literal(side),
            account_rk=f"{side}_account_rk",
            counter_account_rk=f"{counter_side}_account_rk",
            amount=f"{side}_amount",
        )
        for side, counter_side in zip(SIDES, reversed(SIDES))
    )
    return postings_df.select(*keep_columns, explode_records(legs))


def replace_postings(
    warehouse: Warehouse, staged_df: DataFrame, metadata: TableMetadata | None = None
) -> Table:
    """Quarantine the invalid rows of a staged extract and overwrite the posting table with the valid rows."""
    quarantine(warehouse, POSTINGS, get_rejected_postings(staged_df))
    table = warehouse.declared(STORED_POSTINGS)
    table.replace(filter_valid_postings(staged_df), notes=metadata)
    return table
