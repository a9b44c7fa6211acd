"""Data-quality reports computed from a directory of extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.dates import parse_date
from tallyhouse.functions.sql import Scalar, aliased_columns
from tallyhouse.operators import quality
from tallyhouse.operators.dedup import drop_non_unique_keys, count_by_key
from tallyhouse.operators.quality import ForeignKey, union_table_reports
from tallyhouse.operators.sketches import estimate_distinct_keys
from tallyhouse.operators.versions import find_timeline_errors
from tallyhouse.plans.balances.breaks import ACCOUNT_DAY_KEY
from tallyhouse.plans.clients.history import CLIENT_VERSION_KEY
from tallyhouse.plans.loading.detail import RawDetail
from tallyhouse.plans.loading.specs import (
    ACCOUNT_VALIDITY,
    ACCOUNTS,
    BALANCES,
    DELIVERED_TABLES,
    EXCHANGE_RATES,
    LEDGER_TABLES,
    POSTINGS,
    RATE_VALIDITY,
)
from tallyhouse.plans.loans.refill import get_extract_name
from tallyhouse.plans.loans.specs import DEALS, PRODUCTS
from tallyhouse.sources.extracts import read_extract
from tallyhouse.spec import TableSpec

# Account used for manual spot checks after a load.
SPOT_CHECK_ACCOUNT = 24656

FOREIGN_KEYS = (
    ForeignKey("ft_posting_f", "credit_account_rk", "md_account_d", "account_rk"),
    ForeignKey("ft_posting_f", "debet_account_rk", "md_account_d", "account_rk"),
    ForeignKey("ft_balance_f", "account_rk", "md_account_d", "account_rk"),
    ForeignKey("md_account_d", "currency_rk", "md_currency_d", "currency_rk"),
    ForeignKey("rd_account_balance", "account_rk", "rd_account", "account_rk"),
    ForeignKey("rd_deal_info", "account_rk", "rd_account", "account_rk"),
    ForeignKey("rd_deal_info", "client_rk", "dm_client", "client_rk"),
    ForeignKey("rd_deal_info", "product_rk", "rd_product", "product_rk"),
    ForeignKey("rd_loan_holiday", "deal_rk", "rd_deal_info", "deal_rk"),
)

LARGE_TABLE_KEYS = {
    "ft_posting_f": POSTINGS.columns,
    "md_account_d": ACCOUNTS.key,
    "rd_deal_info": DEALS.key,
    "rd_account_balance": ACCOUNT_DAY_KEY,
    "dm_client": CLIENT_VERSION_KEY,
}


def normalize_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct date string in the posting and balance feeds with its parsed date, if valid."""
    date_columns = {POSTINGS.table: "oper_date", BALANCES.table: "on_date"}
    return union_table_reports(
        {
            name: quality.profile_date_formats(
                read_extract(spark, data_dir, name), column
            )
            for name, column in date_columns.items()
        }
    )


def key_lookup(spark: SparkSession, data_dir: str, **key: Scalar) -> DataFrame:
    """Look up raw balances by a single or composite key, defaulting to the spot-check account."""
    return quality.lookup(
        read_extract(spark, data_dir, BALANCES.table),
        **(key or {"account_rk": SPOT_CHECK_ACCOUNT}),
    )


def column_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each ledger feed that violate a required-value, maximum-length or date constraint."""
    return union_table_reports(
        {
            spec.table: quality.count_contract_violations(
                read_extract(spark, data_dir, spec.table), spec
            )
            for spec in LEDGER_TABLES
        }
    )


def primary_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate primary keys per load date, or per row source (feed or stored) for backfilled tables."""

    def build_table_report(name: str, spec: TableSpec, batch_expr: str) -> DataFrame:
        df = read_extract(spark, data_dir, name)
        string_date_columns = {
            column
            for column, dtype in df.dtypes
            if dtype == "string" and spec.types[column] == "date"
        }
        columns = {
            column: parse_date(column) if column in string_date_columns else column
            for column in spec.columns
        }
        return quality.build_key_report(
            df.select(*aliased_columns(**columns, batch=batch_expr)), spec.key, "batch"
        )

    feeds = {
        spec.table: (spec, "CAST(load_date AS STRING)") for spec in DELIVERED_TABLES
    }
    backfills = {
        get_extract_name(spec): (spec, "if(from_feed, 'feed', 'stored')")
        for spec in (DEALS, PRODUCTS)
    }
    return union_table_reports(
        {
            name: build_table_report(name, spec, batch_expr)
            for name, (spec, batch_expr) in (feeds | backfills).items()
        }
    )


def key_multiplicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per version key in the exchange rate and account feeds, across all load dates."""
    feeds = {EXCHANGE_RATES.table: RATE_VALIDITY, ACCOUNTS.table: ACCOUNT_VALIDITY}
    keys_by_table = {
        name: read_extract(spark, data_dir, name).select(
            *aliased_columns(entity_rk=validity.entity), validity.start
        )
        for name, validity in feeds.items()
    }
    return count_by_key(
        union_table_reports(keys_by_table),
        ["table_name", "entity_rk", "data_actual_date"],
    )


def purge_duplicated_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exchange rates, dropping all rows with a duplicate key rather than keeping one."""
    return drop_non_unique_keys(
        read_extract(spark, data_dir, EXCHANGE_RATES.table), EXCHANGE_RATES.key
    )


def version_timeline_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps, overlaps and reversed validity periods in the loaded account versions."""
    return find_timeline_errors(
        RawDetail.of_folder(spark, data_dir).accounts, ACCOUNT_VALIDITY
    )


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign key values in fact and versioned tables that are missing from their parent tables."""
    table_names = {name for key in FOREIGN_KEYS for name in (key.table, key.parent)}
    return quality.find_orphan_ids(
        {name: read_extract(spark, data_dir, name) for name in table_names},
        FOREIGN_KEYS,
    )


def feed_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the six ledger feeds."""
    return quality.profile_columns(
        {
            spec.table: read_extract(spark, data_dir, spec.table)
            for spec in LEDGER_TABLES
        }
    )


def approx_key_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts and approximate distinct key counts for the large tables as a cheap duplicate check."""
    return union_table_reports(
        {
            name: estimate_distinct_keys(read_extract(spark, data_dir, name), key)
            for name, key in LARGE_TABLE_KEYS.items()
        }
    )
