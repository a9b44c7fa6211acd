"""Loan merges, marts and reports computed from a directory of extracts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.sql import all_not_null
from tallyhouse.operators.dedup import distinct_keys, deduplicate_by_key
from tallyhouse.operators.joins import filter_by_keys, union_all
from tallyhouse.operators.merge import classify_changes
from tallyhouse.operators.quality import (
    union_table_reports,
    count_rows,
    compare_key_coverage,
    with_labels,
)
from tallyhouse.period import Period
from tallyhouse.plans.loading.deliveries import conform_deliveries, merge_deliveries
from tallyhouse.plans.loans import holidays, jobs
from tallyhouse.plans.loans.mart import (
    MART_COLUMNS,
    PERIOD_COLUMN,
    loan_holiday_info,
    join_products_as_of,
    with_product_name,
)
from tallyhouse.plans.loans.refill import (
    Refill,
    read_currency_name_deliveries,
    get_extract_name,
)
from tallyhouse.plans.loans.specs import CURRENCY_NAMES, DEALS, PRODUCTS
from tallyhouse.sources.extracts import read_extract
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.spec import TableSpec

YEAR_2023 = Period(date(2023, 1, 1), date(2023, 12, 31))


def upsert_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the refill feed into the stored deals, restoring missing versions and updating changed ones."""
    return jobs.merge_refill(
        Warehouse.temporary(spark), _read_deals_refill(spark, data_dir)
    ).read()


def upsert_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the refill feed into the stored product versions."""
    return jobs.merge_refill(
        Warehouse.temporary(spark), _read_products_refill(spark, data_dir)
    ).read()


def upsert_currency_dict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all deliveries into the currency lookup table. A renamed currency is inserted as a new row."""
    deliveries = conform_deliveries(
        read_currency_name_deliveries(spark, data_dir), CURRENCY_NAMES
    )
    return merge_deliveries(
        Warehouse.temporary(spark), CURRENCY_NAMES, deliveries
    ).read()


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the stored deals with the feed instead of merging it, and return the result."""
    warehouse = Warehouse.temporary(spark)
    deals = _read_deals_refill(spark, data_dir)
    warehouse.table(DEALS.name, DEALS.partitioning).replace(deals.stored)
    return jobs.reload_from_feed(warehouse, deals).read()


def changed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the deal merge, returning the action and changed columns for each feed key."""
    return classify_changes(*_read_deals_refill(spark, data_dir).one_per_key(), DEALS)


def dedup_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate stored and feed deal versions separately, keeping the latest ``deal_start_date``."""
    return _read_deduplicated_extract(spark, data_dir, DEALS)


def dedup_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate stored and feed product versions separately, keeping the ``product_name`` that sorts last."""
    return _read_deduplicated_extract(spark, data_dir, PRODUCTS)


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct ``deal_rk`` values in the refill feed."""
    return distinct_keys(_read_deals_refill(spark, data_dir).feed, ["deal_rk"])


def distinct_key_tuples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct product version keys in the refill feed."""
    return distinct_keys(_read_products_refill(spark, data_dir).feed, PRODUCTS.key)


def key_set_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored deal rows whose key is also in the feed, which the refill may overwrite."""
    deals = _read_deals_refill(spark, data_dir)
    return filter_by_keys(deals.stored, deals.feed, DEALS.key)


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the deal and product rows in each layer: feed, staged, stored and merged."""

    def count_by_layer(
        spec: TableSpec, stored: DataFrame, feed: DataFrame
    ) -> DataFrame:
        keys = union_all(df.select(*spec.key) for df in (stored, feed)).filter(
            all_not_null(spec.key)
        )
        layers = {
            "feed": feed,
            "staged": feed.distinct(),
            "stored": stored,
            "merged": keys.distinct(),
        }
        return union_all(
            with_labels(count_rows(layer_df), layer=layer)
            for layer, layer_df in layers.items()
        )

    refills = _read_deals_refill(spark, data_dir), _read_products_refill(
        spark, data_dir
    )
    return union_table_reports(
        {get_extract_name(refill.spec): count_by_layer(*refill) for refill in refills}
    )


def missing_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report keys missing from the stored tables, per period. If few are missing, a partial reload is enough."""
    refills = _read_deals_refill(spark, data_dir), _read_products_refill(
        spark, data_dir
    )
    return union_table_reports(
        {
            get_extract_name(spec): compare_key_coverage(
                stored, feed, spec.key, "effective_from_date"
            )
            for spec, stored, feed in refills
        }
    )


def version_aligned_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join stored deals to the names of stored product versions with the same effective start date."""
    return with_product_name(
        _read_deals_refill(spark, data_dir).stored,
        _read_products_refill(spark, data_dir).stored,
    )


def loan_holiday_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the mart from the stored tables, before any cleaning or refill."""
    deals = _read_deals_refill(spark, data_dir).stored
    products = _read_products_refill(spark, data_dir).stored
    return loan_holiday_info(deals, _read_holidays(spark, data_dir), products).drop(
        "account_rk", PERIOD_COLUMN
    )


def loan_holiday_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fully rebuild the mart from the merged deals and products and return it."""
    deals = _read_deals_refill(spark, data_dir).merged()
    products = _read_products_refill(spark, data_dir).merged()
    mart = jobs.get_loan_mart(Warehouse.temporary(spark))
    mart.replace(loan_holiday_info(deals, _read_holidays(spark, data_dir), products))
    return mart.read().select(*MART_COLUMNS)


def loan_mart_partial_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pre-refill mart, overwrite the partitions the refill changes, and return change counts per period."""
    deals = _read_deals_refill(spark, data_dir)
    products = _read_products_refill(spark, data_dir)
    loan_holidays = _read_holidays(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    (old_deals, _), (old_products, _) = deals.one_per_key(), products.one_per_key()
    jobs.get_loan_mart(warehouse).replace(
        loan_holiday_info(old_deals, loan_holidays, old_products)
    )
    return jobs.rebuild_changed_periods(
        warehouse, loan_holiday_info(deals.merged(), loan_holidays, products.merged())
    )


def deal_product_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product version in effect for each deal version, even where the mart's exact-date join finds none."""
    return join_products_as_of(
        _read_deals_refill(spark, data_dir).merged(),
        _read_products_refill(spark, data_dir).merged(),
    )


def loans_on_holiday_daily(
    spark: SparkSession, data_dir: str, period: Period = YEAR_2023
) -> DataFrame:
    """Return the count and total amount of loans on payment holiday per day and deal type."""
    return holidays.aggregate_daily_loans_on_holiday(
        _read_deals_refill(spark, data_dir).merged(),
        _read_holidays(spark, data_dir),
        period,
    )


def holiday_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each deal's holidays that are reversed, overrun, overlap or match no deal version."""
    return holidays.count_rule_violations(
        _read_holidays(spark, data_dir),
        read_extract(spark, data_dir, get_extract_name(DEALS)),
    )


def client_loan_exposure(
    spark: SparkSession, data_dir: str, day: date = YEAR_2023.last
) -> DataFrame:
    """Return each client's loan exposure as of ``day``, including the amount on payment holiday."""
    clients = read_extract(spark, data_dir, "dm_client")
    return holidays.compute_client_exposure(
        _read_deals_refill(spark, data_dir).merged(),
        _read_holidays(spark, data_dir),
        clients,
        day,
    )


def _read_deals_refill(spark: SparkSession, data_dir: str) -> Refill:
    return Refill.of_extract(spark, data_dir, DEALS)


def _read_products_refill(spark: SparkSession, data_dir: str) -> Refill:
    return Refill.of_extract(spark, data_dir, PRODUCTS)


def _read_holidays(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_extract(spark, data_dir, "rd_loan_holiday")


def _read_deduplicated_extract(
    spark: SparkSession, data_dir: str, spec: TableSpec
) -> DataFrame:
    return deduplicate_by_key(
        read_extract(spark, data_dir, get_extract_name(spec)),
        ["from_feed", *spec.key],
        spec.greatest_wins,
    )
