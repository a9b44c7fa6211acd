"""The loan-holiday mart: deal versions joined to their products and payment holidays."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyhouse.operators.joins import join_one_to_many, join_lookup
from tallyhouse.operators.versions import join_as_of, build_timeline
from tallyhouse.plans.loans.specs import PRODUCT_VALIDITY, PRODUCTS

PERIOD_COLUMN = "period"

# The mart's columns, in the order that downstream consumers expect.
MART_COLUMNS = (
    "deal_rk",
    "effective_from_date",
    "effective_to_date",
    "agreement_rk",
    "account_rk",
    "client_rk",
    "department_rk",
    "product_rk",
    "product_name",
    "deal_type_cd",
    "deal_start_date",
    "deal_name",
    "deal_number",
    "deal_sum",
    "loan_holiday_type_cd",
    "loan_holiday_start_date",
    "loan_holiday_finish_date",
    "loan_holiday_fact_finish_date",
    "loan_holiday_finish_flg",
    "loan_holiday_last_possible_date",
)


def with_product_name(deals: DataFrame, products: DataFrame) -> DataFrame:
    """Add the name of the product version with the same effective start date as the deal version."""
    return join_lookup(
        deals, products.select(*PRODUCTS.key, "product_name"), PRODUCTS.key
    )


def loan_holiday_info(
    deals: DataFrame, holidays: DataFrame, products: DataFrame
) -> DataFrame:
    """Return one row per deal version and matching holiday, or a single row for a version without holidays.

    The effective dates come from the holiday, so they are null if there is none. The deal version's
    start date is added as ``period``, the mart's partition column.
    """
    versions = with_product_name(deals, products).drop("effective_to_date")
    versions = versions.withColumnsRenamed(
        {"effective_from_date": PERIOD_COLUMN, "deal_num": "deal_number"}
    )
    holidays_with_period = holidays.selectExpr(
        "*", f"effective_from_date AS {PERIOD_COLUMN}"
    )
    return join_one_to_many(
        versions, holidays_with_period, ["deal_rk", PERIOD_COLUMN]
    ).select(*MART_COLUMNS, PERIOD_COLUMN)


def join_products_as_of(deals: DataFrame, products: DataFrame) -> DataFrame:
    """Join each deal version to the product version valid on its start date, even one that started earlier."""
    spans = build_timeline(products, PRODUCT_VALIDITY, ["product_name"])
    spans = spans.withColumnRenamed("effective_from_date", "product_from_date")
    versions = deals.select("deal_rk", "effective_from_date", "product_rk")
    match_kind_expr = """CASE WHEN product_from_date = effective_from_date THEN 'same_start'
                   WHEN product_from_date < effective_from_date THEN 'covering'
                   ELSE 'none' END"""
    joined = join_as_of(versions, spans, ["product_rk"], "effective_from_date")
    return joined.selectExpr(
        *versions.columns,
        "product_name",
        "product_from_date",
        f"{match_kind_expr} AS match_kind",
    )
