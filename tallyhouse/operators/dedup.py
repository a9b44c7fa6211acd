"""Find and remove duplicate rows and keys. Null keys compare equal unless stated otherwise."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallyhouse.functions.sql import identifier, identifiers, aliased_columns
from tallyhouse.operators.joins import filter_by_keys
from tallyhouse.operators.skew import repeat_rows

COPIES_COLUMN = "copies"


def distinct_keys(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    return df.select(*key_columns).distinct()


def count_by_key(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return one row per key with its ``row_count``."""
    return df.groupBy(*key_columns).agg(*aliased_columns(row_count="count(*)"))


def deduplicate_with_counts(df: DataFrame) -> DataFrame:
    """Return distinct rows with their occurrence count in ``copies``, summing existing counts if present."""
    value_columns = [column for column in df.columns if column != COPIES_COLUMN]
    count_expr = f"sum({COPIES_COLUMN})" if COPIES_COLUMN in df.columns else "count(*)"
    return df.groupBy(*value_columns).agg(
        *aliased_columns(**{COPIES_COLUMN: count_expr})
    )


def top_n_per_key(
    df: DataFrame, key_columns: Sequence[str], order_by: Sequence[str], limit: int
) -> DataFrame:
    """Return the top ``limit`` rows per key by the SQL sort expressions in ``order_by``, ranked in ``place``.

    Spark applies the limit in every task before the shuffle, so a hot key shuffles at most ``limit``
    rows per task.
    """
    row_number_expr = f"row_number() OVER (PARTITION BY {identifiers(key_columns)} ORDER BY {', '.join(order_by)})"
    return df.selectExpr("*", f"{row_number_expr} AS place").filter(f"place <= {limit}")


def deduplicate_by_key(
    df: DataFrame,
    key_columns: Sequence[str],
    max_by: str | None = None,
    collation: str | None = None,
) -> DataFrame:
    """Deterministically keep one complete row per key, regardless of input order.

    The row with the greatest value in the ``max_by`` column is kept, with nulls ranked highest.
    Strings are compared by code point unless a ``collation`` such as ``ru`` is given. Ties are broken
    by the remaining columns in table order, ascending with nulls last.
    """
    order_by = [
        f"{identifier(name)} ASC NULLS LAST"
        for name in df.columns
        if name not in (*key_columns, max_by)
    ]
    if max_by:
        order_by.insert(0, f"{identifier(max_by)} DESC NULLS FIRST")
        if collation:
            order_by.insert(
                0, f"{identifier(max_by)} COLLATE {collation} DESC NULLS FIRST"
            )
    return (
        top_n_per_key(df, key_columns, order_by, 1).drop("place")
        if order_by
        else df.distinct()
    )


def get_duplicate_rows(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return one row for each occurrence of a key after the first, numbered from 2 in ``count_dup``."""
    duplicate_keys_df = count_by_key(df, key_columns).filter("row_count > 1")
    return repeat_rows(duplicate_keys_df, "row_count - 1").select(
        *key_columns, *aliased_columns(count_dup="copy_number + 1")
    )


def drop_non_unique_keys(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Drop all rows whose key occurs more than once. Rows with a null in any key column are kept."""
    return filter_by_keys(
        df,
        count_by_key(df, key_columns).filter("row_count > 1"),
        key_columns,
        keep=False,
    )
