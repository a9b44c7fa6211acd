"""Joins structured so that adaptive query execution (AQE) can split skewed partitions.

Spark splits a skewed partition only on the preserved side of a join, and only if both sides read
directly from a shuffle. These functions satisfy both conditions. None of them forces a broadcast:
Spark broadcasts a side when its size is below the threshold, and shuffles otherwise.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tallyhouse.functions.sql import Scalar, all_not_null, identifier, literal

JoinKeys = Sequence[str] | Mapping[str, str]


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: JoinKeys,
    how: str = "left",
    where: str = "true",
    nulls_match: bool = False,
) -> DataFrame:
    """Join ``df``, which may have hot keys, to ``lookup_df``, which has few rows per key.

    ``on`` lists shared join keys, or maps expressions over ``df`` to columns of ``lookup_df``.
    The lookup's key columns are dropped from the result, and ``where`` is an additional join condition.
    """
    join_keys = (
        dict(on)
        if isinstance(on, Mapping)
        else {identifier(column): column for column in on}
    )
    key_aliases = {
        column: f"_key{index}" for index, column in enumerate(join_keys.values())
    }
    if not nulls_match:
        lookup_df = lookup_df.filter(all_not_null(key_aliases))
    # With plain equality, a lookup already grouped by the join key would skip its shuffle, which
    # prevents AQE from splitting skewed partitions. Null-safe equality forces the shuffle.
    key_conditions = [
        f"({expression}) <=> {key_aliases[column]}"
        for expression, column in join_keys.items()
    ]
    condition = expr(" AND ".join([*key_conditions, f"({where})"]))
    return df.join(lookup_df.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def join_one_to_many(
    parent_df: DataFrame, child_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Left join parents to their child rows, tolerating any skew in the number of children per parent.

    An unmatched parent produces one row, padded with nulls. Null keys never match.
    """
    unmatched_df = filter_by_keys(parent_df, child_df, on, keep=False)
    return unmatched_df.unionByName(
        join_lookup(child_df, parent_df, on, "inner"), allowMissingColumns=True
    )


def lookup_with_default(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], column: str, default: Scalar
) -> DataFrame:
    """Add the lookup's ``column``, using ``default`` if it is null or unmatched. Each match produces a row."""
    joined_df = join_lookup(df, lookup_df.select(*on, column), on)
    return joined_df.withColumn(
        column, expr(f"coalesce({identifier(column)}, {literal(default)})")
    )


def filter_by_keys(
    df: DataFrame,
    keys_df: DataFrame,
    on: Sequence[str],
    keep: bool = True,
    nulls_match: bool = False,
) -> DataFrame:
    """Keep the rows whose key occurs in ``keys_df`` (semi join), or drop them if ``keep=False`` (anti join)."""
    how = "left_semi" if keep else "left_anti"
    return join_lookup(
        df, keys_df.select(*on).distinct(), on, how, nulls_match=nulls_match
    )


def find_new_rows(
    incoming_df: DataFrame, stored_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Return the incoming rows whose key is not stored yet, using null-safe equality. Expects one row per key.

    The stored keys are first filtered to the incoming keys, so a small batch requires a scan of a large
    table but avoids shuffling it.
    """
    existing_keys_df = join_lookup(
        stored_df.select(*on),
        incoming_df.select(*on),
        on,
        "left_semi",
        nulls_match=True,
    )
    return join_lookup(incoming_df, existing_keys_df, on, "left_anti", nulls_match=True)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns by name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)
