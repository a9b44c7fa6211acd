"""Approximate aggregations using mergeable sketches. Each scans once and shuffles only fixed-size sketches."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from tallyhouse.functions.sql import identifier, aliased_columns

# These sizes give standard errors of about 0.4% for distinct counts, 0.03% for ranks and, at worst,
# 0.04% of the group's row count for frequencies.
HLL_LOG2_BUCKETS = 16
KLL_SIZE = 4096
FREQUENT_ITEMS_TRACKED = 10_000


def estimate_distinct_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the exact ``row_count`` and approximate ``estimated_keys``. Null counts as a distinct value."""
    # xxhash64 skips nulls, so null flags are needed to distinguish (1, null) from (null, 1).
    hash_inputs = ", ".join(
        f"{identifier(column)} IS NULL, {identifier(column)}" for column in key
    )
    estimate = f"hll_sketch_estimate(hll_sketch_agg(xxhash64({hash_inputs}), {HLL_LOG2_BUCKETS}))"
    return df.agg(
        *aliased_columns(
            row_count="count(*)", estimated_keys=f"least({estimate}, count(*))"
        )
    )


def estimate_rolling_distinct(
    df: DataFrame, date_column: str, item_column: str, days: int
) -> DataFrame:
    """Estimate distinct items for each date with data (``on_day``) and its trailing ``days`` (``in_window``)."""
    daily_sketches = df.groupBy(date_column).agg(
        *aliased_columns(sketch=f"hll_sketch_agg({item_column}, {HLL_LOG2_BUCKETS})")
    )
    window_sketches = daily_sketches.selectExpr(
        "sketch",
        f"posexplode(sequence({date_column}, {date_column} + {days - 1})) AS (age, {date_column})",
    )
    estimates = aliased_columns(
        on_day="max(if(age = 0, hll_sketch_estimate(sketch), NULL))",
        in_window="hll_sketch_estimate(hll_union_agg(sketch))",
    )
    return (
        window_sketches.groupBy(date_column)
        .agg(*estimates)
        .filter("on_day IS NOT NULL")
    )


def estimate_decimal_quantiles(
    df: DataFrame, group_column: str, column: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Estimate the named quantiles per group, along with the ``row_count`` of non-null values.

    The sketch stores decimals of up to 18 digits as unscaled integers rather than doubles, so every
    quantile exactly matches one of the group's values.
    """
    decimal_type = df.schema[column].dataType
    scale_factor = 10**decimal_type.scale
    sketch = (
        f"kll_sketch_agg_bigint(CAST({column} * {scale_factor} AS BIGINT), {KLL_SIZE})"
    )
    groups = (
        df.filter(f"{column} IS NOT NULL")
        .groupBy(group_column)
        .agg(*aliased_columns(row_count="count(*)", sketch=sketch))
    )
    quantile_exprs = {
        name: f"CAST(CAST(kll_sketch_get_quantile_bigint(sketch, {rank}D) AS decimal(19,0)) / {scale_factor}"
        f" AS {decimal_type.simpleString()})"
        for name, rank in quantiles.items()
    }
    return groups.select(group_column, "row_count", *aliased_columns(**quantile_exprs))


def estimate_frequent_items(
    df: DataFrame, group_column: str, item_column: str, min_support: float
) -> DataFrame:
    """Return non-null items whose ``estimated_rows`` is at least ``min_support`` of the group's non-null rows."""
    max_items = int(1 / min_support) + 1
    top_k = f"approx_top_k({item_column}, {max_items}, {max(max_items, FREQUENT_ITEMS_TRACKED)})"
    groups = (
        df.filter(f"{item_column} IS NOT NULL")
        .groupBy(group_column)
        .agg(*aliased_columns(group_rows="count(*)", top=top_k))
    )
    items = groups.selectExpr(
        group_column, "group_rows", f"inline(top) AS ({item_column}, estimated_rows)"
    )
    return items.filter(f"estimated_rows >= {min_support}D * group_rows").drop(
        "group_rows"
    )
