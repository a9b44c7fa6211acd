"""Operators that mitigate data skew by distributing the work for a hot key across many tasks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallyhouse.functions.sql import (
    PRECEDING_ROWS_FRAME,
    Scalar,
    identifiers,
    is_in,
    aliased_columns,
)
from tallyhouse.operators.joins import join_lookup
from tallyhouse.sources.scratch import materialize

ROWS_PER_CHUNK = 100_000
MAX_LOCAL_COPIES = 16
MIN_HOT_KEY_ROWS = 10_000
ROWS_PER_TILE_SIDE = 256


def repartition_for_explode(df: DataFrame, *key: str) -> DataFrame:
    """Repartition to at least one partition per core before an operation that multiplies rows.

    The partition count is explicit because adaptive query execution (AQE) would otherwise coalesce
    partitions based on their size before the expansion.
    """
    return df.repartition(get_shuffle_parallelism(df), *key)


def repartition_for_aggregation(df: DataFrame, *key: str) -> DataFrame:
    """Co-locate rows by key before aggregating, while still allowing hot keys to be split across tasks.

    When a key's rows are scattered across all tasks, partial aggregation barely reduces them, and each
    task would hold nearly one group per row.
    """
    # If rebalanced on the key itself, the aggregation would reuse this shuffle and Spark could not split a hot key.
    # A single-column key is only aliased. Its hash is unchanged, so the groups of a small table keep their order.
    partition_expr = f"hash({identifiers(key)})" if len(key) > 1 else identifiers(key)
    return (
        df.selectExpr("*", f"{partition_expr} AS _group")
        .hint("rebalance", "_group")
        .drop("_group")
    )


def repeat_rows(
    df: DataFrame, count_expr: str, piece: int = ROWS_PER_CHUNK
) -> DataFrame:
    """Repeat each row ``count_expr`` times (must be positive), numbering the copies in ``copy_number``.

    Small counts are exploded without a shuffle. Larger ones are split into chunks of size ``piece`` and shuffled.
    """
    expanded_locally = df.filter(f"{count_expr} <= {MAX_LOCAL_COPIES}").selectExpr(
        "*", f"explode(sequence(1L, {count_expr}))"
    )
    high_fanout = df.filter(f"{count_expr} > {MAX_LOCAL_COPIES}")
    chunks = high_fanout.selectExpr(
        "*", f"explode(sequence(1L, {count_expr}, {piece}L)) AS _first"
    )
    copy_number_expr = f"explode(sequence(_first, least(_first + {piece - 1}, {count_expr}))) AS copy_number"
    return (
        repartition_for_explode(chunks, *chunks.columns)
        .selectExpr("*", copy_number_expr)
        .drop("_first")
        .union(expanded_locally)
    )


def join_many_to_many(
    left: DataFrame,
    right: DataFrame,
    key: Sequence[str],
    tile_side: int = ROWS_PER_TILE_SIDE,
) -> DataFrame:
    """Run a skew-aware many-to-many inner join. ``pairs`` is the number of matches each output row represents.

    AQE detects skew by input size, so it misses keys whose few input rows produce a huge output.
    Rows with such keys are deduplicated with counts and salted into buckets, and each pair of buckets is
    joined independently. Detecting the skewed keys costs one pass over the key columns.
    """
    tagged_keys = left.selectExpr(*key, "true AS is_left").union(
        right.selectExpr(*key, "false")
    )
    left_buckets, right_buckets = (
        f"ceil(count_if({side}) / {tile_side})" for side in ("is_left", "NOT is_left")
    )
    bucket_counts = tagged_keys.groupBy(*key).agg(
        *aliased_columns(_lefts=left_buckets, _rights=right_buckets)
    )
    skewed_keys = materialize(bucket_counts.filter("_lefts * _rights > 1"), "crowded")
    if skewed_keys.isEmpty():
        return left.join(right, list(key)).selectExpr("*", "1L AS pairs")

    def salt_skewed_rows(df: DataFrame, side: str, other_side: str) -> DataFrame:
        salt = f"pmod(xxhash64({identifiers(df.columns)}), {side}s) AS {side}"
        other_salts = f"explode(sequence(0, {other_side}s - 1)) AS {other_side}"
        skewed_rows = join_lookup(df, skewed_keys, key, "inner")
        deduplicated = skewed_rows.groupBy(*skewed_rows.columns).agg(
            *aliased_columns(**{f"{side}_copies": "count(*)"})
        )
        return repartition_for_explode(
            deduplicated.selectExpr("* EXCEPT (_lefts, _rights)", salt, other_salts),
            *salted_key,
        ).hint("merge")

    salted_key = [*key, "_left", "_right"]
    salted_join = salt_skewed_rows(left, "_left", "_right").join(
        salt_skewed_rows(right, "_right", "_left"), salted_key
    )
    unsalted_join = DataFrame.join(
        *(join_lookup(df, skewed_keys, key, "left_anti") for df in (left, right)),
        list(key),
    )
    weighted_matches = salted_join.select(
        *unsalted_join.columns, *aliased_columns(pairs="_left_copies * _right_copies")
    )
    return weighted_matches.union(unsalted_join.selectExpr("*", "1L"))


def find_hot_keys(
    df: DataFrame, key: str, at_least: int = MIN_HOT_KEY_ROWS
) -> list[Scalar]:
    """Return non-null keys with more rows than the per-task average, so there are fewer keys than tasks."""
    threshold = max(at_least, df.count() // get_shuffle_parallelism(df) + 1)
    key_counts = df.filter(f"{key} IS NOT NULL").groupBy(key).count()
    return sorted(
        row[key] for row in key_counts.filter(f"count >= {threshold}").collect()
    )


def running_total(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    value: str,
    hot: Sequence[Scalar],
    slice_by: Sequence[str],
) -> DataFrame:
    """Add ``running_total``, the cumulative sum of ``value`` per key, including rows tied on ``order``.

    Non-skewed keys use a standard window. Keys in ``hot`` are bucketed by the ``slice_by`` expressions,
    which must sort like ``order`` at a coarser granularity. Each bucket is summed independently and
    offset by the total of the preceding buckets. The choice of ``hot`` does not affect the result.
    """
    is_hot = f"coalesce({is_in(key, hot)}, false)"
    cumulative_sum = (
        f"sum({value}) OVER (PARTITION BY {key} ORDER BY {identifiers(order)})"
    )
    non_skewed_totals = df.filter(f"NOT {is_hot}").selectExpr(
        "*", f"{cumulative_sum} AS running_total"
    )
    if not hot:
        return non_skewed_totals
    skewed_rows = df.filter(is_hot)
    skewed_totals = _compute_bucketed_running_totals(
        skewed_rows, key, order, value, slice_by
    )
    return non_skewed_totals.unionByName(
        join_lookup(skewed_rows, skewed_totals, [key, *order], nulls_match=True)
    )


def get_shuffle_parallelism(df: DataFrame) -> int:
    """Return the number of post-shuffle tasks, which is at least one per core."""
    spark = df.sparkSession
    config_keys = (
        "spark.sql.shuffle.partitions",
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
    )
    return max(
        spark.sparkContext.defaultParallelism,
        *(int(spark.conf.get(name, None) or 0) for name in config_keys),
    )


def _compute_bucketed_running_totals(
    df: DataFrame, key: str, order: Sequence[str], value: str, slice_by: Sequence[str]
) -> DataFrame:
    bucket_exprs = {
        f"_slice{index}": expression for index, expression in enumerate(slice_by)
    }
    # Pre-aggregate ties, so even a timestamp shared by a third of the rows reduces to a single row.
    increments = df.groupBy(key, *order).agg(*aliased_columns(step=f"sum({value})"))
    increments = increments.select(
        "*", *aliased_columns(**bucket_exprs, is_step="true")
    )
    preceding_window = f"PARTITION BY {key} ORDER BY {identifiers(bucket_exprs)} {PRECEDING_ROWS_FRAME}"
    offsets = increments.groupBy(key, *bucket_exprs).agg(
        *aliased_columns(
            step=f"sum(sum(step)) OVER ({preceding_window})", is_step="false"
        )
    )
    bucket_window = f"PARTITION BY {key}, {identifiers(bucket_exprs)} ORDER BY is_step, {identifiers(order)}"
    totals = increments.unionByName(offsets, allowMissingColumns=True).selectExpr(
        key, *order, "is_step", f"sum(step) OVER ({bucket_window}) AS running_total"
    )
    return totals.filter("is_step").drop("is_step")
