"""A Bloom filter applied before a join to avoid shuffling rows that cannot match."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tallyhouse.functions.sql import aliased_columns_eval_once, aliased_columns
from tallyhouse.llm.tasks import unique_column_name

# Each key sets four bits in one 64-bit word. At three keys per word, the false positive rate is 1 in 400.
BITS_PER_KEY = 4
KEYS_PER_WORD = 3
SATURATING_KEYS_PER_WORD = 32
MAX_WORDS = 1 << 22


def split_by_bloom_filter(
    df: DataFrame, key_expr: str, keys_df: DataFrame, max_words: int = MAX_WORDS
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into possible matches and definite non-matches of ``key_expr`` in the single-column ``keys_df``.

    ``keys_df`` is read twice, so it should be materialized. The filter uses at most ``8 * max_words`` bytes.
    If the keys would saturate it, all rows are returned as possible matches and filtering is left to the join.
    """
    key_count = keys_df.count()
    if key_count > max_words * SATURATING_KEYS_PER_WORD:
        return df, df.limit(0)
    words = np.zeros(min(key_count // KEYS_PER_WORD + 1, max_words), np.int64)

    def word_index_expr(hash_expr: str) -> str:
        return (
            f"int(shiftrightunsigned({hash_expr}, {6 * BITS_PER_KEY}) % {len(words)})"
        )

    def bitmask_expr(hash_expr: str) -> str:
        return " | ".join(
            f"shiftleft(1L, int(shiftright({hash_expr}, {6 * bit}) & 63))"
            for bit in range(BITS_PER_KEY)
        )

    key_hashes_df = keys_df.toDF("key").selectExpr("xxhash64(key) AS hashed")
    nonzero_words = (
        key_hashes_df.groupBy(*aliased_columns(word=word_index_expr("hashed")))
        .agg(*aliased_columns(bits=f"bit_or({bitmask_expr('hashed')})"))
        .toArrow()
    )
    words[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()

    filter_table = pa.table({"words": pa.ListArray.from_arrays([0, len(words)], words)})
    bloom_filter = keys_df.sparkSession.createDataFrame(filter_table).scalar()
    hash_col = unique_column_name(df, "hashed")
    hashed_df = df.select(
        "*", aliased_columns_eval_once(**{hash_col: f"xxhash64({key_expr})"})
    )
    bitmask = expr(bitmask_expr(hash_col))
    may_match = (
        bloom_filter[expr(word_index_expr(hash_col))].bitwiseAND(bitmask) == bitmask
    )
    return hashed_df.filter(may_match).drop(hash_col), hashed_df.filter(
        ~may_match
    ).drop(hash_col)
