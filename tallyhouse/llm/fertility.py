"""Text quality filters based on tokeniser fertility.

With a public vocabulary, prose in a given language has a stable characters-per-token ratio, few byte-fallback
tokens and high token entropy. All-caps text, symbol runs, tables, encoded data and repetitive text are outliers
on these metrics. Normal ranges vary by language and script, so they are fitted per group from the corpus.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial
from statistics import NormalDist
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from tallyhouse.functions.sql import literal, aliased_columns, explode_records, record
from tallyhouse.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    run_start_mask,
)
from tallyhouse.llm.scripts import detect_dominant_scripts
from tallyhouse.llm.tasks import (
    Columns,
    columns_except,
    unique_column_name,
    with_text_columns,
)
from tallyhouse.llm.text_counts import COUNTS_SCHEMA, compute_text_counts
from tallyhouse.llm.tokens import Tokens, encoder_for
from tallyhouse.operators.joins import join_lookup
from tallyhouse.sources.scratch import materialize


class ToleranceBand(NamedTuple):
    """A metric's minimum tolerance ``below`` and ``above`` the group median, plus hard limits for all groups.

    Short texts have more sampling noise, so ``noise / sqrt(tokens)`` is added to the tolerance in quadrature.
    """

    below: float
    above: float
    noise: float
    lowest: float = 0
    highest: float = 1


BANDS = {
    "chars_per_token": ToleranceBand(
        below=0.25, above=0.5, noise=5, lowest=0.3, highest=10
    ),
    "fallback_share": ToleranceBand(below=1, above=0.08, noise=0.5),
    "token_entropy": ToleranceBand(below=0.025, above=1, noise=0.55, lowest=0.5),
}
MAX_DEVIATIONS = 3.5
BINS_PER_UNIT = 500
ENTROPY_WINDOW = 64

BASE_FAILURE_CONDITION = "n_words < 50 OR 100 * n_repeat_words > 50 * n_words"
MEASURES_SCHEMA = f"""{COUNTS_SCHEMA}, script string, n_tokens bigint,
    chars_per_token double, fallback_share double, token_entropy double"""


def measure_fertility(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Add the ``MEASURES_SCHEMA`` columns: basic text counts, the dominant script and three fertility metrics.

    ``fallback_share`` is the fraction of byte-fallback tokens. ``token_entropy`` is the mean entropy of the
    64-token windows covering the text, normalised to [0, 1], so it does not grow with text length.
    All three metrics are 0 for an empty text.
    """
    return with_text_columns(docs, partial(_measure_batch, vocabulary), MEASURES_SCHEMA)


def fit_baselines(metrics_df: DataFrame) -> DataFrame:
    """Return one row per ``lang`` and ``script``, with ``norms`` mapping each metric to its ``median`` and ``spread``.

    Quartiles come from an exact histogram of all documents that pass the base rules. Rows are deduplicated
    first so that heavily duplicated documents cannot skew a baseline. A null language forms its own group,
    so unlabelled documents are evaluated by script alone.
    """
    distinct = (
        metrics_df.filter(f"NOT ({BASE_FAILURE_CONDITION})")
        .select("lang", "script", "n_tokens", *BANDS)
        .distinct()
    )
    bins = (
        record(
            measure=literal(name),
            value=f"rint({name} * {BINS_PER_UNIT}) / {BINS_PER_UNIT}",
        )
        for name in BANDS
    )
    binned = distinct.select("lang", "script", explode_records(bins))
    partition_by = "PARTITION BY lang, script, measure"
    cdf_expr = f"sum(count(*)) OVER ({partition_by} ORDER BY value) / sum(count(*)) OVER ({partition_by})"
    histogram = binned.groupBy(*binned.columns).agg(*aliased_columns(share=cdf_expr))

    q1, median, q3 = (
        f"min(if(share >= {quantile}, value, NULL))" for quantile in (0.25, 0.5, 0.75)
    )
    # Low-quality text widens one side of the distribution, so estimate the standard deviation from the narrower side.
    baseline = record(
        median=median,
        spread=f"least({median} - {q1}, {q3} - {median}) / {NormalDist().inv_cdf(0.75)}",
    )
    baselines = histogram.groupBy("lang", "script", "measure").agg(
        *aliased_columns(norm=baseline)
    )
    return baselines.groupBy("lang", "script").agg(
        *aliased_columns(norms="map_from_entries(collect_list(struct(measure, norm)))")
    )


def apply_bands(
    metrics_df: DataFrame,
    baselines: DataFrame,
    bands: Mapping[str, ToleranceBand] = BANDS,
    max_deviations: float = MAX_DEVIATIONS,
) -> DataFrame:
    """Add ``base_failed``, ``outside`` (comma-separated names of out-of-range metrics) and ``kept``.

    A band extends ``max_deviations`` spreads from the group median, and at least the tolerance set by its
    :class:`ToleranceBand`. Bounds are inclusive. The base rules reject texts under 50 words (including empty
    ones) and texts in which over half the words repeat. Groups without a baseline are checked only against
    the base rules and the hard limits.
    """
    baselines_col = unique_column_name(metrics_df, "norms")

    def build_violation_expr(metric: str, band: ToleranceBand) -> str:
        baseline = f"{baselines_col}['{metric}']"
        noise = f"{band.noise} / sqrt(greatest(n_tokens, 1))"
        below, above = (
            f"hypot(greatest({max_deviations} * {baseline}.spread, {tolerance}), {noise})"
            for tolerance in band[:2]
        )
        lower_bound = f"greatest({baseline}.median - {below}, {band.lowest})"
        upper_bound = f"least({baseline}.median + {above}, {band.highest})"
        return f"if({metric} BETWEEN {lower_bound} AND {upper_bound}, NULL, '{metric}')"

    violations = f"concat_ws(',', array({', '.join(build_violation_expr(*rule) for rule in bands.items())}))"
    flag_exprs = {
        "base_failed": BASE_FAILURE_CONDITION,
        "outside": violations,
        "kept": f"NOT ({BASE_FAILURE_CONDITION}) AND {violations} = ''",
    }
    joined = join_lookup(
        metrics_df,
        baselines.withColumnRenamed("norms", baselines_col),
        ["lang", "script"],
        nulls_match=True,
    )
    return joined.select(
        *columns_except(metrics_df, *flag_exprs), *aliased_columns(**flag_exprs)
    )


def flag_fertility_outliers(
    metrics_df: DataFrame, bands: Mapping[str, ToleranceBand] = BANDS
) -> DataFrame:
    """Flag outliers against baselines fitted on the input, which is materialized first to avoid tokenising twice."""
    metrics_df = materialize(metrics_df, "measured")
    return apply_bands(
        metrics_df, materialize(fit_baselines(metrics_df), "norms"), bands
    )


def windowed_entropy(tokens: Tokens, width: int = ENTROPY_WINDOW) -> np.ndarray:
    """Return each text's mean window entropy, normalised to [0, 1]. The last window is aligned to the end of the text."""
    counts = np.diff(tokens.offsets)
    n_windows = -(-counts // width)
    text_indices = offsets_to_row_indices(lengths_to_offsets(n_windows))
    sizes = np.minimum(counts, width)[text_indices]
    starts = np.minimum(
        concat_ranges(np.zeros_like(counts), n_windows) * width,
        counts[text_indices] - sizes,
    )
    padded = np.concatenate([tokens.ids, np.zeros(width, np.int32)], dtype=np.int32)
    windows = sliding_window_view(padded, width)[tokens.offsets[text_indices] + starts]
    # Pad short windows with unique values, which contribute 0 to the n * log(n) sum below.
    short_rows = np.flatnonzero(sizes < width)
    positions = np.arange(width)
    windows[short_rows] = np.where(
        positions < sizes[short_rows, None], windows[short_rows], -1 - positions
    )
    windows.sort(axis=1)

    is_run_start = run_start_mask(windows.ravel())
    is_run_start[::width] = True
    run_starts = np.flatnonzero(is_run_start)
    n_log_n = np.arange(1, width + 1) * np.log(np.arange(1, width + 1))
    n_log_n_sums = np.bincount(
        run_starts // width,
        n_log_n[np.diff(run_starts, append=windows.size) - 1],
        len(text_indices),
    )
    entropy = np.where(
        sizes > 1, 1 - n_log_n_sums / np.maximum(n_log_n[sizes - 1], 1), 0
    )
    return np.bincount(text_indices, entropy, len(counts)) / np.maximum(n_windows, 1)


def _measure_batch(vocabulary: str, texts: pa.Array) -> Columns:
    encoder = encoder_for(vocabulary)
    tokens = encoder.encode(texts)
    n_tokens = np.diff(tokens.offsets)
    n_fallbacks = np.diff(
        np.searchsorted(
            np.flatnonzero(encoder.is_fallback.take(tokens.ids)), tokens.offsets
        )
    )
    return compute_text_counts(texts) | {
        "script": detect_dominant_scripts(texts),
        "n_tokens": n_tokens,
        "chars_per_token": pc.utf8_length(texts).to_numpy() / np.maximum(n_tokens, 1),
        "fallback_share": n_fallbacks / np.maximum(n_tokens, 1),
        "token_entropy": windowed_entropy(tokens),
    }
