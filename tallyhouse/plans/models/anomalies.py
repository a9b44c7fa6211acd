"""Compute an anomaly score for each posting relative to its credit and debit accounts.

Each account has a baseline per side, estimated from its postings: amount magnitude, time of day,
late-booking rate and one-off counterparty rate. Baselines of accounts with few postings are shrunk
towards their peer group, the accounts with the same ledger account and currency.

Scoring is leave-one-out, so that an outlier cannot mask itself by shifting the baseline. Each component
score is the greater of the two accounts' surprisals, in nats; the components sum to ``anomaly_score``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyhouse.functions.dates import SECONDS_PER_DAY, utc_date
from tallyhouse.functions.sql import (
    PRECEDING_ROWS_FRAME,
    all_not_null,
    literal,
    aliased_columns,
    explode_records,
    record,
)
from tallyhouse.operators.joins import join_lookup
from tallyhouse.operators.versions import get_latest_versions
from tallyhouse.period import ALL_TIME
from tallyhouse.plans.ledger.dimensions import LEDGER_ACCOUNT_EXPR
from tallyhouse.plans.loading.postings import SIDES
from tallyhouse.plans.loading.specs import ACCOUNT_VALIDITY, POSTINGS
from tallyhouse.sources.scratch import materialize

# Weight of the peer-group prior, as an equivalent number of the account's own postings.
PEER_WEIGHT = 10
# Lower bounds on the estimated variances, so that a zero-variance account tolerates small changes.
MIN_LOG_AMOUNT_VARIANCE = 0.05
MIN_TIME_OF_DAY_VARIANCE = 0.01
# Deviations are scored with a Student's t-distribution, as real amounts have heavier tails than a normal one.
DEGREES_OF_FREEDOM = 10
# An account's recurring counterparties are hashed into buckets of about this size. Scores do not depend on it.
REGULARS_PER_LIST = 256

SCORE_COMPONENTS = ("amount", "counterparty", "timing")

_ACCOUNT_PAIR_COLUMNS = tuple(f"{side}_account_rk" for side in SIDES)
_BASELINE_COLUMNS = (
    "postings",
    "sized",
    "size",
    "size_squared",
    "clock_x",
    "clock_y",
    "late",
    "one_off",
)


def score_postings(postings: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return every posting with its component scores, their sum ``anomaly_score`` and its ``main_reason``.

    Postings are shuffled once by each of their two account keys. Only the posting columns and partial
    scores are shuffled; derived features are recomputed where they are needed.
    """
    # Sorted rows compress better, both in the materialized files and in downstream shuffles.
    postings = materialize(
        postings.select(*POSTINGS.columns).sortWithinPartitions(*_ACCOUNT_PAIR_COLUMNS),
        "postings",
        "zstd",
    )
    pairs = postings.groupBy(*_ACCOUNT_PAIR_COLUMNS).agg(
        *aliased_columns(is_regular="count(*) > 1")
    )
    pairs = materialize(
        pairs.sortWithinPartitions(*_ACCOUNT_PAIR_COLUMNS), "pairs", "zstd"
    )
    baselines = materialize(
        _compute_baselines(postings, pairs.filter("NOT is_regular"), accounts), "habits"
    )
    credit_baselines, debit_baselines = (
        _get_baselines_for_side(side, baselines) for side in SIDES
    )
    credit_exprs, debit_exprs = map(_build_surprisal_exprs, SIDES)

    with_credit = _add_features(
        join_lookup(postings, credit_baselines, ["credit_account_rk"], "inner")
    )
    # Packing the amounts into one column makes the scores depend on every shuffled column, so ranking can reuse the shuffle.
    shuffle_columns = aliased_columns(
        amounts="array(credit_amount, debet_amount)", **credit_exprs
    )
    with_credit = with_credit.select(
        "oper_date", *_ACCOUNT_PAIR_COLUMNS, "booked_at", *shuffle_columns
    )
    with_debit = _join_debit_baselines(
        with_credit, debit_baselines, pairs.filter("is_regular")
    )
    with_debit = _add_features(
        with_debit.select(
            "*", *aliased_columns(credit_amount="amounts[0]", debet_amount="amounts[1]")
        )
    )

    max_surprisals = {
        component: f"greatest({component}, {debit_exprs[component]})"
        for component in SCORE_COMPONENTS
    }
    max_surprisals["counterparty"] = (
        f"if(is_regular, 0, {max_surprisals['counterparty']})"
    )
    scores = {
        f"{component}_score": max_surprisals[component]
        for component in SCORE_COMPONENTS
    }
    when_clauses = " ".join(
        f"WHEN {component}_score THEN {literal(component)}"
        for component in SCORE_COMPONENTS
    )
    summary_columns = aliased_columns(
        anomaly_score=f"rint(100 * ({' + '.join(scores)})) / 100",
        main_reason=f"CASE greatest({', '.join(scores)}) {when_clauses} END",
    )
    return with_debit.select(*POSTINGS.columns, *aliased_columns(**scores)).select(
        "*", *summary_columns
    )


def rank_within_day(scored: DataFrame) -> DataFrame:
    """Add ``day_rank``: 1 for a day's most anomalous posting, with tied scores sharing a rank.

    Scores have two decimals, so a day's histogram is small and gives the ranks without sorting the postings.
    The histograms grow with the number of days rather than postings, so they are broadcast. They are part
    of the same query plan, so they reuse the shuffles that scoring already requires.
    """
    join_keys = ["oper_date", "anomaly_score"]
    higher_scores_window = (
        f"PARTITION BY oper_date ORDER BY anomaly_score DESC {PRECEDING_ROWS_FRAME}"
    )
    rank = aliased_columns(
        day_rank=f"if({all_not_null(join_keys)}, 1 + coalesce(sum(count(*)) OVER ({higher_scores_window}), 0), NULL)"
    )
    # A null-key filter would be pushed down to the scan on only one side of the join, preventing shuffle reuse.
    return join_lookup(
        scored,
        scored.groupBy(*join_keys).agg(*rank).hint("broadcast"),
        join_keys,
        nulls_match=True,
    )


def _add_features(postings: DataFrame) -> DataFrame:
    """Add the features compared with the baselines. Time of day is cyclically encoded to wrap at midnight."""
    angle = f"2 * pi() * pmod(unix_seconds(booked_at), {SECONDS_PER_DAY}) / {SECONDS_PER_DAY}"
    features = aliased_columns(
        **{f"{side}_size": f"log1p(abs({side}_amount))" for side in SIDES},
        clock_x=f"cos({angle})",
        clock_y=f"sin({angle})",
        late=f"int({utc_date('booked_at')} > oper_date)",
    )
    return postings.select("*", *features)


def _join_debit_baselines(
    postings: DataFrame, baselines: DataFrame, regulars: DataFrame
) -> DataFrame:
    """Add the debit account's baseline and the account pair's ``is_regular`` flag in a single shuffle.

    Each baseline row includes an array of the account's recurring counterparties. Large arrays are split
    into hash buckets, and each posting joins to the bucket that its counterparty hashes to.
    """
    payee, payer = _ACCOUNT_PAIR_COLUMNS
    bucket_counts = regulars.groupBy(payer).agg(
        *aliased_columns(lists=f"ceil(count(*) / {REGULARS_PER_LIST})")
    )
    multi_bucket_payers = materialize(bucket_counts.filter("lists > 1"), "busy")

    def assign_bucket(df: DataFrame, bucket_expr: str) -> DataFrame:
        return join_lookup(df, multi_bucket_payers, [payer]).select(
            *df.columns, *aliased_columns(list_number=bucket_expr)
        )

    join_keys = [payer, "list_number"]
    payee_bucket = f"pmod(xxhash64({payee}), coalesce(lists, 1))"
    buckets = (
        assign_bucket(regulars, payee_bucket)
        .groupBy(*join_keys)
        .agg(*aliased_columns(regulars=f"collect_list({payee})"))
    )
    payer_lookup = assign_bucket(
        baselines, "explode(sequence(0, coalesce(lists, 1) - 1))"
    ).join(buckets, join_keys, "left")
    joined = join_lookup(
        assign_bucket(postings, payee_bucket), payer_lookup, join_keys, "inner"
    )
    return joined.select(
        "*",
        *aliased_columns(
            is_regular=f"coalesce(array_contains(regulars, {payee}), false)"
        ),
    )


def _get_baselines_for_side(side: str, baselines: DataFrame) -> DataFrame:
    struct_expr = f"struct({', '.join(_BASELINE_COLUMNS)}) AS {side}"
    return baselines.filter(f"side = {literal(side)}").selectExpr(
        f"account_rk AS {side}_account_rk", struct_expr
    )


def _compute_baselines(
    postings: DataFrame, one_off_pairs: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Sum :data:`_BASELINE_COLUMNS` per account and side, and add the weighted peer-group prior."""
    leg_keys = {
        side: {"side": literal(side), "account_rk": f"{side}_account_rk"}
        for side in SIDES
    }
    legs = _add_features(postings).select(
        "*",
        explode_records(
            record(**leg_keys[side], size=f"{side}_size") for side in SIDES
        ),
    )
    one_off_legs = one_off_pairs.select(
        explode_records(record(**leg_keys[side], one_off="1") for side in SIDES)
    )
    sum_exprs = {column: f"sum({column})" for column in _BASELINE_COLUMNS}
    account_agg_exprs = sum_exprs | {
        "sized": "count(size)",
        "size_squared": "sum(size * size)",
    }
    events = legs.selectExpr("*", "1 AS postings").unionByName(
        one_off_legs, allowMissingColumns=True
    )
    account_stats = events.groupBy("account_rk", "side").agg(
        *aliased_columns(**account_agg_exprs)
    )

    peer_keys = ["ledger_account", "currency_code", "side"]
    account_attrs = get_latest_versions(accounts, ACCOUNT_VALIDITY, ALL_TIME)
    account_attrs = account_attrs.select(
        "account_rk",
        "currency_code",
        *aliased_columns(ledger_account=LEDGER_ACCOUNT_EXPR),
    )
    account_stats = account_stats.join(account_attrs, "account_rk", "left")
    peer_stats = account_stats.groupBy(*peer_keys).agg(
        *aliased_columns(peers=record(**sum_exprs))
    )
    smoothed_exprs = {
        column: f"coalesce({column}, 0) + {PEER_WEIGHT} * coalesce(peers.{column}, 0) / peers.postings"
        for column in _BASELINE_COLUMNS
    }
    return join_lookup(account_stats, peer_stats, peer_keys, nulls_match=True).select(
        "account_rk", "side", *aliased_columns(**smoothed_exprs)
    )


def _build_surprisal_exprs(side: str) -> dict[str, str]:
    """Build each component's surprisal expression from the leave-one-out baseline of the account on ``side``.

    The counterparty expression assumes a counterparty that appears only once.
    """

    def leave_one_out_mean_expr(
        sum_field: str, current_value: str, count_field: str = "postings"
    ) -> str:
        return f"(({side}.{sum_field} - {current_value}) / nullif({side}.{count_field} - 1, 0))"

    def deviation_surprisal_expr(
        squared_distance: str, variance: str, min_variance: float
    ) -> str:
        scaled = f"({squared_distance}) / greatest({variance}, {min_variance}) / {DEGREES_OF_FREEDOM}"
        return f"coalesce({(DEGREES_OF_FREEDOM + 1) / 2} * log1p({scaled}), 0)"

    def event_surprisal_expr(event: str) -> str:
        return f"ln({side}.postings / nullif({side}.{event}, 0))"

    log_amount = f"{side}_size"
    mean_log_amount = leave_one_out_mean_expr("size", log_amount, "sized")
    log_amount_variance = f"{leave_one_out_mean_expr('size_squared', f'{log_amount} * {log_amount}', 'sized')} - pow({mean_log_amount}, 2)"
    mean_x = leave_one_out_mean_expr("clock_x", "clock_x")
    mean_y = leave_one_out_mean_expr("clock_y", "clock_y")
    time_squared_distance = f"pow(clock_x - {mean_x}, 2) + pow(clock_y - {mean_y}, 2)"
    time_variance = f"1 - pow({mean_x}, 2) - pow({mean_y}, 2)"
    return {
        "amount": deviation_surprisal_expr(
            f"pow({log_amount} - {mean_log_amount}, 2)",
            log_amount_variance,
            MIN_LOG_AMOUNT_VARIANCE,
        ),
        "counterparty": event_surprisal_expr("one_off"),
        "timing": f"{deviation_surprisal_expr(time_squared_distance, time_variance, MIN_TIME_OF_DAY_VARIANCE)} + if(late = 1, {event_surprisal_expr('late')}, 0)",
    }
