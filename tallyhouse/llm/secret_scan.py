"""Secret detection and redaction using only built-in Spark functions.

Three regex rules detect well-known credential formats. All others are scored with two first-order
character-level Markov models, one for random strings and one for ordinary identifiers. A long token is
classified as a secret when it is far more likely under the first model than under the second.
"""

from __future__ import annotations

import json
import math
import string
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, xxhash64

from tallyhouse.functions.sql import (
    aliased_columns_eval_once,
    literal,
    literals,
    aliased_columns,
    record,
)
from tallyhouse.llm.tasks import TEXT_EXPR, columns_except


class SecretRule(NamedTuple):
    """A regex rule. A match is a secret if its value, the trailing ``group``, has at least ``shortest`` characters."""

    kind: str
    pattern: str
    group: int
    shortest: int


# A value assigned to a credential-like name, a cloud access key ID, and a long hexadecimal string.
KNOWN_SECRET_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}", 0, 20),
    SecretRule("hex", r"[0-9a-f]{24,}", 0, 24),
)
RANDOM_TOKEN_RULE = SecretRule("random", r"[A-Za-z0-9+/_-]{20,}", 0, 20)
KINDS = tuple(rule.kind for rule in (*KNOWN_SECRET_RULES, RANDOM_TOKEN_RULE))

CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    "+/_-",
)
ALPHABET = "".join(CHARACTER_CLASSES)
# Common key encodings: hexadecimal, base32, base36, base62, and standard and URL-safe base64.
KEY_ALPHABETS = (
    "0123456789abcdef",
    "0123456789ABCDEF",
    string.ascii_uppercase + "234567",
    string.ascii_lowercase + string.digits,
    string.ascii_letters + string.digits,
    string.ascii_letters + string.digits + "+/",
    string.ascii_letters + string.digits + "-_",
)
KEY_LENGTH = 32
# Words that are common in program identifiers, regardless of the corpus language.
IDENTIFIER_WORDS = """
    get set add remove create update delete find load save read write open close parse build handle check
    user account session request response client server service manager factory controller provider
    default config option value index buffer stream file path name type list map query table column
    error exception message event object string number count size length max min next first last public
    private static abstract async callback context document element window layout module package version
    test example background javascript keyboard network database connection timeout authorization
""".split()

SAMPLE_DOCUMENTS = 500
SAMPLE_STRINGS = 20_000
MIN_LOG_RATIO = 12.0
RUNNING_SUM_BLOCK_SIZE = 256
SPAN_TYPE = "struct<start: int, rule: int, end: int, value_start: int>"


@dataclass(frozen=True)
class MarkovModel:
    """``log_ratios[a][b]`` is the random-to-ordinary log-likelihood ratio of ``b`` following ``a``, in nats.

    Both are 1-based indices into ``ALPHABET``. Index 0 represents any other character.
    """

    log_ratios: tuple[tuple[float, ...], ...]

    def score(self, token_expr: str) -> str:
        """Return a SQL expression for the log-likelihood ratio of ``token_expr``."""
        table = f"from_json('{json.dumps(self.log_ratios)}', 'array<array<double>>')"
        return f"aggregate({_transitions(token_expr)}, 0D, (total, step) -> total + {table}[step.before][step.after])"


def train_markov_model(samples: DataFrame, backoff: float = 0.3) -> MarkovModel:
    """Fit both models on the ``token`` and ``is_secret`` columns, ignoring rows where either is null.

    Each transition probability is interpolated with that of the two character classes, weighted by
    ``backoff``. This keeps an unseen lowercase bigram from causing a word to be classified as a secret.
    """
    bigrams = samples.filter("is_secret IS NOT NULL").selectExpr(
        "is_secret", f"inline({_transitions('token')})"
    )
    classes = [
        "?",
        *(char_class for char_class in CHARACTER_CLASSES for _ in char_class),
    ]
    indices = range(len(classes))
    counts_by_char = defaultdict(Counter)
    counts_by_class = defaultdict(Counter)
    for is_secret, prev_idx, next_idx, count in (
        bigrams.groupBy(*bigrams.columns).count().collect()
    ):
        counts_by_char[is_secret, prev_idx][next_idx] = count
        counts_by_class[is_secret, classes[prev_idx]][classes[next_idx]] += count

    def iter_log_probs(is_secret: bool, prev_idx: int) -> Iterator[float]:
        char_counts = counts_by_char[is_secret, prev_idx]
        class_counts = counts_by_class[is_secret, classes[prev_idx]]
        for next_idx, char_class in enumerate(classes):
            prior = (class_counts[char_class] / len(char_class) + 1) / (
                class_counts.total() + len(classes)
            )
            yield math.log(
                backoff * prior
                + (1 - backoff)
                * (char_counts[next_idx] + prior)
                / (char_counts.total() + 1)
            )

    rows = (
        zip(iter_log_probs(True, prev_idx), iter_log_probs(False, prev_idx))
        for prev_idx in indices
    )
    return MarkovModel(
        tuple(
            tuple(round(secret - ordinary, 3) for secret, ordinary in row)
            for row in rows
        )
    )


def generate_training_samples(
    docs: DataFrame,
    num_docs: int = SAMPLE_DOCUMENTS,
    max_per_class: int = SAMPLE_STRINGS,
) -> DataFrame:
    """Generate up to ``max_per_class`` training rows per class for a corpus with no labelled secrets.

    Positive samples are pseudo-random keys. Negative samples are identifiers in common naming styles, built
    from ``IDENTIFIER_WORDS`` and from the words of about ``num_docs`` documents sampled by hash.
    """
    ids = docs.sparkSession.range(max_per_class)
    alphabet = f"array({literals(KEY_ALPHABETS)})[int(id % {len(KEY_ALPHABETS)})]"
    pick_char = f"place -> substr({alphabet}, int(pmod(xxhash64(id, place), length({alphabet}))) + 1, 1)"
    keys = ids.selectExpr(
        f"concat_ws('', transform(sequence(1, {KEY_LENGTH}), {pick_char})) AS token"
    )

    pick_word = f"place -> array({literals(IDENTIFIER_WORDS)})[int(pmod(xxhash64(id, place), {len(IDENTIFIER_WORDS)}))]"
    common_words = ids.filter(f"id < {max_per_class // 2}").selectExpr(
        f"transform(sequence(1, 3), {pick_word}) AS words"
    )
    num_buckets = max(1, -(-docs.count() // num_docs))
    phrase_expr = f"explode(regexp_extract_all({TEXT_EXPR}, '(?<![^ ])[A-Za-z][a-z]*( [a-z]+){{2}}(?![^ ,.])', 0)) AS phrase"
    phrases = (
        docs.filter(f"pmod(xxhash64(doc_id, text), {num_buckets}) = 0")
        .selectExpr(phrase_expr)
        .distinct()
    )
    corpus_words = (
        phrases.orderBy(xxhash64("phrase"))
        .limit(max_per_class // 2)
        .selectExpr("split(lower(phrase), ' ') AS words")
    )

    identifiers = common_words.union(corpus_words).select(
        *aliased_columns(token=_format_identifier("words"))
    )
    return keys.withColumn("is_secret", lit(True)).union(
        identifiers.withColumn("is_secret", lit(False))
    )


def find_secrets(
    docs: DataFrame, model: MarkovModel, min_log_ratio: float = MIN_LOG_RATIO
) -> DataFrame:
    """Add a ``secrets`` array of spans with ``kind``, ``start``, exclusive ``end`` and ``value_start``.

    Offsets are 0-based and in code points. A span covers the whole match, so an assignment's span starts
    at the name, before ``value_start``. Matches of one kind are leftmost and non-overlapping; different
    kinds may overlap. Spans are sorted by start, then in ``KINDS`` order. A text without secrets gets an
    empty array.
    """
    spans = [_find_spans(rule, "true") for rule in KNOWN_SECRET_RULES]
    spans.append(
        _find_spans(RANDOM_TOKEN_RULE, f"{model.score('value')} >= {min_log_ratio}")
    )
    kind = f"array({literals(KINDS)})[span.rule]"
    labelled_span = record(
        kind=kind, start="span.start", end="span.end", value_start="span.value_start"
    )
    secrets = _let(
        "content",
        TEXT_EXPR,
        f"transform(sort_array(concat({', '.join(spans)})), span -> {labelled_span})",
    )
    return docs.select(
        *columns_except(docs, "secrets"), aliased_columns_eval_once(secrets=secrets)
    )


def redact_secrets(scanned_docs: DataFrame, placeholder: str = "[SECRET]") -> DataFrame:
    """Replace only the values of ``secrets`` in ``text`` with ``placeholder``, merging overlapping values."""
    secret_positions = (
        "flatten(transform(secrets, span -> sequence(span.value_start, span.end - 1)))"
    )
    # Retain the position past the last character so that a trailing secret still gets a placeholder.
    retained_positions = f"array_except(sequence(0, size(letters)), {secret_positions})"
    placeholder_expr = (
        f"if(place > coalesce(get(kept, rank - 1), -1) + 1, {literal(placeholder)}, '')"
    )
    parts = f"transform(kept, (place, rank) -> concat_ws('', {placeholder_expr}, get(letters, place)))"
    redacted = _let(
        "letters",
        f"split({TEXT_EXPR}, '')",
        _let("kept", retained_positions, f"concat_ws('', {parts})"),
    )
    return scanned_docs.withColumn(
        "text", expr(f"if(size(secrets) > 0, {redacted}, text)")
    )


def _find_spans(rule: SecretRule, condition: str) -> str:
    """Return a SQL expression for the rule's spans in ``content`` whose ``value`` satisfies ``condition``.

    Spark does not return match offsets, so they are derived from cumulative sums of the match and gap
    lengths. This is only evaluated for the few texts that contain a secret.
    """
    pattern = literal(rule.pattern)
    match_lengths = (
        f"transform(regexp_extract_all(content, {pattern}, 0), whole -> length(whole))"
    )
    offset_deltas = f"zip_with(split(content, {pattern}), lengths, (gap, matched) -> length(gap) + nvl(matched, 0))"
    span = record(
        start="ends[place] - lengths[place]",
        rule=str(KINDS.index(rule.kind)),
        end="ends[place]",
        value_start="ends[place] - width",
    )
    spans = f"filter(transform(widths, (width, place) -> {span}), span -> span.value_start < span.end)"
    spans_with_offsets = _let(
        "lengths", match_lengths, _let("ends", _running_sums(offset_deltas), spans)
    )
    secret_length = f"value -> if(length(value) >= {rule.shortest} AND {condition}, length(value), 0)"
    return _let(
        "widths",
        f"transform(regexp_extract_all(content, {pattern}, {rule.group}), {secret_length})",
        f"if(array_max(widths) > 0, {spans_with_offsets}, CAST(array() AS array<{SPAN_TYPE}>))",
    )


def _running_sums(array_expr: str) -> str:
    """Return a SQL expression for a non-empty array's prefix sums, computed in blocks since appending copies."""

    def build_scan(items: str, initial: str) -> str:
        return f"aggregate({items}, array({initial}), (sums, item) -> concat(sums, array(element_at(sums, -1) + item)))"

    block = f"transform(sequence(head, least(head + {RUNNING_SUM_BLOCK_SIZE}, size(items)) - 1), place -> items[place])"
    local_sums = f"slice({build_scan(block, '0')}, 2, {RUNNING_SUM_BLOCK_SIZE})"
    blocks = f"transform(sequence(0, size(items) - 1, {RUNNING_SUM_BLOCK_SIZE}), head -> {local_sums})"
    block_offsets = build_scan("transform(blocks, block -> element_at(block, -1))", "0")
    sums = "flatten(transform(blocks, (block, rank) -> transform(block, part -> carried[rank] + part)))"
    return _let(
        "items",
        array_expr,
        _let("blocks", blocks, _let("carried", block_offsets, sums)),
    )


def _transitions(token_expr: str) -> str:
    """Return a SQL expression for a token's character bigrams, as alphabet indices ``before`` and ``after``."""
    indices = f"transform(split({token_expr}, ''), letter -> instr({literal(ALPHABET)}, letter))"
    bigram = record(before="places[rank]", after="place")
    return _let(
        "places",
        indices,
        f"transform(slice(places, 2, size(places)), (place, rank) -> {bigram})",
    )


def _format_identifier(words: str) -> str:
    """Return a SQL expression that formats an array of lowercase words as an identifier.

    The naming style is chosen by hash. One style mimics placeholder values with a repeated character.
    """
    number = f"string(pmod(xxhash64({words}), 3000))"
    pascal_case = f"replace(initcap(concat_ws(' ', {words})), ' ')"
    styles = (
        f"concat_ws('', {words})",
        f"concat_ws('_', {words})",
        f"concat_ws('-', {words})",
        f"concat_ws('/', {words})",
        f"upper(concat_ws('_', {words}))",
        f"upper(concat_ws('', {words}))",
        pascal_case,
        f"concat({words}[0], substr({pascal_case}, length({words}[0]) + 1))",
        f"concat_ws('_', {words}, lpad({number}, 6, '0'))",
        f"concat({words}[0], repeat(substr('{ALPHABET}', int({number}) % {len(ALPHABET)} + 1, 1), 12))",
        f"concat_ws('-', string(date_add(DATE '2015-01-01', int({number}))), {words})",
    )
    return f"elt(pmod(hash({words}), {len(styles)}) + 1, {', '.join(styles)})"


def _let(name: str, value: str, body: str) -> str:
    """Return a SQL expression that evaluates ``value`` once and binds it to ``name`` in ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"
