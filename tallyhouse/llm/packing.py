"""Pack documents into fixed-length training sequences with almost no padding.

The histogram of chunk lengths defines a cutting-stock problem, whose solution gives the number of
sequences for each pattern of lengths. Chunks are then ranked within their length, and the rank alone
determines a chunk's sequence, so each task needs only its own chunks. The pipeline is::

    assemble_sequences(pack_chunks(split_chunks_to_fit(chunk_documents(docs, vocab_path, end_id))), pad_id)
"""

from __future__ import annotations

import json
from collections import Counter
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

from tallyhouse.functions.sql import (
    PRECEDING_ROWS_FRAME,
    literal,
    aliased_columns,
    explode_records,
    record,
)
from tallyhouse.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    to_binary,
)
from tallyhouse.llm.cutting_stock import MAX_PRICING_ROUNDS, Pattern, plan_patterns
from tallyhouse.llm.tasks import (
    Batches,
    select_id_and_text,
    columns_except,
    prepare_workers,
    split_batches,
)
from tallyhouse.llm.tokens import ID_TYPE, encoder_for
from tallyhouse.operators.skew import get_shuffle_parallelism
from tallyhouse.sources.scratch import materialize

SEQUENCE_LENGTH = 2048
LENGTH_CLASSES = 1024
MAX_PADDING_RATIO = 0.005
SPLIT_FRACTIONS = (0, 1 / 64, 1 / 16, 1 / 4, 1 / 2, 1)
TRIAL_PRICING_ROUNDS = 30

CHUNK_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, token_ids binary"
)
PLACEMENTS_SCHEMA = "array<array<struct<first_rank: bigint, first_sequence: bigint, per_sequence: int>>>"


def chunk_documents(
    docs: DataFrame, vocab_path: str, end_id: int, capacity: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Tokenise each document, append ``end_id``, and split it into chunks of ``capacity`` tokens plus a remainder.

    ``start`` is the chunk's token offset in the document and ``doc_tokens`` is the document's token count.
    ``token_ids`` holds little-endian 32-bit ids. An empty text yields one chunk containing only ``end_id``.
    """
    prepare_workers(docs.sparkSession)
    return select_id_and_text(docs).mapInArrow(
        partial(_chunk_batches, vocab_path, end_id, capacity), CHUNK_SCHEMA
    )


def split_chunks_to_fit(
    chunks: DataFrame,
    capacity: int = SEQUENCE_LENGTH,
    length_classes: int = LENGTH_CLASSES,
    max_padding_ratio: float = MAX_PADDING_RATIO,
) -> DataFrame:
    """Materialize the output of :func:`chunk_documents` and split some chunks in two if needed to reduce padding.

    Near-identical lengths, such as those of many duplicates, may not add up to a full sequence. In that case
    an increasing fraction of chunks is split at a hash-derived position until all but two sequences meet
    ``max_padding_ratio``. Varied lengths need no extra splits, so their documents stay intact.
    """
    materialized = materialize(chunks, "pieces")
    position_expr, sample_expr = (
        f"pmod(xxhash64(doc_id, start, length, {seed}), {1 << 32}) / {1 << 32}"
        for seed in range(2)
    )
    for fraction in SPLIT_FRACTIONS:
        split_at = f"if(length < {capacity} AND {sample_expr} < {fraction}, floor({position_expr} * length), 0)"
        parts = explode_records(
            [
                record(skip="0L", kept=split_at),
                record(skip=split_at, kept=f"length - {split_at}"),
            ]
        )
        ids_expr = f"substr(token_ids, skip * {ID_TYPE.itemsize} + 1, kept * {ID_TYPE.itemsize})"
        columns = (
            "doc_id",
            *aliased_columns(start="start + skip", length="kept"),
            "doc_tokens",
            *aliased_columns(token_ids=ids_expr),
        )
        split_chunks = (
            materialized.select("*", parts).filter("kept > 0").select(*columns)
            if fraction
            else materialized
        )
        plan, n_tokens = _plan_packing(
            split_chunks, capacity, length_classes, TRIAL_PRICING_ROUNDS
        )
        if (plan.total() - 2) * capacity * (1 - max_padding_ratio) <= n_tokens:
            break
    return split_chunks


def pack_chunks(
    chunks: DataFrame,
    capacity: int = SEQUENCE_LENGTH,
    length_classes: int = LENGTH_CLASSES,
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset``, both zero-based and gapless.

    Each ``length`` must be from 1 to ``capacity`` and is rounded up to one of ``length_classes`` classes to
    bound the linear program. Chunks within a class are ranked by a hash of ``doc_id`` and ``start``, which
    randomises the corpus order. Duplicate rows each get their own position. The lengths are scanned three
    times, so ``chunks`` should be materialized, as it is by :func:`split_chunks_to_fit`.
    """
    plan, _ = _plan_packing(chunks, capacity, length_classes, MAX_PRICING_ROUNDS)
    size_expr, max_size = _size_class(capacity, length_classes)
    keys = aliased_columns(
        size=size_expr,
        salt=f"pmod(xxhash64(doc_id, start), {get_shuffle_parallelism(chunks)})",
    )
    salted = chunks.select(
        struct(*columns_except(chunks, "sequence_id", "offset")).alias("piece"), *keys
    )

    placements = f"from_json({literal(json.dumps(_placements_by_size(plan, max_size)))}, '{PLACEMENTS_SCHEMA}')[size]"
    with_placement = _rank_within_size(salted).selectExpr(
        "*", f"element_at(filter({placements}, p -> p.first_rank <= rank), -1) AS place"
    )
    sequence_id_expr = (
        "place.first_sequence + (rank - place.first_rank) DIV place.per_sequence"
    )
    offset_expr = f"sum(piece.length) OVER (PARTITION BY sequence_id ORDER BY size DESC, rank {PRECEDING_ROWS_FRAME})"
    with_sequence_id = with_placement.select(
        "*", *aliased_columns(sequence_id=sequence_id_expr)
    )
    return with_sequence_id.select(
        "piece.*", "sequence_id", *aliased_columns(offset=f"coalesce({offset_expr}, 0)")
    )


def assemble_sequences(
    packed_chunks: DataFrame, pad_id: int, capacity: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Return one row per sequence with padded ``token_ids`` and its chunks' ``doc_ids`` and ``lengths`` in order."""
    chunks_expr = "array_sort(collect_list(struct(offset, doc_id, length, token_ids)))"
    padding = f"X'{np.array(pad_id, ID_TYPE).tobytes().hex()}'"
    concat_expr = (
        "aggregate(pieces.token_ids, X'', (before, ids) -> concat(before, ids))"
    )
    columns = aliased_columns(
        token_ids=f"rpad({concat_expr}, {capacity * ID_TYPE.itemsize}, {padding})",
        doc_ids="pieces.doc_id",
        lengths="pieces.length",
    )
    return (
        packed_chunks.groupBy("sequence_id")
        .agg(*aliased_columns(pieces=chunks_expr))
        .select("sequence_id", *columns)
    )


def _chunk_batches(
    vocab_path: str, end_id: int, capacity: int, batches: Batches
) -> Batches:
    for batch in split_batches(batches):
        ids, offsets = encoder_for(vocab_path).encode(batch["text"]).ended_with(end_id)
        doc_tokens = np.diff(offsets)
        counts = -(-doc_tokens // capacity)
        doc_indices = offsets_to_row_indices(lengths_to_offsets(counts))
        starts = concat_ranges(np.zeros_like(counts), counts) * capacity
        lengths = np.minimum(doc_tokens[doc_indices] - starts, capacity)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "start": starts,
                "length": lengths,
                "doc_tokens": doc_tokens[doc_indices],
                "token_ids": to_binary(
                    ids.astype(ID_TYPE), lengths_to_offsets(lengths)
                ),
            }
        )


def _size_class(capacity: int, length_classes: int) -> tuple[str, int]:
    """Return a SQL expression for a chunk's size class (null if out of range) and the capacity in the same units."""
    step = -(-capacity // length_classes)
    max_size = capacity // step
    return (
        f"if(length BETWEEN 1 AND {capacity}, int(least(ceil(length / {step}), {max_size})), NULL)",
        max_size,
    )


def _plan_packing(
    chunks: DataFrame, capacity: int, length_classes: int, pricing_rounds: int
) -> tuple[Counter[Pattern], int]:
    """Return the sequence count per pattern and the total token count. Collects one row per class to the driver."""
    size_expr, max_size = _size_class(capacity, length_classes)
    histogram = (
        chunks.groupBy(*aliased_columns(size=size_expr))
        .agg(*aliased_columns(pieces="count(*)", tokens="sum(length)"))
        .collect()
    )
    demand = Counter({row.size: row.pieces for row in histogram})
    if demand[None]:
        raise ValueError(f"{demand[None]} pieces have no length from 1 to {capacity}")
    plan = plan_patterns(
        np.array([demand[size] for size in range(max_size + 1)]),
        pricings=pricing_rounds,
    )
    return plan, sum(row.tokens for row in histogram)


def _rank_within_size(df: DataFrame) -> DataFrame:
    """Add a gapless ``rank`` per size by numbering each salt separately and adding the row count of earlier salts."""
    offset_expr = f"coalesce(sum(count(*)) OVER (PARTITION BY size ORDER BY salt {PRECEDING_ROWS_FRAME}), 0)"
    with_offsets = df.join(
        df.groupBy("size", "salt").agg(*aliased_columns(before=offset_expr)),
        ["size", "salt"],
    )
    rank_expr = "before + row_number() OVER (PARTITION BY size, salt ORDER BY xxhash64(piece)) - 1"
    return with_offsets.select("piece", "size", *aliased_columns(rank=rank_expr))


def _placements_by_size(
    plan: Counter[Pattern], max_size: int
) -> list[list[dict[str, int]]]:
    """For each size, list the first rank, first sequence and chunks per sequence of every pattern that uses it."""
    placements: list[list[dict[str, int]]] = [[] for _ in range(max_size + 1)]
    next_rank, first_sequence = Counter(), 0
    for pattern, n_sequences in sorted(plan.items(), reverse=True):
        for size, count in Counter(pattern).items():
            placements[size].append(
                {
                    "first_rank": next_rank[size],
                    "first_sequence": first_sequence,
                    "per_sequence": count,
                }
            )
            next_rank[size] += count * n_sequences
        first_sequence += n_sequences
    return placements
