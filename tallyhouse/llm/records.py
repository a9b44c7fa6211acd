"""Read and write token ids as length-delimited binary records, with an offset index for random access.

A folder contains ``part-NNNNN.tfrecord`` and ``part-NNNNN.index`` files and a ``manifest.json``. Each record
is one document in TFRecord framing, with all numbers little-endian::

    uint64 payload bytes | uint32 masked CRC-32C of those 8 bytes | payload | uint32 masked CRC-32C of payload

The payload holds 16-bit token ids if the vocabulary allows, and 32-bit ids otherwise. The index has one
``INDEX_ENTRY`` per record. Tasks write to a hidden temporary file and then rename it, so a lost executor
costs only a retry. The manifest is written last, so its presence marks the output as complete.
"""

from __future__ import annotations

import json
import struct
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, xxhash64

from tallyhouse.llm.arrays import lengths_to_offsets, slices_by_weight, to_binary
from tallyhouse.llm.crc32c import masked_crc32c
from tallyhouse.llm.tasks import (
    MAX_BATCH_BYTES,
    Batches,
    select_id_and_text,
    prepare_workers,
    split_batches,
)
from tallyhouse.llm.tokens import ID_TYPE, encoder_for
from tallyhouse.sources.files import HadoopFileSystem

MANIFEST = "manifest.json"
LENGTH = struct.Struct("<Q")
CHECKSUM = struct.Struct("<I")
HEADER_BYTES = LENGTH.size + CHECKSUM.size
FRAME_BYTES = HEADER_BYTES + CHECKSUM.size
INDEX_ENTRY = np.dtype(
    [("offset", "<i8"), ("size", "<i8"), ("doc_id", "<i8"), ("has_id", "?")]
)

PART_SCHEMA = "part bigint, records bigint, tokens bigint, id_bytes bigint"
RECORD_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, token_ids binary, part int, byte_offset bigint"


class CorruptRecordError(ValueError):
    """Raised when a record fails length or checksum validation."""


def write_records(docs: DataFrame, folder: str, vocab_path: str, end_id: int) -> None:
    """Tokenise each document with the vocabulary at ``vocab_path``, append ``end_id`` and write it as one record.

    Records are sorted by ascending ``doc_id`` across parts, with nulls last and ties broken by a hash of
    the text. An empty text yields a record containing only ``end_id``. Partition boundaries may differ
    between runs, but the record order is deterministic.

    ``folder`` must not contain any files and must be on a file system that Arrow can open on every executor.
    """
    fs = HadoopFileSystem(docs.sparkSession, folder)
    if fs.names(folder):
        raise FileExistsError(folder)
    prepare_workers(docs.sparkSession)
    sort_keys = [asc_nulls_last("doc_id"), xxhash64("text")]
    sorted_docs = (
        select_id_and_text(docs)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    part_stats = sorted_docs.mapInArrow(
        partial(_write_part, fs.qualify(folder), vocab_path, end_id), PART_SCHEMA
    )
    parts = [part.asDict() for part in sorted(part_stats.collect())]
    fs.publish(
        f"{folder}/{MANIFEST}", json.dumps({"end_id": end_id, "parts": parts}).encode()
    )


def read_records(
    spark: SparkSession, folder: str, shuffle_seed: int | None = None
) -> DataFrame:
    """Read the records in ``folder`` using its index files. A corrupt record fails the read.

    ``start`` is the record's global token offset in write order, and ``token_ids`` holds little-endian 32-bit
    ids. If ``shuffle_seed`` is set, parts and the records within them are read in a reproducible random order.
    """
    prepare_workers(spark)
    fs = HadoopFileSystem(spark, folder)
    parts = json.loads(fs.read(f"{folder}/{MANIFEST}"))["parts"]
    if not parts:
        return spark.createDataFrame([], RECORD_SCHEMA)
    for part, start in zip(
        parts, lengths_to_offsets([part["tokens"] for part in parts]).tolist()
    ):
        part["start"] = start
    if shuffle_seed is not None:
        np.random.default_rng(shuffle_seed).shuffle(parts)
    broadcast_parts = spark.sparkContext.broadcast(parts)
    folder_uri = fs.qualify(folder)

    def read_partition(batches: Batches) -> Batches:
        for part_idx in chain.from_iterable(
            batch["id"].to_pylist() for batch in batches
        ):
            yield from _read_part(
                folder_uri, broadcast_parts.value[part_idx], shuffle_seed
            )

    return spark.range(len(parts), numPartitions=len(parts)).mapInArrow(
        read_partition, RECORD_SCHEMA
    )


def frame_records(payloads: Sequence[bytes | memoryview]) -> list[bytes]:
    """Wrap each payload in TFRecord framing (length and checksums)."""
    lengths = [LENGTH.pack(len(payload)) for payload in payloads]
    checksums = [
        CHECKSUM.pack(checksum)
        for checksum in masked_crc32c([*lengths, *payloads]).tolist()
    ]
    return [
        b"".join(fields)
        for fields in zip(lengths, checksums, payloads, checksums[len(payloads) :])
    ]


def unframe_records(records: Sequence[bytes]) -> list[memoryview]:
    """Validate the lengths and checksums of complete records and return their payloads."""
    payloads = [memoryview(record)[HEADER_BYTES : -CHECKSUM.size] for record in records]
    if frame_records(payloads) != list(records):
        raise CorruptRecordError("a record does not match its length or checksum")
    return payloads


def _write_part(folder: str, vocab_path: str, end_id: int, batches: Batches) -> Batches:
    encoder = encoder_for(vocab_path)
    part_id = TaskContext.get().partitionId()
    id_bytes = max(encoder.id_type.itemsize, np.min_scalar_type(end_id).itemsize)
    n_records = n_tokens = 0
    with _atomic_writer(folder, part_id, "tfrecord") as record_file, _atomic_writer(
        folder, part_id, "index"
    ) as index_file:
        for batch in split_batches(batches):
            ids, offsets = encoder.encode(batch["text"]).ended_with(end_id)
            framed = frame_records(
                [ids[start:end].tobytes() for start, end in pairwise(offsets.tolist())]
            )
            entries = np.empty(batch.num_rows, INDEX_ENTRY)
            entries["size"] = list(map(len, framed))
            entries["offset"] = (
                record_file.tell() + lengths_to_offsets(entries["size"])[:-1]
            )
            entries["doc_id"], entries["has_id"] = (
                batch["doc_id"].fill_null(0),
                batch["doc_id"].is_valid(),
            )
            record_file.write(b"".join(framed))
            index_file.write(entries.tobytes())
            n_records, n_tokens = n_records + batch.num_rows, n_tokens + len(ids)
    yield pa.record_batch(
        {
            "part": [part_id],
            "records": [n_records],
            "tokens": [n_tokens],
            "id_bytes": [id_bytes],
        }
    )


def _read_part(folder: str, part: dict[str, int], shuffle_seed: int | None) -> Batches:
    part_id, id_bytes = part["part"], part["id_bytes"]
    with _open_part(folder, part_id, "index") as index_file:
        entries = np.frombuffer(index_file.read(), INDEX_ENTRY)
    token_counts = (entries["size"] - FRAME_BYTES) // id_bytes
    if (len(entries), token_counts.sum()) != (part["records"], part["tokens"]):
        raise CorruptRecordError(
            f"the index of part {part_id} does not match the manifest"
        )
    starts = part["start"] + lengths_to_offsets(token_counts)
    order = np.arange(len(entries))
    if shuffle_seed is not None:
        np.random.default_rng([shuffle_seed, part_id]).shuffle(order)

    with _open_part(folder, part_id, "tfrecord") as record_file:
        for batch_slice in slices_by_weight(entries["size"][order], MAX_BATCH_BYTES):
            rows = order[batch_slice]
            ids = np.frombuffer(
                b"".join(unframe_records(_fetch_records(record_file, entries[rows]))),
                f"<u{id_bytes}",
            )
            yield pa.record_batch(
                {
                    "doc_id": pa.array(
                        entries["doc_id"][rows], mask=~entries["has_id"][rows]
                    ),
                    "start": starts[rows],
                    "n_tokens": token_counts[rows],
                    "token_ids": to_binary(
                        ids.astype(ID_TYPE), lengths_to_offsets(token_counts[rows])
                    ),
                    "part": np.full(len(rows), part_id, np.int32),
                    "byte_offset": entries["offset"][rows],
                }
            )


def _fetch_records(file: pa.NativeFile, entries: np.ndarray) -> list[bytes]:
    """Read the records for the given index entries, coalescing contiguous records into a single read."""
    run_starts = (
        np.flatnonzero(
            entries["offset"][1:] != (entries["offset"] + entries["size"])[:-1]
        )
        + 1
    )
    records = []
    for run in np.split(entries, run_starts):
        bounds = lengths_to_offsets(run["size"]).tolist()
        content = file.read_at(bounds[-1], int(run["offset"][0]))
        records += [content[start:end] for start, end in pairwise(bounds)]
    return records


def _resolve_file_system(folder: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop URI, whose path is not percent-encoded, to an Arrow file system and path."""
    scheme, _, rest = folder.partition(":")
    return FileSystem.from_uri(
        rest if scheme == "file" else f"{'s3' if scheme == 's3a' else scheme}:{rest}"
    )


def _open_part(folder: str, part_id: int, suffix: str) -> pa.NativeFile:
    fs, path = _resolve_file_system(folder)
    return fs.open_input_file(f"{path}/part-{part_id:05d}.{suffix}")


@contextmanager
def _atomic_writer(folder: str, part_id: int, suffix: str) -> Iterator[pa.NativeFile]:
    """Yield a stream to a temporary file that is renamed on success. Every task attempt writes the same bytes."""
    fs, path = _resolve_file_system(folder)
    fs.create_dir(path)
    temp_path = f"{path}/_draft-{uuid.uuid4().hex}"
    with fs.open_output_stream(temp_path, compression=None) as stream:
        yield stream
    fs.move(temp_path, f"{path}/part-{part_id:05d}.{suffix}")
