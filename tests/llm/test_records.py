"""Test token record round trips with sequential and shuffled reads, and corruption detection."""

import struct
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm.crc32c import crc32c
from tallyhouse.llm.records import INDEX_ENTRY, read_records, write_records
from tests.llm.corpus import documents, make_edge_case_docs, generate_text
from tests.support import bag, session_settings, to_tuples

DOCS = [
    *((doc_id, generate_text(doc_id, doc_id)) for doc_id in range(60)),
    *make_edge_case_docs(),
]


def bitwise_crc(message):
    register = 0xFFFFFFFF
    for byte in message:
        register ^= byte
        for _ in range(8):
            register = register >> 1 ^ (0x82F63B78 if register & 1 else 0)
    return register ^ 0xFFFFFFFF


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory, byte_bpe):
    path = tmp_path_factory.mktemp("records") / "token ids"
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_records(documents(spark, DOCS), str(path), byte_bpe, end_id=0)
    return path


@settings(max_examples=50)
@given(st.lists(st.one_of(st.binary(), st.binary(min_size=500))))
def test_crc32c_matches_bitwise_reference(messages):
    assert crc32c([b"123456789", *messages]).tolist() == [
        0xE3069283,
        *map(bitwise_crc, messages),
    ]


def test_round_trip_returns_all_documents_in_id_order_with_start_offsets(
    spark, folder, library_ids
):
    rows = sorted(read_records(spark, str(folder)).collect(), key=lambda row: row.start)
    actual = (
        (row.doc_id, *np.frombuffer(row.token_ids, "<u4").tolist()) for row in rows
    )
    assert bag(actual) == bag((doc_id, *library_ids(text), 0) for doc_id, text in DOCS)
    assert [row.doc_id for row in rows] == sorted(
        (doc_id for doc_id, _ in DOCS), key=lambda id_: (id_ is None, id_)
    )
    assert [row.start for row in rows] == [
        0,
        *accumulate(row.n_tokens for row in rows[:-1]),
    ]
    assert len({row.part for row in rows}) > 1


def test_index_entry_points_to_valid_tfrecord(folder, library_ids):
    def pack_masked_crc(message):
        crc = bitwise_crc(message)
        return struct.pack("<I", ((crc >> 15 | crc << 17) + 0xA282EAD8) % 2**32)

    entry = np.fromfile(folder / "part-00000.index", INDEX_ENTRY)[8]
    payload = np.array([*library_ids(dict(DOCS)[entry["doc_id"]]), 0], "<u2").tobytes()
    length_prefix = struct.pack("<Q", len(payload))
    record_bytes = (folder / "part-00000.tfrecord").read_bytes()[entry["offset"] :][
        : entry["size"]
    ]
    assert record_bytes == length_prefix + pack_masked_crc(
        length_prefix
    ) + payload + pack_masked_crc(payload)


def test_shuffled_read_is_a_deterministic_permutation(spark, folder):
    unshuffled, shuffled, same_seed, other_seed = (
        to_tuples(read_records(spark, str(folder), seed)) for seed in (None, 1, 1, 2)
    )
    assert (
        bag(shuffled) == bag(unshuffled)
        and shuffled == same_seed
        and unshuffled != shuffled != other_seed
    )


@pytest.mark.parametrize(
    "place",
    [0, 9, 13, -1],
    ids=["length", "length_checksum", "payload", "payload_checksum"],
)
def test_read_fails_on_corrupt_record(spark, tmp_path, byte_bpe, place):
    write_records(
        documents(spark, [(1, "some text")]), str(tmp_path), byte_bpe, end_id=0
    )
    # Deliberately corrupt the file by flipping one bit.
    content = bytearray((tmp_path / "part-00000.tfrecord").read_bytes())
    content[place] ^= 1
    (tmp_path / "part-00000.tfrecord").write_bytes(content)
    with pytest.raises(Exception, match="does not match its length or checksum"):
        read_records(spark, str(tmp_path)).collect()


def test_end_id_over_16_bits_widens_token_dtype(spark, tmp_path, byte_bpe):
    write_records(documents(spark, [(1, None)]), str(tmp_path), byte_bpe, end_id=70_000)
    assert to_tuples(read_records(spark, str(tmp_path)).select("token_ids")) == [
        (struct.pack("<I", 70_000),)
    ]


def test_existing_records_are_never_overwritten(spark, folder, byte_bpe):
    with pytest.raises(FileExistsError):
        write_records(documents(spark, DOCS), str(folder), byte_bpe, end_id=0)
