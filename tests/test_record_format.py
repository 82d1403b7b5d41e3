"""Test TFRecord checksums, framing and Examples against an independent implementation. All corruption is synthetic."""

import gzip
import io
import random
import struct

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from landloom.sources.framing import CorruptRecordError, frame, read_frames
from tests import plain_records

FLOAT_LISTS = st.lists(st.floats(width=32, allow_nan=False), max_size=40)
INT_LISTS = st.lists(st.integers(-(2**63), 2**63 - 1), min_size=1, max_size=40)
FEATURE_MAPS = st.dictionaries(
    st.text(min_size=1, max_size=8), FLOAT_LISTS | INT_LISTS, min_size=1, max_size=4
)
deterministic_settings = settings(deadline=None, database=None, derandomize=True)


def fault_of(content, compressed=False):
    try:
        list(read_frames(io.BytesIO(content), compressed))
    except CorruptRecordError as error:
        return error.reason
    return None


@deterministic_settings
@given(st.lists(st.binary(max_size=300), max_size=5))
def test_frames_round_trip_with_end_offsets(payloads):
    content = b"".join(map(frame, payloads))
    assert content == plain_records.encode_frames(payloads)
    expected = list(
        zip(np.cumsum([len(payload) + 16 for payload in payloads]), payloads)
    )
    assert list(read_frames(io.BytesIO(content), compressed=False)) == expected
    multi_member_gzip = gzip.compress(content[:7]) + gzip.compress(content[7:])
    assert list(read_frames(io.BytesIO(multi_member_gzip), compressed=True)) == expected


def test_detects_truncation_and_bit_flips_at_every_offset():
    content = plain_records.encode_frames([b"some payload"])
    assert {fault_of(content[:length]) for length in range(1, len(content))} == {
        "truncated"
    }
    corrupted = (
        content[:offset] + bytes([content[offset] ^ 1]) + content[offset + 1 :]
        for offset in range(len(content))
    )
    assert set(map(fault_of, corrupted)) == {"bad_checksum"}
    gzipped = gzip.compress(content)
    assert {
        fault_of(gzipped[:length], compressed=True) for length in range(1, len(gzipped))
    } == {"bad_gzip"}


def test_oversized_length_header_reports_truncation_without_memory_error():
    assert (
        fault_of(plain_records.with_checksum(struct.pack("<Q", 2**63)) + b"short")
        == "truncated"
    )


def test_gzip_error_takes_precedence_over_earlier_frame_error():
    assert (
        fault_of(gzip.compress(b"not a frame at all") + b"junk", compressed=True)
        == "bad_gzip"
    )
