"""Spark readers for record files.

Readers take a DataFrame with one row per file. Each row has a ``path``, whose extension determines the
compression, and either the file's bytes in ``content`` or a ``location`` from which the task streams
them. Gzip is not splittable, so each file is read by a single task; file contents are never shuffled.
"""

import hashlib
import io
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import suppress
from functools import lru_cache
from itertools import groupby
from operator import itemgetter
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landloom.batches import Record, map_record_stream, map_records, columns_ddl
from landloom.functions import paths
from landloom.functions.bands import BANDS
from landloom.functions.classes import PROBABILITIES
from landloom.sources.examples import BAND_FEATURES, PREDICTION_FEATURES, decode_patch
from landloom.sources.files import spread_by_bytes
from landloom.sources.framing import FRAME_OVERHEAD, CorruptRecordError, read_frames
from landloom.sources.storage import open_file

BAND_LISTS = columns_ddl("array<float>", *BANDS)
PREDICTION_LISTS = (
    f"prediction array<bigint>, {columns_ddl('array<float>', *PROBABILITIES)}"
)

_HELD_BYTES = 128 << 20
_BYTES_PER_READ_RANGE = 8 << 20


def iter_records(file: Record) -> Iterator[tuple[int, bytes]]:
    """Yield ``(end_offset, payload)`` for one file row, raising :class:`CorruptRecordError` on corrupt data."""
    with (
        io.BytesIO(file["content"])
        if "content" in file
        else open_file(file["location"])
    ) as stream:
        yield from read_frames(stream, compressed=file["path"].endswith(".gz"))


def read_validated_records(
    file: Record, parse: Callable[[bytes], Any] = bytes
) -> Iterable[tuple[int, Any]]:
    """Return a file's parsed records only after all of them have been read and parsed successfully.

    A file too large to buffer in memory is read a second time instead.
    """
    buffered, end_offset = [], 0
    for end_offset, payload in iter_records(file):
        record = parse(payload)
        if end_offset <= _HELD_BYTES:
            buffered.append((end_offset, record))
    return (
        buffered
        if end_offset <= _HELD_BYTES
        else ((end, parse(payload)) for end, payload in iter_records(file))
    )


def map_files(
    files_df: DataFrame, convert: Callable[[Record], Iterable[Record]], schema: str
) -> DataFrame:
    """Flat-map each file to rows. A corrupt file yields a row with a ``reason`` instead of failing the job."""

    def safe_convert(file: Record) -> Iterator[Record]:
        try:
            yield from convert(file)
        except CorruptRecordError as error:
            yield file | {"reason": error.reason}

    is_listing = "content" not in files_df.columns and "size_bytes" in files_df.columns
    return map_records(
        spread_by_bytes(files_df, "size_bytes") if is_listing else files_df,
        safe_convert,
        schema,
    )


def scan_records(files_df: DataFrame, with_payload: bool = True) -> DataFrame:
    """Return one keyed row per record of each valid file, and one row with a ``reason`` per corrupt file.

    ``patch_key`` combines the shard key and the record's end offset, which together identify its position.
    """

    def scan_file(file: Record) -> Iterator[Record]:
        for record_no, (end_offset, payload) in enumerate(read_validated_records(file)):
            position = {
                "path": file["path"],
                "end_offset": end_offset,
                "record_no": record_no,
            }
            yield position | describe_payload(payload) | {"payload": payload}

    schema = "path string, end_offset bigint, record_no int, payload_bytes bigint, payload_sha256 string, reason string"
    records_df = map_files(
        files_df, scan_file, schema + (", payload binary" if with_payload else "")
    )
    return records_df.withColumns(
        {"shard": paths.shard_key(), "patch_key": paths.patch_key()}
    )


def describe_payload(payload: bytes) -> Record:
    """Return the length and SHA-256 digest that identify a payload."""
    return {
        "payload_bytes": len(payload),
        "payload_sha256": hashlib.sha256(payload).hexdigest(),
    }


def audit_files(files_df: DataFrame) -> DataFrame:
    """Return one row per file with its status and the record and byte counts before the first read error."""

    def audit_file(file: Record) -> Iterator[Record]:
        n_records = n_valid = valid_bytes = 0
        try:
            for end_offset, payload in iter_records(file):
                n_records, valid_bytes = n_records + 1, end_offset
                with suppress(CorruptRecordError):
                    decode_patch(payload, BAND_FEATURES)
                    n_valid += 1
            status = (
                "empty"
                if not n_records
                else "bad_patch" if n_valid < n_records else "ok"
            )
        except CorruptRecordError as error:
            status = error.reason
        if status == "bad_gzip":
            n_records = n_valid = valid_bytes = 0
        yield file | {
            "status": status,
            "n_records": n_records,
            "n_sound": n_valid,
            "good_bytes": valid_bytes,
        }

    return map_files(
        files_df,
        audit_file,
        "path string, status string, n_records int, n_sound int, good_bytes bigint",
    )


def decode_patches(files_df: DataFrame) -> DataFrame:
    """Decode each valid record into a row of six band arrays; corrupt records and files get a ``reason`` instead."""
    schema = (
        f"path string, end_offset bigint, n_pixels int, {BAND_LISTS}, reason string"
    )
    return map_files(files_df, lambda file: _decode_file(file, BAND_FEATURES), schema)


def index_predictions(files_df: DataFrame) -> DataFrame:
    """Validate prediction files like :func:`decode_patches`, but return each record's byte range, not its arrays."""
    schema = "path string, end_offset bigint, n_pixels int, location string, stored_bytes bigint"
    records_df = map_files(
        files_df, lambda file: _decode_file(file, PREDICTION_FEATURES), schema
    )
    return records_df.withColumn(
        "stored_at", F.col("end_offset") - F.col("stored_bytes")
    )


def read_predictions(index_df: DataFrame, kept: str) -> DataFrame:
    """Read indexed prediction patches, returning the index columns in the DDL schema ``kept``, then the arrays."""
    schema = f"{kept}, {PREDICTION_LISTS}"
    return read_indexed_records(
        index_df,
        lambda _, payload: [decode_patch(payload, PREDICTION_FEATURES)],
        schema,
        False,
    )


def _decode_file(file: Record, features: Mapping[str, str]) -> Iterator[Record]:
    for end_offset, payload in read_validated_records(file):
        try:
            patch = decode_patch(payload, features)
            patch["n_pixels"] = len(next(iter(patch.values())))
        except CorruptRecordError as error:
            patch = {"reason": error.reason}
        yield file | {
            "end_offset": end_offset,
            "stored_bytes": len(payload) + FRAME_OVERHEAD,
        } | patch


def read_indexed_records(
    index_df: DataFrame,
    convert: Callable[[Record, bytes], Iterable[Record]],
    schema: str,
    compressed: bool,
) -> DataFrame:
    """Read the indexed records and merge each index entry with every row from ``convert(entry, payload)``.

    The index holds byte ranges, so multiple tasks can read a large file in parallel.
    """

    def read_partition(entries: Iterator[Record]) -> Iterator[Record]:
        # Consecutive blank patches are byte-identical, so cache the last result to unpack each run once.
        @lru_cache(maxsize=1)
        def unpack_frame(raw_bytes: bytes) -> bytes:
            [(_, payload)] = read_frames(io.BytesIO(raw_bytes), compressed)
            return payload

        for location, file_entries in groupby(entries, itemgetter("location")):
            with open_file(location) as stream:
                for entry in file_entries:
                    payload = unpack_frame(
                        stream.read_at(entry["stored_bytes"], entry["stored_at"])
                    )
                    yield from (entry | row for row in convert(entry, payload))

    offset_bucket = F.floor(F.col("stored_at") / _BYTES_PER_READ_RANGE)
    balanced_df = spread_by_bytes(index_df, "stored_bytes", "location", offset_bucket)
    return map_record_stream(
        balanced_df.sortWithinPartitions("location", "stored_at"),
        read_partition,
        schema,
    )
