"""TFRecord framing: payload length, length checksum, payload and payload checksum."""

import gzip
import zlib
from collections.abc import Iterator
from typing import BinaryIO

from landloom.sources.checksums import crc32c

# Frame format constants: the CRC mask delta and the header and checksum sizes.
_MASK_DELTA = 0xA282EAD8
_HEADER_BYTES, _CHECKSUM_BYTES = 12, 4
FRAME_OVERHEAD = _HEADER_BYTES + _CHECKSUM_BYTES

_READ_BYTES = 16 << 20
_header_cache: dict[int, bytes] = {}


class CorruptRecordError(Exception):
    """Raised when a record or record file is corrupt; ``reason`` identifies the first error found."""

    def __init__(self, reason: str) -> None:
        super().__init__(reason)
        self.reason = reason


def frame(payload: bytes) -> bytes:
    """Encode a payload as a TFRecord frame."""
    return _encode_header(len(payload)) + payload + _masked_crc(payload)


def read_frames(stream: BinaryIO, compressed: bool) -> Iterator[tuple[int, bytes]]:
    """Yield ``(end_offset, payload)`` for each record after verifying both of its checksums.

    Raises :class:`CorruptRecordError` on the first error, with reason ``truncated`` or ``bad_checksum``.
    If the gzip stream is corrupt anywhere, ``bad_gzip`` takes precedence.
    """
    if not compressed:
        yield from _read_uncompressed_frames(stream)
        return
    try:
        with gzip.GzipFile(fileobj=stream, mode="rb") as decompressed:
            try:
                yield from _read_uncompressed_frames(decompressed)
            except CorruptRecordError:
                while decompressed.read(_READ_BYTES):
                    pass
                raise
    except (gzip.BadGzipFile, EOFError, zlib.error) as error:
        raise CorruptRecordError("bad_gzip") from error


def _read_uncompressed_frames(stream: BinaryIO) -> Iterator[tuple[int, bytes]]:
    end_offset = 0
    while header_prefix := stream.read(_HEADER_BYTES):
        header = header_prefix + _read_exactly(
            stream, _HEADER_BYTES - len(header_prefix)
        )
        length = int.from_bytes(header[:-_CHECKSUM_BYTES], "little")
        if header != _encode_header(length):
            raise CorruptRecordError("bad_checksum")
        payload = _read_exactly(stream, length)
        if _read_exactly(stream, _CHECKSUM_BYTES) != _masked_crc(payload):
            raise CorruptRecordError("bad_checksum")
        end_offset += length + FRAME_OVERHEAD
        yield end_offset, payload


def _read_exactly(stream: BinaryIO, length: int) -> bytes:
    """Read ``length`` bytes in chunks, so an oversized length fails as ``truncated`` instead of exhausting memory."""
    chunks = []
    while length:
        chunk = stream.read(min(length, _READ_BYTES))
        if not chunk:
            raise CorruptRecordError("truncated")
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)


def _encode_header(length: int) -> bytes:
    """Encode a frame header. The last header is cached because records in a file usually have the same length."""
    header = _header_cache.get(length)
    if header is None:
        length_bytes = length.to_bytes(_HEADER_BYTES - _CHECKSUM_BYTES, "little")
        _header_cache.clear()
        header = _header_cache[length] = length_bytes + _masked_crc(length_bytes)
    return header


def _masked_crc(data: bytes) -> bytes:
    crc = crc32c(data)
    return (((crc >> 15 | crc << 17) + _MASK_DELTA) & 0xFFFFFFFF).to_bytes(
        _CHECKSUM_BYTES, "little"
    )
