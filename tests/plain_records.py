"""A slow reference implementation of the TFRecord format, built on the protobuf package."""

import gzip
import struct
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

from google.protobuf import descriptor_pb2, descriptor_pool, message_factory

_Field = descriptor_pb2.FieldDescriptorProto
# Protobuf schema of an Example. Each field is (name, number, type, repeated).
_MESSAGES = {
    "FloatList": [("value", 1, _Field.TYPE_FLOAT, True)],
    "Int64List": [("value", 1, _Field.TYPE_INT64, True)],
    "Feature": [("floats", 2, "FloatList", False), ("integers", 3, "Int64List", False)],
    "Entry": [("name", 1, _Field.TYPE_STRING, False), ("feature", 2, "Feature", False)],
    "Features": [("entries", 1, "Entry", True)],
    "Example": [("features", 1, "Features", False)],
}


def _build_example_class() -> type:
    file_proto = descriptor_pb2.FileDescriptorProto(
        name="example.proto", syntax="proto3"
    )
    for message_name, fields in _MESSAGES.items():
        message = file_proto.message_type.add(name=message_name)
        for name, number, field_type, repeated in fields:
            type_kwargs = (
                {"type_name": field_type, "type": _Field.TYPE_MESSAGE}
                if isinstance(field_type, str)
                else {"type": field_type}
            )
            label = _Field.LABEL_REPEATED if repeated else _Field.LABEL_OPTIONAL
            message.field.add(name=name, number=number, label=label, **type_kwargs)
    pool = descriptor_pool.DescriptorPool()
    pool.Add(file_proto)
    return message_factory.GetMessageClass(pool.FindMessageTypeByName("Example"))


_Example = _build_example_class()


def encode_example(features: Mapping[str, Sequence]) -> bytes:
    """Serialize an Example, encoding lists of Python ints as int64 lists and all others as float lists."""
    message = _Example()
    for name, values in features.items():
        kind = "integers" if values and isinstance(values[0], int) else "floats"
        message.features.entries.add(name=name, feature={kind: {"value": values}})
    return message.SerializeToString()


def encode_band_example(bands: Mapping[str, Sequence[float]]) -> bytes:
    return encode_example({band.upper(): values for band, values in bands.items()})


def parse_example(payload: bytes) -> dict[str, list]:
    entries = _Example.FromString(payload).features.entries
    return {
        entry.name: [*entry.feature.floats.value, *entry.feature.integers.value]
        for entry in entries
    }


def crc32c(data: bytes) -> int:
    crc = 0xFFFFFFFF
    for byte in data:
        crc ^= byte
        for _ in range(8):
            crc = crc >> 1 ^ (0x82F63B78 if crc & 1 else 0)
    return crc ^ 0xFFFFFFFF


def with_checksum(data: bytes) -> bytes:
    crc = crc32c(data)
    return data + struct.pack("<I", ((crc >> 15 | crc << 17) + 0xA282EAD8) % 2**32)


def encode_frames(payloads: Iterable[bytes]) -> bytes:
    return b"".join(
        with_checksum(struct.pack("<Q", len(payload))) + with_checksum(payload)
        for payload in payloads
    )


def decode_frames(content: bytes) -> list[bytes]:
    """Return the payloads of uncompressed frames. Raise ValueError if re-encoding them gives different bytes."""
    payloads, offset = [], 0
    while offset < len(content):
        length = int.from_bytes(content[offset : offset + 8], "little")
        payloads.append(content[offset + 12 : offset + 12 + length])
        offset += length + 16
    if encode_frames(payloads) != content:
        raise ValueError("not intact")
    return payloads


def read_payloads(path: Path | str) -> list[bytes]:
    content = Path(path).read_bytes()
    return decode_frames(
        gzip.decompress(content) if str(path).endswith(".gz") else content
    )
