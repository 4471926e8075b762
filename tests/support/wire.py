"""A hand-written protobuf encoder and an independent reference decoder backed by the protobuf runtime."""

from __future__ import annotations

from functools import cache

import pyarrow as pa
import pytest

from ordertide.functions import cdc


def encode_varint(number: int) -> bytes:
    number &= 2**64 - 1
    return (
        bytes([number])
        if number < 128
        else bytes([number & 127 | 128]) + encode_varint(number >> 7)
    )


def field(number: int, value: int | str | bytes) -> bytes:
    if isinstance(value, int):
        return encode_varint(number << 3) + encode_varint(value)
    payload = value.encode() if isinstance(value, str) else value
    return encode_varint(number << 3 | 2) + encode_varint(len(payload)) + payload


def encode(message: pa.StructType, **values) -> bytes:
    """Encode the fields in the order given. Lists are encoded as repeated fields."""
    return b"".join(
        field(message.get_field_index(name) + 1, item)
        for name, value in values.items()
        for item in (value if isinstance(value, list) else [value])
    )


def encode_column(index: int, name: str = "", **images: str | bytes | None) -> bytes:
    """Encode a column with a before image (``old``), an after image (``new``), or both."""
    values = {"index": index, "name": name}
    for side, image in images.items():
        values |= {
            f"{side}_have": True,
            f"{side}_null": image is None,
            f"{side}_value": image or b"",
        }
    return encode(cdc.COLUMN_TYPE, **values)


def decode(message: pa.StructType, body: bytes | None) -> dict | None:
    message_class, decode_error = _build_message_class(message)
    try:
        return (
            None if body is None else _as_dict(message_class.FromString(body), message)
        )
    except decode_error:
        return None


def _as_dict(parsed, message: pa.StructType) -> dict:
    values = {
        arrow_field.name: getattr(parsed, arrow_field.name) for arrow_field in message
    }
    for arrow_field in message:
        if pa.types.is_list(arrow_field.type):
            values[arrow_field.name] = [
                _as_dict(column, cdc.COLUMN_TYPE) for column in values[arrow_field.name]
            ]
    return values


@cache
def _build_message_class(message: pa.StructType):
    pytest.importorskip("google.protobuf")
    from google.protobuf import descriptor_pb2, descriptor_pool, message_factory
    from google.protobuf.message import DecodeError

    proto_types = {
        "int32": "INT32",
        "int64": "UINT32",
        "bool": "BOOL",
        "string": "STRING",
        "binary": "BYTES",
    }
    file_proto = descriptor_pb2.FileDescriptorProto(name="test.proto", syntax="proto3")
    for name, fields in (("Column", cdc.COLUMN_TYPE), ("Message", message)):
        message_proto = file_proto.message_type.add(name=name)
        for number, arrow_field in enumerate(fields, start=1):
            if pa.types.is_list(arrow_field.type):
                type_spec = {
                    "type": "TYPE_MESSAGE",
                    "type_name": ".Column",
                    "label": "LABEL_REPEATED",
                }
            else:
                type_spec = {
                    "type": f"TYPE_{proto_types[str(arrow_field.type)]}",
                    "label": "LABEL_OPTIONAL",
                }
            message_proto.field.add(name=arrow_field.name, number=number, **type_spec)
    pool = descriptor_pool.DescriptorPool()
    pool.Add(file_proto)
    return (
        message_factory.GetMessageClass(pool.FindMessageTypeByName("Message")),
        DecodeError,
    )
