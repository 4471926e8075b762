"""Test the columnar decoder on known payloads and against the protobuf runtime on synthetic payloads."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import strategies as st
from ordertide.functions.wire import split_long_messages
from tests.support import wire

numbers = st.integers(1, 19)
scalars = st.builds(
    wire.field,
    numbers,
    st.integers(-(2**63), 2**63) | st.text(max_size=3) | st.binary(max_size=3),
)
fixed32 = numbers.map(
    lambda field_number: wire.encode_varint(field_number << 3 | 5) + b"\xff" * 4
)
fixed64 = numbers.map(
    lambda field_number: wire.encode_varint(field_number << 3 | 1) + b"\xff" * 8
)
messages = st.recursive(
    scalars | fixed32 | fixed64,
    lambda children: st.one_of(
        st.lists(children, max_size=6).map(b"".join),
        st.builds(wire.field, st.sampled_from([16, 17]), children),
        st.builds(
            lambda n, body: wire.encode_varint(n << 3 | 3)
            + body
            + wire.encode_varint(n << 3 | 4),
            numbers,
            children,
        ),
    ),
    max_leaves=12,
)
cut = st.builds(lambda body, length: body[:length], messages, st.integers(0, 30))


def test_long_message_is_split_into_small_chunks():
    body = np.frombuffer(wire.field(13, 5) * 15_000, np.uint8)
    _, starts, ends = split_long_messages(body, np.array([0]), np.array([len(body)]))
    assert (ends - starts).max() == 64 and (ends - starts).sum() == len(body)
