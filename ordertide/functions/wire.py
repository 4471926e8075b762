"""Field boundary detection for the protobuf wire format."""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator
from itertools import islice

import numpy as np
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Protobuf wire types.
VARINT, FIXED64, LENGTH, GROUP_START, GROUP_END, FIXED32 = range(6)

_LONG_MESSAGE_BYTES = 2_048
_FIELDS_PER_CHUNK = 32
_TWO_VARINTS = re.compile(
    rb"([\x80-\xff]{0,9}[\x00-\x7f])([\x80-\xff]{0,9}[\x00-\x7f])"
)


def split_long_messages(
    data: np.ndarray, start: np.ndarray, end: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Split long messages at field boundaries and return each chunk's message index, start and end.

    Decoding a batch takes one step per field of its longest chunk, so splitting keeps one message from stalling it.
    """
    msg_indices, split_offsets = [], []
    for i in np.flatnonzero(end - start > _LONG_MESSAGE_BYTES):
        offsets = list(
            islice(
                _iter_field_offsets(data, int(start[i]), int(end[i])),
                1,
                None,
                _FIELDS_PER_CHUNK,
            )
        )
        msg_indices += [i] * len(offsets)
        split_offsets += offsets
    msg_indices = np.array(msg_indices, np.int64)
    chunk_to_msg = np.insert(np.arange(len(start)), msg_indices, msg_indices)
    return (
        chunk_to_msg,
        np.insert(start, msg_indices + 1, split_offsets),
        np.insert(end, msg_indices, split_offsets),
    )


def _iter_field_offsets(data: np.ndarray, offset: int, end: int) -> Iterator[int]:
    """Yield field start offsets, stopping at the first malformed field or start-group tag."""
    buffer = memoryview(data)
    while match := _TWO_VARINTS.match(buffer, min(offset, end), end):
        yield offset
        wire_type = match[1][0] & 7
        if wire_type == VARINT:
            offset = match.end()
        elif wire_type == LENGTH:
            offset = match.end() + sum(
                (byte & 0x7F) << 7 * i for i, byte in enumerate(match[2])
            )
        elif wire_type in (FIXED64, FIXED32):
            offset = match.end(1) + (8 if wire_type == FIXED64 else 4)
        else:
            return
