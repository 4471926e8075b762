"""Text decoding and formatting for message bodies and envelopes."""

from __future__ import annotations

import codecs

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    coalesce,
    concat,
    format_string,
    is_valid_utf8,
    lit,
    make_valid_utf8,
    map_from_entries,
    rtrim,
    split,
    struct,
    transform,
    unix_millis,
    when,
)

# Envelope format string: topic, epoch milliseconds, partition, offset and body.
ENVELOPE_FORMAT = (
    "KafkaMsgDTO{topic='%s'timestep='%s', partition=%s, offset=%s, mesg='%s'}"
)
# Variant for binary bodies that have been decoded as text.
DECODED_ENVELOPE_FORMAT = (
    "KafkaMsgDTO{topic='%s'timestep='%s', partition=%s, offset=%s, msg='%s'}"
)


def decode_text(body: Column, charset: str = "UTF-8") -> Column:
    """Decode bytes into a struct of ``text`` and a ``valid`` flag, replacing invalid sequences with U+FFFD."""
    if codecs.lookup(charset).name == "utf-8":
        raw = body.cast("string")
        return struct(
            make_valid_utf8(raw).alias("text"), is_valid_utf8(raw).alias("valid")
        )

    def decode_value(raw: bytes | None) -> tuple[str | None, bool | None]:
        try:
            return (None, None) if raw is None else (raw.decode(charset), True)
        except UnicodeDecodeError:
            return raw.decode(charset, "replace"), False

    # Spark's built-in decode() fails the job on an invalid byte sequence.
    @arrow_udf("text string, valid boolean")
    def decode(bodies: pa.Array) -> pa.Array:
        return pa.array(
            map(decode_value, bodies.to_pylist()),
            pa.struct({"text": pa.string(), "valid": pa.bool_()}),
        )

    return decode(body)


def string_or_null_literal(value: Column) -> Column:
    """Cast a value to string, replacing null with the literal ``"null"``."""
    return coalesce(value.cast("string"), lit("null"))


def format_envelope(body: Column, template: str = ENVELOPE_FORMAT) -> Column:
    """Format the current row's envelope and text body as a printable line."""
    fields = ["topic", unix_millis("ts"), "partition_id", "msg_offset"]
    return format_string(template, *fields, string_or_null_literal(body))


def token_map(line: Column, clock_ms: int) -> Column:
    """Map each distinct comma-separated token to that token suffixed with ``clock_ms``.

    Trailing empty tokens are dropped, but an empty line yields one empty token.
    """
    trimmed = rtrim(line, lit(","))
    only_commas = (trimmed == "") & (line != "")
    tokens = when(only_commas, array()).otherwise(array_distinct(split(trimmed, ",")))
    suffix = lit(str(clock_ms))
    return map_from_entries(
        transform(tokens, lambda token: struct(token, concat(token, suffix)))
    )
