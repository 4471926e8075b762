"""Decode raw messages into envelopes, typed CDC records, JSON members and search documents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from ordertide.functions import cdc
from ordertide.functions.json import extract_json_members, extract_nested_members
from ordertide.functions.keys import MESSAGE_KEY_COLUMNS
from ordertide.functions.protobuf import decode_protobuf
from ordertide.functions.text import (
    DECODED_ENVELOPE_FORMAT,
    ENVELOPE_FORMAT,
    decode_text,
    format_envelope,
    string_or_null_literal,
    token_map,
)

# Fields that appear in both a message's key and its record.
KEY_RECORD_FIELDS = ["source", "trail_seq", "trail_rba", "csn", "operation_time"]


def binary_envelope(log_df: DataFrame) -> DataFrame:
    """Return each message's position, epoch milliseconds and raw body. The message key is dropped."""
    return log_df.selectExpr(
        *MESSAGE_KEY_COLUMNS, "unix_millis(ts) AS ts_ms", "binary(msg) AS msg"
    )


def text_envelope(log_df: DataFrame, charset: str = "UTF-8") -> DataFrame:
    """Return each message's position, epoch milliseconds, body text, and whether it decoded without errors."""
    decoded_df = binary_envelope(log_df).withColumn(
        "decoded", decode_text(col("msg"), charset)
    )
    return decoded_df.selectExpr(
        *MESSAGE_KEY_COLUMNS, "ts_ms", "decoded.text AS msg_text", "decoded.valid"
    )


def format_message_lines(
    log_df: DataFrame, include_envelope: bool = True, charset: str | None = None
) -> DataFrame:
    """Return each message's position and a printable ``line`` with its envelope or only its body.

    Binary bodies are decoded with ``charset`` if given, and hex-encoded otherwise.
    """
    body, template = col("msg"), ENVELOPE_FORMAT
    if has_binary_body(log_df):
        body, template = (
            (decode_text(body, charset)["text"], DECODED_ENVELOPE_FORMAT)
            if charset
            else (F.hex(body), template)
        )
    line = (
        format_envelope(body, template)
        if include_envelope
        else string_or_null_literal(body)
    )
    return log_df.select(*MESSAGE_KEY_COLUMNS, line.alias("line"))


def build_token_documents(lines_df: DataFrame, timestamp_ms: int) -> DataFrame:
    """Replace each comma-separated ``line`` with its search ``doc``. Null lines are dropped."""
    documents_df = lines_df.where("line IS NOT NULL").withColumn(
        "doc", token_map(col("line"), timestamp_ms)
    )
    return documents_df.drop("line")


def with_decoded_record(
    log_df: DataFrame, fields: Sequence[str] | None = None
) -> DataFrame:
    """Add the struct ``record`` with the selected fields; it is null where ``msg`` is undecodable."""
    return log_df.withColumn("record", decode_protobuf("msg", cdc.RECORD_TYPE, fields))


def decode_flat_records(
    log_df: DataFrame, envelope_columns: Sequence[str], fields: Sequence[str]
) -> DataFrame:
    """Flatten messages into the selected envelope columns and record fields, dropping undecodable messages."""
    decoded_df = with_decoded_record(log_df.select(*envelope_columns, "msg"), fields)
    return decoded_df.where("record IS NOT NULL").selectExpr(
        *envelope_columns, "record.*"
    )


def decode_cdc_records(
    log_df: DataFrame, fields: Sequence[str] | None = None
) -> DataFrame:
    """Decode messages into typed CDC records. Undecodable messages are kept, with null fields."""
    return with_decoded_record(log_df, fields).selectExpr(
        *MESSAGE_KEY_COLUMNS, "record IS NOT NULL AS decoded", "record.*"
    )


def decode_cdc_keys(log_df: DataFrame) -> DataFrame:
    """Decode the source-log position in each message key and flag whether it matches the record."""
    decoded_df = log_df.where("msg_key IS NOT NULL").select(
        *MESSAGE_KEY_COLUMNS,
        decode_protobuf("msg_key", cdc.KEY_TYPE).alias("key"),
        decode_protobuf("msg", cdc.RECORD_TYPE, KEY_RECORD_FIELDS).alias("record"),
    )
    matches_record = " AND ".join(
        f"key.{name} = record.{name}" for name in KEY_RECORD_FIELDS
    )
    return decoded_df.selectExpr(
        *MESSAGE_KEY_COLUMNS,
        "key IS NOT NULL AS decoded",
        "key.*",
        f"{matches_record} AS matches_record",
    )


def decode_checkpoints(log_df: DataFrame) -> DataFrame:
    """Decode the source-log position in each checkpoint written by the capture processes."""
    checkpoints_df = log_df.withColumn(
        "mark", decode_protobuf("msg", cdc.CHECKPOINT_TYPE)
    )
    return checkpoints_df.selectExpr(
        *MESSAGE_KEY_COLUMNS, "ts", "mark IS NOT NULL AS decoded", "mark.*"
    )


def parse_json_fields(
    log_df: DataFrame,
    fields: Sequence[str],
    nested: Sequence[str] = (),
    decimal_fields: Sequence[str] = (),
) -> DataFrame:
    """Add ``msg_text`` and a ``body`` struct of its JSON fields; ``body`` is null where ``msg`` is malformed."""
    text = decode_text(col("msg"))["text"] if has_binary_body(log_df) else col("msg")
    members_sql = extract_json_members("msg_text", fields, nested, decimal_fields)
    return with_column_evaluated_once(
        log_df.withColumn("msg_text", text), "body", members_sql
    )


def unwrap_payload(
    parsed_df: DataFrame,
    payload_field: str,
    fields: Sequence[str],
    decimal_fields: Sequence[str] = (),
    only_if: str = "true",
) -> DataFrame:
    """Add the struct ``inner_row``, parsed from the nested or JSON-encoded object in ``payload_field``.

    It is null if there is no such object, or if the row fails the SQL condition ``only_if``.
    """
    members_sql = extract_nested_members(
        "msg_text", payload_field, f"body.`{payload_field}`", fields, decimal_fields
    )
    return with_column_evaluated_once(
        parsed_df, "inner_row", f"if({only_if}, {members_sql}, NULL)"
    )


def with_column_evaluated_once(df: DataFrame, name: str, sql: str) -> DataFrame:
    """Add an expensive column so that downstream filters reuse its value instead of re-evaluating it."""
    return df.selectExpr("*", f"explode(array({sql})) AS {name}")


def has_binary_body(log_df: DataFrame) -> bool:
    """Return whether the ``msg`` column has binary type."""
    return dict(log_df.dtypes)["msg"] == "binary"
