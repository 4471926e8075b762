"""Schemas for binary CDC messages, and expressions over their before and after column images."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import when

# Schemas for the three CDC message types, with fields in protobuf field-number order.
UINT32 = pa.int64()
COLUMN_TYPE = pa.struct(
    {
        "index": pa.int32(),
        "name": pa.string(),
        "old_have": pa.bool_(),
        "new_have": pa.bool_(),
        "old_null": pa.bool_(),
        "new_null": pa.bool_(),
        "old_value": pa.binary(),
        "new_value": pa.binary(),
    }
)
RECORD_TYPE = pa.struct(
    {
        "version": pa.int32(),
        "extract_type": pa.int32(),
        "source": pa.string(),
        "source_type": pa.int32(),
        "csn": pa.string(),
        "xid": pa.string(),
        "begin_trans_trail_seq": UINT32,
        "begin_trans_trail_rba": pa.int32(),
        "trail_seq": UINT32,
        "trail_rba": pa.int32(),
        "trans_seq": pa.int32(),
        "trans_flag": pa.int32(),
        "operation_type": pa.int32(),
        "operation_time": pa.string(),
        "table_name": pa.string(),
        "key_columns": pa.list_(COLUMN_TYPE),
        "value_columns": pa.list_(COLUMN_TYPE),
    }
)
KEY_TYPE = pa.struct(
    {
        "value_format": pa.int32(),
        "source": pa.string(),
        "version": pa.int32(),
        "trail_seq": UINT32,
        "trail_rba": pa.int32(),
        "csn": pa.string(),
        "operation_time": pa.string(),
    }
)
CHECKPOINT_TYPE = pa.struct(
    {
        "extract_type": pa.int32(),
        "source": pa.string(),
        "begin_trans_trail_seq": UINT32,
        "begin_trans_trail_rba": pa.int32(),
        "checkpoint_time": pa.string(),
    }
)

# Values of operation_type.
DELETE, INSERT, UPDATE = 3, 5, 10
# Values of trans_flag: a change's position within its transaction.
BEGINS, CONTINUES, ENDS, STANDS_ALONE = 0, 1, 2, 3


def op_type_label(operation_type: Column) -> Column:
    """Return ``I`` for an insert and ``O`` for any other operation."""
    return when(operation_type == INSERT, "I").otherwise("O")


def column_image_sql(column: str, side: str) -> str:
    """Build SQL for a column's ``old`` or ``new`` image as a string; null if the image is null or absent."""
    decoded = f"make_valid_utf8(string({column}.{side}_value))"
    return f"if({column}.{side}_have AND NOT {column}.{side}_null, {decoded}, NULL)"


def row_id(key_columns: str) -> str:
    """Build SQL for a source row ID: key values joined by ``|``, preferring the new image over the old."""
    key_image = f"coalesce(if(part.new_have, {column_image_sql('part', 'new')}, {column_image_sql('part', 'old')}), '')"
    return f"array_join(transform({key_columns}, part -> {key_image}), '|')"
