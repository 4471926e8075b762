"""Parsing, validation, extraction and cube aggregation for the two JSON order feeds.

Each message wraps an *order row*, either as a nested JSON object or as a JSON-encoded string.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    grouping_id,
    lit,
    regexp_substr,
    struct,
    translate,
)

from ordertide.functions.json_text import extract_raw_object
from ordertide.functions.keys import LOG_ORDER
from ordertide.functions.time import LOCAL_ZONE, parse_date_prefix, parse_local_time
from ordertide.operators.decode import parse_json_fields, unwrap_payload
from ordertide.operators.keyed import aggregate, first_per_key
from ordertide.operators.screening import validate_messages, drop_valid_bodies

SEGMENT_MEMBERS = ["ORDER_TIME", "PROVINCE_CODE", "TRADE_TYPE_CODE", "NET_TYPE_CODE"]
ORDER_MEMBERS = ["TRADE_ID", *SEGMENT_MEMBERS, "STATUS", "FEE"]
_AMOUNT = r"\A-?[0-9]{1,18}(\.[0-9]{1,2})?\z"


@dataclass(frozen=True)
class Feed:
    """Envelope format of an order feed: its field names and operation codes."""

    log_name: str
    code_member: str
    insert_code: str
    update_code: str
    delete_code: str
    row_member: str
    always_has_row: bool

    def order_row(self, drop_nulls: bool = False) -> str:
        """Return a SQL expression that extracts the raw order row JSON from an unwrapped message."""
        return extract_raw_object(
            "msg_text", self.row_member, f"body.{self.row_member}", drop_nulls
        )


ACTION_FEED = Feed(
    "action_log", "ACTION", "0", "1", "2", "TABLE_DATA", always_has_row=True
)
STANDARD_FEED = Feed(
    "standard_log", "OPERATION_TYPE__", "I", "U", "D", "DATA__", always_has_row=False
)


def unwrap_orders(
    log_df: DataFrame, feed: Feed, fields: Sequence[str], inserts_only: bool = False
) -> DataFrame:
    """Add ``op_code``, ``is_insert`` and ``inner_row``, a struct of the requested order fields."""
    decimal_fields = ["FEE"] if "FEE" in fields else []
    parsed_df = parse_json_fields(
        log_df, [feed.code_member], [feed.row_member], decimal_fields
    ).selectExpr(
        "*",
        f"body.{feed.code_member} AS op_code",
        f"body.{feed.code_member} <=> '{feed.insert_code}' AS is_insert",
    )
    unwrap_condition = "is_insert" if inserts_only else "true"
    return unwrap_payload(
        parsed_df, feed.row_member, fields, decimal_fields, only_if=unwrap_condition
    )


def validate_orders(
    log_df: DataFrame,
    feed: Feed,
    fields: Sequence[str] = ("ORDER_TIME",),
    need_time: bool = False,
) -> DataFrame:
    """Flag messages that are malformed or lack a required order row as rejected.

    If ``need_time`` is set, also flag inserts without ``ORDER_TIME``.
    """
    orders_df = unwrap_orders(
        log_df, feed, fields, inserts_only=not feed.always_has_row
    )
    requires_row = "true" if feed.always_has_row else "is_insert"
    reject_rules = {
        "malformed": "body IS NULL",
        "no_order_row": f"{requires_row} AND inner_row IS NULL",
    }
    missing_time_sql = (
        "if(is_insert AND inner_row.ORDER_TIME IS NULL, 'ORDER_TIME', NULL)"
    )
    return validate_messages(
        orders_df, reject_rules, missing_time_sql if need_time else "NULL"
    )


def extract_order_inserts(
    log_df: DataFrame,
    feed: Feed,
    fields: Sequence[str] = (),
    more_columns: Sequence[str] = (),
) -> DataFrame:
    """Return the log position, ``trade_id`` and requested fields of inserts that have a trade ID.

    Field names are lowercased in the output.
    """
    fields = ["TRADE_ID", *fields]
    orders_df = unwrap_orders(log_df, feed, fields, inserts_only=True)
    field_exprs = [f"inner_row.{field} AS {field.lower()}" for field in fields]
    return orders_df.where("inner_row.TRADE_ID IS NOT NULL").selectExpr(
        *LOG_ORDER, *field_exprs, *more_columns
    )


def first_inserts(inserts_df: DataFrame, **aggregations: str) -> DataFrame:
    """Deduplicate inserts by ``trade_id``, keeping the first in log order."""
    return first_per_key(inserts_df, ["trade_id"], LOG_ORDER, **aggregations)


def parse_amount(column: Column | str) -> Column:
    """Parse a string with up to 18 integer and 2 fractional digits as a decimal, or return null."""
    return regexp_substr(column, lit(_AMOUNT)).cast("decimal(20,2)")


def parse_typed_orders(
    log_df: DataFrame, feed: Feed, timezone: str = LOCAL_ZONE
) -> DataFrame:
    """Validate the log and parse each order row into the ``typed`` struct.

    Messages without an order row are rejected. A field that fails type conversion becomes null
    and never causes its row to be rejected.
    """
    orders_df = unwrap_orders(log_df, feed, ORDER_MEMBERS)
    validated_df = validate_messages(
        orders_df, {"malformed": "body IS NULL", "no_order_row": "inner_row IS NULL"}
    )
    columns = {name: col(f"inner_row.{name}") for name in ORDER_MEMBERS}
    columns["ORDER_TIME"] = parse_local_time("inner_row.ORDER_TIME", timezone)
    columns["FEE"] = parse_amount("inner_row.FEE")
    typed_struct = struct(
        *(column.alias(name.lower()) for name, column in columns.items())
    )
    typed_df = validated_df.withColumns(
        {"log_name": lit(feed.log_name), "typed": typed_struct}
    )
    return drop_valid_bodies(typed_df, "log_name", "op_code", "typed")


def is_new_order_of(trade_types: Sequence[str], net_types: Sequence[str]) -> Column:
    """Return a predicate matching unwrapped inserts with one of the given trade and network types."""
    matches_trade_type = col("inner_row.TRADE_TYPE_CODE").isin(list(trade_types))
    matches_net_type = col("inner_row.NET_TYPE_CODE").isin(list(net_types))
    return col("is_insert") & matches_trade_type & matches_net_type


def is_ordered_on(day: str) -> Column:
    """Return a predicate matching unwrapped orders whose ``ORDER_TIME`` contains ``day``.

    This is a substring match, so ``2020-02`` selects a whole month.
    """
    return col("inner_row.ORDER_TIME").contains(day)


def segment_topic() -> Column:
    """Return an unwrapped order's topic: ``segment_<province>_<yyyyMMdd>``, else ``segment_unrouted``."""
    province = regexp_substr("inner_row.PROVINCE_CODE", lit(r"\A[0-9]{2}\z"))
    day = translate(parse_date_prefix("inner_row.ORDER_TIME").cast("string"), "-", "")
    topic_suffix = coalesce(concat(province, lit("_"), day), lit("unrouted"))
    return concat(lit("segment_"), topic_suffix)


def segment_cube(inserts_df: DataFrame) -> DataFrame:
    """Build a cube of order counts and fee totals by day, province, trade type and network type."""
    dimensions = ["order_day", "province_code", "trade_type_code", "net_type_code"]
    orders_df = first_inserts(inserts_df).withColumns(
        {
            "order_day": parse_date_prefix("order_time").cast("string"),
            "fee": parse_amount("fee"),
        }
    )
    # Pre-aggregate, because the cube expands each input row into 16 grouping sets.
    preaggregated_df = aggregate(
        orders_df, dimensions, order_cnt="count(*)", fee_sum="sum(fee)"
    )
    cube_df = preaggregated_df.cube(*dimensions).agg(
        grouping_id().cast("int").alias("rolled_up"),
        F.sum("order_cnt").alias("order_cnt"),
        F.sum("fee_sum").alias("fee_sum"),
    )
    return cube_df.select("rolled_up", *dimensions, "order_cnt", "fee_sum")
