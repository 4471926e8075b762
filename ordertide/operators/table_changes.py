"""Daily counts, distinct trades and schema drift for the fulfilment system's JSON table changes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode, expr, lit

from ordertide.functions.json_text import (
    is_plain_object,
    member_types,
    extract_raw_value,
)
from ordertide.functions.time import LOCAL_ZONE, local_date, subtract_month
from ordertide.operators.decode import parse_json_fields, unwrap_payload
from ordertide.operators.keyed import aggregate
from ordertide.operators.screening import validate_messages, filter_valid_messages

_TABLE_NAME = "coalesce(body.TABLE_NAME, 'null') AS table_name"
# 2^14 HyperLogLog registers: at most 16 kB per sketch, with a standard error of 0.8%.
_SKETCH_BITS = 14


def validate_table_changes(log_df: DataFrame) -> DataFrame:
    """Flag malformed messages as rejected and add ``table_name``, defaulting to the string ``null``."""
    parsed_df = parse_json_fields(log_df, ["TABLE_NAME"]).selectExpr("*", _TABLE_NAME)
    return validate_messages(parsed_df, {"malformed": "body IS NULL"})


def table_day_counts(validated_df: DataFrame, timezone: str = LOCAL_ZONE) -> DataFrame:
    """Count valid messages per day and table, returning ``(day, table_name, msg_cnt)``."""
    group_keys = [local_date("ts", timezone).alias("date"), "table_name"]
    counts_df = aggregate(
        filter_valid_messages(validated_df), group_keys, msg_cnt="count(*)"
    )
    return counts_df.selectExpr("string(date) AS day", "table_name", "msg_cnt")


def monthly_retention(counts_df: DataFrame) -> DataFrame:
    """Keep the daily counts within one calendar month of the latest day in ``counts_df``."""
    cutoff = counts_df.agg(subtract_month(F.max("day"))).scalar()
    return counts_df.withColumn("cutoff_day", cutoff).where("day > cutoff_day")


def month_over_month(counts_df: DataFrame) -> DataFrame:
    """Compare each daily count with the count for the same day one calendar month earlier."""
    prior_df = counts_df.selectExpr(
        "table_name", "day AS prior_day", "msg_cnt AS prior_cnt"
    )
    current_df = counts_df.withColumn("prior_day", subtract_month("day"))
    return current_df.join(prior_df, ["table_name", "prior_day"], "left").selectExpr(
        "table_name",
        "day",
        "msg_cnt",
        "prior_day",
        "coalesce(prior_cnt, 0) AS prior_cnt",
        "try_divide(msg_cnt, prior_cnt) AS ratio",
    )


def member_drift(log_df: DataFrame, timezone: str = LOCAL_ZONE) -> DataFrame:
    """Report ``ROW_DATA`` schema drift: message count and date range per table, field and JSON type."""
    # The first parse turns a number that overflows a double into a string, so fall back to the raw JSON.
    raw_json_sql = extract_raw_value("msg_text", "ROW_DATA")
    row_data_sql = (
        f"if(contains(body.ROW_DATA, 'Infinity'), {raw_json_sql}, body.ROW_DATA)"
    )
    fields_df = _with_row_data(log_df, timezone).selectExpr(
        "table_name", "date", f"inline({member_types(row_data_sql)})"
    )
    return aggregate(
        fields_df,
        ["table_name", "member_name", "json_type"],
        msg_cnt="count(*)",
        first_day="string(min(date))",
        last_day="string(max(date))",
    )


def rows_with_trade(log_df: DataFrame, timezone: str = LOCAL_ZONE) -> DataFrame:
    """Return the messages whose row data has a trade ID, exposed as ``inner_row.TRADE_ID``."""
    unwrapped_df = unwrap_payload(
        _with_row_data(log_df, timezone), "ROW_DATA", ["TRADE_ID"]
    )
    return unwrapped_df.where("inner_row.TRADE_ID IS NOT NULL")


def build_trade_sketches(log_df: DataFrame, timezone: str = LOCAL_ZONE) -> DataFrame:
    """Compute the row count and a HyperLogLog ``sketch`` of trade IDs per table and day."""
    sketches_df = aggregate(
        rows_with_trade(log_df, timezone),
        ["date", "table_name"],
        row_cnt="count(*)",
        sketch=f"hll_sketch_agg(xxhash64(inner_row.TRADE_ID), {_SKETCH_BITS})",
    )
    return sketches_df.selectExpr(
        "table_name", "string(date) AS day", "row_cnt", "sketch"
    )


def estimate_distinct_trades(sketches_df: DataFrame) -> DataFrame:
    """Estimate distinct trades per table and day, plus a rollup across days with ``day`` set to ``all``."""
    exploded_df = sketches_df.withColumn("day", explode(array("day", lit("all"))))
    return aggregate(
        exploded_df,
        ["table_name", "day"],
        row_cnt="sum(row_cnt)",
        approx_trades="hll_sketch_estimate(hll_union_agg(sketch))",
    )


def _with_row_data(log_df: DataFrame, timezone: str) -> DataFrame:
    """Return the well-formed messages whose ``ROW_DATA`` is a JSON object."""
    parsed_df = parse_json_fields(log_df, ["TABLE_NAME"], nested=["ROW_DATA"])
    filtered_df = parsed_df.where(
        is_plain_object("msg_text", "ROW_DATA", "body.ROW_DATA")
    )
    return filtered_df.select(
        "*", expr(_TABLE_NAME), local_date("ts", timezone).alias("date")
    )
