"""End-to-end views of each trade across the source databases, order feeds, links and fulfilment."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, isnotnull, struct, when

from ordertide.functions.arrays import deduplicate_keep_last
from ordertide.functions.cdc import INSERT, row_id
from ordertide.functions.keys import LOG_ORDER, MESSAGE_KEY_COLUMNS
from ordertide.functions.time import LOCAL_ZONE, local_day, parse_local_time
from ordertide.operators import mirror
from ordertide.operators.changes import TRADE_STATUS_INDEX, TRADE_TABLE, column_names
from ordertide.operators.decode import parse_json_fields, decode_flat_records
from ordertide.operators.keyed import aggregate, last_per_key
from ordertide.operators.ordered import (
    group_size,
    build_ordered_groups,
    previous_non_null,
    row_number,
)
from ordertide.operators.orders import (
    ACTION_FEED,
    STANDARD_FEED,
    Feed,
    parse_amount,
    unwrap_orders,
)
from ordertide.operators.skew import lookup_join, repartition_by_keys
from ordertide.operators.table_changes import rows_with_trade

# Prefix of the tables whose row IDs start with a trade ID, and the fee column's index in the trade table.
TRADE_TABLES_PREFIX = "ORD.TRADE_"
TRADE_FEE_INDEX = 6
_PERCENTILES = (50, 95, 99)


def trace_messages(logs: Mapping[str, DataFrame]) -> DataFrame:
    """Number each trade's messages chronologically across the five ``logs``, with the delay between steps."""
    decoded_df = decode_flat_records(
        logs["change_log"], LOG_ORDER, ["table_name", "key_columns"]
    )
    parsed_logs = {
        "change_log": (
            decoded_df.where(col("table_name").startswith(TRADE_TABLES_PREFIX)),
            _trade_id_sql(row_id("key_columns")),
        ),
        "table_log": (rows_with_trade(logs["table_log"]), "inner_row.TRADE_ID"),
        "relation_log": (
            parse_json_fields(logs["relation_log"], ["TRADE_ID"]),
            "body.TRADE_ID",
        ),
        "action_log": (
            unwrap_orders(logs["action_log"], ACTION_FEED, ["TRADE_ID"]),
            "inner_row.TRADE_ID",
        ),
        "standard_log": (
            unwrap_orders(logs["standard_log"], STANDARD_FEED, ["TRADE_ID"]),
            "inner_row.TRADE_ID",
        ),
    }
    message_dfs = (
        df.selectExpr(
            f"{trade_id_sql} AS trade_id", f"'{log_name}' AS log_name", *LOG_ORDER
        )
        for log_name, (df, trade_id_sql) in parsed_logs.items()
    )
    messages_df = (
        reduce(DataFrame.union, message_dfs).where("trade_id != ''").distinct()
    )
    ordered_groups = build_ordered_groups(
        messages_df, ["trade_id"], ["ts", "log_name", *MESSAGE_KEY_COLUMNS]
    )
    return ordered_groups.with_columns(
        step_no=row_number(), earlier=previous_non_null("ts")
    ).rows.selectExpr(
        "trade_id",
        "step_no",
        "log_name",
        *MESSAGE_KEY_COLUMNS,
        "ts",
        "unix_millis(ts) - unix_millis(earlier) AS wait_ms",
    )


def feed_latency(
    change_log_df: DataFrame,
    action_log_df: DataFrame,
    standard_log_df: DataFrame,
    timezone: str = LOCAL_ZONE,
) -> DataFrame:
    """Summarize latency from source insert to first feed message per day and feed, with exact percentiles."""
    decoded_df = decode_flat_records(
        change_log_df,
        ["ts"],
        ["operation_type", "table_name", "key_columns", "operation_time"],
    )
    events_df = decoded_df.where(
        f"table_name = '{TRADE_TABLE}' AND operation_type = {INSERT}"
    ).select(
        expr(row_id("key_columns")).alias("trade_id"),
        coalesce(parse_local_time("operation_time", timezone), "ts").alias("started"),
    )
    for log_df, feed in (
        (action_log_df, ACTION_FEED),
        (standard_log_df, STANDARD_FEED),
    ):
        feed_events_df = unwrap_orders(log_df, feed, ["TRADE_ID"]).selectExpr(
            "inner_row.TRADE_ID", f"ts AS {feed.log_name}"
        )
        events_df = events_df.unionByName(feed_events_df, allowMissingColumns=True)
    trades_df = aggregate(
        events_df,
        ["trade_id"],
        **{name: f"min({name})" for name in events_df.columns[1:]},
    )

    latencies_sql = ", ".join(
        f"'{name}', unix_millis({name}) - unix_millis(started)"
        for name in events_df.columns[2:]
    )
    latencies_df = trades_df.where("started IS NOT NULL").select(
        "trade_id",
        local_day("started", timezone).alias("day"),
        expr(f"stack(2, {latencies_sql}) AS (log_name, latency)"),
    )
    flagged_df = latencies_df.withColumn("reached", isnotnull("latency"))
    ordered_groups = build_ordered_groups(
        flagged_df, ["day", "log_name", "reached"], ["latency", "trade_id"]
    )
    return aggregate(
        ordered_groups.with_columns(place=row_number(), size=group_size()).rows,
        ["day", "log_name"],
        trade_cnt="count(*)",
        reached_cnt="count(latency)",
        mean_ms="avg(latency)",
        **{
            f"p{percentile}_ms": f"min(if(100 * place >= {percentile} * size, latency, NULL))"
            for percentile in _PERCENTILES
        },
        max_ms="max(latency)",
    )


def compare_states(
    change_log_df: DataFrame, action_log_df: DataFrame, standard_log_df: DataFrame
) -> DataFrame:
    """Reconcile each trade's current source status and fee against its latest message in each feed."""
    latest_states_df = mirror.latest_row_states(
        mirror.build_slots_from_log(change_log_df, col("table_name") == TRADE_TABLE)
    )
    source_df = latest_states_df.select(
        "source",
        col("row_id").alias("trade_id"),
        expr(
            f"if(deleted, 'DELETED', column_values[{TRADE_STATUS_INDEX}]) AS source_status"
        ),
        parse_amount(col("column_values")[TRADE_FEE_INDEX]).alias("source_fee"),
    )
    action_df = _latest_feed_states(action_log_df, ACTION_FEED, "action")
    standard_df = _latest_feed_states(standard_log_df, STANDARD_FEED, "standard")
    comparison_exprs = []
    for side in ("action", "standard"):
        same_status = f"{side}.status <=> source_status"
        same_fee = f"{side}.fee <=> source_fee"
        result_sql = f"""CASE WHEN {side} IS NULL THEN 'not_in_feed' WHEN source IS NULL THEN 'not_in_source'
            WHEN NOT ({same_status} OR {same_fee}) THEN 'both_differ' WHEN NOT {same_status} THEN 'status_differs'
            WHEN NOT {same_fee} THEN 'fee_differs' ELSE 'matches' END"""
        comparison_exprs += [
            f"{side}.status AS {side}_status",
            f"{side}.fee AS {side}_fee",
            f"{result_sql} AS {side}_result",
        ]
    feeds_df = aggregate(
        action_df.unionByName(standard_df, allowMissingColumns=True),
        ["trade_id"],
        action="max(action)",
        standard="max(standard)",
    )
    return source_df.join(feeds_df, "trade_id", "full").selectExpr(
        *source_df.columns, *comparison_exprs
    )


def build_search_documents(
    change_log_df: DataFrame, dictionary_df: DataFrame, current_links_df: DataFrame
) -> DataFrame:
    """Denormalize each current trade into one row with its named fields, detail table rows and links."""
    current_rows_df = mirror.current_rows(
        mirror.build_slots_from_log(
            change_log_df, col("table_name").startswith(TRADE_TABLES_PREFIX)
        )
    )
    non_null_entries_sql = (
        "sort_array(filter(map_entries(column_values), c -> c.value IS NOT NULL))"
    )
    named_fields_sql = f"transform({non_null_entries_sql}, c -> struct(coalesce(column_names[c.key], concat('COL_', c.key)) AS name, c.value))"
    records_df = lookup_join(
        current_rows_df, column_names(dictionary_df), ["table_name"]
    ).selectExpr(
        "*",
        f"{_trade_id_sql('row_id')} AS trade_id",
        f"{deduplicate_keep_last(named_fields_sql, 'name')} AS fields",
    )
    is_header = f"table_name = '{TRADE_TABLE}'"
    # Partition by trade_id alone so that the aggregation and the links join reuse one shuffle.
    trades_df = aggregate(
        repartition_by_keys(
            records_df.withColumn(
                "trade_id", expr(f"if({is_header}, row_id, trade_id)")
            ),
            ["trade_id"],
        ),
        ["trade_id", "source"],
        head=f"max(if({is_header}, fields, NULL))",
        details=f"sort_array(collect_list(if({is_header}, NULL, struct(table_name, row_id, fields))))",
    )
    links_df = aggregate(
        current_links_df,
        ["trade_id"],
        links="sort_array(collect_list(struct(sys_code, is_outer_order, outer_order_id)))",
    )
    return (
        trades_df.where("head IS NOT NULL")
        .join(links_df, "trade_id", "left")
        .selectExpr(
            "source",
            "trade_id",
            "map_from_entries(head) AS head",
            "transform(details, d -> struct(d.table_name, d.row_id, map_from_entries(d.fields) AS fields)) AS details",
            "coalesce(links, array()) AS links",
        )
    )


def _trade_id_sql(row_id_sql: str) -> str:
    return f"substring_index({row_id_sql}, '|', 1)"


def _latest_feed_states(log_df: DataFrame, feed: Feed, side: str) -> DataFrame:
    """Return the status and fee of each trade's latest insert, update or delete as the struct ``side``."""
    op_code = col("op_code")
    orders_df = unwrap_orders(log_df, feed, ["TRADE_ID", "STATUS", "FEE"]).where(
        "inner_row.TRADE_ID IS NOT NULL"
    )
    state = struct(
        when(op_code == feed.delete_code, "DELETED")
        .otherwise(col("inner_row.STATUS"))
        .alias("status"),
        when(op_code != feed.delete_code, parse_amount("inner_row.FEE")).alias("fee"),
    )
    changes_df = orders_df.where(
        op_code.isin(feed.insert_code, feed.update_code, feed.delete_code)
    )
    states_df = changes_df.select(
        col("inner_row.TRADE_ID").alias("trade_id"), *LOG_ORDER, state.alias(side)
    )
    return last_per_key(states_df, ["trade_id"], LOG_ORDER).select("trade_id", side)
