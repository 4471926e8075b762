"""Reconciliation of the order feeds against each other, the source databases and the relations."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode

from ordertide.functions.keys import LOG_ORDER, MESSAGE_KEY_COLUMNS
from ordertide.functions.time import (
    LOCAL_ZONE,
    local_date,
    to_micros,
    shift_timestamp,
    window_end,
)
from ordertide.operators.keyed import aggregate
from ordertide.operators.orders import (
    ACTION_FEED,
    SEGMENT_MEMBERS,
    STANDARD_FEED,
    Feed,
    parse_amount,
    first_inserts,
    extract_order_inserts,
)
from ordertide.operators.skew import (
    lookup_join,
    stage_if_large,
    salted_many_to_many_join,
)

COMPARED_MEMBERS = [*SEGMENT_MEMBERS, "FEE"]


def compare_feeds(action_log_df: DataFrame, standard_log_df: DataFrame) -> DataFrame:
    """Return each trade's match status, insert count per feed and mismatched fields.

    Fields are compared between the first insert in each feed. ``action_first`` and
    ``standard_first`` hold the log positions of those messages.
    """
    action_df = _first_inserts_with_count(action_log_df, ACTION_FEED, "action")
    standard_df = _first_inserts_with_count(standard_log_df, STANDARD_FEED, "standard")
    mismatches_sql = ", ".join(
        f"if(action.{name.lower()} <=> standard.{name.lower()}, NULL, '{name}')"
        for name in COMPARED_MEMBERS
    )
    joined_df = action_df.join(standard_df, "trade_id", "full").selectExpr(
        "*",
        f"if(action IS NULL OR standard IS NULL, NULL, concat_ws(',', {mismatches_sql})) AS differing",
    )
    return joined_df.selectExpr(
        "trade_id",
        """CASE WHEN standard IS NULL THEN 'only_action' WHEN action IS NULL THEN 'only_standard'
                WHEN differing = '' THEN 'matches' ELSE 'differs' END AS status""",
        "differing",
        "coalesce(action_cnt, 0) AS action_cnt",
        "coalesce(standard_cnt, 0) AS standard_cnt",
        "action_first",
        "standard_first",
    )


def feed_exceptions(
    comparison_df: DataFrame, action_log_df: DataFrame, standard_log_df: DataFrame
) -> DataFrame:
    """Return trades that fail reconciliation, with their raw ``action_row`` and ``standard_row``.

    The raw rows are looked up by log position afterwards, so the comparison itself does not
    shuffle message bodies.
    """
    exceptions_df = stage_if_large(comparison_df.where("status != 'matches'"))
    enriched_df = exceptions_df
    for log_df, feed, side in (
        (action_log_df, ACTION_FEED, "action"),
        (standard_log_df, STANDARD_FEED, "standard"),
    ):
        positions_df = exceptions_df.where(f"{side}_cnt > 0").select(f"{side}_first.*")
        messages_df = lookup_join(
            log_df.select(*LOG_ORDER, "msg"), positions_df, MESSAGE_KEY_COLUMNS, "inner"
        )
        inserts_df = extract_order_inserts(
            messages_df, feed, more_columns=[f"{feed.order_row()} AS {side}_row"]
        )
        enriched_df = enriched_df.join(
            inserts_df.select("trade_id", f"{side}_row").distinct(), "trade_id", "left"
        )
    return enriched_df


def daily_control_totals(
    source_trades_df: DataFrame,
    action_log_df: DataFrame,
    standard_log_df: DataFrame,
    timezone: str = LOCAL_ZONE,
) -> DataFrame:
    """Count, per day, the trades in ``source_trades_df`` (``trade_id``, ``ts``) that reached each feed."""
    action_df = extract_order_inserts(action_log_df, ACTION_FEED).selectExpr(
        "trade_id", "true AS in_action"
    )
    standard_df = extract_order_inserts(standard_log_df, STANDARD_FEED).selectExpr(
        "trade_id", "true AS in_standard"
    )
    events_df = source_trades_df.unionByName(action_df, True).unionByName(
        standard_df, True
    )
    trades_df = aggregate(
        events_df,
        ["trade_id"],
        ts="min(ts)",
        in_action="count(in_action) > 0",
        in_standard="count(in_standard) > 0",
    )
    daily_totals_df = aggregate(
        trades_df.where("ts IS NOT NULL"),
        [local_date("ts", timezone).alias("day")],
        source_cnt="count(*)",
        action_cnt="count_if(in_action)",
        standard_cnt="count_if(in_standard)",
        lost_cnt="count_if(NOT (in_action OR in_standard))",
        coverage="count_if(in_action AND in_standard) / count(*)",
    )
    return daily_totals_df.withColumn("day", col("day").cast("string"))


def enrich_with_links(inserts_df: DataFrame, current_links_df: DataFrame) -> DataFrame:
    """Left join each trade's first insert to its current links."""
    orders_df = first_inserts(inserts_df).selectExpr(
        "trade_id", "ts AS order_ts", "province_code"
    )
    links_df = current_links_df.withColumnRenamed("province_code", "link_province")
    return orders_df.join(links_df, "trade_id", "left").selectExpr(
        "trade_id",
        "sys_code",
        "order_ts",
        "province_code",
        "is_outer_order",
        "outer_order_id",
        "province_code = link_province AS same_province",
    )


def join_links_within_interval(
    orders_df: DataFrame, links_df: DataFrame, tolerance: timedelta
) -> DataFrame:
    """Interval join order and link messages of the same trade that are at most ``tolerance`` apart.

    The join key includes a time bucket, so only messages close in time are compared. Salting
    spreads a trade that is skewed within one bucket across many tasks.
    """
    time_buckets = [
        window_end(shift_timestamp("ts", offset), 2 * tolerance)
        for offset in (-tolerance, tolerance)
    ]
    left_df = orders_df.select(
        "trade_id", *LOG_ORDER, explode(array(*time_buckets)).alias("stretch")
    )
    right_df = links_df.withColumn(
        "stretch", window_end("ts", 2 * tolerance)
    ).selectExpr(
        "trade_id",
        "stretch",
        "partition_id AS link_partition",
        "msg_offset AS link_offset",
        "sys_code",
        "ts AS link_ts",
    )
    delay_sql = "unix_micros(link_ts) - unix_micros(ts)"
    joined_df = salted_many_to_many_join(
        left_df, right_df, ["trade_id", "stretch"]
    ).where(f"abs({delay_sql}) <= {to_micros(tolerance)}")
    return joined_df.selectExpr(
        "trade_id",
        *MESSAGE_KEY_COLUMNS,
        "link_partition",
        "link_offset",
        "sys_code",
        f"({delay_sql}) DIV 1000 AS link_delay_ms",
    )


def _first_inserts_with_count(log_df: DataFrame, feed: Feed, side: str) -> DataFrame:
    inserts_df = extract_order_inserts(log_df, feed, COMPARED_MEMBERS).withColumn(
        "fee", parse_amount("fee")
    )
    return first_inserts(inserts_df.distinct(), message_cnt="count(*)").selectExpr(
        "trade_id",
        f"struct({', '.join(name.lower() for name in COMPARED_MEMBERS)}) AS {side}",
        f"message_cnt AS {side}_cnt",
        f"struct({', '.join(MESSAGE_KEY_COLUMNS)}) AS {side}_first",
    )
