"""Order feed jobs: extracts, the typed order table and reconciliation."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from ordertide.functions.json import extract_json_members
from ordertide.functions.json_text import member_count
from ordertide.functions.keys import MESSAGE_KEY_COLUMNS
from ordertide.functions.time import local_day
from ordertide.operators import changes, orders, reconcile, relations
from ordertide.operators.keyed import aggregate
from ordertide.operators.orders import ACTION_FEED, STANDARD_FEED
from ordertide.operators.screening import filter_valid_messages
from ordertide.sinks.quarantine import save_rejects
from ordertide.sinks.tables import SavedTable, deduplicate_by_partition
from ordertide.sources.stored import Tables
from ordertide.streaming.extracts import ActionExtract, SegmentExtract, SegmentRouter
from ordertide.streaming.orders import (
    OrderDeduplicator,
    OrderLinkMatcher,
    union_orders_and_links,
)
from ordertide.workspace import resolve_output_dir, stage

RECONCILED_DAY = "2020-02-10"
RECONCILED_PROVINCE = "11"
_PAYLOAD_TRADE_ID = (
    f"{extract_json_members('payload', ['TRADE_ID'])}.TRADE_ID AS trade_id"
)


def extract_action_rows(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Republish one day's order inserts from the action feed, and return the published messages."""
    job = ActionExtract(spark, resolve_output_dir(spark, out_dir), day=RECONCILED_DAY)
    return _with_payload_summary(
        job.drain(Tables(spark, tables_dir).stream("action_log"))
    )


def extract_order_segment(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Republish new orders for one province, day and segment, and return the published messages."""
    job = SegmentExtract(
        spark,
        resolve_output_dir(spark, out_dir),
        province=RECONCILED_PROVINCE,
        day=RECONCILED_DAY,
    )
    return _with_payload_summary(
        job.drain(Tables(spark, tables_dir).stream("standard_log"))
    )


def route_order_segments(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Route new orders to one topic per province and day, and count messages and trades per topic."""
    job = SegmentRouter(spark, resolve_output_dir(spark, out_dir))
    published = job.drain(Tables(spark, tables_dir).stream("standard_log"))
    trades = published.selectExpr("out_topic", _PAYLOAD_TRADE_ID)
    return aggregate(
        trades, ["out_topic"], msg_cnt="count(*)", trade_cnt="count(DISTINCT trade_id)"
    )


def dedupe_order_stream(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate the standard feed stream to one new-order row per trade."""
    job = OrderDeduplicator(spark, resolve_output_dir(spark, out_dir))
    return job.drain(Tables(spark, tables_dir).stream("standard_log"))


def match_orders_to_relations(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Join the order and relation streams on trade ID within a time interval."""
    tables = Tables(spark, tables_dir)
    combined_stream = union_orders_and_links(
        tables.stream("standard_log"), tables.stream("relation_log")
    )
    return OrderLinkMatcher(spark, resolve_output_dir(spark, out_dir)).drain(
        combined_stream
    )


def typed_order_table(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write both feeds to one typed table partitioned by order day, and quarantine messages without an order."""
    tables = Tables(spark, tables_dir)
    output_path = resolve_output_dir(spark, out_dir)
    feeds = (
        orders.parse_typed_orders(tables.read(feed.log_name), feed)
        for feed in (ACTION_FEED, STANDARD_FEED)
    )
    validated = stage(reduce(DataFrame.unionByName, feeds))
    save_rejects(
        validated.where("reason IS NOT NULL").drop("op_code", "typed"),
        f"{output_path}/quarantine",
    )

    typed_orders = filter_valid_messages(validated).select(
        "log_name", *MESSAGE_KEY_COLUMNS, "ts", "op_code", "typed.*"
    )
    orders_with_day = typed_orders.withColumn("order_day", local_day("order_time"))
    deduplicated = deduplicate_by_partition(
        orders_with_day, ["order_day"], ["log_name", *MESSAGE_KEY_COLUMNS]
    )
    return (
        SavedTable(spark, f"{output_path}/orders")
        .save(deduplicated, ["order_day"])
        .drop("order_day")
    )


def segment_order_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build a cube of new-order counts and fees by order day, province, trade type and network type."""
    log = Tables(spark, tables_dir).read("standard_log")
    return orders.segment_cube(
        orders.extract_order_inserts(
            log, STANDARD_FEED, [*orders.SEGMENT_MEMBERS, "FEE"]
        )
    )


def enrich_orders_with_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Join new orders to their current links to identify unlinked orders and province mismatches."""
    tables = Tables(spark, tables_dir)
    inserts = orders.extract_order_inserts(
        tables.read("standard_log"), STANDARD_FEED, ["PROVINCE_CODE"]
    )
    links = relations.current_links(relations.valid_links(tables.read("relation_log")))
    return reconcile.enrich_with_links(inserts, links)


def reconcile_order_feeds(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Reconcile the two feeds by trade, and save mismatched trades with their feed rows."""
    tables = Tables(spark, tables_dir)
    feeds = tables.read("action_log"), tables.read("standard_log")
    comparison = stage(reconcile.compare_feeds(*feeds))
    exceptions_table = SavedTable(
        spark, f"{resolve_output_dir(spark, out_dir)}/exceptions"
    )
    exceptions_table.save(reconcile.feed_exceptions(comparison, *feeds))
    return comparison.drop("action_first", "standard_first")


def reconcile_daily_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare daily control totals of new trades between the source databases and each feed."""
    tables = Tables(spark, tables_dir)
    trades = changes.extract_trade_inserts(tables.read("change_log"))
    return reconcile.daily_control_totals(
        trades, tables.read("action_log"), tables.read("standard_log")
    )


def _with_payload_summary(published: DataFrame) -> DataFrame:
    return published.selectExpr(
        "out_topic",
        "partition_id",
        "msg_offset",
        _PAYLOAD_TRADE_ID,
        f"{member_count('payload')} AS member_cnt",
        "payload",
    )
