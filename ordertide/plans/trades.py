"""Cross-system trade jobs: message tracing, feed latency, state reconciliation and search indexing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from ordertide.operators import relations, trades
from ordertide.session import collecting_by_sort
from ordertide.sinks.search import write_documents
from ordertide.sinks.tables import SavedTable
from ordertide.sources.stored import LOG_SCHEMAS, Tables
from ordertide.workspace import resolve_output_dir, stage

_SOURCE_AND_FEEDS = ["change_log", "action_log", "standard_log"]


def trace_trade_messages(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write an index of each trade's messages across the logs, sorted by trade."""
    tables = Tables(spark, tables_dir)
    traces = trades.trace_messages(
        {name: tables.read(name) for name in LOG_SCHEMAS if name != "checkpoint_log"}
    )
    return SavedTable(spark, resolve_output_dir(spark, out_dir)).save(
        traces.orderBy("trade_id", "step_no")
    )


def order_feed_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute latency from a trade's source insert to its first feed message, per day and feed."""
    return trades.feed_latency(*map(Tables(spark, tables_dir).read, _SOURCE_AND_FEEDS))


def reconcile_trade_states(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare each trade's current status and fee at the source with its latest message in each feed."""
    return trades.compare_states(
        *map(Tables(spark, tables_dir).read, _SOURCE_AND_FEEDS)
    )


def index_trade_documents(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    index: str = "trades",
) -> DataFrame:
    """Build a search document for each current trade with its details and links, and write bulk-load files."""
    tables = Tables(spark, tables_dir)
    links = relations.current_links(relations.valid_links(tables.read("relation_log")))
    with collecting_by_sort(spark):
        documents = stage(
            trades.build_search_documents(
                tables.read("change_log"), tables.read("source_columns"), links
            )
        )
    write_documents(
        documents.select(struct("*").alias("doc")),
        index,
        f"{resolve_output_dir(spark, out_dir)}/bulk",
    )
    return documents
