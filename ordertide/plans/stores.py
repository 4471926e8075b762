"""Compaction, lookup and bulk-load jobs for the keyed stores and the search index."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ordertide.operators import cells
from ordertide.operators.relations import RELATION_STORE
from ordertide.sinks import cells as cell_sinks
from ordertide.sinks.search import index_lines
from ordertide.sinks.tables import SavedTable
from ordertide.sources.stored import Tables
from ordertide.streaming.stores import CellUpserter
from ordertide.workspace import resolve_output_dir

# The row keys at which the relation store is split into ranges.
SPLIT_POINTS = ("10|", "30|", "50|", "70|", "90|")
TOKEN_CLOCK_MS = 1_581_292_800_000


def latest_cells(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compact the put history to the latest version of each cell, and write it partitioned by store."""
    compacted = cells.get_latest_cells(Tables(spark, tables_dir).read("cell_puts"))
    cells_with_store = compacted.withColumn("store", compacted.store_name)
    return (
        SavedTable(spark, resolve_output_dir(spark, out_dir))
        .save(cells_with_store, ["store"])
        .drop("store")
    )


def lookup_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the current value of each requested cell, or null if it has none."""
    tables = Tables(spark, tables_dir)
    return cells.lookup_cells(tables.read("cell_requests"), tables.read("cell_puts"))


def lookup_cells_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each requested cell's value as of the requested timestamp."""
    tables = Tables(spark, tables_dir)
    return cells.lookup_cells_as_of(
        tables.read("cell_requests"), tables.read("cell_puts")
    )


def upsert_cell_stream(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the stream of puts into the keyed stores, and return their contents as wide rows."""
    job = CellUpserter(spark, resolve_output_dir(spark, out_dir))
    return job.drain(Tables(spark, tables_dir).stream("cell_puts"))


def write_key_ranges(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    split_points: Sequence[str] = SPLIT_POINTS,
) -> DataFrame:
    """Write the relation store as sorted key ranges for bulk loading."""
    visible_cells = cells.get_visible_cells(
        Tables(spark, tables_dir).read("cell_puts"), [RELATION_STORE]
    )
    return cell_sinks.write_key_ranges(
        visible_cells, split_points, resolve_output_dir(spark, out_dir)
    )


def key_range_balance(
    spark: SparkSession, tables_dir: str, split_points: Sequence[str] = SPLIT_POINTS
) -> DataFrame:
    """Report the relation store's key and write distribution across key ranges to identify hotspots."""
    puts = Tables(spark, tables_dir).read("cell_puts")
    return cells.key_range_balance(
        puts.where(puts.store_name == RELATION_STORE), split_points
    )


def balanced_split_points(
    spark: SparkSession, tables_dir: str, ranges: int = 8
) -> DataFrame:
    """Compute split points that divide each keyed store into ranges with equal row key counts."""
    return cells.balanced_split_points(
        Tables(spark, tables_dir).read("cell_puts"), ranges
    )


def index_token_documents(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    index: str = "tokens",
    clock_ms: int = TOKEN_CLOCK_MS,
) -> DataFrame:
    """Convert comma-separated lines to search documents and write them as bulk-load files."""
    lines = Tables(spark, tables_dir).read("token_lines")
    return index_lines(lines, index, clock_ms, resolve_output_dir(spark, out_dir))
