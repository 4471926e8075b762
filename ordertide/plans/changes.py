"""Plans that decode the binary CDC log, count new orders and track changes to the source tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from ordertide.functions.keys import MESSAGE_KEY_COLUMNS
from ordertide.operators import changes, decode
from ordertide.sinks.tables import SavedTable
from ordertide.sources.stored import Tables
from ordertide.streaming.changes import HotRowFinder, TableMirror
from ordertide.streaming.counters import InsertCounter, InsertWindowTotals
from ordertide.streaming.extracts import InsertRepublisher
from ordertide.workspace import resolve_output_dir

logger = logging.getLogger(__name__)


def decode_cdc_records(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the change log as a typed table with nested before and after images."""
    records_df = decode.decode_cdc_records(Tables(spark, tables_dir).read("change_log"))
    return SavedTable(spark, resolve_output_dir(spark, out_dir)).save(records_df)


def decode_cdc_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decode the source log position in each message key and validate it against the record."""
    return decode.decode_cdc_keys(Tables(spark, tables_dir).read("change_log"))


def decode_capture_checkpoints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decode the capture processes' checkpoints into a table of source log positions."""
    return decode.decode_checkpoints(Tables(spark, tables_dir).read("checkpoint_log"))


def daily_insert_count(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream the daily count of new orders (inserts on the trade partition)."""
    job = InsertCounter(spark, resolve_output_dir(spark, out_dir), report=logger.info)
    return job.drain(Tables(spark, tables_dir).stream("change_log"))


def ingestion_window_totals(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream each day's running total of new orders in three-minute ingestion-time windows."""
    job = InsertWindowTotals(spark, resolve_output_dir(spark, out_dir))
    return job.drain(Tables(spark, tables_dir).stream("change_log"))


def cdc_operation_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count inserts and other operations per topic, source table and day."""
    return changes.count_operations(Tables(spark, tables_dir).read("change_log"))


def partition_table_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check against the catalog that each partition maps to a single source table."""
    tables = Tables(spark, tables_dir)
    return changes.check_partition_tables(
        tables.read("change_log"), tables.read("partition_catalog")
    )


def approx_capture_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate latency percentiles from source operation to CDC message, per topic and day."""
    return changes.capture_latency_percentiles(
        Tables(spark, tables_dir).read("change_log")
    )


def cdc_resent_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure how much redeliveries and capture restarts inflate the message and insert counts."""
    return changes.count_resent_changes(Tables(spark, tables_dir).read("change_log"))


def cdc_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reassemble source transactions across partitions and check each for completeness."""
    return changes.summarize_transactions(Tables(spark, tables_dir).read("change_log"))


def cdc_column_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build a column-level audit trail of updates, with column names from the source data dictionary."""
    tables = Tables(spark, tables_dir)
    return changes.column_changes(
        tables.read("change_log"), tables.read("source_columns")
    )


def cdc_dictionary_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detect schema drift from the source data dictionary: unknown columns and type mismatches."""
    tables = Tables(spark, tables_dir)
    return changes.check_data_dictionary(
        tables.read("change_log"), tables.read("source_columns")
    )


def trade_status_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild each trade's status history from its CDC records."""
    return changes.status_history(Tables(spark, tables_dir).read("change_log"))


def cdc_before_image_breaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find before-image values that differ from the last known value, a sign of lost changes."""
    return changes.find_before_image_mismatches(
        Tables(spark, tables_dir).read("change_log")
    )


def cdc_current_rows(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream the change log into a mirror of the source tables' current rows."""
    job = TableMirror(spark, resolve_output_dir(spark, out_dir))
    return job.drain(Tables(spark, tables_dir).stream("change_log"))


def hot_source_rows(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream the change log to find source rows that each account for at least 0.1% of its messages."""
    job = HotRowFinder(spark, resolve_output_dir(spark, out_dir))
    return job.drain(Tables(spark, tables_dir).stream("change_log"))


def republish_inserts_as_json(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Republish inserted trade rows as JSON with named columns, and read the output topic."""
    tables = Tables(spark, tables_dir)
    job = InsertRepublisher(
        spark,
        resolve_output_dir(spark, out_dir),
        dictionary=tables.read("source_columns"),
    )
    fields_sql = "from_json(payload, 'DATA__ map<string, string>').DATA__ AS members"
    return job.drain(tables.stream("change_log")).selectExpr(
        *MESSAGE_KEY_COLUMNS, fields_sql, "payload"
    )
