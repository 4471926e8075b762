"""Jobs for the fulfilment system's JSON change data capture (CDC) log."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from ordertide.operators import decode, table_changes
from ordertide.sinks.tables import SavedTable
from ordertide.sources.stored import Tables
from ordertide.streaming.counters import TableCounter
from ordertide.workspace import resolve_output_dir, stage

logger = logging.getLogger(__name__)


def decode_text_envelopes(
    spark: SparkSession, tables_dir: str, charset: str = "UTF-8"
) -> DataFrame:
    """Decode binary envelopes to text and flag invalid encodings."""
    envelopes = decode.text_envelope(
        Tables(spark, tables_dir).read("table_log"), charset
    )
    return envelopes.withColumnRenamed("valid", "valid_utf8")


def table_daily_count(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run a streaming count of change messages per local day and source table."""
    job = TableCounter(spark, resolve_output_dir(spark, out_dir), report=logger.info)
    return job.drain(Tables(spark, tables_dir).stream("table_log"))


def monthly_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return daily counts per table within the retention window of one calendar month."""
    return table_changes.monthly_retention(_daily_counts(spark, tables_dir))


def month_over_month_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare each table's daily count with the same day of the previous month."""
    return table_changes.month_over_month(_daily_counts(spark, tables_dir))


def json_member_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report schema drift: each table's JSON fields, their types and when they were seen."""
    return table_changes.member_drift(Tables(spark, tables_dir).read("table_log"))


def approx_distinct_trades(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save cardinality sketches per table and day, and estimate distinct trade counts."""
    sketches = table_changes.build_trade_sketches(
        Tables(spark, tables_dir).read("table_log")
    )
    return table_changes.estimate_distinct_trades(
        SavedTable(spark, resolve_output_dir(spark, out_dir)).save(sketches)
    )


def _daily_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Materialize daily counts per table so the log is parsed once, as both reports read them twice."""
    validated_changes = table_changes.validate_table_changes(
        Tables(spark, tables_dir).read("table_log")
    )
    return stage(table_changes.table_day_counts(validated_changes))
