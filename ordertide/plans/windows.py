"""Windowed counts under different late-data and idle-state expiry policies."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from ordertide.operators import lateness
from ordertide.sources.stored import Tables
from ordertide.streaming.watermarked import (
    ClosedWindowCounter,
    ClosedWindowTotals,
    ZeroDelayWatermarkCounter,
)
from ordertide.streaming.windows import IdleExpiryTotals, OnTimeCounter
from ordertide.workspace import resolve_output_dir

logger = logging.getLogger(__name__)

CANDIDATE_DELAYS_S = (0, 120, 3_600, 86_400)


def closed_window_counts(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream two-minute counts per partition, emitting each once when the five-day watermark passes it."""
    job = ClosedWindowCounter(spark, resolve_output_dir(spark, out_dir))
    window_counts = job.drain(Tables(spark, tables_dir).stream("change_log"))
    logger.info("%d rows were dropped as late", job.dropped_rows())
    return window_counts


def stream_running_total(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream each partition's running total over closed windows, for consumers that need final results."""
    job = ClosedWindowTotals(spark, resolve_output_dir(spark, out_dir))
    return job.drain(Tables(spark, tables_dir).stream("change_log"))


def on_time_window_counts(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream window counts, dropping late messages under a zero-delay watermark per partition."""
    job = OnTimeCounter(spark, resolve_output_dir(spark, out_dir))
    return job.drain(Tables(spark, tables_dir).stream("change_log"))


def live_watermark_counts(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream the window, hourly, daily and lifetime counts under a zero-delay watermark."""
    job = ZeroDelayWatermarkCounter(spark, resolve_output_dir(spark, out_dir))
    return job.drain(Tables(spark, tables_dir).stream("change_log"))


def late_message_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the messages each topic would drop under each candidate watermark delay, to help choose one."""
    return lateness.late_message_report(
        Tables(spark, tables_dir).read("change_log"), CANDIDATE_DELAYS_S
    )


def idle_expiry_totals(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream each partition's total, resetting it after seven days of inactivity."""
    job = IdleExpiryTotals(spark, resolve_output_dir(spark, out_dir))
    return job.drain(Tables(spark, tables_dir).stream("change_log"))
