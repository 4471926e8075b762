"""Detect late messages using either per-partition or global event-time watermarks.

A watermark is a running maximum over the whole log, which is too large to sort in one task, so it
is never computed directly. Instead, a window closes at the first position where the watermark
reaches any later window, which needs only one row per window. A message is late if it arrives after
its window has closed.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, desc, explode, expr, inline, lit, struct

from ordertide.functions.keys import MESSAGE_KEY_COLUMNS, PARTITION
from ordertide.functions.time import COUNT_WINDOW, to_micros, window_end
from ordertide.operators.keyed import aggregate
from ordertide.operators.skew import lookup_join, stage_if_large


def on_time_counts(
    log: DataFrame,
    window_duration: timedelta = COUNT_WINDOW,
    previous_counts: DataFrame | None = None,
) -> DataFrame:
    """Return ``kept_cnt`` and ``dropped_cnt`` per partition and window, using per-partition watermarks.

    The result includes each window's ``first_offset``. Pass the result back as ``previous_counts``
    to carry the watermarks into the next batch.
    """
    keys = [*PARTITION, "window_end"]
    messages = log.select(
        *MESSAGE_KEY_COLUMNS, window_end("ts", window_duration).alias("window_end")
    )
    observed_offsets = messages
    if previous_counts is not None:
        observed_offsets = messages.unionByName(
            previous_counts.selectExpr(*keys, "first_offset AS msg_offset")
        )
    offset_ranges = aggregate(
        observed_offsets,
        keys,
        opened_at="min(msg_offset)",
        last_offset="max(msg_offset)",
    )
    windows_with_late_data = _with_closed_at(offset_ranges, PARTITION).where(
        "last_offset > closed_at"
    )
    return aggregate(
        lookup_join(
            messages,
            stage_if_large(windows_with_late_data.select(*keys, "closed_at")),
            keys,
        ),
        keys,
        first_offset="min(msg_offset)",
        kept_cnt="count(*) - count_if(msg_offset > closed_at)",
        dropped_cnt="count_if(msg_offset > closed_at)",
    )


def late_message_report(
    log: DataFrame, delays_s: Sequence[int], window_duration: timedelta = COUNT_WINDOW
) -> DataFrame:
    """Count the rows that a global watermark would drop, per topic and allowed delay.

    The watermark is the maximum ``ts`` received so far across all topics, minus the delay.
    """
    delays_s = sorted({int(delay) for delay in delays_s})
    messages = log.select(
        "topic", "arrived_at", window_end("ts", window_duration).alias("window_end")
    )
    joined = lookup_join(
        messages,
        stage_if_large(_window_close_times_by_delay(log, delays_s, window_duration)),
        ["window_end"],
    )
    late_counts_sql = ", ".join(
        f"struct({delay} AS delay_s, count_if(arrived_at > closed_at[{index}]) AS late_cnt)"
        for index, delay in enumerate(delays_s)
    )
    topic_counts = aggregate(
        joined, ["topic"], row_cnt="count(*)", late=f"array({late_counts_sql})"
    )
    return topic_counts.selectExpr("*", "inline(late)").selectExpr(
        "topic", "delay_s", "row_cnt", "late_cnt", "late_cnt / row_cnt AS late_share"
    )


def _window_close_times_by_delay(
    log: DataFrame, delays_s: Sequence[int], window_duration: timedelta
) -> DataFrame:
    """Return the arrival times at which each window closes, as an array with one entry per delay."""
    # Use the GCD so that no bucket straddles a window boundary after subtracting any of the delays.
    bucket_size = timedelta(
        microseconds=math.gcd(
            to_micros(window_duration), *(1_000_000 * s for s in delays_s)
        )
    )
    buckets = aggregate(
        log, [window_end("ts", bucket_size)], ts="min(ts)", opened_at="min(arrived_at)"
    )
    with_delays = buckets.withColumn("delay_s", explode(lit(list(delays_s))))
    watermark_window = window_end(
        expr("timestamp_micros(unix_micros(ts) - 1000000L * delay_s)"), window_duration
    )
    watermark_row = struct(watermark_window.alias("window_end"), "opened_at")
    event_window_row = struct(
        window_end("ts", window_duration).alias("window_end"),
        lit(None).alias("opened_at"),
    )
    windows = with_delays.select(
        "delay_s", inline(array(watermark_row, event_window_row))
    )
    open_times = aggregate(
        windows, ["delay_s", "window_end"], opened_at="min(opened_at)"
    )
    close_times_sql = ", ".join(
        f"min(if(delay_s = {delay}, closed_at, NULL))" for delay in delays_s
    )
    return aggregate(
        _with_closed_at(open_times, ["delay_s"]),
        ["window_end"],
        closed_at=f"array({close_times_sql})",
    )


def _with_closed_at(windows: DataFrame, watermark_keys: Sequence[str]) -> DataFrame:
    """Add ``closed_at``: the minimum ``opened_at`` among later windows with the same ``watermark_keys``."""
    later_windows = Window.partitionBy(*watermark_keys).orderBy(desc("window_end"))
    later_windows = later_windows.rowsBetween(Window.unboundedPreceding, -1)
    return windows.withColumn("closed_at", F.min("opened_at").over(later_windows))
