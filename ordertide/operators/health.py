"""Log health checks: outages, offset gaps, peak load, idle periods and CDC checkpoint progress."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, unix_micros

from ordertide.functions.keys import LOG_ORDER, MESSAGE_KEY_COLUMNS, PARTITION
from ordertide.functions.time import (
    COUNT_WINDOW,
    LOCAL_ZONE,
    local_date,
    to_micros,
    window_end,
)
from ordertide.operators.counters import window_counts
from ordertide.operators.decode import decode_checkpoints
from ordertide.operators.keyed import aggregate, first_per_key, last_per_key
from ordertide.operators.ordered import build_ordered_groups, previous_non_null
from ordertide.operators.skew import lookup_join, stage_if_large

_BY_PARTITION = "PARTITION BY topic, partition_id"


def activity_spans(log: DataFrame, time_col: str, gap: timedelta) -> DataFrame:
    """Return ``(first_at, last_at, total)`` per partition and tumbling ``time_col`` window of length ``gap``.

    Each span is shorter than ``gap``, so idle periods of that length can be detected from the spans alone.
    """
    keys = [*PARTITION, window_end(time_col, gap).alias("stretch")]
    spans = aggregate(
        log,
        keys,
        first_at=f"min({time_col})",
        last_at=f"max({time_col})",
        total="count(*)",
    )
    return spans.drop("stretch")


def merge_into_runs(spans: DataFrame, gap: timedelta) -> DataFrame:
    """Sessionize each partition's spans into runs separated by at least ``gap``."""
    window_spec = f"{_BY_PARTITION} ORDER BY first_at, last_at"
    previous_end = f"max(last_at) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    flagged = spans.selectExpr(
        "*",
        f"unix_micros(first_at) - unix_micros({previous_end}) >= {to_micros(gap)} AS after_pause",
    )
    with_run_id = flagged.selectExpr(
        "*", f"count_if(after_pause) OVER ({window_spec}) AS run"
    )
    runs = aggregate(
        with_run_id,
        [*PARTITION, "run"],
        first_at="min(first_at)",
        last_at="max(last_at)",
        total="sum(total)",
    )
    return runs.drop("run")


def silent_partitions(
    log: DataFrame, catalog: DataFrame, gap: timedelta = timedelta(hours=2)
) -> DataFrame:
    """Find idle periods of at least ``gap`` in partitions that the catalog maps to a table.

    The log's minimum and maximum timestamps are added to each partition as sentinels. This detects
    leading and trailing idle periods, as well as partitions with no messages.
    """
    spans = stage_if_large(activity_spans(log, "ts", gap).drop("total"))
    monitored = catalog.where("table_name IS NOT NULL").select(*PARTITION, "table_name")
    time_bounds = spans.agg(array(F.min("first_at"), F.max("last_at"))).scalar()
    sentinels = monitored.withColumn("log_ends", time_bounds).selectExpr(
        *monitored.columns, "explode(log_ends) AS first_at"
    )
    activity = spans.join(monitored, PARTITION).unionByName(
        sentinels.withColumn("last_at", col("first_at"))
    )
    idle_periods = activity.selectExpr(
        *monitored.columns,
        f"lag(last_at) OVER ({_BY_PARTITION} ORDER BY first_at, last_at) AS silent_from",
        "first_at AS silent_until",
    )
    duration_sql = "unix_micros(silent_until) - unix_micros(silent_from)"
    return idle_periods.where(f"{duration_sql} >= {to_micros(gap)}").selectExpr(
        *PARTITION,
        "silent_from",
        "silent_until",
        f"({duration_sql}) DIV 1000 AS silent_ms",
        "table_name",
    )


def offset_gap_audit(log: DataFrame) -> DataFrame:
    """Count duplicate deliveries, offset gaps and out-of-order timestamps per partition."""
    messages = aggregate(log, MESSAGE_KEY_COLUMNS, ts="min(ts)", deliveries="count(*)")
    with_previous = build_ordered_groups(
        messages, PARTITION, ["msg_offset"]
    ).with_columns(
        previous_offset=previous_non_null("msg_offset"),
        previous_ts=previous_non_null("ts"),
    )
    with_gaps = with_previous.rows.selectExpr(
        "*", "coalesce(msg_offset - previous_offset - 1, 0) AS skipped"
    )
    return aggregate(
        with_gaps,
        PARTITION,
        msg_cnt="count(*)",
        repeat_cnt="sum(deliveries - 1)",
        gap_cnt="count_if(skipped > 0)",
        missing_offsets="sum(skipped)",
        largest_gap="max(skipped)",
        backward_cnt="count_if(ts < previous_ts)",
    )


def partition_load_profile(
    log: DataFrame, window_duration: timedelta = COUNT_WINDOW
) -> DataFrame:
    """Return each partition's share of its topic's messages and its busiest sliding window."""
    windows = stage_if_large(window_counts(log, PARTITION, window_duration))
    shares = aggregate(windows, PARTITION, row_cnt="sum(cnt)").selectExpr(
        "*", "row_cnt / sum(row_cnt) OVER (PARTITION BY topic) AS topic_share"
    )
    messages = log.select(
        *PARTITION, "ts", window_end("ts", window_duration).alias("window_end")
    )
    candidate_windows = stage_if_large(
        _peak_candidate_windows(windows, window_duration)
    )
    candidate_messages = lookup_join(
        messages, candidate_windows, [*PARTITION, "window_end"], "left_semi"
    )
    return shares.join(
        _sliding_window_peaks(candidate_messages, window_duration), PARTITION
    )


def capture_checkpoint_health(log: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Count how often the capture checkpoint advanced, stalled or rewound, per source and day."""
    position = (
        "struct(begin_trans_trail_seq AS trail_seq, begin_trans_trail_rba AS trail_rba)"
    )
    checkpoints = decode_checkpoints(log).where("source != ''")
    checkpoints = checkpoints.selectExpr(
        "source", *LOG_ORDER, f"{position} AS mark"
    ).distinct()
    with_previous = build_ordered_groups(
        checkpoints, ["source"], LOG_ORDER
    ).with_columns(previous=previous_non_null("mark"))
    count_exprs = {
        "mark_cnt": "count(*)",
        "advanced_cnt": "count_if(mark > previous)",
        "stalled_cnt": "count_if(mark = previous)",
        "rewound_cnt": "count_if(mark < previous)",
    }
    with_date = with_previous.rows.withColumn("date", local_date("ts", zone))
    return last_per_key(
        with_date, ["date", "source"], LOG_ORDER, **count_exprs
    ).selectExpr(
        "source",
        "string(date) AS day",
        *count_exprs,
        "mark.trail_seq AS last_trail_seq",
        "mark.trail_rba AS last_trail_rba",
    )


def _peak_candidate_windows(
    windows: DataFrame, window_duration: timedelta
) -> DataFrame:
    """Return the tumbling windows that could overlap the busiest sliding window.

    The peak lies within two adjacent windows, and its count is at least that of the busiest single window.
    """
    window_prefix = f"{_BY_PARTITION} ORDER BY unix_micros(window_end) RANGE BETWEEN"
    adjacent_counts = windows.selectExpr(
        "*",
        f"sum(cnt) OVER ({window_prefix} {to_micros(window_duration)} PRECEDING AND CURRENT ROW) AS with_previous",
        f"sum(cnt) OVER ({window_prefix} CURRENT ROW AND {to_micros(window_duration)} FOLLOWING) AS with_next",
        f"max(cnt) OVER ({_BY_PARTITION}) AS best",
    )
    return adjacent_counts.where("greatest(with_previous, with_next) >= best").select(
        *PARTITION, "window_end"
    )


def _sliding_window_peaks(messages: DataFrame, window_duration: timedelta) -> DataFrame:
    """Find each partition's busiest sliding window using a sweep line.

    As the start moves through a tumbling window, its messages are subtracted from the count and
    those of the next window are added.
    """
    window_micros = to_micros(window_duration)
    counts_by_ts = aggregate(
        messages, [*PARTITION, unix_micros("ts").alias("at")], cnt="count(*)"
    )
    events = counts_by_ts.selectExpr(
        *PARTITION,
        f"inline(array((at, -cnt AS step), (at - {window_micros} AS at, cnt AS step)))",
    )
    window_prefix = f"{_BY_PARTITION}, window_start ORDER BY at, step ROWS BETWEEN UNBOUNDED PRECEDING AND"
    sliding_counts = events.withColumn(
        "window_start", expr(f"at - pmod(at, {window_micros})")
    ).selectExpr(
        "*",
        f"""sum(greatest(-step, 0)) OVER ({window_prefix} UNBOUNDED FOLLOWING)
            + sum(step) OVER ({window_prefix} CURRENT ROW) - step AS span_cnt""",
    )
    candidate_starts = sliding_counts.where("step < 0").selectExpr(
        *PARTITION, "-span_cnt AS fewer", "at"
    )
    return first_per_key(candidate_starts, PARTITION, ["fewer", "at"]).selectExpr(
        *PARTITION, "-fewer AS peak_cnt", "timestamp_micros(at) AS peak_start"
    )
