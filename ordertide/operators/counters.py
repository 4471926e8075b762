"""Message counts by partition and time, their running totals, and comparisons between days.

Every operator aggregates first. Window functions then process one row per time window, so their
partition sizes depend on the time span rather than on message volume.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, floor, inline, lit, struct

from ordertide.functions.keys import MESSAGE_KEY_COLUMNS, PARTITION, counter_key
from ordertide.functions.time import (
    COUNT_WINDOW,
    DAY_FORMAT,
    HOUR_FORMAT,
    LOCAL_ZONE,
    local_bucket,
    local_date,
    local_minute_of_day,
    format_timestamp,
    window_end,
    window_end_label,
)
from ordertide.operators.cells import (
    COLUMN_FAMILY,
    STORE_CELL_KEY_COLUMNS,
    upsert_cells,
)
from ordertide.operators.keyed import aggregate, last_per_key
from ordertide.operators.skew import lookup_join


@dataclass(frozen=True)
class Grain:
    """A time granularity, with the store, column qualifier and TTL of its counters."""

    name: str
    length: timedelta
    pattern: str
    store_name: str
    qualifier: str
    time_to_live: timedelta

    def row_key(self, zone: str = LOCAL_ZONE) -> Column:
        """Build the ``topic-partition-bucket`` row key for the bucket containing ``ts``."""
        return counter_key(*PARTITION, format_timestamp("ts", self.pattern, zone))

    def cell(self, zone: str = LOCAL_ZONE) -> Column:
        """Build the key struct of the counter cell for the bucket containing ``ts``."""
        literal_columns = (
            lit(value).alias(name) for name, value in self._address().items()
        )
        return struct(self.row_key(zone).alias("row_key"), *literal_columns)

    def is_counter(self) -> Column:
        """Build a predicate that matches this grain's counter cells."""
        return reduce(
            and_, (col(name) == value for name, value in self._address().items())
        )

    def _address(self) -> dict[str, str]:
        return {
            "store_name": self.store_name,
            "col_family": COLUMN_FAMILY,
            "qualifier": self.qualifier,
        }


DAY = Grain(
    "day", timedelta(days=1), DAY_FORMAT, "day_count", "DAY_CNT", timedelta(days=31)
)
HOUR = Grain(
    "hour", timedelta(hours=1), HOUR_FORMAT, "hour_count", "HOUR_CNT", timedelta(days=7)
)


def window_counts(
    df: DataFrame,
    keys: Sequence,
    window_duration: timedelta = COUNT_WINDOW,
    time_column: str = "ts",
) -> DataFrame:
    """Count rows as ``cnt`` per key and ``window_end``. Empty windows are omitted."""
    return aggregate(
        df,
        [*keys, window_end(time_column, window_duration).alias("window_end")],
        cnt="count(*)",
    )


def add_running_total(counts_df: DataFrame, keys: Sequence) -> DataFrame:
    """Add ``total``: the sum of a key's ``cnt`` up to and including each ``window_end``."""
    cumulative_window = (
        Window.partitionBy(*keys)
        .orderBy("window_end")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return counts_df.withColumn("total", F.sum("cnt").over(cumulative_window))


def bucket_counts(log_df: DataFrame, grain: Grain, zone: str = LOCAL_ZONE) -> DataFrame:
    """Return ``(row_key, cnt)`` per partition and local day or hour."""
    counts_df = _counts_with_latest_ts(log_df, local_bucket("ts", grain.length, zone))
    return counts_df.select(grain.row_key(zone).alias("row_key"), "cnt")


def backfill_counters(
    log_df: DataFrame, stored_df: DataFrame, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Compute daily and hourly counts in one scan and upsert them into the counter cells of ``stored_df``."""
    hourly_df = _counts_with_latest_ts(log_df, local_bucket("ts", HOUR.length, zone))
    cells_df = hourly_df.select(inline(array(DAY.cell(zone), HOUR.cell(zone))), "cnt")
    updates_df = aggregate(
        cells_df, STORE_CELL_KEY_COLUMNS, cell_value="string(sum(cnt))"
    )
    return upsert_cells(
        stored_df.where(DAY.is_counter() | HOUR.is_counter()),
        updates_df,
        STORE_CELL_KEY_COLUMNS,
    )


def intraday_curve_counts(
    log_df: DataFrame, window_duration: timedelta = COUNT_WINDOW, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Return ``(row_key, window_end, cnt)`` per partition, day and window, with ``window_end`` as a string.

    The day comes from the message timestamps, so a window that spans midnight contributes to both days.
    """
    end_column = window_end("ts", window_duration).alias("window_end")
    counts_df = _counts_with_latest_ts(
        log_df, end_column, local_bucket("ts", DAY.length, zone)
    )
    label = window_end_label("window_end", zone).alias("window_end")
    return counts_df.select(DAY.row_key(zone).alias("row_key"), label, "cnt")


def intraday_curve(
    log_df: DataFrame, window_duration: timedelta = COUNT_WINDOW, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Return ``intraday_curve_counts`` with ``total``, the partition's day-to-date count at each window end."""
    return add_running_total(
        intraday_curve_counts(log_df, window_duration, zone), ["row_key"]
    )


def pooled_totals(
    log_df: DataFrame,
    grains: Sequence[Grain],
    window_duration: timedelta = COUNT_WINDOW,
    zone: str = LOCAL_ZONE,
) -> DataFrame:
    """Return ``(grain, window_end, row_key, total)``: bucket-to-date counts across all partitions.

    Each row key uses the partition of the window's last message. This matches what a counter keyed
    only by bucket writes, so stores populated that way can be reconciled against the log.
    """
    finest_bucket = local_bucket(
        "ts", min(grain.length for grain in grains), zone
    ).alias("bucket")
    partition_counts_df = _counts_with_latest_ts(
        log_df, window_end("ts", window_duration).alias("window_end"), finest_bucket
    )
    window_counts_df = last_per_key(
        partition_counts_df,
        ["window_end", "bucket"],
        ["ts", *PARTITION],
        cnt="sum(cnt)",
    )
    grain_structs = [
        struct(
            lit(grain.name).alias("grain"),
            local_bucket("ts", grain.length, zone).alias("bucket"),
            grain.row_key(zone).alias("row_key"),
        )
        for grain in grains
    ]
    grain_counts_df = window_counts_df.select(
        inline(array(*grain_structs)), "window_end", "cnt"
    )
    return add_running_total(grain_counts_df, ["grain", "bucket"]).select(
        "grain", "window_end", "row_key", "total"
    )


def volume_rollup(
    log_df: DataFrame, catalog_df: DataFrame, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Roll up rows, distinct messages and body bytes by day, topic and catalog table, with subtotals."""
    messages_df = aggregate(
        log_df,
        [*MESSAGE_KEY_COLUMNS, local_date("ts", zone).alias("date")],
        row_cnt="count(*)",
        body_bytes="sum(coalesce(octet_length(msg), 0))",
    )
    partitions_df = aggregate(
        messages_df,
        [*PARTITION, "date"],
        row_cnt="sum(row_cnt)",
        msg_cnt="count(*)",
        body_bytes="sum(body_bytes)",
    )
    enriched_df = lookup_join(
        partitions_df, catalog_df.select(*PARTITION, "table_name"), PARTITION
    )
    measures = ["row_cnt", "msg_cnt", "body_bytes"]
    grain_sql = "CASE grouping_id() WHEN 0 THEN 'table' WHEN 1 THEN 'topic' WHEN 3 THEN 'day' ELSE 'all' END"
    totals_df = enriched_df.rollup("date", "topic", "table_name").agg(
        expr(grain_sql).alias("grain"), *(F.sum(name).alias(name) for name in measures)
    )
    return totals_df.selectExpr(
        "grain", "string(date) AS day", "topic", "table_name", *measures
    )


def day_by_day_comparison(
    log_df: DataFrame,
    window_minutes: int = 2,
    lookback_days: int = 7,
    zone: str = LOCAL_ZONE,
) -> DataFrame:
    """Compare each topic's day-to-date count with the same time of day over the previous ``lookback_days``."""
    if window_minutes <= 0 or 1440 % window_minutes:
        raise ValueError(
            f"a day cannot be cut into windows of {window_minutes} minutes"
        )
    end_minute = (
        (floor(local_minute_of_day("ts", zone) / window_minutes) + 1) * window_minutes
    ).cast("int")
    group_keys = [
        "topic",
        local_date("ts", zone).alias("date"),
        end_minute.alias("own_end"),
    ]
    intraday_window = "PARTITION BY topic, date ORDER BY own_end"
    cumulative_df = aggregate(log_df, group_keys, added="count(*)").selectExpr(
        "*",
        f"sum(added) OVER ({intraday_window}) AS cnt",
        f"lead(own_end - 1, 1, 1440) OVER ({intraday_window}) AS holds_until",
    )
    # Forward-fill totals across empty windows, since a later day may have messages at those times.
    filled_df = cumulative_df.selectExpr(
        "*", f"explode(sequence(own_end, holds_until, {window_minutes})) AS end_minute"
    )

    def build_trailing_sum_sql(num_days: int) -> str:
        time_of_day_window = "PARTITION BY topic, end_minute ORDER BY unix_date(date)"
        frame = f"RANGE BETWEEN {num_days} PRECEDING AND 1 PRECEDING"
        return f"coalesce(sum(cnt) OVER ({time_of_day_window} {frame}), 0)"

    comparison_df = filled_df.selectExpr(
        "*",
        f"{build_trailing_sum_sql(1)} AS prev_day_cnt",
        f"{build_trailing_sum_sql(lookback_days)} / {lookback_days} AS week_avg",
    )
    return comparison_df.where("end_minute = own_end").selectExpr(
        "topic",
        "string(date) AS day",
        "end_minute",
        "cnt",
        "prev_day_cnt",
        "week_avg",
        "try_divide(cnt, week_avg) AS ratio",
    )


def _counts_with_latest_ts(log_df: DataFrame, *buckets: Column) -> DataFrame:
    """Count rows per partition and bucket, keeping the latest ``ts`` so labels are formatted once per group."""
    return aggregate(log_df, [*buckets, *PARTITION], cnt="count(*)", ts="max(ts)")
