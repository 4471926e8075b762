"""Counters that use Spark's watermark: each window is emitted once, and late messages for it are dropped."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import timedelta
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from ordertide.functions.keys import PARTITION, PARTITION_TYPES
from ordertide.functions.time import (
    COUNT_WINDOW,
    to_interval_string,
    local_bucket,
    shift_timestamp,
    window_end,
)
from ordertide.operators import counters
from ordertide.operators.keyed import aggregate
from ordertide.sinks.tables import AppendTable, MergeTable
from ordertide.streaming.job import MergeJob
from ordertide.streaming.state import RunningSeries

logger = logging.getLogger(__name__)


@dataclass(kw_only=True)
class ClosedWindowCounter(MergeJob):
    """Append each partition's window count once, when event time is ``delay`` past the window end.

    Spark's late-row metric is measured after partial aggregation and resets on restart. The job therefore
    also counts input rows per window, and subtracts a closed window's emitted count to get the dropped rows.
    """

    aggregates = True
    window: timedelta = COUNT_WINDOW
    delay: timedelta = timedelta(days=5)

    @cached_property
    def windows(self) -> AppendTable:
        schema = "topic string, partition_id int, window_end timestamp, cnt bigint"
        return AppendTable(self.spark, self.path("windows"), schema)

    @cached_property
    def unwritten(self) -> MergeTable:
        """Input row counts per open window, with the dropped row count stored under a null ``window_end``."""
        return MergeTable(
            self.spark,
            self.path("unwritten"),
            "window_end timestamp, cnt bigint, ts timestamp",
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Union the closed window counts with one row per message containing its window and ``ts``."""
        watermarked_df = stream.select(*PARTITION, "ts").withWatermark(
            "ts", to_interval_string(self.delay)
        )
        counts = aggregate(
            watermarked_df,
            [*PARTITION, F.window("ts", to_interval_string(self.window))],
            cnt="count(*)",
        )
        arrivals = stream.select(
            window_end("ts", self.window).alias("window_end"), lit(1).alias("cnt"), "ts"
        )
        closed_windows = counts.selectExpr(
            *PARTITION, "window.end AS window_end", "cnt"
        )
        return closed_windows.unionByName(arrivals, allowMissingColumns=True)

    def reduce(self, batch: DataFrame) -> DataFrame:
        return aggregate(
            batch, [*PARTITION, "window_end"], cnt="sum(cnt)", ts="max(ts)"
        )

    def merge(self, batch: DataFrame, write_id: str) -> None:
        self.emit(batch.where("ts IS NULL").drop("ts"), write_id)
        prev_state = self.unwritten.read()
        prev_dropped = self.dropped_rows()
        watermark = prev_state.agg(shift_timestamp(F.max("ts"), -self.delay)).scalar()
        signed_counts = prev_state.union(
            batch.selectExpr("window_end", "if(ts IS NULL, -cnt, cnt)", "ts")
        )
        end_col = col("window_end")
        next_state = signed_counts.withColumn(
            "window_end", when(end_col <= watermark, None).otherwise(end_col)
        )
        self.unwritten.replace(
            aggregate(next_state, ["window_end"], cnt="sum(cnt)", ts="max(ts)"),
            write_id,
        )
        if (dropped := self.dropped_rows()) > prev_dropped:
            logger.warning(
                "dropped %d late rows, %d since the job began",
                dropped - prev_dropped,
                dropped,
            )

    def emit(self, closed_windows: DataFrame, write_id: str) -> None:
        self.windows.append(closed_windows, write_id)

    def result(self) -> DataFrame:
        window_start = shift_timestamp("window_end", -self.window).alias("window_start")
        return self.windows.read().select(*PARTITION, window_start, "window_end", "cnt")

    def dropped_rows(self) -> int:
        """Return the exact number of late rows dropped across all runs of the job."""
        return sum(
            row.cnt
            for row in self.unwritten.read().where("window_end IS NULL").collect()
        )


@dataclass(kw_only=True)
class ClosedWindowTotals(ClosedWindowCounter):
    """Store each closed window with its partition's running total, which is final once written."""

    @cached_property
    def running(self) -> RunningSeries:
        return RunningSeries(self.spark, self.path("running"), PARTITION_TYPES)

    def emit(self, closed_windows: DataFrame, write_id: str) -> None:
        self.running.count(closed_windows, write_id)

    def result(self) -> DataFrame:
        return self.running.points()


@dataclass(kw_only=True)
class ZeroDelayWatermarkCounter(ClosedWindowTotals):
    """Compute hourly, daily and lifetime totals with no watermark delay, dropping late messages.

    Spark advances the watermark between micro-batches, so which messages are dropped depends on batch boundaries.
    """

    delay: timedelta = timedelta(0)

    def result(self) -> DataFrame:
        totals = super().result().withColumnRenamed("total", "lifetime_cnt")
        for grain in (counters.DAY, counters.HOUR):
            bucket = local_bucket(
                shift_timestamp("window_end", -self.window), grain.length, self.zone
            )
            running_totals = counters.add_running_total(totals, [*PARTITION, bucket])
            totals = running_totals.withColumnRenamed("total", f"{grain.name}_cnt")
        return totals
