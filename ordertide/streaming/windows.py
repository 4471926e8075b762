"""Counters that use custom lateness or expiry rules instead of Spark's watermark."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from ordertide.functions.keys import MESSAGE_KEY_COLUMNS, PARTITION
from ordertide.functions.time import COUNT_WINDOW, shift_timestamp
from ordertide.operators import health, lateness
from ordertide.operators.keyed import aggregate
from ordertide.sinks.tables import AppendTable, MergeTable
from ordertide.streaming.job import MergeJob
from ordertide.streaming.state import stored_since
from ordertide.workspace import stage

_PARTITION_SCHEMA = "topic string, partition_id int"
_SESSION_SCHEMA = (
    f"{_PARTITION_SCHEMA}, first_at timestamp, last_at timestamp, total bigint"
)


@dataclass(kw_only=True)
class OnTimeCounter(MergeJob):
    """Count on-time and late messages per window.

    A message is late if its partition had already advanced past its window.
    """

    window: timedelta = COUNT_WINDOW

    @cached_property
    def windows(self) -> MergeTable:
        return MergeTable(
            self.spark,
            self.path("windows"),
            f"""{_PARTITION_SCHEMA}, window_end timestamp,
                first_offset bigint, kept_cnt bigint, dropped_cnt bigint""",
            lambda window_counts: aggregate(
                window_counts,
                [*PARTITION, "window_end"],
                first_offset="min(first_offset)",
                kept_cnt="sum(kept_cnt)",
                dropped_cnt="sum(dropped_cnt)",
            ),
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select(*MESSAGE_KEY_COLUMNS, "ts")

    def merge(self, batch: DataFrame, write_id: str) -> None:
        stored_windows = stored_since(
            self.windows, batch.selectExpr("ts AS window_end"), "window_end"
        )
        self.windows.add(
            lateness.on_time_counts(batch, self.window, stored_windows), write_id
        )

    def result(self) -> DataFrame:
        return self.windows.read().drop("first_offset")


@dataclass(kw_only=True)
class IdleExpiryTotals(MergeJob):
    """Maintain a total per partition that resets after ``time_to_live`` of inactivity."""

    time_to_live: timedelta = timedelta(days=7)

    @cached_property
    def state(self) -> MergeTable:
        """The sessions that were open before the last batch or started in it."""
        return MergeTable(
            self.spark, self.path("running"), f"{_SESSION_SCHEMA}, expired boolean"
        )

    @cached_property
    def finished(self) -> AppendTable:
        return AppendTable(self.spark, self.path("finished"), _SESSION_SCHEMA)

    def open_runs(self) -> DataFrame:
        return self.state.read().where("NOT expired").drop("expired")

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select(*PARTITION, "arrived_at")

    def merge(self, batch: DataFrame, write_id: str) -> None:
        spans = health.activity_spans(batch, "arrived_at", self.time_to_live)
        sessions = stage(self._runs(spans.unionByName(self.open_runs())))
        expiry_cutoff = sessions.agg(
            shift_timestamp(F.max("last_at"), -self.time_to_live)
        ).scalar()
        self.state.replace(
            sessions.withColumn("expired", col("last_at") <= expiry_cutoff), write_id
        )
        self.finished.append(
            self.state.read().where("expired").drop("expired"), write_id
        )

    def result(self) -> DataFrame:
        return self._runs(
            self.finished.read().unionByName(self.open_runs())
        ).selectExpr(
            *PARTITION,
            "row_number() OVER (PARTITION BY topic, partition_id ORDER BY first_at) AS run_no",
            "first_at AS first_arrived_at",
            "last_at AS last_arrived_at",
            "total",
        )

    def _runs(self, spans: DataFrame) -> DataFrame:
        return health.merge_into_runs(spans, self.time_to_live)
