"""Message volume counters. They count every message, however late, and store absolute totals."""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, struct, when

from ordertide.functions.keys import (
    MESSAGE_KEY_COLUMNS,
    PARTITION,
    PARTITION_TYPES,
    counter_key,
)
from ordertide.functions.time import COUNT_WINDOW, local_day, window_end_label
from ordertide.operators import changes, counters, offsets, table_changes
from ordertide.operators.cells import series_to_cells, to_cells
from ordertide.operators.keyed import aggregate
from ordertide.operators.screening import fail_on_rejects, rejects, drop_valid_bodies
from ordertide.sinks.tables import MergeTable
from ordertide.streaming.job import ValidatingJob, StoreJob
from ordertide.streaming.state import DailyCounts, RunningSeries
from ordertide.workspace import stage

LIFETIME_STORE = "minute_count"
LIFETIME_QUALIFIER = "MINUTE_CNT"
CURVE_STORE = "day_curve"


@dataclass(kw_only=True)
class _DayStoreJob(StoreJob):
    """Base class for counters whose only state is a cell store partitioned by day.

    A batch reads only the days it updates, so inactive days add no cost and late messages still update their totals.
    """

    @property
    @abstractmethod
    def store_name(self) -> str: ...

    @property
    @abstractmethod
    def time_to_live(self) -> timedelta: ...

    def running_cells(self) -> DataFrame:
        """Return the active totals: cells written within the TTL."""
        return self.stores.cells(self.store_name).where(
            col("stored_at") > self.clock() - self.time_to_live
        )

    def stored_counts(self, row_keys: DataFrame | None = None) -> DataFrame:
        """Return ``(row_key, qualifier, cnt)`` from the store, optionally filtered to ``row_keys``."""
        return self.stores.cells(self.store_name, row_keys).selectExpr(
            "row_key", "qualifier", "bigint(cell_value) AS cnt"
        )


@dataclass(kw_only=True)
class BucketCounter(_DayStoreJob):
    """Count messages per topic, partition and local day or hour."""

    grain: counters.Grain = counters.DAY

    @property
    def store_name(self) -> str:
        return self.grain.store_name

    @property
    def time_to_live(self) -> timedelta:
        return self.grain.time_to_live

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select(*PARTITION, "ts")

    def merge(self, batch: DataFrame, write_id: str) -> None:
        totals = counters.bucket_counts(batch, self.grain, self.zone)
        if self.stores.exists():
            batch_counts = stage(totals)
            combined_counts = batch_counts.unionByName(
                self.stored_counts(batch_counts).drop("qualifier")
            )
            totals = aggregate(combined_counts, ["row_key"], cnt="sum(cnt)")
        self.upsert(
            to_cells(totals, {self.grain.qualifier: "cnt"}), write_id, self.store_name
        )

    def result(self) -> DataFrame:
        return self.stored_counts().selectExpr(
            "row_key", f"cnt AS {self.grain.qualifier.lower()}"
        )


@dataclass(kw_only=True)
class LifetimeCounter(StoreJob):
    """Store each partition's cumulative count since the job first started, for every non-empty window."""

    window: timedelta = COUNT_WINDOW

    @cached_property
    def running(self) -> RunningSeries:
        return RunningSeries(self.spark, self.path("running"), PARTITION_TYPES)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select(*PARTITION, "ts")

    def merge(self, batch: DataFrame, write_id: str) -> None:
        totals = self.running.count(
            counters.window_counts(batch, PARTITION, self.window), write_id
        )
        row_key = counter_key(*PARTITION, window_end_label("window_end", self.zone))
        cells = to_cells(
            totals.withColumn("row_key", row_key), {LIFETIME_QUALIFIER: "total"}
        )
        self.upsert(cells, write_id, LIFETIME_STORE)

    def result(self) -> DataFrame:
        return self.stores.cells(LIFETIME_STORE).selectExpr(
            "row_key", "bigint(cell_value) AS minute_cnt"
        )


@dataclass(kw_only=True)
class IntradayCurve(_DayStoreJob):
    """Replay from a point in time, storing each partition's day-to-date count at every window end.

    A point stays active for ``2 * day_cnt`` days after its last write. If a stored log's files are
    not in offset order, pass it as ``history`` so that start offsets are resolved against the full log.
    """

    start_time: datetime
    window: timedelta = COUNT_WINDOW
    day_cnt: int = 7
    history: DataFrame | None = None

    def __post_init__(self) -> None:
        offsets.validate_start_time(self.start_time)

    @property
    def store_name(self) -> str:
        return CURVE_STORE

    @property
    def time_to_live(self) -> timedelta:
        return timedelta(days=2 * self.day_cnt)

    @cached_property
    def starts(self) -> MergeTable:
        return MergeTable(
            self.spark,
            self.path("starts"),
            "topic string, partition_id int, start_offset bigint",
            lambda start_offsets: aggregate(
                start_offsets, PARTITION, start_offset="min(start_offset)"
            ),
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select(*MESSAGE_KEY_COLUMNS, "ts")

    def merge(self, batch: DataFrame, write_id: str) -> None:
        offset_source = (
            batch if self.history is None or self.starts.exists() else self.history
        )
        self.starts.add(
            offsets.start_offsets_for_time(offset_source, self.start_time), write_id
        )
        replayed = offsets.read_from_offsets(batch, self.starts.read())

        window_counts = counters.intraday_curve_counts(
            replayed, self.window, self.zone
        ).withColumn("added", col("cnt"))
        if self.stores.exists():
            batch_counts = stage(window_counts)
            combined_counts = batch_counts.unionByName(
                self._steps(self.stored_counts(batch_counts))
            )
            window_counts = aggregate(
                combined_counts,
                ["row_key", "window_end"],
                cnt="sum(cnt)",
                added="sum(added)",
            )
        running_totals = counters.add_running_total(
            window_counts, ["row_key"]
        ).selectExpr(
            "*",
            "sum(added) OVER (PARTITION BY row_key ORDER BY window_end) > 0 AS changed",
        )
        self.upsert(
            series_to_cells(running_totals.where("changed"), "window_end", "total"),
            write_id,
            CURVE_STORE,
        )

    def result(self) -> DataFrame:
        return self.stored_counts().selectExpr(
            "row_key", "qualifier AS window_end", "cnt"
        )

    @staticmethod
    def _steps(running_totals: DataFrame) -> DataFrame:
        delta_expr = (
            "cnt - lag(cnt, 1, 0) OVER (PARTITION BY row_key ORDER BY qualifier) AS cnt"
        )
        return running_totals.selectExpr(
            "row_key", "qualifier AS window_end", delta_expr, "0L AS added"
        )


@dataclass(kw_only=True)
class _NewOrderJob(ValidatingJob):
    """Base class for jobs that process inserts from the trade table's partition. Other partitions are not decoded."""

    log_name = "change_log"
    every: timedelta = timedelta(minutes=3)
    topic: str = changes.TRADE_TOPIC
    partition_id: int = changes.TRADE_PARTITION

    def prepare(self, stream: DataFrame) -> DataFrame:
        validated = changes.validate_records(
            stream.where(changes.partition_filter(self.topic, self.partition_id))
        )
        inserts_and_rejects = validated.where(
            f"reason IS NOT NULL OR {changes.IS_INSERT}"
        )
        return drop_valid_bodies(inserts_and_rejects, "arrived_at").withColumn(
            "day", local_day("ts", self.zone)
        )


@dataclass(kw_only=True)
class InsertCounter(_NewOrderJob):
    """Count new orders per local day, and report each total that changes."""

    report: Callable[[str], None] = print

    @cached_property
    def running(self) -> DailyCounts:
        return DailyCounts(self.spark, self.path("running"), "topic")

    def accept(self, messages: DataFrame, write_id: str) -> None:
        totals = self.running.count(
            aggregate(messages, ["topic", "day"], cnt="count(*)"), write_id
        )
        for total in totals.toLocalIterator():
            self.report(f"{total.topic} {total.day} {total.cnt}")

    def result(self) -> DataFrame:
        return self.running.read().withColumnRenamed("cnt", "order_cnt")


@dataclass(kw_only=True)
class InsertWindowTotals(_NewOrderJob):
    """Maintain each day's running total of new orders per arrival-time window."""

    window: timedelta = timedelta(minutes=3)

    @cached_property
    def running(self) -> RunningSeries:
        return RunningSeries(self.spark, self.path("running"), {"day": "string"})

    def accept(self, messages: DataFrame, write_id: str) -> None:
        self.running.count(
            counters.window_counts(messages, ["day"], self.window, "arrived_at"),
            write_id,
        )

    def result(self) -> DataFrame:
        return self.running.points().selectExpr(
            "day", "window_end", "cnt AS added_cnt", "total AS order_cnt"
        )


@dataclass(kw_only=True)
class TableCounter(ValidatingJob):
    """Count JSON change messages per local day and source table, and report each changed total."""

    log_name = "table_log"
    every: timedelta = timedelta(minutes=30)
    report: Callable[[str], None] = print

    @cached_property
    def running(self) -> DailyCounts:
        return DailyCounts(self.spark, self.path("running"), "table_name")

    def prepare(self, stream: DataFrame) -> DataFrame:
        return drop_valid_bodies(
            table_changes.validate_table_changes(stream), "table_name"
        )

    def merge(self, batch: DataFrame, write_id: str) -> None:
        """Aggregate before staging: group valid messages by table and day, and each distinct reject separately."""
        reject_struct = when(isnotnull("reason"), struct(*batch.columns)).alias(
            "reject"
        )
        group_keys = [
            "table_name",
            local_day("ts", self.zone).alias("day"),
            reject_struct,
        ]
        counts = stage(
            aggregate(
                fail_on_rejects(batch) if self.strict else batch,
                group_keys,
                cnt="count(*)",
            )
        )
        rejected = counts.where("reject IS NOT NULL").selectExpr(
            "reject.*", "explode(sequence(1, cnt))"
        )
        self.quarantine.append(rejects(rejected, self.log_name), write_id)
        self.accept(counts.where("reject IS NULL").drop("reject"), write_id)

    def accept(self, messages: DataFrame, write_id: str) -> None:
        totals = self.running.count(messages, write_id)
        for total in self._keyed(totals).toLocalIterator():
            self.report(f"{total.counter_key} {total.msg_cnt}")

    def result(self) -> DataFrame:
        return self._keyed(self.running.read())

    @staticmethod
    def _keyed(totals: DataFrame) -> DataFrame:
        key = counter_key("day", "table_name", separator="").alias("counter_key")
        return totals.select("day", "table_name", key, col("cnt").alias("msg_cnt"))
