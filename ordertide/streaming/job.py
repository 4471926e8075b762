"""Base classes for streaming jobs: directory layout, checkpointing and trigger modes."""

from __future__ import annotations

import inspect
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager, nullcontext
from dataclasses import KW_ONLY, dataclass
from datetime import UTC, datetime, timedelta
from functools import cached_property
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from ordertide.functions.time import COUNT_WINDOW, LOCAL_ZONE, to_interval_string
from ordertide.operators.screening import (
    fail_on_rejects,
    rejects,
    filter_valid_messages,
)
from ordertide.session import STATE_PARTITIONS
from ordertide.sinks.cells import CellStores
from ordertide.sinks.connector import Connector
from ordertide.sinks.quarantine import Quarantine
from ordertide.sinks.tables import MergeTable
from ordertide.workspace import stage, staging_scope

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def wall_clock() -> datetime:
    return datetime.now(UTC)


@dataclass
class StreamJob(ABC):
    """A restartable streaming job that stores its checkpoint, state and output under ``folder``."""

    # Whether the query has a streaming aggregation and therefore uses Spark's state store.
    aggregates: ClassVar[bool] = False

    spark: SparkSession
    folder: str
    _: KW_ONLY
    every: timedelta = COUNT_WINDOW
    zone: str = LOCAL_ZONE

    @abstractmethod
    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Apply the job's transformations and configure its sink."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output written so far."""

    def start(self, stream: DataFrame, live: bool = False) -> StreamingQuery:
        """Start the query. If ``live``, trigger at the ``every`` interval; otherwise stop once caught up."""
        writer = self.writer(stream).option(
            "checkpointLocation", self.path("checkpoint")
        )
        trigger = (
            {"processingTime": to_interval_string(self.every)}
            if live
            else {"availableNow": True}
        )
        with _limit_state_partitions(self.spark) if self.aggregates else nullcontext():
            return writer.trigger(**trigger).start()

    def drain(self, stream: DataFrame) -> DataFrame:
        """Process all available data and return the result."""
        self.start(stream).awaitTermination()
        return self.result()

    def compact(self, whole: bool = False) -> list[str]:
        """Run ``MergeTable.compact`` on each of the job's tables and return the obsolete directories."""
        cached_properties = inspect.getmembers(
            type(self), lambda member: isinstance(member, cached_property)
        )
        components = [
            component
            for name, _ in cached_properties
            if isinstance(component := getattr(self, name), MergeTable | StreamJob)
        ]
        return [
            directory
            for component in components
            for directory in component.compact(whole)
        ]

    @property
    def home(self) -> str:
        """The checkpoint and output directory for this consumer."""
        return self.folder

    def path(self, name: str) -> str:
        return f"{self.home}/{name}"


@dataclass(kw_only=True)
class MergeJob(StreamJob):
    """A job that uses ``foreachBatch`` to reduce each micro-batch and merge it into tables."""

    output_mode: ClassVar[str] = "append"

    @abstractmethod
    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations. Only filters and projections made here are pushed down to the scan."""

    @abstractmethod
    def merge(self, batch: DataFrame, write_id: str) -> None:
        """Merge a prepared batch. Idempotent for a given ``write_id``."""

    def reduce(self, batch: DataFrame) -> DataFrame:
        """Reduce a batch before it is staged. Only called when ``aggregates`` is set."""
        return batch

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        def process_batch(batch: DataFrame, batch_id: int) -> None:
            # The query id is stable for the life of the checkpoint, and batch ids are unique only within it.
            query_id = batch.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            with staging_scope(self.spark):
                # Spark commits state only if the batch is fully consumed, even when it is a replay.
                self.merge(
                    stage(self.reduce(batch)) if self.aggregates else batch,
                    f"{query_id}_{batch_id}",
                )

        return (
            self.prepare(stream)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(process_batch)
        )


@dataclass(kw_only=True)
class ValidatingJob(MergeJob):
    """A job that parses message bodies. Invalid messages are quarantined, or fail the job in ``strict`` mode."""

    log_name: ClassVar[str]
    strict: bool = False

    @abstractmethod
    def accept(self, messages: DataFrame, write_id: str) -> None:
        """Process the valid messages in a batch."""

    @property
    def quarantine(self) -> Quarantine:
        return Quarantine(self.spark, self.path("quarantine"))

    def merge(self, batch: DataFrame, write_id: str) -> None:
        validated = stage(fail_on_rejects(batch) if self.strict else batch)
        self.quarantine.append(rejects(validated, self.log_name), write_id)
        self.accept(filter_valid_messages(validated), write_id)


@dataclass(kw_only=True)
class StoreJob(MergeJob):
    """A job that maintains a keyed store and sends its changes to the optional ``forward`` connector."""

    forward: Connector | None = None
    clock: Callable[[], datetime] = wall_clock

    @cached_property
    def stores(self) -> CellStores:
        return CellStores(self.spark, self.path("stores"))

    def upsert(
        self, cells: DataFrame, write_id: str, store_name: str | None = None
    ) -> None:
        """Upsert ``cells`` into ``store_name``, or each cell's own store, and forward the writes that took effect."""
        self.stores.upsert(cells, write_id, store_name, self.clock())
        if self.forward is not None:
            self.forward.write(self.stores.puts(write_id))


def await_all_queries(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        active_queries = list(queries)
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in queries:
            query.stop()


@contextmanager
def _limit_state_partitions(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap shuffle partitions. A query reads this value at startup and opens a state store per partition.

    State here grows with topic partitions and windows, not message volume, so the thousands of
    shuffle partitions that suit a large cluster would only slow down every batch.
    """
    original_partitions = spark.conf.get(_SHUFFLE_PARTITIONS)
    spark.conf.set(
        _SHUFFLE_PARTITIONS, min(int(original_partitions), STATE_PARTITIONS.get(spark))
    )
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_PARTITIONS, original_partitions)
