"""Pass-through jobs that copy, dump, archive or relay messages without parsing them."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat, current_timestamp, lit
from pyspark.sql.streaming import DataStreamWriter

from ordertide.functions.keys import MESSAGE_KEY_COLUMNS, PARTITION
from ordertide.operators import decode
from ordertide.operators.keyed import aggregate
from ordertide.sinks.archive import Archive
from ordertide.sinks.connector import Connector
from ordertide.sinks.tables import AppendTable, KeyedTable
from ordertide.sinks.topics import FolderTopics, Topics
from ordertide.sources.stored import SCHEMAS
from ordertide.streaming.counters import BucketCounter
from ordertide.streaming.job import MergeJob, StreamJob
from ordertide.workspace import DirectoryWriter


@dataclass(kw_only=True)
class Delivery(StreamJob):
    """Write a stream unchanged to a Parquet directory with exactly-once semantics."""

    every: timedelta = timedelta(seconds=10)

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.writeStream.format("parquet").option(
            "path", self.path("delivered")
        )

    def result(self) -> DataFrame:
        return self.spark.read.parquet(self.path("delivered"))

    def drain(self, stream: DataFrame) -> DataFrame:
        self.start(stream).awaitTermination()
        return self.spark.read.schema(stream.schema).parquet(self.path("delivered"))


@dataclass(kw_only=True)
class MessageDump(MergeJob):
    """Write each message, with or without its envelope, to text files without truncation.

    Binary bodies are printed as hex, or decoded using ``charset``. ``console`` prints to stdout instead,
    which only suits small subscriptions because every line passes through the driver. ``keep_table``
    also stores the output as a table, preserving the boundaries of messages that contain line breaks.
    """

    every: timedelta = timedelta(seconds=10)
    body_only: bool = False
    charset: str | None = None
    console: bool = False
    keep_table: bool = False

    @cached_property
    def lines(self) -> AppendTable:
        schema = "topic string, partition_id int, msg_offset bigint, line string"
        return AppendTable(self.spark, self.path("lines"), schema)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return decode.format_message_lines(stream, not self.body_only, self.charset)

    def merge(self, batch: DataFrame, write_id: str) -> None:
        if self.keep_table:
            self.lines.append(batch, write_id)
            batch = self.lines.read(write_id)
        if self.console:
            for row in batch.toLocalIterator():
                print(row.line)
        else:
            DirectoryWriter(self.spark, self.path("text")).write(
                write_id, batch.select("line").write.format("text")
            )

    def result(self) -> DataFrame:
        return self.lines.read()


@dataclass(kw_only=True)
class Archiver(MergeJob):
    """Archive a binary log for later replay, deduplicated and partitioned by topic and day."""

    schema: str = SCHEMAS["change_log"]

    @property
    def archive(self) -> Archive:
        return Archive(self.spark, self.path("archive"), self.schema, self.zone)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream

    def merge(self, batch: DataFrame, write_id: str) -> None:
        self.archive.add(batch)

    def result(self) -> DataFrame:
        return self.archive.summary()


@dataclass(kw_only=True)
class Relay(MergeJob):
    """Copy topics to ``sink``, update the daily message counts, then commit the offsets for ``group``.

    Offsets are committed last, so they are never ahead of what has been published. As with any broker
    write, delivery is at-least-once: a batch that fails after publishing is republished on retry.
    """

    every: timedelta = timedelta(seconds=10)
    group: str
    suffix: str = "_relayed"
    sink: Topics | None = None
    forward: Connector | None = None

    def __post_init__(self) -> None:
        self.sink = self.sink or FolderTopics(self.spark, self.path("topics"))

    @cached_property
    def counter(self) -> BucketCounter:
        return BucketCounter(
            self.spark, self.path("counts"), zone=self.zone, forward=self.forward
        )

    @cached_property
    def commits(self) -> KeyedTable:
        """The group's committed offsets, in the schema expected by ``consumer_lag`` and ``resume_from_committed``."""
        keys = ["group_name", *PARTITION]
        schema = SCHEMAS["consumer_offsets"]
        return KeyedTable(
            self.spark, self.path("commits"), schema, keys, version=["next_offset"]
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        messages = stream.selectExpr(
            *MESSAGE_KEY_COLUMNS,
            "ts",
            "string(NULL) AS reason",
            "string(NULL) AS member_name",
            "binary(msg) AS msg",
        )
        return messages.withColumn("out_topic", concat("topic", lit(self.suffix)))

    def merge(self, batch: DataFrame, write_id: str) -> None:
        if self.commits.has(write_id):
            return
        self.sink.publish(batch)
        self.counter.merge(batch, write_id)
        next_offsets = aggregate(batch, PARTITION, next_offset="max(msg_offset) + 1")
        commit_metadata = {
            "group_name": lit(self.group),
            "committed_at": current_timestamp(),
        }
        self.commits.add(next_offsets.withColumns(commit_metadata), write_id)

    def result(self) -> DataFrame:
        return self.commits.read().drop("committed_at")
