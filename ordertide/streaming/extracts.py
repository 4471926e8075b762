"""Reconciliation extracts: jobs that republish selected rows to other topics.

These jobs are stateless. Rejected messages are routed unchanged, with their rejection reason, to a
dead-letter topic through the same sink, so each message is parsed only once.
"""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    floor,
    lit,
    spark_partition_id,
    struct,
    to_json,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from ordertide.functions.json_text import drop_null_members
from ordertide.functions.keys import MESSAGE_KEY_COLUMNS
from ordertide.operators import changes, orders
from ordertide.operators.orders import ACTION_FEED, STANDARD_FEED
from ordertide.operators.screening import fail_on_rejects
from ordertide.sinks.topics import FolderTopics, Topics
from ordertide.streaming.job import StreamJob

# Input splits per writer for each topic. Reduces the file count without sending an entire hot topic to one task.
_SPLITS_PER_WRITER = 2


@dataclass(kw_only=True)
class Extract(StreamJob):
    """Base class for extracts. Publishes to ``sink``, which defaults to topic directories under the job directory."""

    every: timedelta = timedelta(seconds=10)
    sink: Topics | None = None
    reject_topic: str = "rejected_messages"
    strict: bool = False

    def __post_init__(self) -> None:
        self.sink = self.sink or FolderTopics(self.spark, self.path("topics"))

    @abstractmethod
    def messages(self, log: DataFrame) -> DataFrame:
        """Build the output messages from a stream or a stored log."""

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return self.sink.writer(self.messages(stream))

    def result(self) -> DataFrame:
        """Return the valid messages published to topic directories, with each body as a ``payload`` string."""
        published = self.sink.read().where("reason IS NULL")
        return published.selectExpr(
            "out_topic", *MESSAGE_KEY_COLUMNS, "string(msg) AS payload"
        )

    def rejects(self) -> DataFrame:
        return self.sink.read().where(col("out_topic") == self.reject_topic)

    def _outgoing(
        self, validated: DataFrame, predicate: Column, payload: Column, topic: Column
    ) -> DataFrame:
        validated = fail_on_rejects(validated) if self.strict else validated
        is_rejected = col("reason").isNotNull()
        return validated.where(is_rejected | predicate).select(
            *MESSAGE_KEY_COLUMNS,
            "ts",
            "reason",
            "member_name",
            when(is_rejected, col("msg").cast("binary"))
            .otherwise(payload.cast("binary"))
            .alias("msg"),
            when(is_rejected, self.reject_topic).otherwise(topic).alias("out_topic"),
        )


@dataclass(kw_only=True)
class ActionExtract(Extract):
    """Republish the order rows from action feed inserts, optionally filtered to one ``day``."""

    day: str | None = None
    out_topic: str = "order_actions_out"
    group: str = "default"

    @property
    def home(self) -> str:
        """The checkpoint and output directory for this consumer ``group``."""
        return f"{self.folder}/{self.group}"

    def messages(self, log: DataFrame) -> DataFrame:
        validated = orders.validate_orders(
            log, ACTION_FEED, need_time=self.day is not None
        )
        predicate = col("is_insert")
        if self.day is not None:
            predicate &= orders.is_ordered_on(self.day)
        payload = expr(drop_null_members(ACTION_FEED.order_row()))
        return self._outgoing(validated, predicate, payload, lit(self.out_topic))


@dataclass(kw_only=True)
class _SegmentJob(Extract):
    trade_types: Sequence[str] = ("100", "200", "300")
    net_types: Sequence[str] = ("40", "50", "CP")

    def _new_orders(
        self, log: DataFrame, extra_predicate: Column, topic: Column
    ) -> DataFrame:
        validated = orders.validate_orders(log, STANDARD_FEED, orders.SEGMENT_MEMBERS)
        predicate = (
            orders.is_new_order_of(self.trade_types, self.net_types) & extra_predicate
        )
        return self._outgoing(
            validated, predicate, expr(STANDARD_FEED.order_row(drop_nulls=True)), topic
        )


@dataclass(kw_only=True)
class SegmentExtract(_SegmentJob):
    """Republish new orders for one province and day, filtered by trade and network type."""

    province: str
    day: str
    out_topic: str = "order_segment_out"

    def messages(self, log: DataFrame) -> DataFrame:
        in_segment = (
            col("inner_row.PROVINCE_CODE") == self.province
        ) & orders.is_ordered_on(self.day)
        return self._new_orders(log, in_segment, lit(self.out_topic))


@dataclass(kw_only=True)
class SegmentRouter(_SegmentJob):
    """Run the segment extract for all provinces and days in one pass, routing each segment to its own topic."""

    def messages(self, log: DataFrame) -> DataFrame:
        routed = self._new_orders(log, lit(True), orders.segment_topic())
        num_partitions = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        return routed.repartition(
            num_partitions,
            "out_topic",
            floor(spark_partition_id() / _SPLITS_PER_WRITER),
        )


@dataclass(kw_only=True)
class InsertRepublisher(Extract):
    """Republish a source table's binary inserts as standard JSON messages with named columns."""

    dictionary: DataFrame
    table_name: str = changes.TRADE_TABLE
    out_topic: str = "trade_inserts_out"

    def messages(self, log: DataFrame) -> DataFrame:
        validated = changes.validate_records(log, changes.ROW_FIELDS)
        predicate = expr(changes.IS_INSERT) & (
            col("record.table_name") == self.table_name
        )
        envelope = struct(
            lit(STANDARD_FEED.insert_code).alias(STANDARD_FEED.code_member),
            changes.named_new_images().alias(STANDARD_FEED.row_member),
        )
        named_records = changes.with_column_names(validated, self.dictionary)
        return self._outgoing(
            named_records, predicate, to_json(envelope), lit(self.out_topic)
        )
