"""Output topics, backed by directories or a broker.

An outgoing message has an ``out_topic``, a ``msg`` body and its source position, but no key.
Rejects routed to a dead-letter topic also include the rejection reason.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from ordertide.functions.keys import MESSAGE_KEY_COLUMNS
from ordertide.workspace import create_append_writer

OUTGOING_SCHEMA = """topic string, partition_id int, msg_offset bigint, ts timestamp,
    reason string, member_name string, msg binary, out_topic string"""


@dataclass(frozen=True)
class FolderTopics:
    """Topics stored under ``path``, with one Parquet directory per topic."""

    spark: SparkSession
    path: str

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        """Return a stream writer that publishes with exactly-once semantics."""
        writer = messages.writeStream.format("parquet").partitionBy("out_topic")
        return writer.option("path", self.path)

    def publish(self, messages: DataFrame) -> None:
        """Publish a batch. As on a broker, publishing it again produces duplicates."""
        create_append_writer(messages).partitionBy("out_topic").parquet(self.path)

    def read(self) -> DataFrame:
        return self.spark.read.schema(OUTGOING_SCHEMA).parquet(self.path)


@dataclass(frozen=True)
class BrokerTopics:
    """Broker topics with at-least-once delivery. ``options`` are the caller's connector settings."""

    options: Mapping[str, str] = field(repr=False)
    connector: str = "kafka"

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        return (
            _to_broker_records(messages)
            .writeStream.format(self.connector)
            .options(**self.options)
        )

    def publish(self, messages: DataFrame) -> None:
        writer = (
            _to_broker_records(messages)
            .write.format(self.connector)
            .options(**self.options)
        )
        writer.mode("append").save()


Topics = FolderTopics | BrokerTopics


def _to_broker_records(messages: DataFrame) -> DataFrame:
    headers = ", ".join(
        f"struct('{name}' AS key, binary(string({name})) AS value)"
        for name in [*MESSAGE_KEY_COLUMNS, "reason", "member_name"]
    )
    return messages.selectExpr(
        f"filter(array({headers}), header -> header.value IS NOT NULL) AS headers",
        "out_topic AS topic",
        "msg AS value",
    )
