"""A source that reads live topics through Spark's Kafka connector."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_set, explode, lit, map_from_arrays

from ordertide.functions.keys import PARTITION
from ordertide.operators.offsets import EARLIEST, LATEST
from ordertide.sinks.tables import SavedTable
from ordertide.sources.subscription import (
    ALL_TOPICS,
    EARLIEST_START,
    StartPosition,
    Subscription,
)

# The connector's sentinel values for a partition's earliest and latest offsets.
_SENTINEL_OFFSETS = {EARLIEST: -2, LATEST: -1}


@dataclass(frozen=True)
class BrokerLog:
    """Broker topics, read with the same columns as a stored log.

    ``options`` are the caller's connector settings, such as ``kafka.bootstrap.servers`` and the
    ``kafka.sasl.*`` and ``kafka.ssl.*`` credentials. They are passed through and never printed.
    To start topics at specific offsets, a ``catalog`` must list their partitions.
    """

    spark: SparkSession
    options: Mapping[str, str] = field(repr=False)
    text_bodies: bool = False
    connector: str = "kafka"
    catalog: DataFrame | None = None

    def read(self, subscription: Subscription = ALL_TOPICS) -> DataFrame:
        reader = self.spark.read.format(self.connector)
        return self._envelopes(
            reader.options(**self.reader_options(subscription)).load()
        )

    def stream(
        self,
        subscription: Subscription = ALL_TOPICS,
        start: StartPosition = EARLIEST_START,
        job_folder: str | None = None,
    ) -> DataFrame:
        """Stream topics like ``StoredLog.stream``. The connector checkpoints the starting offsets itself."""
        reader = self.spark.readStream.format(self.connector)
        return self._envelopes(
            reader.options(**self.reader_options(subscription, start)).load()
        )

    def reader_options(
        self, subscription: Subscription, start: StartPosition = EARLIEST_START
    ) -> dict[str, str]:
        start_options = _start_options(subscription, start, self.catalog)
        return {**self.options, **_subscription_options(subscription), **start_options}

    def _envelopes(self, raw_df: DataFrame) -> DataFrame:
        return raw_df.selectExpr(
            "topic",
            "partition AS partition_id",
            "offset AS msg_offset",
            "timestamp AS ts",
            "current_timestamp() AS arrived_at",
            "key AS msg_key",
            (
                "make_valid_utf8(string(value)) AS msg"
                if self.text_bodies
                else "value AS msg"
            ),
        )


def save_start_settings(
    offsets: DataFrame, topics: Sequence[str], reset_policy: str, path: str
) -> None:
    """Save the connector options that start ``topics`` (all if empty) at ``offsets``, as ``(key, value)`` rows."""
    topics = topics or sorted(
        row.topic for row in offsets.select("topic").distinct().collect()
    )
    if topics:
        start = StartPosition(
            reset_policy,
            offsets=offsets.withColumnRenamed("start_offset", "next_offset"),
        )
        options = BrokerLog(offsets.sparkSession, {}, catalog=offsets).reader_options(
            Subscription(topics), start
        )
        entries = explode(
            map_from_arrays(lit(list(options)), lit(list(options.values())))
        )
        SavedTable(offsets.sparkSession, path).save(
            offsets.sparkSession.range(0, 1, numPartitions=1).select(entries)
        )


def _subscription_options(subscription: Subscription) -> dict[str, str]:
    if subscription.pattern:
        return {"subscribePattern": subscription.pattern}
    if subscription.topics:
        return {"subscribe": ",".join(subscription.topic_list)}
    assignment = {
        topic: list(partition_ids)
        for topic, partition_ids in subscription.partitions.items()
    }
    return {"assign": json.dumps(assignment)}


def _start_options(
    subscription: Subscription, start: StartPosition, catalog: DataFrame | None
) -> dict[str, str]:
    if start.time is not None:
        return {
            "startingTimestamp": f"{start.time.timestamp() * 1000:.0f}",
            "startingOffsetsByTimestampStrategy": "latest",
        }
    if start.offsets is None:
        return {"startingOffsets": start.edge}
    # The connector requires an offset for every subscribed partition, and for no others.
    default_offset = _SENTINEL_OFFSETS[start.edge]
    offsets_by_topic = {
        topic: dict.fromkeys(partition_ids, default_offset)
        for topic, partition_ids in _partitions(subscription, catalog).items()
    }
    explicit_offsets = (
        start.offsets.where(subscription.matches())
        .where("next_offset >= 0")
        .select(*PARTITION, "next_offset")
    )
    for topic, partition_id, offset in explicit_offsets.collect():
        if partition_id in offsets_by_topic.get(topic, ()):
            offsets_by_topic[topic][partition_id] = offset
    return {"startingOffsets": json.dumps(offsets_by_topic, sort_keys=True)}


def _partitions(
    subscription: Subscription, catalog: DataFrame | None
) -> Mapping[str, Sequence[int]]:
    if subscription.partitions:
        return subscription.partitions
    partitions_by_topic = {}
    if catalog is not None:
        subscribed_df = catalog.where(subscription.matches())
        partitions_by_topic = dict(
            subscribed_df.groupBy("topic").agg(collect_set("partition_id")).collect()
        )
    unknown_topics = [
        topic for topic in subscription.topic_list if topic not in partitions_by_topic
    ]
    if unknown_topics or not partitions_by_topic:
        topics_label = ", ".join(unknown_topics) or subscription.pattern
        raise ValueError(
            f"the partitions of {topics_label} are unknown: assign them, or list them in the catalog"
        )
    return partitions_by_topic
