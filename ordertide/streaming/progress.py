"""Consumer progress tracking, and message counters for a topic list that may change between runs.

Both keep one row per partition, so they use Spark's built-in aggregation state, which is checkpointed
with the offsets. They write absolute values, so replaying a batch is idempotent.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from ordertide.functions.keys import MESSAGE_KEY_COLUMNS, PARTITION
from ordertide.operators.offsets import consumed_offsets
from ordertide.sinks.tables import KeyedTable
from ordertide.sources.broker import BrokerLog
from ordertide.sources.stored import StoredLog
from ordertide.sources.subscription import EARLIEST_START, StartPosition, Subscription
from ordertide.streaming.job import MergeJob, await_all_queries
from ordertide.workspace import glob_paths, create_empty_df

_KEYS = ["log_name", *PARTITION]
_SCHEMA = """log_name string, topic string, partition_id int,
    first_offset bigint, next_offset bigint, last_ts timestamp, row_cnt bigint"""


def union_log_positions(logs: Mapping[str, DataFrame]) -> DataFrame:
    """Union the message positions of several logs into one stream, tagged with ``log_name``."""
    tagged_dfs = (
        log.select(lit(name).alias("log_name"), *MESSAGE_KEY_COLUMNS, "ts")
        for name, log in logs.items()
    )
    return reduce(DataFrame.unionByName, tagged_dfs)


@dataclass(kw_only=True)
class ProgressTracker(MergeJob):
    """Publish the consumed offsets of each partition in a ``union_log_positions`` stream."""

    output_mode = "update"
    aggregates = True

    @cached_property
    def progress(self) -> KeyedTable:
        return KeyedTable(
            self.spark, self.path("progress"), _SCHEMA, _KEYS, version=["next_offset"]
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return consumed_offsets(stream, _KEYS)

    def merge(self, batch: DataFrame, write_id: str) -> None:
        self.progress.add(batch, write_id)

    def result(self) -> DataFrame:
        return self.progress.read()


@dataclass
class TopicCounters:
    """Count messages per partition for a topic list that may change between runs.

    Spark does not let a query change its subscription, so each topic has its own query and
    checkpoint. A topic removed from the list keeps its totals and resumes if it is added again.
    """

    spark: SparkSession
    folder: str

    def start(
        self,
        log: StoredLog | BrokerLog,
        topics: Sequence[str],
        start_position: StartPosition = EARLIEST_START,
        live: bool = False,
    ) -> list[StreamingQuery]:
        """Start one query per topic.

        ``start_position`` applies only to the first run; topics added later start from the earliest offset.
        """
        if self._known_topics():
            start_position = EARLIEST_START
        queries = []
        for topic in dict.fromkeys(topics):
            tracker = self._tracker(topic)
            stream = log.stream(Subscription([topic]), start_position, tracker.folder)
            queries.append(tracker.start(union_log_positions({topic: stream}), live))
        return queries

    def drain(
        self,
        log: StoredLog | BrokerLog,
        topics: Sequence[str],
        start_position: StartPosition = EARLIEST_START,
    ) -> DataFrame:
        await_all_queries(self.start(log, topics, start_position))
        return self.result()

    def result(self) -> DataFrame:
        """Return ``cnt`` for every partition consumed in any run."""
        topic_dfs = (self._tracker(topic).result() for topic in self._known_topics())
        progress = reduce(
            DataFrame.unionByName, topic_dfs, create_empty_df(self.spark, _SCHEMA)
        )
        return progress.selectExpr(*PARTITION, "row_cnt AS cnt")

    def _tracker(self, topic: str) -> ProgressTracker:
        return ProgressTracker(
            self.spark, f"{self.folder}/topic-{quote(topic, safe='')}"
        )

    def _known_topics(self) -> list[str]:
        topic_dirs = glob_paths(self.spark, f"{self.folder}/topic-*")
        return [unquote(topic_dir.rpartition("/topic-")[2]) for topic_dir in topic_dirs]
