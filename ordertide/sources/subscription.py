"""Topic subscriptions and start positions for log consumers."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from ordertide.operators.offsets import (
    EARLIEST,
    validate_offset_reset,
    validate_start_time,
)


@dataclass(frozen=True)
class Subscription:
    """A subscription to exactly one of: topics (list or comma-separated), a topic regex, or partitions by topic."""

    topics: str | Sequence[str] | None = None
    pattern: str | None = None
    partitions: Mapping[str, Sequence[int]] | None = None

    def __post_init__(self) -> None:
        if sum(map(bool, (self.topics, self.pattern, self.partitions))) != 1:
            raise ValueError(
                "subscribe to exactly one of: topics, a pattern, or partitions"
            )

    @property
    def topic_list(self) -> list[str]:
        return (
            self.topics.split(",")
            if isinstance(self.topics, str)
            else list(self.topics or [])
        )

    def matches(self) -> Column:
        """Return the filter predicate for a stored log. A pattern must match the entire topic name."""
        if self == ALL_TOPICS:
            return lit(True)
        topic = col("topic")
        if self.pattern:
            return topic.rlike(rf"\A(?:{self.pattern})\z")
        if self.topics:
            return topic.isin(self.topic_list)
        partition_filters = (
            (topic == topic_name) & col("partition_id").isin(list(partition_ids))
            for topic_name, partition_ids in self.partitions.items()
        )
        return reduce(or_, partition_filters)


ALL_TOPICS = Subscription(pattern=".*")


@dataclass(frozen=True)
class StartPosition:
    """The start position of a new consumer. Checkpointed progress takes precedence after a restart.

    ``time`` seeks to each partition's first message at or after that timestamp. ``offsets`` holds
    ``next_offset`` per partition. If neither is set, or ``offsets`` has no valid entry for a partition,
    ``edge`` is the offset reset policy. For a stored log, ``joined_at`` resolves the latest offsets
    as of an earlier arrival time.
    """

    edge: str = EARLIEST
    time: datetime | None = None
    offsets: DataFrame | None = None
    joined_at: datetime | None = None

    def __post_init__(self) -> None:
        validate_offset_reset(self.edge)
        if self.time is not None:
            validate_start_time(self.time)
            if self.offsets is not None:
                raise ValueError("start at a time or at offsets, not both")

    @property
    def skips_nothing(self) -> bool:
        return self.edge == EARLIEST and self.time is None and self.offsets is None


EARLIEST_START = StartPosition()
