"""Spark session setup for the CLI, and the library's tuning settings."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Unlike the INT96 default, this type has min/max statistics, so time filters can skip files.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Recording a Python call site for every column operation triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's defaults, which affect performance but not results."""
    options = {**SESSION_DEFAULTS, **(settings or {})}
    return SparkSession.builder.appName(app_name).config(map=options).getOrCreate()


@contextmanager
def collecting_by_sort(spark: SparkSession) -> Iterator[None]:
    """Temporarily collect lists with sort-based aggregation, so steps with the same keys share one sort.

    Otherwise each step tries object hash aggregation and falls back to its own sort beyond 128 groups.
    """
    key = "spark.sql.execution.useObjectHashAggregateExec"
    previous_value = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        yield
    finally:
        spark.conf.set(key, previous_value)


@dataclass(frozen=True)
class Setting:
    """An integer session setting with a default value."""

    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Maximum stored size, in bytes, of a table to broadcast.
BROADCAST_BYTES = Setting("spark.ordertide.broadcastBytes", 8 << 20)
# Row count above which a key is treated as a hot key and split across several tasks.
HOT_KEY_ROWS = Setting("spark.ordertide.hotKeyRows", 50_000)
# Maximum number of state store partitions for a streaming aggregation. Fixed at a job's first run.
STATE_PARTITIONS = Setting("spark.ordertide.statePartitions", 16)
