"""Batch and streaming readers for Parquet logs and tables with explicit schemas."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from ordertide.functions.keys import PARTITION
from ordertide.operators import offsets
from ordertide.operators.keyed import aggregate
from ordertide.sinks.tables import SavedTable
from ordertide.sources.subscription import (
    ALL_TOPICS,
    EARLIEST_START,
    StartPosition,
    Subscription,
)
from ordertide.workspace import glob_paths

ENVELOPE_SCHEMA = "topic string, partition_id int, msg_offset bigint, ts timestamp, arrived_at timestamp"
_CELL_KEY_SCHEMA = (
    "store_name string, row_key string, col_family string, qualifier string"
)
LOG_SCHEMAS = {
    "change_log": f"{ENVELOPE_SCHEMA}, msg_key binary, msg binary",
    "checkpoint_log": f"{ENVELOPE_SCHEMA}, msg binary",
    "table_log": f"{ENVELOPE_SCHEMA}, msg binary",
    "relation_log": f"{ENVELOPE_SCHEMA}, msg string",
    "action_log": f"{ENVELOPE_SCHEMA}, msg string",
    "standard_log": f"{ENVELOPE_SCHEMA}, msg string",
}
SCHEMAS = {
    **LOG_SCHEMAS,
    "token_lines": "line_id bigint, line string",
    "cell_puts": f"put_id bigint, {_CELL_KEY_SCHEMA}, cell_value string, written_at timestamp",
    "cell_requests": f"request_id bigint, {_CELL_KEY_SCHEMA}, as_of timestamp",
    "consumer_offsets": (
        "group_name string, topic string, partition_id int, next_offset bigint,"
        " committed_at timestamp"
    ),
    "partition_catalog": "topic string, partition_id int, source_name string, table_name string",
    "source_columns": (
        "table_name string, column_index int, column_name string, data_type string, is_key boolean"
    ),
}


@dataclass(frozen=True)
class StoredLog:
    """A log in a Parquet file or directory. ``options``, such as ``maxBytesPerTrigger``, are passed to the reader."""

    spark: SparkSession
    path: str
    schema: str
    options: Mapping[str, str] = field(default_factory=dict)

    def read(self, subscription: Subscription = ALL_TOPICS) -> DataFrame:
        df = (
            self.spark.read.schema(self.schema)
            .options(**self.options)
            .parquet(self.path)
        )
        return df.where(subscription.matches())

    def stream(
        self,
        subscription: Subscription = ALL_TOPICS,
        start: StartPosition = EARLIEST_START,
        job_folder: str | None = None,
    ) -> DataFrame:
        """Stream the subscribed messages, including files and topics added later.

        ``start`` applies only to a job's first run. The resolved offsets are saved in
        ``job_folder`` so that a restart does not skip messages.
        """
        reader = self.spark.readStream.schema(self.schema).options(**self.options)
        messages = reader.parquet(_as_glob(self.path)).where(subscription.matches())
        saved_offsets = (
            SavedTable(self.spark, f"{job_folder}/start_offsets")
            if job_folder
            else None
        )
        if saved_offsets and saved_offsets.exists():
            return offsets.read_from_offsets(
                messages, saved_offsets.read(), unlisted=True
            )
        if start.skips_nothing:
            return messages
        if saved_offsets is None:
            raise ValueError("a start other than the beginning needs the job's folder")
        if glob_paths(self.spark, f"{job_folder}/checkpoint"):
            return messages
        return offsets.read_from_offsets(
            messages,
            saved_offsets.save(self._starts(subscription, start)),
            unlisted=True,
        )

    def _starts(self, subscription: Subscription, start: StartPosition) -> DataFrame:
        log = self.read(subscription)
        if start.offsets is not None:
            start_offsets = offsets.resolve_log_start_offsets(
                log, {"given": start.offsets}, start.edge
            )
            return start_offsets.drop("start_kind")
        end_offsets = offsets.start_offsets_at_end(log, start.joined_at)
        if start.time is None:
            return end_offsets
        candidate_offsets = offsets.start_offsets_for_time(log, start.time).union(
            end_offsets
        )
        return aggregate(candidate_offsets, PARTITION, start_offset="min(start_offset)")


@dataclass(frozen=True)
class Tables:
    """A directory that stores each table as ``<name>.parquet``."""

    spark: SparkSession
    folder: str

    def log(self, name: str) -> StoredLog:
        return StoredLog(
            self.spark, f"{str(self.folder).rstrip('/')}/{name}.parquet", SCHEMAS[name]
        )

    def read(self, name: str) -> DataFrame:
        return self.log(name).read()

    def stream(self, name: str) -> DataFrame:
        return self.log(name).stream()


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files into a DataFrame with a ``line`` column."""
    return spark.read.text(path).withColumnRenamed("value", "line")


def _as_glob(path: str) -> str:
    """Convert a ``.parquet`` path to a glob that can match a file; file streams treat plain paths as directories."""
    if any(glob_char in path for glob_char in "{[*?") or not path.endswith(".parquet"):
        return path
    return path.removesuffix(".parquet") + ".{parquet}"
