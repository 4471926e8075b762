"""A deduplicated log archive, partitioned by topic and local day."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_set, lit

from ordertide.functions.keys import MESSAGE_KEY_COLUMNS
from ordertide.functions.time import LOCAL_ZONE, local_day
from ordertide.operators.keyed import aggregate
from ordertide.operators.skew import lookup_join, stage_if_large
from ordertide.sinks.tables import deduplicate_by_partition
from ordertide.workspace import create_append_writer, glob_paths, create_empty_df, stage

_PARTITION_COLUMNS = ["topic", "day"]


@dataclass(frozen=True)
class Archive:
    """An archive in plain partitioned Parquet, so it can be replayed as a stored log with ``schema``."""

    spark: SparkSession
    path: str
    schema: str
    zone: str = LOCAL_ZONE

    def add(self, log: DataFrame) -> None:
        """Append only the messages not yet archived, so adding a batch is idempotent."""
        batch_df = log.withColumn("day", local_day("ts", self.zone))
        candidates = batch_df.withColumn("is_new", lit(True))
        if self._exists():
            existing_keys = self._stored_near(batch_df).withColumn("is_new", lit(False))
            candidates = candidates.unionByName(existing_keys, allowMissingColumns=True)
        new_messages = (
            deduplicate_by_partition(
                candidates, _PARTITION_COLUMNS, MESSAGE_KEY_COLUMNS, order="is_new"
            )
            .where("is_new")
            .drop("is_new")
        )
        sorted_df = new_messages.sortWithinPartitions(
            *_PARTITION_COLUMNS, "partition_id", "msg_offset"
        )
        create_append_writer(sorted_df).partitionBy(*_PARTITION_COLUMNS).parquet(
            self.path
        )

    def read(self, days: Sequence[str] | None = None) -> DataFrame:
        """Read the full archive, or only the given ``yyyy-MM-dd`` days without listing other partitions."""
        schema = f"{self.schema}, day string"
        if days is None:
            paths = [self.path] if self._exists() else []
        else:
            paths = glob_paths(
                self.spark, f"{self.path}/topic=*/day={{{','.join(days)}}}"
            )
        if not paths:
            return create_empty_df(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*paths).fillna("", ["topic"])

    def summary(self) -> DataFrame:
        return aggregate(
            self.read(),
            _PARTITION_COLUMNS,
            msg_cnt="count(*)",
            body_bytes="sum(coalesce(octet_length(msg), 0))",
            first_ts="min(ts)",
            last_ts="max(ts)",
        )

    def _stored_near(self, batch_df: DataFrame) -> DataFrame:
        """Return the archived message keys the batch could duplicate: those in its days and offset ranges."""
        keys = [*_PARTITION_COLUMNS, "partition_id"]
        offset_ranges = stage_if_large(
            aggregate(batch_df, keys, least="min(msg_offset)", most="max(msg_offset)")
        )
        days = offset_ranges.agg(collect_set("day")).first()[0]
        archived_df = self.read(days).select(*keys, "msg_offset")
        in_range_df = lookup_join(archived_df, offset_ranges, keys, "inner").where(
            "msg_offset BETWEEN least AND most"
        )
        return stage(in_range_df.select(*MESSAGE_KEY_COLUMNS, "day"))

    def _exists(self) -> bool:
        return bool(glob_paths(self.spark, f"{self.path}/topic=*"))
