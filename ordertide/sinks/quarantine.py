"""Where rejected messages are kept, untouched, in folders by log and reason."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordertide.sinks.tables import AppendTable, SavedTable, rebalance_by

REJECT_SCHEMA = """log_name string, topic string, partition_id int, msg_offset bigint, ts timestamp,
    reason string, member_name string, msg binary"""
_PARTITION_COLUMNS = ["log_name", "reason"]


class Quarantine(AppendTable):
    """A streaming job's rejected messages, with one directory per batch that has rejects."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, REJECT_SCHEMA, _PARTITION_COLUMNS)

    def append(self, df: DataFrame, write_id: str) -> None:
        if not df.isEmpty():
            super().append(rebalance_by(df, _PARTITION_COLUMNS), write_id)


def save_rejects(rejects: DataFrame, path: str) -> DataFrame:
    """Save a batch job's rejects, replacing those of the previous run, and read them back."""
    return SavedTable(rejects.sparkSession, path).save(
        rebalance_by(rejects, _PARTITION_COLUMNS), _PARTITION_COLUMNS
    )
