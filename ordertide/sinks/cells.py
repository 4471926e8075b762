"""Keyed cell stores and their sorted, range-partitioned layout for bulk loading."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp, expr, lit

from ordertide.functions.keys import extract_row_key_day
from ordertide.operators.cells import (
    CELL_KEY_COLUMNS,
    STORE_CELL_KEY_COLUMNS,
    cell_map,
    with_range_id,
)
from ordertide.operators.keyed import aggregate
from ordertide.operators.skew import (
    lookup_join,
    stage_if_large,
    filter_since_batch_start,
    prune_by_join_keys,
)
from ordertide.sinks.tables import KeyedTable, SavedTable, rebalance_by

_VERSION_TYPE = (
    "struct<at: timestamp, topic: string, partition_id: int, number: bigint>"
)
_SCHEMA = f"""store_name string, row_key string, col_family string, qualifier string,
    cell_value string, version {_VERSION_TYPE}, stored_at timestamp, day string"""
_PARTITION_COLUMNS = ["store_name", "day"]


def message_version() -> Column:
    """Build a cell version that sorts in the log order of the source message."""
    return expr(f"cast((ts, topic, partition_id, msg_offset) AS {_VERSION_TYPE})")


def put_version() -> Column:
    """Build a cell version that sorts by a put's write time, then its ID."""
    return expr(f"cast((written_at, '', 0, put_id) AS {_VERSION_TYPE})")


class CellStores(KeyedTable):
    """Named stores of string-valued cells. An upsert modifies only the given cells.

    If a store's cells have a ``version``, the highest wins regardless of arrival order; unversioned
    stores are last-write-wins. Rows whose key ends in a day or an hour are partitioned by day.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(
            spark,
            path,
            _SCHEMA,
            [*STORE_CELL_KEY_COLUMNS, "day"],
            ["version"],
            _PARTITION_COLUMNS,
        )

    def upsert(
        self,
        cells: DataFrame,
        write_id: str | None = None,
        store_name: str | None = None,
        stored_at: datetime | None = None,
    ) -> None:
        """Upsert ``cells`` (one row per cell) into ``store_name``, or by default the store named in each row."""
        updates = cells.select(
            *CELL_KEY_COLUMNS,
            lit(store_name).alias("store_name") if store_name else "store_name",
            "cell_value",
            (
                "version"
                if "version" in cells.columns
                else lit(None).cast(_VERSION_TYPE).alias("version")
            ),
            (lit(stored_at) if stored_at else current_timestamp()).alias("stored_at"),
            extract_row_key_day("row_key").alias("day"),
        )
        self.add(rebalance_by(updates, _PARTITION_COLUMNS), write_id)

    def cells(self, store_name: str, row_keys: DataFrame | None = None) -> DataFrame:
        """Return a store's visible cells, optionally filtered to ``row_keys`` with partition pruning by day."""
        cells = self.read().where(col("store_name") == store_name)
        if row_keys is None:
            return cells
        return prune_by_join_keys(
            cells, row_keys.select(extract_row_key_day("row_key").alias("day"))
        ).join(row_keys, "row_key", "left_semi")

    def puts(self, write_id: str) -> DataFrame:
        """Return the cells a recent upsert made visible, as one ``cells`` map per row key and column family.

        Applying these puts unconditionally in upsert order keeps a replica in sync with this store.
        """
        written = self.as_written(write_id)
        stored_versions = filter_since_batch_start(
            self.as_written(), written, "version.at"
        ).selectExpr(*STORE_CELL_KEY_COLUMNS, "version AS rival")
        superseded_cells = written.join(stored_versions, STORE_CELL_KEY_COLUMNS).where(
            "rival > version"
        )
        visible_cells = written.join(
            superseded_cells, STORE_CELL_KEY_COLUMNS, "left_anti"
        )
        return aggregate(
            visible_cells, ["row_key", "store_name", "col_family"], cells=cell_map()
        )


def write_key_ranges(
    cells: DataFrame, split_points: Sequence[str], path: str
) -> DataFrame:
    """Write cells partitioned by key range and return them with their position in the range, ``range_pos``.

    Each partition holds sorted, non-overlapping files, so many tasks can write a large range.
    """
    sort_columns = ["range_id", *CELL_KEY_COLUMNS]
    cells_with_range = with_range_id(
        cells.select(*CELL_KEY_COLUMNS, "cell_value"), split_points
    )
    sorted_cells = cells_with_range.repartitionByRange(
        *sort_columns
    ).sortWithinPartitions(*sort_columns)
    written = SavedTable(cells.sparkSession, path).save(
        sorted_cells, folders=["range_id"]
    )

    indexed_cells = written.selectExpr(
        "*", "_metadata.file_name AS file", "_metadata.row_index AS place"
    )
    cell_counts = aggregate(indexed_cells, ["range_id", "file"], cell_cnt="count(*)")
    file_stats = indexed_cells.where("place = 0").join(
        cell_counts, ["range_id", "file"]
    )
    cumsum_sql = f"sum(cell_cnt) OVER (PARTITION BY range_id ORDER BY {', '.join(CELL_KEY_COLUMNS)})"
    file_offsets = stage_if_large(
        file_stats.selectExpr(
            "range_id", "file", f"{cumsum_sql} - cell_cnt AS cells_before"
        )
    )
    return lookup_join(
        indexed_cells, file_offsets, ["range_id", "file"], "inner"
    ).selectExpr(*cells_with_range.columns, "cells_before + place + 1 AS range_pos")
