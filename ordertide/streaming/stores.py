"""Jobs that apply a stream of writes to the keyed stores."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, lit, map_from_arrays, struct

from ordertide.functions.keys import LOG_ORDER, salted_row_key
from ordertide.functions.time import window_end
from ordertide.operators import cells, relations
from ordertide.operators.keyed import aggregate, last_per_key
from ordertide.operators.screening import drop_valid_bodies
from ordertide.operators.skew import filter_since_batch_start
from ordertide.sinks.cells import message_version, put_version
from ordertide.sinks.connector import Connector
from ordertide.sinks.tables import KeyedTable, MergeTable
from ordertide.streaming.job import MergeJob, ValidatingJob, StoreJob
from ordertide.streaming.state import stored_since
from ordertide.workspace import stage

WRITE_INTERVAL = timedelta(seconds=30)


@dataclass(kw_only=True)
class CellUpserter(StoreJob):
    """Upsert cells from a stream of puts. An out-of-order put never overwrites a newer version."""

    every: timedelta = WRITE_INTERVAL

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream

    def merge(self, batch: DataFrame, write_id: str) -> None:
        self.upsert(
            cells.get_visible_cells(batch).withColumn("version", put_version()),
            write_id,
        )

    def result(self) -> DataFrame:
        """Return the contents of the stores as wide rows."""
        keys = ["row_key", "col_family", "store_name"]
        wide_df = aggregate(
            self.stores.read(),
            keys,
            cells=cells.cell_map(),
            updated_at="max(version.at)",
        )
        return wide_df.select(
            "store_name", "row_key", "col_family", "cells", "updated_at"
        )


@dataclass(kw_only=True)
class RelationIndex(ValidatingJob, StoreJob):
    """Upsert the latest link per trade and system into the relation store, using a salted row key."""

    log_name = "relation_log"
    every: timedelta = WRITE_INTERVAL

    def prepare(self, stream: DataFrame) -> DataFrame:
        return drop_valid_bodies(relations.validate_links(stream), "body")

    def accept(self, messages: DataFrame, write_id: str) -> None:
        links = relations.current_links(relations.accepted_links(messages))
        cell_updates = relations.links_to_cells(
            links.withColumn("version", message_version()), "version"
        )
        self.upsert(cell_updates, write_id, relations.RELATION_STORE)

    def result(self) -> DataFrame:
        return relations.cells_to_links(self.stores.cells(relations.RELATION_STORE))


@dataclass(kw_only=True)
class RowPutForwarder(ValidatingJob):
    """Forward one full-row put per row key and arrival-time ``window`` to an external keyed table.

    A link superseded by a newer one produces no put. Each row's puts are sent to ``forward`` in order
    from a single task, so the target table can apply them unconditionally.
    """

    log_name = "relation_log"
    every: timedelta = WRITE_INTERVAL
    window: timedelta = WRITE_INTERVAL
    store_name: str = relations.RELATION_STORE
    forward: Connector | None = None

    @cached_property
    def puts(self) -> KeyedTable:
        position_type = "struct<ts: timestamp, topic: string, partition_id: int, msg_offset: bigint>"
        schema = f"row_key string, batch_end timestamp, position {position_type}, members array<string>"
        return KeyedTable(
            self.spark,
            self.path("puts"),
            schema,
            ["row_key", "batch_end"],
            ["position"],
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        windowed_df = stream.withColumn(
            "batch_end", window_end("arrived_at", self.window)
        )
        return drop_valid_bodies(
            relations.validate_links(windowed_df), "body", "batch_end"
        )

    def accept(self, messages: DataFrame, write_id: str) -> None:
        links = relations.accepted_links(messages, "batch_end").select(
            salted_row_key("trade_id", "sys_code").alias("row_key"),
            "batch_end",
            struct(*LOG_ORDER).alias("position"),
            array(*relations.LINK_COLUMNS).alias("members"),
        )
        self.puts.add(self._winners(links), write_id)
        if self.forward is not None:
            sorted_puts = (
                self.puts.as_written(write_id)
                .repartition("row_key")
                .sortWithinPartitions("batch_end")
            )
            self.forward.write(self._as_puts(sorted_puts))

    def result(self) -> DataFrame:
        return self._as_puts(self.puts.read())

    def _winners(self, links: DataFrame) -> DataFrame:
        """Return the latest link per row key and window, if newer than those of earlier windows and batches."""
        candidates = last_per_key(links, ["row_key", "batch_end"], ["position"])
        if self.puts.exists():
            prior_puts = filter_since_batch_start(
                self.puts.as_written(), links, "position.ts"
            ).join(links, "row_key", "left_semi")
            latest_positions = aggregate(
                prior_puts, ["row_key"], position="max(position)"
            )
            candidates = candidates.unionByName(
                latest_positions, allowMissingColumns=True
            )
        window_spec = "PARTITION BY row_key ORDER BY batch_end NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
        flagged_df = candidates.selectExpr(
            "*", f"max(position) OVER ({window_spec}) >= position AS overtaken"
        )
        return flagged_df.where("batch_end IS NOT NULL AND overtaken IS NOT TRUE").drop(
            "overtaken"
        )

    def _as_puts(self, latest_links: DataFrame) -> DataFrame:
        return latest_links.select(
            "batch_end",
            "row_key",
            lit(self.store_name).alias("store_name"),
            lit(cells.COLUMN_FAMILY).alias("col_family"),
            map_from_arrays(lit(relations.LINK_MEMBERS), "members").alias("cells"),
        )


@dataclass(kw_only=True)
class RelationBatchWriter(MergeJob):
    """Bulk-write valid links tagged with their arrival-time ``window``, and record per-window counts in a ledger."""

    every: timedelta = WRITE_INTERVAL
    window: timedelta = WRITE_INTERVAL

    @cached_property
    def puts(self) -> MergeTable:
        link_ddl = ", ".join(f"{name} string" for name in relations.LINK_COLUMNS)
        position_ddl = "ts timestamp, topic string, partition_id int, msg_offset bigint"
        return MergeTable(
            self.spark,
            self.path("puts"),
            f"{position_ddl}, {link_ddl}, batch_end timestamp",
        )

    @cached_property
    def ledger(self) -> MergeTable:
        schema = (
            "batch_end timestamp, put_cnt bigint, key_cnt bigint, rejected_cnt bigint"
        )
        return MergeTable(self.spark, self.path("ledger"), schema, self._sum_by_batch)

    def prepare(self, stream: DataFrame) -> DataFrame:
        windowed_df = stream.withColumn(
            "batch_end", window_end("arrived_at", self.window)
        )
        return drop_valid_bodies(
            relations.validate_links(windowed_df), "body", "batch_end"
        ).drop("msg")

    def merge(self, batch: DataFrame, write_id: str) -> None:
        batch = stage(batch)
        # Write the ledger first: it counts the keys that are not yet in the puts table.
        self.ledger.add(self._ledger_entries(batch), write_id)
        self.puts.add(relations.accepted_links(batch, "batch_end"), write_id)

    def result(self) -> DataFrame:
        return self.ledger.read()

    def _ledger_entries(self, batch: DataFrame) -> DataFrame:
        keys = ["batch_end", *relations.LINK_KEY]
        keyed_df = batch.selectExpr(
            "*", "body.TRADE_ID AS trade_id", "body.SYS_CODE AS sys_code"
        )
        counts = aggregate(
            keyed_df,
            keys,
            put_cnt="count_if(reason IS NULL)",
            rejected_cnt="count(reason)",
        )
        existing_keys = (
            stored_since(self.puts, batch, "batch_end").select(*keys).distinct()
        )
        flagged_df = counts.join(
            existing_keys.withColumn("known", lit(True)), keys, "left"
        )
        return self._sum_by_batch(
            flagged_df.selectExpr("*", "int(put_cnt > 0 AND known IS NULL) AS key_cnt")
        )

    @staticmethod
    def _sum_by_batch(entries: DataFrame) -> DataFrame:
        sum_exprs = {
            name: f"sum({name})" for name in ("put_cnt", "key_cnt", "rejected_cnt")
        }
        return aggregate(entries, ["batch_end"], **sum_exprs)
