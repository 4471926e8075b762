"""Jobs that build, merge and audit the relation index and traverse its links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordertide.operators import cells, relations, screening
from ordertide.operators.relations import RELATION_STORE
from ordertide.sinks.quarantine import save_rejects
from ordertide.sinks.tables import SavedTable
from ordertide.sources.stored import Tables
from ordertide.streaming.stores import (
    RelationBatchWriter,
    RelationIndex,
    RowPutForwarder,
)
from ordertide.workspace import resolve_output_dir, stage


def order_relation_index(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream the relation log into an index of the latest link per trade and system."""
    job = RelationIndex(spark, resolve_output_dir(spark, out_dir))
    return job.drain(Tables(spark, tables_dir).stream("relation_log"))


def relation_write_batches(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the relation stream in 30-second batches, and return per-batch counts."""
    job = RelationBatchWriter(spark, resolve_output_dir(spark, out_dir))
    return job.drain(Tables(spark, tables_dir).stream("relation_log"))


def forward_row_puts(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Convert the relation stream to full-row puts for an external table, and return the recorded puts."""
    job = RowPutForwarder(spark, resolve_output_dir(spark, out_dir))
    return job.drain(Tables(spark, tables_dir).stream("relation_log"))


def merge_relation_index(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the relation log into a new version of the store, recording each cell's merge outcome."""
    tables = Tables(spark, tables_dir)
    output_path = resolve_output_dir(spark, out_dir)
    validated = stage(
        screening.drop_valid_bodies(
            relations.validate_links(tables.read("relation_log")), "body"
        )
    )
    save_rejects(
        screening.rejects(validated, "relation_log"), f"{output_path}/quarantine"
    )

    store = SavedTable(spark, f"{output_path}/{RELATION_STORE}")
    existing_cells = store.read() if store.exists() else _stored_cells(tables)
    updates = relations.links_to_cells(
        relations.current_links(relations.accepted_links(validated))
    )
    return store.save(cells.upsert_cells(existing_cells, updates).drop("old_value"))


def audit_relation_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find relation store rows with missing cells, placeholder values or incorrect row keys."""
    return relations.audit_relation_store(_stored_cells(Tables(spark, tables_dir)))


def relation_link_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return every version of each link with its validity period (SCD Type 2); the index keeps only the latest."""
    return relations.link_history(
        relations.valid_links(Tables(spark, tables_dir).read("relation_log"))
    )


def outer_order_index(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a reverse index from each external order to its currently linked trades."""
    index = relations.outer_order_index(_current_links(spark, tables_dir))
    sorted_index = index.orderBy("outer_order_id", "trade_id")
    return SavedTable(spark, resolve_output_dir(spark, out_dir)).save(sorted_index)


def linked_order_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find connected components of trades linked by shared external orders."""
    return relations.linked_order_groups(_current_links(spark, tables_dir))


def order_chain_roots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resolve each follow-up trade to its root by traversing parent links, and flag cycles."""
    return relations.order_chain_roots(_current_links(spark, tables_dir))


def _current_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    return relations.current_links(
        relations.valid_links(Tables(spark, tables_dir).read("relation_log"))
    )


def _stored_cells(tables: Tables) -> DataFrame:
    return cells.get_visible_cells(tables.read("cell_puts"), [RELATION_STORE])
