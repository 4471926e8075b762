"""Reconstruct the current state of source tables from CDC events, regardless of arrival order.

A row's state depends only on its latest insert or delete and the latest update to each column. Each
of these is stored in a *slot*, using last-write-wins by trail position. This is a plain aggregation
however often a row changes, and a delete stays in its slot as a tombstone to suppress older changes.
A row is reconstructed by applying the updates that follow its latest insert or delete.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, when

from ordertide.functions.arrays import deduplicate_keep_last
from ordertide.functions.cdc import DELETE, UPDATE, column_image_sql
from ordertide.functions.keys import MESSAGE_KEY_COLUMNS
from ordertide.operators.changes import (
    CHANGE_KEY_COLUMNS,
    IS_ROW_CHANGE,
    ROW_FIELDS,
    ROW_ID_SQL,
    SOURCE_ROW_KEY_COLUMNS,
    TRAIL_ORDER,
    effect,
)
from ordertide.operators.decode import decode_flat_records
from ordertide.operators.keyed import aggregate, first_per_key, last_per_key
from ordertide.operators.skew import repartition_by_keys

# Grouping sorts by these keys. Putting the row id last keeps similar rows adjacent, improving shuffle compression.
_ROW_KEY = ["table_name", "source", "row_id"]
_SLOT_KEY = ["column_index", "resets", *_ROW_KEY]
_CELLS_TYPE = "array<struct<index: int, text: string>>"
ORIGIN = f"struct({', '.join(MESSAGE_KEY_COLUMNS)})"
ORIGIN_TYPE = "struct<topic: string, partition_id: int, msg_offset: bigint>"
ROW_CHANGE_SCHEMA = f"""
    trail_rba int, trail_seq bigint, source string, topic string, partition_id int, msg_offset bigint,
    effect struct<table_name: string, row_id: string, operation_type: int, cells: {_CELLS_TYPE}>"""
SLOT_SCHEMA = f"""
    row_id string, source string, table_name string, resets boolean, column_index int,
    trail_seq bigint, trail_rba int, place int, deletes boolean, cells {_CELLS_TYPE}, origin {ORIGIN_TYPE}"""


def row_effect() -> Column:
    """Build a struct of a flat record's target row and the columns it sets; null if it is not a row change."""
    assigned_columns = (
        f"filter(value_columns, c -> c.new_have AND operation_type != {DELETE})"
    )
    cells = f"transform({assigned_columns}, c -> struct(c.index AS index, {column_image_sql('c', 'new')} AS text)) AS cells"
    return effect(
        expr(IS_ROW_CHANGE), ["table_name", ROW_ID_SQL, "operation_type", cells]
    )


def to_slots(changes: DataFrame) -> DataFrame:
    """Explode changes with a ``row_effect`` into slots. An update that sets no columns still produces one slot."""
    effects = changes.where("effect IS NOT NULL").selectExpr(
        "source", *TRAIL_ORDER, "effect.*", f"{ORIGIN} AS origin"
    )
    updated_cells_sql = (
        f"posexplode_outer(if(operation_type = {UPDATE}, cells, NULL)) AS (place, cell)"
    )
    return effects.selectExpr("*", updated_cells_sql).selectExpr(
        *SOURCE_ROW_KEY_COLUMNS,
        f"operation_type != {UPDATE} AS resets",
        "cell.index AS column_index",
        *TRAIL_ORDER,
        "place",
        f"operation_type = {DELETE} AS deletes",
        "if(cell IS NULL, cells, array(cell)) AS cells",
        "origin",
    )


def latest_slots(slots: DataFrame) -> DataFrame:
    """Return the latest write to each slot of each row, by trail position."""
    return last_per_key(slots, _SLOT_KEY, [*TRAIL_ORDER, "place"])


def build_slots_from_log(log: DataFrame, predicate: Column) -> DataFrame:
    """Compute ``latest_slots`` over a complete change log, for flat records matching ``predicate``.

    ``origin`` is dropped because no duplicate can arrive later to supersede a change.
    """
    decoded = decode_flat_records(
        log, MESSAGE_KEY_COLUMNS, [*CHANGE_KEY_COLUMNS, *ROW_FIELDS]
    )
    changes = decoded.select(
        *CHANGE_KEY_COLUMNS,
        *MESSAGE_KEY_COLUMNS,
        when(predicate, row_effect()).alias("effect"),
    )
    return latest_slots(
        to_slots(first_per_key(changes, CHANGE_KEY_COLUMNS, MESSAGE_KEY_COLUMNS)).drop(
            "origin"
        )
    )


def current_rows(slots: DataFrame) -> DataFrame:
    """Reconstruct the non-deleted rows from ``latest_slots``, with values keyed by column index."""
    return latest_row_states(slots).where("NOT deleted").drop("deleted")


def latest_row_states(slots: DataFrame) -> DataFrame:
    """Return the ``current_rows`` plus tombstones, which are flagged ``deleted`` and have no values."""
    # Even a hot row has only a few slots at this point, so shuffle them first and collect them afterwards.
    slots_by_row = aggregate(
        repartition_by_keys(slots, _ROW_KEY).selectExpr(
            "*", "struct(trail_seq, trail_rba) AS at"
        ),
        _ROW_KEY,
        reset_at="max(if(resets, at, NULL))",
        # The list is bounded: a row has at most one slot per table column, plus two.
        steps="sort_array(collect_list(struct(at, deletes, cells)))",
    )
    cells_since_reset = (
        "flatten(filter(steps, step -> reset_at IS NULL OR step.at >= reset_at).cells)"
    )
    return slots_by_row.selectExpr(
        "source",
        "table_name",
        "row_id",
        f"map_from_entries({deduplicate_keep_last(cells_since_reset, 'index')}) AS column_values",
        *(f"element_at(steps, -1).at.{name} AS {name}" for name in TRAIL_ORDER),
        "element_at(steps, -1).deletes AS deleted",
    )
