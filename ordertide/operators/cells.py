"""Wide-column stores modelled as tables of cells: version resolution, lookups, upserts and key ranges.

A cell is identified by store, row key, column family and qualifier, and holds a string. Its visible
version is the put with the latest ``written_at``, with ties broken by the highest ``put_id``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, size, struct

from ordertide.functions.text import string_or_null_literal
from ordertide.operators.keyed import aggregate, last_per_key
from ordertide.operators.ordered import (
    group_size,
    build_ordered_groups,
    previous_non_null,
    row_number,
)
from ordertide.operators.skew import lookup_join, stage_if_large

COLUMN_FAMILY = "F1"
CELL_KEY_COLUMNS = ["row_key", "col_family", "qualifier"]
STORE_CELL_KEY_COLUMNS = [*CELL_KEY_COLUMNS, "store_name"]
PUT_ORDER = ["written_at", "put_id"]


def to_cells(
    df: DataFrame,
    qualifiers: Mapping[str, str],
    keep_cols: Sequence[str] = (),
    family: str = COLUMN_FAMILY,
) -> DataFrame:
    """Unpivot rows into one string cell per ``row_key`` and qualifier. ``qualifiers`` maps qualifier to column."""
    cells = [
        struct(
            lit(qualifier).alias("qualifier"),
            string_or_null_literal(col(column)).alias("cell_value"),
        )
        for qualifier, column in qualifiers.items()
    ]
    return df.select(
        "row_key", lit(family).alias("col_family"), inline(array(*cells)), *keep_cols
    )


def series_to_cells(
    points: DataFrame, qualifier: str, value: str, family: str = COLUMN_FAMILY
) -> DataFrame:
    """Convert each point to a string cell, taking the qualifier from a data column to produce wide rows."""
    return points.withColumn("col_family", lit(family)).selectExpr(
        "row_key",
        "col_family",
        f"{qualifier} AS qualifier",
        f"string({value}) AS cell_value",
    )


def cell_map(qualifier: str = "qualifier", value: str = "cell_value") -> str:
    """Return a SQL aggregate that collects a store row's cells into a qualifier-to-value map (wide format)."""
    return f"map_from_entries(sort_array(collect_list(struct({qualifier}, {value}))))"


def get_visible_cells(
    puts: DataFrame, store_names: Sequence[str] | None = None
) -> DataFrame:
    """Return the latest put for each cell, optionally filtered to ``store_names``."""
    if store_names is not None:
        puts = puts.where(col("store_name").isin(*store_names))
    return last_per_key(puts, STORE_CELL_KEY_COLUMNS, PUT_ORDER)


def get_latest_cells(puts: DataFrame) -> DataFrame:
    """Return the latest value and the number of distinct puts for each cell."""
    compacted = last_per_key(
        puts.distinct(), STORE_CELL_KEY_COLUMNS, PUT_ORDER, put_cnt="count(*)"
    )
    return compacted.select(
        "store_name", *CELL_KEY_COLUMNS, "cell_value", "written_at", "put_cnt"
    )


def lookup_cells(requests: DataFrame, puts: DataFrame) -> DataFrame:
    """Look up the current value of each requested cell and flag whether one was found."""
    current = stage_if_large(
        get_visible_cells(puts).select(*STORE_CELL_KEY_COLUMNS, "cell_value")
    )
    joined = lookup_join(
        requests.select("request_id", *STORE_CELL_KEY_COLUMNS),
        current,
        STORE_CELL_KEY_COLUMNS,
    )
    return joined.selectExpr(
        "request_id", "cell_value IS NOT NULL AS found", "cell_value"
    )


def lookup_cells_as_of(requests: DataFrame, puts: DataFrame) -> DataFrame:
    """Return the put visible at ``as_of`` for each requested cell, or the latest put if ``as_of`` is null.

    The as-of join unions puts and requests into one timeline per cell and forward-fills the latest put.
    The cost for a hot cell is therefore the sum of its put and request counts, not their product.
    """
    writes = puts.distinct().selectExpr(
        *STORE_CELL_KEY_COLUMNS,
        "unix_micros(written_at) AS at",
        "false AS is_request",
        "put_id AS id",
        "struct(put_id, cell_value, written_at) AS put",
    )
    reads = requests.selectExpr(
        *STORE_CELL_KEY_COLUMNS,
        f"coalesce(unix_micros(as_of), {2**63 - 1}) AS at",
        "true AS is_request",
        "request_id AS id",
        "NULL AS put",
    )
    timeline = build_ordered_groups(
        writes.union(reads), STORE_CELL_KEY_COLUMNS, ["at", "is_request", "id"]
    )
    resolved = timeline.with_columns(visible=previous_non_null("put")).rows.where(
        "is_request"
    )
    return resolved.selectExpr("id AS request_id", "visible.*")


def upsert_cells(
    existing: DataFrame, updates: DataFrame, keys: Sequence[str] = CELL_KEY_COLUMNS
) -> DataFrame:
    """Upsert ``updates`` into ``existing``, returning ``old_value``, final ``cell_value`` and ``outcome`` per cell."""
    target = existing.selectExpr(*keys, "cell_value AS old_value")
    source = updates.selectExpr(*keys, "cell_value AS written")
    return target.join(source, list(keys), "full").selectExpr(
        *keys,
        "old_value",
        "coalesce(written, old_value) AS cell_value",
        """CASE WHEN written IS NULL THEN 'kept' WHEN old_value IS NULL THEN 'inserted'
                WHEN written = old_value THEN 'unchanged' ELSE 'updated' END AS outcome""",
    )


def with_range_id(cells: DataFrame, split_points: Sequence[str]) -> DataFrame:
    """Add ``range_id``, the number of split points less than or equal to the row key in byte order."""
    points = lit(sorted(set(split_points))).cast("array<string>")
    return cells.withColumn(
        "range_id", size(F.filter(points, lambda point: point <= col("row_key")))
    )


def key_range_balance(puts: DataFrame, split_points: Sequence[str]) -> DataFrame:
    """Return the row key count, put count and share of all puts for each non-empty key range."""
    put_counts = aggregate(
        puts.select("row_key", "put_id").distinct(), ["row_key"], put_cnt="count(*)"
    )
    with_ranges = with_range_id(put_counts, split_points)
    range_counts = aggregate(
        with_ranges, ["range_id"], key_cnt="count(*)", put_cnt="sum(put_cnt)"
    )
    summary = aggregate(
        range_counts, [], ranges="collect_list(struct(*))", all_puts="sum(put_cnt)"
    )
    with_total = summary.selectExpr("all_puts", "inline(ranges)")
    return with_total.selectExpr(
        *range_counts.columns, "put_cnt / all_puts AS put_share"
    )


def balanced_split_points(puts: DataFrame, num_ranges: int = 8) -> DataFrame:
    """Return the row keys that split each store into ``num_ranges`` ranges with balanced key counts."""
    keys = build_ordered_groups(
        puts.select("row_key", "store_name").distinct(), ["store_name"], ["row_key"]
    )
    ranked = keys.with_columns(place=row_number(), key_cnt=group_size()).rows
    current_range = f"(place - 1) * {num_ranges} DIV key_cnt"
    previous_range = f"(place - 2) * {num_ranges} DIV key_cnt"
    boundaries = ranked.where(
        f"key_cnt >= {num_ranges} AND place > 1 AND {current_range} > {previous_range}"
    )
    return boundaries.selectExpr(
        "store_name",
        f"int({current_range}) AS split_no",
        "row_key AS split_key",
        "key_cnt",
    )
