"""Indexing, history, auditing and graph analysis of links from trades to other orders.

``is_outer_order`` is ``1`` if ``outer_order_id`` is an external order that trades may share, and
``0`` if it is a parent trade.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from ordertide.functions.keys import LOG_ORDER, salted_row_key
from ordertide.operators.cells import COLUMN_FAMILY, to_cells
from ordertide.operators.decode import parse_json_fields
from ordertide.operators.graph import connected_components, find_roots
from ordertide.operators.keyed import aggregate, last_per_key
from ordertide.operators.ordered import (
    group_size,
    build_ordered_groups,
    build_state_history,
    row_number,
)
from ordertide.operators.screening import (
    first_missing_field,
    validate_messages,
    filter_valid_messages,
)
from ordertide.operators.skew import lookup_join, stage_if_large
from ordertide.workspace import stage

RELATION_STORE = "order_relation"
# Fields of a relation message, also used as column qualifiers in the relation store.
LINK_MEMBERS = [
    "TRADE_ID",
    "PROVINCE_CODE",
    "IS_OUTER_ORDER",
    "OUTER_ORDER_ID",
    "SYS_CODE",
]
LINK_COLUMNS = [field.lower() for field in LINK_MEMBERS]
LINK_KEY = ["trade_id", "sys_code"]


def validate_links(log_df: DataFrame) -> DataFrame:
    """Flag relation messages that are malformed or lack a required field as rejected."""
    parsed_df = parse_json_fields(log_df, LINK_MEMBERS)
    return validate_messages(
        parsed_df,
        {"malformed": "body IS NULL"},
        first_missing_field("body", LINK_MEMBERS),
    )


def accepted_links(validated_df: DataFrame, *more_columns: str) -> DataFrame:
    """Select the log position and the five link fields from each valid message."""
    field_exprs = [f"body.{field} AS {field.lower()}" for field in LINK_MEMBERS]
    return filter_valid_messages(validated_df).selectExpr(
        *LOG_ORDER, *field_exprs, *more_columns
    )


def valid_links(log_df: DataFrame) -> DataFrame:
    """Parse a relation log and return the links that have all five fields. Empty strings are valid."""
    return accepted_links(validate_links(log_df))


def current_links(links_df: DataFrame) -> DataFrame:
    """Return the latest link in log order for each trade and system."""
    return last_per_key(links_df, LINK_KEY, LOG_ORDER)


def links_to_cells(links_df: DataFrame, *more_columns: str) -> DataFrame:
    """Unpivot each link into five store cells under its salted row key."""
    keyed_df = links_df.withColumn("row_key", salted_row_key("trade_id", "sys_code"))
    return to_cells(keyed_df, dict(zip(LINK_MEMBERS, LINK_COLUMNS)), more_columns)


def cells_to_links(cells_df: DataFrame) -> DataFrame:
    """Pivot the relation store's visible cells into one row per ``row_key``. Missing fields are null."""
    aggregations = {
        field.lower(): f"max(if(col_family = '{COLUMN_FAMILY}' AND qualifier = '{field}', cell_value, NULL))"
        for field in LINK_MEMBERS
    }
    return aggregate(cells_df, ["row_key"], **aggregations)


def audit_relation_store(cells_df: DataFrame) -> DataFrame:
    """Return one row per violation: a missing field, a literal ``null`` string or a wrong salted row key."""
    checks = [("TRADE_ID", "wrong_key", "row_key != right_key")]
    for field, column in zip(LINK_MEMBERS, LINK_COLUMNS):
        checks += [
            (field, "missing", f"{column} IS NULL"),
            (field, "null_text", f"{column} = 'null'"),
        ]
    checks_sql = ", ".join(
        f"struct('{field}' AS qualifier, '{violation}' AS fault, {condition} AS found)"
        for field, violation, condition in checks
    )
    links_df = cells_to_links(cells_df).withColumn(
        "right_key", salted_row_key("trade_id", "sys_code")
    )
    return (
        links_df.selectExpr("row_key", f"inline(array({checks_sql}))")
        .where("found")
        .drop("found")
    )


def link_history(links_df: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per link version and its validity interval."""
    tracked_columns = ["province_code", "is_outer_order", "outer_order_id"]
    messages_df = links_df.distinct().selectExpr("*", "ts AS valid_from")
    return build_state_history(
        messages_df, LINK_KEY, LOG_ORDER, tracked_columns
    ).selectExpr(
        *LINK_KEY, "period_no AS version_no", *tracked_columns, "valid_from", "valid_to"
    )


def outer_order_index(current_links_df: DataFrame) -> DataFrame:
    """Build a reverse index from external orders to trades, numbering each order's trades for pagination."""
    external_links_df = current_links_df.where(
        "is_outer_order = '1' AND outer_order_id != ''"
    )
    pairs_df = aggregate(
        external_links_df,
        ["outer_order_id", "trade_id"],
        sys_codes="sort_array(collect_list(sys_code))",
    )
    ordered_groups = build_ordered_groups(pairs_df, ["outer_order_id"], ["trade_id"])
    return ordered_groups.with_columns(
        trade_no=row_number(), trade_cnt=group_size()
    ).rows


def linked_order_groups(current_links_df: DataFrame) -> DataFrame:
    """Group trades that are connected through shared external orders.

    Connected components runs on a graph whose nodes are external orders, with edges only where a
    trade links to more than one. A bulk order with millions of trades is therefore a single node.
    """
    pairs_df = stage(
        _filter_links_by_type(current_links_df, "1").select(
            "trade_id", "outer_order_id"
        )
    )
    anchors_df = stage_if_large(
        aggregate(pairs_df, ["trade_id"], anchor="min(outer_order_id)")
    )
    pairs_with_anchor_df = stage(
        lookup_join(pairs_df, anchors_df, ["trade_id"], "inner")
    )
    edges_df = pairs_with_anchor_df.where("outer_order_id != anchor")
    components_df = connected_components(
        edges_df.selectExpr("outer_order_id AS a", "anchor AS b")
    )

    component_lookup_df = stage_if_large(
        components_df.withColumnRenamed("node", "outer_order_id")
    )
    membership_df = lookup_join(
        pairs_with_anchor_df, component_lookup_df, ["outer_order_id"]
    ).selectExpr(
        "trade_id", "outer_order_id", "coalesce(component, outer_order_id) AS component"
    )
    groups_df = aggregate(
        membership_df,
        ["component"],
        group_id="min(trade_id)",
        trade_cnt="count(DISTINCT trade_id)",
        outer_order_cnt="count(DISTINCT outer_order_id)",
    )
    trades_df = membership_df.select("trade_id", "component").distinct()
    return lookup_join(
        trades_df, stage_if_large(groups_df), ["component"], "inner"
    ).drop("component")


def order_chain_roots(current_links_df: DataFrame) -> DataFrame:
    """Return each child trade with its parent and the root trade of its chain."""
    latest_links_df = last_per_key(
        _filter_links_by_type(current_links_df, "0"), ["trade_id"], LOG_ORDER
    )
    roots_df = find_roots(
        latest_links_df.selectExpr("trade_id AS node", "outer_order_id AS parent")
    )
    return roots_df.selectExpr(
        "node AS trade_id",
        "parent AS parent_id",
        "root AS root_id",
        "int(hops) AS hops",
        "root IS NULL AS cyclic",
    )


def _filter_links_by_type(
    current_links_df: DataFrame, is_outer_order: str
) -> DataFrame:
    return current_links_df.where(
        f"is_outer_order = '{is_outer_order}' AND trade_id != '' AND outer_order_id != ''"
    )
