"""Test the order-feed plans against brute-force reference implementations."""

import re
from datetime import timedelta

from ordertide.plans import orders
from ordertide.sinks.tables import SavedTable
from tests.support import plain
from tests.support.compare import assert_rows
from tests.support.plain import group_by, message

CODE_FIELDS = ["PROVINCE_CODE", "TRADE_TYPE_CODE", "NET_TYPE_CODE"]


def parse_non_null_members(text):
    return {
        name: value
        for name, value in plain.parse_json(text).items()
        if value is not None
    }


def read_segment_orders(tables):
    return [
        row
        for row in plain.feed(tables, "standard_log")
        if row.is_insert
        and (row.order or {}).get("TRADE_TYPE_CODE") in ("100", "200", "300")
        and row.order.get("NET_TYPE_CODE") in ("40", "50", "CP")
    ]


def assert_published(published, topic, rows_and_payloads):
    def canonicalize(payload):
        return repr(sorted(payload.items()))

    expected = [
        (
            topic,
            row.partition_id,
            row.msg_offset,
            row.order.get("TRADE_ID"),
            len(payload),
            canonicalize(payload),
        )
        for row, payload in rows_and_payloads
    ]
    assert_rows(
        [(*row[:5], canonicalize(plain.parse_json(row.payload))) for row in published],
        expected,
    )


def test_action_extract_publishes_order_rows_without_nulls(spark, tables):
    expected = [
        (row, parse_non_null_members(row.content))
        for row in plain.feed(tables, "action_log")
        if row.is_insert and "2020-02-10" in (row.order or {}).get("ORDER_TIME", "")
    ]
    assert_published(
        orders.extract_action_rows(spark, tables).collect(),
        "order_actions_out",
        expected,
    )


def test_segment_extract_forwards_encoded_rows_unchanged(spark, tables):
    expected, passthrough_payloads = [], set()
    for row in read_segment_orders(tables):
        if row.order.get("PROVINCE_CODE") == "11" and "2020-02-10" in row.order.get(
            "ORDER_TIME", ""
        ):
            is_encoded = plain.parse_raw_members(row.msg)["DATA__"].startswith('"')
            expected.append(
                (
                    row,
                    (
                        plain.parse_json(row.content)
                        if is_encoded
                        else parse_non_null_members(row.content)
                    ),
                )
            )
            passthrough_payloads |= {row.content} if is_encoded else set()
    published = orders.extract_order_segment(spark, tables).collect()
    assert_published(published, "order_segment_out", expected)
    assert passthrough_payloads <= {row.payload for row in published}


def test_every_segment_order_is_routed_to_one_topic(spark, tables):
    def get_topic(row):
        province = row.order.get("PROVINCE_CODE", "")
        day = plain.parse_date_prefix(row.order.get("ORDER_TIME"))
        is_routable = day and re.fullmatch("[0-9]{2}", province)
        return (
            f"segment_{province}_{day.replace('-', '')}"
            if is_routable
            else "segment_unrouted"
        )

    expected = [
        (
            topic,
            len(rows),
            len({row.order["TRADE_ID"] for row in rows if "TRADE_ID" in row.order}),
        )
        for topic, rows in group_by(read_segment_orders(tables), get_topic).items()
    ]
    assert_rows(orders.route_order_segments(spark, tables), expected)


def test_deduplication_keeps_first_insert_per_trade(spark, tables):
    expected = []
    for trade_id, rows in group_by(
        plain.read_order_inserts(tables, "standard_log"), lambda r: r.order["TRADE_ID"]
    ).items():
        first = plain.deduplicate_and_sort(rows)[0]
        field_values = first.order.get("ORDER_TIME"), first.order.get("PROVINCE_CODE")
        expected.append(
            (
                trade_id,
                first.partition_id,
                first.msg_offset,
                first.ts,
                *field_values,
                len(rows) - 1,
            )
        )
    assert_rows(orders.dedupe_order_stream(spark, tables), expected)


def test_orders_left_join_links_within_30_minutes(spark, tables):
    links_by_trade = group_by(
        plain.deduplicate_and_sort(plain.links(tables)), lambda link: link.trade_id
    )
    expected = []
    for trade_id, inserts in plain.group_inserts_by_trade(
        tables, "standard_log"
    ).items():
        for order in inserts:
            matches = [
                (
                    link.partition_id,
                    link.msg_offset,
                    link.sys_code,
                    plain.to_epoch_millis(link.ts) - plain.to_epoch_millis(order.ts),
                )
                for link in links_by_trade[trade_id]
                if abs(link.ts - order.ts) <= timedelta(minutes=30)
            ]
            expected += [
                (trade_id, order.partition_id, order.msg_offset, *link)
                for link in matches or [[None] * 4]
            ]
    assert_rows(orders.match_orders_to_relations(spark, tables), expected)


def test_typed_table_keeps_order_rows_and_quarantines_invalid_messages(
    spark, tables, tmp_path
):
    expected, rejected = [], []
    for feed in plain.FEEDS:
        rejected += [
            (feed, *message(row))
            for row in plain.feed(tables, feed)
            if row.order is None
        ]
        for row in plain.deduplicate_and_sort(plain.feed(tables, feed)):
            if row.order is not None:
                get_field = row.order.get
                values = plain.local_time(get_field("ORDER_TIME")), *map(
                    get_field, [*CODE_FIELDS, "STATUS"]
                )
                expected.append(
                    (
                        feed,
                        *message(row),
                        row.ts,
                        row.code,
                        get_field("TRADE_ID"),
                        *values,
                        plain.parse_amount(get_field("FEE")),
                    )
                )
    assert_rows(orders.typed_order_table(spark, tables, str(tmp_path)), expected)
    quarantined_df = SavedTable(spark, f"{tmp_path}/quarantine").read()
    assert_rows(
        quarantined_df.select("log_name", "topic", "partition_id", "msg_offset"),
        rejected,
    )


def test_cube_includes_all_subtotals(spark, tables):
    fees_by_key = {}
    for first, *_ in plain.group_inserts_by_trade(tables, "standard_log").values():
        dimensions = [
            plain.parse_date_prefix(first.order.get("ORDER_TIME")),
            *map(first.order.get, CODE_FIELDS),
        ]
        for grouping_id in range(16):
            key = (
                None if grouping_id & bit else value
                for bit, value in zip((8, 4, 2, 1), dimensions)
            )
            fees_by_key.setdefault((grouping_id, *key), []).append(
                plain.parse_amount(first.order.get("FEE"))
            )
    non_null_fees = {
        key: [fee for fee in fees if fee is not None]
        for key, fees in fees_by_key.items()
    }
    expected = [
        (*key, len(fees_by_key[key]), sum(fees) if fees else None)
        for key, fees in non_null_fees.items()
    ]
    assert_rows(orders.segment_order_cube(spark, tables), expected)


def test_orders_are_enriched_with_current_links(spark, tables):
    links_by_trade = group_by(plain.current_links(tables), lambda link: link.trade_id)
    expected = []
    for trade_id, (first, *_) in plain.group_inserts_by_trade(
        tables, "standard_log"
    ).items():
        province = first.order.get("PROVINCE_CODE")
        for link in links_by_trade[trade_id]:
            same_province = None if province is None else province == link.province_code
            expected.append(
                (
                    trade_id,
                    link.sys_code,
                    first.ts,
                    province,
                    link.is_outer_order,
                    link.outer_order_id,
                    same_province,
                )
            )
        if not links_by_trade[trade_id]:
            expected.append((trade_id, None, first.ts, province, None, None, None))
    assert_rows(orders.enrich_orders_with_links(spark, tables), expected)


def test_feed_reconciliation_compares_first_insert_per_trade(spark, tables, tmp_path):
    def get_field(row, name):
        return (
            plain.parse_amount(row.order.get(name))
            if name == "FEE"
            else row.order.get(name)
        )

    compared_fields = ["ORDER_TIME", *CODE_FIELDS, "FEE"]
    action_inserts, standard_inserts = (
        plain.group_inserts_by_trade(tables, feed) for feed in plain.FEEDS
    )
    expected, exceptions = [], []
    for trade_id in action_inserts.keys() | standard_inserts.keys():
        left, right = action_inserts[trade_id], standard_inserts[trade_id]
        status = "only_action" if left else "only_standard"
        mismatches = None
        if left and right:
            mismatches = ",".join(
                name
                for name in compared_fields
                if get_field(left[0], name) != get_field(right[0], name)
            )
            status = "differs" if mismatches else "matches"
        expected.append((trade_id, status, mismatches, len(left), len(right)))
        if status != "matches":
            exceptions.append(
                (
                    trade_id,
                    *(side[0].content if side else None for side in (left, right)),
                )
            )
    assert_rows(orders.reconcile_order_feeds(spark, tables, str(tmp_path)), expected)
    exceptions_df = SavedTable(spark, f"{tmp_path}/exceptions").read()
    assert_rows(
        exceptions_df.select("trade_id", "action_row", "standard_row"), exceptions
    )


def test_daily_control_totals(spark, tables):
    inserts = (
        r
        for r in plain.records(tables)
        if (r.table_name, r.operation_type) == ("ORD.TRADE_HEAD", 5)
    )
    created_dates = {
        trade_id: plain.day(min(r.ts for r in rows))
        for trade_id, rows in group_by(inserts, plain.row_id).items()
    }
    action_ids, standard_ids = (
        set(plain.group_inserts_by_trade(tables, feed)) for feed in plain.FEEDS
    )
    expected = []
    for day, daily_ids in group_by(created_dates, created_dates.get).items():
        trade_ids = set(daily_ids)
        counts = (
            len(trade_ids & action_ids),
            len(trade_ids & standard_ids),
            len(trade_ids - action_ids - standard_ids),
        )
        expected.append(
            (
                day,
                len(trade_ids),
                *counts,
                len(trade_ids & action_ids & standard_ids) / len(trade_ids),
            )
        )
    assert_rows(orders.reconcile_daily_orders(spark, tables), expected)
