"""Test the cross-system trade plans against brute-force reference implementations."""

import json
from math import ceil
from statistics import mean

import pytest

from ordertide.functions.cdc import DELETE, INSERT, RECORD_TYPE, UPDATE
from ordertide.plans import trades
from tests.support import plain, wire
from tests.support.compare import assert_rows
from tests.support.feeds import make_change as change_message
from tests.support.feeds import link as link_message
from tests.support.made_up import write_table
from tests.support.plain import FEEDS, group_by, decode_image, to_epoch_millis, row_id
from tests.test_changes import TRADES, column_names, read_row_changes

OPERATION_CODES = {"action_log": ["0", "1", "2"], "standard_log": ["I", "U", "D"]}


def build_expected_mirror(tables):
    """Return each source row's current values by column index, or None for a deleted row."""
    rows = {}
    for key, change in read_row_changes(tables):
        new_values = {
            c["index"]: decode_image(c, "new")
            for c in change.value_columns
            if c["new_have"]
        }
        rows[key] = {3: None, 5: new_values, 10: (rows.get(key) or {}) | new_values}[
            change.operation_type
        ]
    return rows


def group_feed_by_trade(tables, feed_name):
    trade_rows = (
        row
        for row in plain.deduplicate_and_sort(plain.feed(tables, feed_name))
        if "TRADE_ID" in (row.order or {})
    )
    return group_by(trade_rows, lambda row: row.order["TRADE_ID"])


def test_trace_includes_every_trade_message(spark, tables):
    def parse_row_data(row):
        return plain.members((plain.parse_raw_members(row.msg) or {}).get("ROW_DATA"))

    trade_records = (
        r for r in plain.records(tables) if r.table_name.startswith("ORD.TRADE_")
    )
    keyed_rows = [(row_id(r).split("|")[0], "change_log", r) for r in trade_records]
    for name, parse_fields in {
        "table_log": parse_row_data,
        "relation_log": lambda row: plain.members(row.msg),
    }.items():
        keyed_rows += [
            ((parse_fields(row) or {}).get("TRADE_ID"), name, row)
            for row in plain.table(tables, name)
        ]
    keyed_rows += [
        ((row.order or {}).get("TRADE_ID"), name, row)
        for name in FEEDS
        for row in plain.feed(tables, name)
    ]
    messages = sorted(
        {
            (trade_id, to_epoch_millis(row.ts), name, *plain.message(row))
            for trade_id, name, row in keyed_rows
            if trade_id
        }
    )
    expected = [
        (trade_id, i + 1, *message, ts, ts - steps[i - 1][1] if i else None)
        for steps in group_by(messages, lambda step: step[0]).values()
        for i, (trade_id, ts, *message) in enumerate(steps)
    ]
    assert_rows(trades.trace_trade_messages(spark, tables), expected)


def test_feed_latency_percentiles_are_exact(spark, tables):
    inserts = group_by(
        (
            r
            for r in plain.records(tables)
            if (r.table_name, r.operation_type) == (TRADES, 5)
        ),
        row_id,
    )
    insert_times = {
        trade_id: min(plain.local_time(r.operation_time) or r.ts for r in rows)
        for trade_id, rows in inserts.items()
    }
    expected = []
    for name in FEEDS:
        feed = group_feed_by_trade(tables, name)
        for day, trade_ids in group_by(
            insert_times, lambda trade_id: plain.day(insert_times[trade_id])
        ).items():
            latencies = sorted(
                to_epoch_millis(feed[trade_id][0].ts)
                - to_epoch_millis(insert_times[trade_id])
                for trade_id in trade_ids
                if trade_id in feed
            )
            ranks = [
                ceil(percentile * len(latencies) / 100)
                for percentile in (50, 95, 99, 100)
            ]
            stats = (
                [float(mean(latencies)), *(latencies[rank - 1] for rank in ranks)]
                if latencies
                else [None] * 5
            )
            expected.append((day, name, len(trade_ids), len(latencies), *stats))
    assert_rows(trades.order_feed_latency(spark, tables), expected)


def test_reconciles_source_state_with_latest_state_per_feed(spark, tables):
    source_states = {
        (source, trade_id): (
            ("DELETED", None)
            if values is None
            else (values.get(5), plain.parse_amount(values.get(6)))
        )
        for (source, table_name, trade_id), values in build_expected_mirror(
            tables
        ).items()
        if table_name == TRADES
    }
    feed_states = [{}, {}]
    for latest, (name, codes) in zip(feed_states, OPERATION_CODES.items()):
        for trade_id, rows in group_feed_by_trade(tables, name).items():
            for row in (row for row in rows if row.code in codes):
                state = row.order.get("STATUS"), plain.parse_amount(
                    row.order.get("FEE")
                )
                latest[trade_id] = ("DELETED", None) if row.code == codes[2] else state
    feed_only_ids = set().union(*feed_states) - {
        trade_id for _, trade_id in source_states
    }

    def compare_states(feed_state, source_state):
        if feed_state is None or source_state is None:
            return (
                (None, None, "not_in_feed")
                if feed_state is None
                else (*feed_state, "not_in_source")
            )
        results = ["matches", "fee_differs", "status_differs", "both_differ"]
        return (
            *feed_state,
            results[
                2 * (feed_state[0] != source_state[0])
                + (feed_state[1] != source_state[1])
            ],
        )

    expected = [
        (
            source,
            trade_id,
            *(source_state or (None, None)),
            *(
                x
                for feed in feed_states
                for x in compare_states(feed.get(trade_id), source_state)
            ),
        )
        for (source, trade_id), source_state in (
            source_states | {(None, trade_id): None for trade_id in feed_only_ids}
        ).items()
    ]
    assert_rows(trades.reconcile_trade_states(spark, tables), expected)


def test_documents_include_trade_details_and_links(spark, tables, tmp_path):
    names = column_names(tables)
    rows = [
        (
            *key,
            {
                names.get((key[1], index), f"COL_{index}"): v
                for index, v in sorted(values.items())
                if v is not None
            },
        )
        for key, values in sorted(build_expected_mirror(tables).items())
        if values is not None and key[1].startswith("ORD.TRADE_")
    ]
    details = group_by(
        (row for row in rows if row[1] != TRADES),
        lambda row: (row[0], row[2].split("|")[0]),
    )
    links = group_by(plain.current_links(tables), lambda link: link.trade_id)
    expected = [
        (
            source,
            trade_id,
            fields,
            [detail[1:] for detail in details[source, trade_id]],
            sorted(
                (link.sys_code, link.is_outer_order, link.outer_order_id)
                for link in links[trade_id]
            ),
        )
        for source, table_name, trade_id, fields in rows
        if table_name == TRADES
    ]
    assert_rows(
        trades.index_trade_documents(spark, tables, str(tmp_path), "orders"), expected
    )
    lines = [
        json.loads(line)
        for file in tmp_path.glob("bulk/*.txt")
        for line in file.read_bytes().splitlines()
    ]
    assert lines[::2] == [{"index": {"_index": "orders"}}] * len(expected)
    assert_rows(
        [(doc["source"], doc["trade_id"], doc["head"]) for doc in lines[1::2]],
        [row[:3] for row in expected],
    )


@pytest.mark.parametrize("large", [False, True])
def test_documents_handle_null_empty_and_duplicate_rows(
    spark, tmp_path, request, large
):
    if large:
        request.getfixturevalue("as_if_large")
    line_table = "ORD.TRADE_LINE"
    fee_table = "ORD.TRADE_FEE"
    day = "2020-01-15"

    def encode_record(
        trail_rba, operation, table_name, keys, *column_values, source="a"
    ):
        return wire.encode(
            RECORD_TYPE,
            source=source,
            trail_rba=trail_rba,
            operation_type=operation,
            table_name=table_name,
            key_columns=[wire.encode_column(0, new=key) for key in keys],
            value_columns=[
                wire.encode_column(index, new=text) for index, text in column_values
            ],
        )

    # All payloads, including the malformed ones, are synthetic test data.
    payloads = [
        encode_record(2, UPDATE, TRADES, ["7"], (1, "OPEN"), (1, "PAID"), (2, None)),
        encode_record(1, INSERT, TRADES, ["7"], (1, "NEW"), (2, "cleared"), (3, "")),
        encode_record(
            2, UPDATE, line_table, ["7", "3"], (1, "only in the resent copy")
        ),
        encode_record(1, INSERT, TRADES, ["7"], (1, "NEW"), source="b"),
        encode_record(3, INSERT, line_table, ["7", "2"], (1, "two")),
        encode_record(4, UPDATE, line_table, ["7", "10"]),
        encode_record(5, INSERT, fee_table, ["7"], (1, "0.50")),
        encode_record(7, DELETE, line_table, ["7", "1"]),
        encode_record(6, INSERT, line_table, ["7", "1"], (1, "deleted")),
        encode_record(8, INSERT, TRADES, ["7", "2"]),
        encode_record(9, INSERT, TRADES, [None], (1, None)),
        encode_record(10, INSERT, line_table, [None, None]),
        encode_record(11, INSERT, line_table, ["8", "1"], (1, "no head")),
        encode_record(12, INSERT, TRADES, [], (1, "no key")),
        b"",
        b"\xff",
        None,
    ]
    rows_by_table = {
        "change_log": [
            change_message(offset, day, payload)
            for offset, payload in enumerate(payloads)
        ]
        * 2,
        "relation_log": [
            link_message(offset, day, trade_id)
            for offset, trade_id in enumerate(["7", "8", "", None])
        ]
        * 2,
        "source_columns": [(TRADES, 1, "STATUS", "text", False)],
    }
    for name, rows in rows_by_table.items():
        write_table(tmp_path / f"{name}.parquet", name, rows)
    details = [
        (fee_table, "7", {"COL_1": "0.50"}),
        (line_table, "7|10", {}),
        (line_table, "7|2", {"COL_1": "two"}),
    ]
    links = [("1", "1", "1")]
    expected = [
        ("a", "7", {"STATUS": "PAID", "COL_3": ""}, details, links),
        ("b", "7", {"STATUS": "NEW"}, [], links),
        ("a", "7|2", {}, [], []),
        ("a", "", {}, [(line_table, "|", {})], links),
    ]
    assert_rows(trades.index_trade_documents(spark, str(tmp_path)), expected)
