"""Test message rejection and accounting against brute-force reference implementations."""

from collections import Counter

import pytest

from ordertide.functions import cdc
from ordertide.plans import health
from ordertide.sinks.tables import SavedTable
from tests.support import plain, wire
from tests.support.compare import assert_rows


def compute_validation_results(tables, need_time):
    """Yield (log name, row, rejection reason, missing field) for every row in the five logs."""
    for row in plain.table(tables, "change_log"):
        yield "change_log", row, (
            None if wire.decode(cdc.RECORD_TYPE, row.msg) else "undecodable"
        ), None
    for name, required_fields in (
        ("table_log", []),
        ("relation_log", plain.LINK_MEMBERS),
    ):
        for row in plain.table(tables, name):
            body = plain.members(row.msg)
            missing = (
                None
                if body is None
                else next(
                    (field for field in required_fields if field not in body), None
                )
            )
            yield name, row, (
                "malformed" if body is None else missing and "missing_member"
            ), missing
    for name in plain.FEEDS:
        for row in plain.feed(tables, name):
            if row.body is None:
                yield name, row, "malformed", None
            elif row.order is None and (row.is_insert or name == "action_log"):
                yield name, row, "no_order_row", None
            elif need_time and row.is_insert and "ORDER_TIME" not in row.order:
                yield name, row, "missing_member", "ORDER_TIME"
            else:
                yield name, row, None, None


def test_rejects_are_quarantined_unchanged_with_first_failure_reason(
    spark, tables, tmp_path
):
    rejected = [
        result
        for result in compute_validation_results(tables, need_time=True)
        if result[2]
    ]
    expected = [
        (
            name,
            *plain.message(row),
            "null_body" if row.msg is None else reason,
            missing_field,
        )
        for name, row, reason, missing_field in rejected
    ]
    assert_rows(health.rejected_messages(spark, tables, str(tmp_path)), expected)
    bodies = [
        (row.msg.encode() if isinstance(row.msg, str) else row.msg,)
        for _, row, _, _ in rejected
    ]
    assert_rows(SavedTable(spark, str(tmp_path)).read().select("msg"), bodies)


def test_strict_mode_fails_and_saves_nothing(spark, odd_tables, tmp_path):
    with pytest.raises(Exception, match="rejected message"):
        health.rejected_messages(spark, odd_tables, str(tmp_path), strict=True)
    assert not SavedTable(spark, str(tmp_path)).exists()


def test_every_row_is_accepted_filtered_or_rejected(spark, tables):
    status_counts = {}
    for name, row, reason, _ in compute_validation_results(tables, need_time=False):
        if name == "change_log" and (row.topic, row.partition_id) != ("crm01", 31):
            status = "filtered"
        elif reason:
            status = "rejected"
        elif name == "change_log":
            status = (
                "accepted"
                if wire.decode(cdc.RECORD_TYPE, row.msg)["operation_type"] == 5
                else "filtered"
            )
        else:
            status = (
                "accepted" if name not in plain.FEEDS or row.is_insert else "filtered"
            )
        status_counts.setdefault((name, plain.day(row.ts)), Counter())[status] += 1
    expected = [
        (*key, n.total(), n["accepted"], n["filtered"], n["rejected"])
        for key, n in status_counts.items()
    ]
    assert_rows(health.message_accounting(spark, tables), expected)
