"""Test the table-change plans against brute-force reference implementations."""

import calendar
from collections import Counter
from datetime import date

from ordertide.plans import fulfilment, reading
from tests.support import plain
from tests.support.compare import assert_rows

JSON_TYPES = {
    '"': "string",
    "{": "object",
    "[": "array",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
}


def read_well_formed_messages(tables):
    """Return the day, table name and raw ROW_DATA JSON of each well-formed message."""
    return [
        (
            plain.day(row.ts),
            body.get("TABLE_NAME", "null"),
            plain.parse_raw_members(row.msg).get("ROW_DATA"),
        )
        for row in plain.table(tables, "table_log")
        if (body := plain.members(row.msg)) is not None
    ]


def compute_daily_counts(tables):
    return Counter(
        (day, table_name) for day, table_name, _ in read_well_formed_messages(tables)
    )


def subtract_one_month(iso_date):
    day = date.fromisoformat(iso_date)
    year, month = (day.year, day.month - 1) if day.month > 1 else (day.year - 1, 12)
    return str(date(year, month, min(day.day, calendar.monthrange(year, month)[1])))


def test_decodes_text_envelopes(spark, tables):
    expected = []
    for row in plain.table(tables, "table_log"):
        text = None if row.msg is None else row.msg.decode(errors="replace")
        is_valid_utf8 = None if text is None else text.encode() == row.msg
        expected.append(
            (*plain.message(row), plain.to_epoch_millis(row.ts), text, is_valid_utf8)
        )
    assert_rows(fulfilment.decode_text_envelopes(spark, tables), expected)


def test_daily_counts_per_table(spark, tables):
    expected = [
        (day, table, day + table, cnt)
        for (day, table), cnt in compute_daily_counts(tables).items()
    ]
    assert_rows(fulfilment.table_daily_count(spark, tables), expected)


def test_retention_keeps_last_calendar_month(spark, tables):
    counts = compute_daily_counts(tables)
    cutoff = subtract_one_month(max(counts)[0])
    expected = [
        (day, table_name, cnt, cutoff)
        for (day, table_name), cnt in counts.items()
        if day > cutoff
    ]
    assert_rows(fulfilment.monthly_retention(spark, tables), expected)


def test_month_over_month_counts(spark, tables):
    counts = compute_daily_counts(tables)
    expected = []
    for (day, table_name), cnt in counts.items():
        prior_cnt = counts[subtract_one_month(day), table_name]
        expected.append(
            (
                table_name,
                day,
                cnt,
                subtract_one_month(day),
                prior_cnt,
                cnt / prior_cnt if prior_cnt else None,
            )
        )
    assert_rows(fulfilment.month_over_month_counts(spark, tables), expected)


def test_json_schema_drift(spark, tables):
    days_by_field = {}
    for day, table_name, row_data in read_well_formed_messages(tables):
        for field, raw_value in (plain.parse_raw_members(row_data) or {}).items():
            days_by_field.setdefault(
                (table_name, field, JSON_TYPES.get(raw_value[0], "number")), []
            ).append(day)
    expected = [
        (*key, len(days), min(days), max(days)) for key, days in days_by_field.items()
    ]
    assert_rows(fulfilment.json_member_drift(spark, tables), expected)


def test_distinct_trade_estimates_are_within_five_percent(spark, tables):
    trade_ids_by_key = {}
    for day, table_name, row_data in read_well_formed_messages(tables):
        if "TRADE_ID" in (fields := plain.members(row_data) or {}):
            for period in (day, "all"):
                trade_ids_by_key.setdefault((table_name, period), []).append(
                    fields["TRADE_ID"]
                )
    rows = fulfilment.approx_distinct_trades(spark, tables).collect()
    assert_rows(
        [row[:3] for row in rows],
        [(*key, len(ids)) for key, ids in trade_ids_by_key.items()],
    )
    for row in rows:
        exact_count = len(set(trade_ids_by_key[row.table_name, row.day]))
        assert abs(row.approx_trades - exact_count) <= max(0.05 * exact_count, 2)


def test_binary_topic_is_dumped_as_text(spark, tables):
    def format_line(row):
        body = "null" if row.msg is None else row.msg.decode(errors="replace")
        position = f"partition={row.partition_id}, offset={row.msg_offset}"
        return f"KafkaMsgDTO{{topic='{row.topic}'timestep='{plain.to_epoch_millis(row.ts)}', {position}, msg='{body}'}}"

    expected = [
        (*plain.message(row), format_line(row))
        for row in plain.table(tables, "table_log")
    ]
    assert_rows(reading.dump_text_topic(spark, tables), expected)
