"""Pure-Python table readers and domain helpers for brute-force reference implementations of the jobs."""

from __future__ import annotations

import hashlib
import json
import re
from collections import defaultdict
from collections.abc import Callable, Iterable
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from functools import cache
from types import SimpleNamespace
from zoneinfo import ZoneInfo

import pyarrow.parquet as pq

from ordertide.functions import cdc
from tests.support import wire

SHANGHAI = ZoneInfo("Asia/Shanghai")
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
LINK_MEMBERS = [
    "TRADE_ID",
    "PROVINCE_CODE",
    "IS_OUTER_ORDER",
    "OUTER_ORDER_ID",
    "SYS_CODE",
]
FEEDS = {
    "action_log": ("ACTION", "0", "TABLE_DATA"),
    "standard_log": ("OPERATION_TYPE__", "I", "DATA__"),
}


@cache
def table(folder: str, name: str) -> list[SimpleNamespace]:
    return [
        SimpleNamespace(**row)
        for row in pq.read_table(f"{folder}/{name}.parquet").to_pylist()
    ]


def group_by(items: Iterable, key: Callable) -> dict:
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups


def message(row) -> tuple:
    return row.topic, row.partition_id, row.msg_offset


def deduplicate_and_sort(rows: Iterable) -> list:
    """Deduplicate rows by (topic, partition, offset), then sort by timestamp and that key."""
    return sorted(
        {message(row): row for row in rows}.values(),
        key=lambda row: (row.ts, *message(row)),
    )


def day(ts: datetime) -> str:
    return f"{ts.astimezone(SHANGHAI):%Y-%m-%d}"


def to_epoch_millis(ts: datetime) -> int:
    return (ts - EPOCH) // timedelta(milliseconds=1)


def window_end(ts: datetime, seconds: int) -> datetime:
    duration = timedelta(seconds=seconds)
    return ts - (ts - EPOCH) % duration + duration


def local_time(text: str | None) -> datetime | None:
    if not re.fullmatch(r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d", text or "", re.ASCII):
        return None
    try:
        return datetime(*map(int, re.findall(r"\d+", text)), tzinfo=SHANGHAI)
    except ValueError:
        return None


def parse_date_prefix(text: str | None) -> str | None:
    return text[:10] if text and local_time(f"{text[:10]} 00:00:00") else None


def parse_amount(text: str | None) -> Decimal | None:
    return (
        Decimal(text)
        if re.fullmatch(r"-?[0-9]{1,18}(\.[0-9]{1,2})?", text or "")
        else None
    )


def salted_key(trade_id: str, sys_code: str) -> str:
    digest = hashlib.sha1(trade_id.encode()).hexdigest()
    return digest[-3:] + sys_code + digest


def parse_json(text: str):
    def reject_constant(constant):
        raise ValueError(constant)

    return json.loads(text, parse_float=Decimal, parse_constant=reject_constant)


def parse_raw_members(body: str | bytes | None) -> dict[str, str] | None:
    """Return each member's raw JSON text, or None if the body is not a single JSON object."""
    text = body.decode(errors="replace") if isinstance(body, bytes) else body
    try:
        if not isinstance(parse_json(text), dict):
            return None
    except (TypeError, ValueError):
        return None
    raw_decode = json.JSONDecoder().raw_decode
    separator = re.compile(r"[\s:,]*")
    raw_members = {}
    pos = separator.match(text, text.index("{") + 1).end()
    while text[pos] != "}":
        name, pos = raw_decode(text, pos)
        start = separator.match(text, pos).end()
        end = raw_decode(text, start)[1]
        raw_members[name], pos = text[start:end], separator.match(text, end).end()
    return raw_members


def members(body: str | bytes | None) -> dict[str, str] | None:
    """Return the non-null members as strings, or None if the body is not a single JSON object."""
    raw_members = parse_raw_members(body)
    if raw_members is None:
        return None
    return {
        name: json.loads(raw) if raw[0] == '"' else raw
        for name, raw in raw_members.items()
        if raw != "null"
    }


@cache
def records(folder: str) -> list[SimpleNamespace]:
    """Return the decodable change-log rows, with envelope and record fields merged."""
    decoded = (
        (row, wire.decode(cdc.RECORD_TYPE, row.msg))
        for row in table(folder, "change_log")
    )
    return [
        SimpleNamespace(**vars(row), **record)
        for row, record in decoded
        if record is not None
    ]


def read_changes(folder: str) -> list[SimpleNamespace]:
    """Return the changes, deduplicated and sorted by source and trail position."""
    by_position = group_by(
        records(folder),
        lambda record: (record.source, record.trail_seq, record.trail_rba),
    )
    return [min(by_position[position], key=message) for position in sorted(by_position)]


def decode_image(column: dict, side: str) -> str | None:
    if not column[f"{side}_have"] or column[f"{side}_null"]:
        return None
    return column[f"{side}_value"].decode(errors="replace")


def row_id(record) -> str:
    return "|".join(
        decode_image(key, "new" if key["new_have"] else "old") or ""
        for key in record.key_columns
    )


@cache
def feed(folder: str, name: str) -> list[SimpleNamespace]:
    """Return an order feed's rows with their parsed ``body``, operation ``code`` and ``order`` row."""
    code_member, insert_code, row_member = FEEDS[name]
    rows = []
    for row in table(folder, name):
        body = members(row.msg)
        code = (body or {}).get(code_member)
        content = (body or {}).get(row_member)
        parsed_fields = {
            "body": body,
            "code": code,
            "is_insert": code == insert_code,
            "order": members(content),
        }
        rows.append(SimpleNamespace(**vars(row), **parsed_fields, content=content))
    return rows


def read_order_inserts(folder: str, name: str) -> list[SimpleNamespace]:
    return [
        row
        for row in feed(folder, name)
        if row.is_insert and "TRADE_ID" in (row.order or {})
    ]


def group_inserts_by_trade(folder: str, name: str) -> dict[str, list]:
    return group_by(
        deduplicate_and_sort(read_order_inserts(folder, name)),
        lambda row: row.order["TRADE_ID"],
    )


def links(folder: str) -> list[SimpleNamespace]:
    """Return the valid links in the relation log, with their member names lowercased."""
    parsed = ((row, members(row.msg) or {}) for row in table(folder, "relation_log"))
    return [
        SimpleNamespace(
            **vars(row), **{name.lower(): body[name] for name in LINK_MEMBERS}
        )
        for row, body in parsed
        if body.keys() >= set(LINK_MEMBERS)
    ]


def current_links(folder: str) -> list[SimpleNamespace]:
    latest_by_key = {
        (link.trade_id, link.sys_code): link
        for link in deduplicate_and_sort(links(folder))
    }
    return deduplicate_and_sort(latest_by_key.values())
