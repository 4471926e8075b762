"""Hand-computed test cases for reports that are otherwise checked against SQL."""

import pytest

from ordertide.functions.time import local_instant
from ordertide.plans import health, reading, stores, volume
from tests.support.compare import assert_rows
from tests.support.feeds import make_change
from tests.support.made_up import write_table

MORNING, NOON, NEXT_DAY = map(
    local_instant, ["2020-01-15 10:00", "2020-01-15 12:00", "2020-01-16 09:00"]
)
TABLES = {
    # Offset 15 has an out-of-order timestamp and is delivered twice.
    "change_log": [
        make_change(10, MORNING, b"xx"),
        make_change(11, NEXT_DAY, None),
        *[make_change(15, NOON, b"xxx")] * 2,
        make_change(3, NEXT_DAY, b"x", partition=1),
    ],
    "partition_catalog": [("a", 0, "s", "T"), ("a", 2, "s", "U"), ("a", 3, "s", None)],
    "consumer_offsets": [
        ("day_counter", "a", 0, 16, MORNING),
        ("day_counter", "a", 0, 11, NOON),
        ("day_counter", "a", 1, 3, NOON),
        ("day_counter", "a", 2, 7, NOON),
        ("manual_replay", "a", 1, 5, NOON),
    ],
    "cell_puts": [
        (1, "day_count", "a-0-20200115", "F1", "DAY_CNT", "3", MORNING),
        (2, "day_count", "a-0-20200115", "F1", "DAY_CNT", "2", NOON),
        (3, "day_count", "a-0-20200116", "F1", "DAY_CNT", "1", NOON),
        (4, "day_count", "a-0-20191231", "F1", "DAY_CNT", "9", NOON),
        *[(5, "order_relation", "10f", "F1", "SYS_CODE", "APP", NOON)] * 2,
        (6, "order_relation", "10f", "F1", "TRADE_ID", "1", NOON),
        (7, "order_relation", "0aa", "F1", "TRADE_ID", "2", NOON),
        (8, "order_relation", "110", "F1", "TRADE_ID", "3", NOON),
    ],
}
HOUR_MS = 3_600_000
CASES = [
    (
        reading.consumer_lag,
        "true",
        [
            ("day_counter", "a", 0, 11, 16, "ok", 2, NOON),
            ("day_counter", "a", 1, 3, 4, "ok", 1, NEXT_DAY),
            ("manual_replay", "a", 0, None, 16, "uncommitted", None, None),
            ("manual_replay", "a", 1, 5, 4, "out_of_range", None, None),
        ],
    ),
    (
        reading.subscription_start_plan,
        "group_name = 'day_counter'",
        [
            ("day_counter", "a", 0, "committed", 11),
            ("day_counter", "a", 1, "latest", 4),
            ("day_counter", "a", 2, "committed", 7),
            ("day_counter", "a", 3, "latest", None),
        ],
    ),
    (
        reading.seek_offsets_by_day,
        "partition_id = 0",
        [("a", 0, "2020-01-15", 10, 4, 0), ("a", 0, "2020-01-16", 11, 3, 2)],
    ),
    (
        health.silent_partitions,
        "true",
        [
            ("a", 0, MORNING, NOON, 2 * HOUR_MS, "T"),
            ("a", 0, NOON, NEXT_DAY, 21 * HOUR_MS, "T"),
            ("a", 2, MORNING, NEXT_DAY, 23 * HOUR_MS, "U"),
        ],
    ),
    (
        health.offset_gap_audit,
        "true",
        [("a", 0, 3, 1, 1, 3, 3, 1), ("a", 1, 1, 0, 0, 0, 0, 0)],
    ),
    (
        volume.counter_backfill,
        "store_name = 'day_count'",
        [
            ("day_count", "a-0-20191231", "9", "9", "kept"),
            ("day_count", "a-0-20200115", "2", "3", "updated"),
            ("day_count", "a-0-20200116", "1", "1", "unchanged"),
            ("day_count", "a-1-20200116", None, "1", "inserted"),
        ],
    ),
    (
        volume.volume_rollup,
        "grain IN ('table', 'all')",
        [
            ("table", "2020-01-15", "a", "T", 3, 2, 8),
            ("table", "2020-01-16", "a", "T", 1, 1, 0),
            ("table", "2020-01-16", "a", None, 1, 1, 1),
            ("all", None, None, None, 5, 4, 9),
        ],
    ),
    (stores.key_range_balance, "true", [(0, 2, 3, 0.75), (1, 1, 1, 0.25)]),
]


@pytest.mark.parametrize(("plan", "condition", "expected"), CASES)
def test_report_returns_expected_rows(spark, tmp_path, plan, condition, expected):
    for name, rows in TABLES.items():
        write_table(tmp_path / f"{name}.parquet", name, rows)
    assert_rows(plan(spark, str(tmp_path)).where(condition), expected)
