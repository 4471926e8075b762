"""Hand-written tests for the counter jobs: day boundaries, late data, state expiry, offset seeks and reporting."""

from datetime import UTC, datetime, timedelta

import pytest

from ordertide.functions import cdc
from ordertide.functions.time import local_instant
from ordertide.operators import counters
from ordertide.operators.counters import DAY, HOUR
from ordertide.sinks.connector import Connector
from ordertide.streaming.counters import (
    BucketCounter,
    InsertCounter,
    IntradayCurve,
    LifetimeCounter,
    TableCounter,
)
from ordertide.streaming.watermarked import (
    ClosedWindowCounter,
    ZeroDelayWatermarkCounter,
)
from ordertide.streaming.windows import IdleExpiryTotals
from tests.support import wire
from tests.support.compare import assert_rows
from tests.support.feeds import AppendableLog, make_change

ACROSS_MIDNIGHT = [
    make_change(0, "2020-01-15 23:56:10"),
    make_change(0, "2020-01-15 23:57:00", partition=1),
    make_change(1, "2020-01-15 23:58:00"),
    make_change(2, "2020-01-15 23:59:59.999"),
    make_change(3, "2020-01-16 00:00:00"),
    make_change(1, "2020-01-16 00:05:00", partition=1),
]
NEW_YEAR = local_instant("2020-01-01")


class FakeClock:
    def __init__(self):
        self.now = datetime(2024, 1, 1, tzinfo=UTC)

    def __call__(self):
        return self.now


@pytest.fixture
def log(spark, tmp_path):
    return AppendableLog(spark, tmp_path, maxFilesPerTrigger="1")


def test_daily_totals_are_stored_as_string_cells_and_forwarded(spark, log, tmp_path):
    sink = Connector("parquet", {"path": f"{tmp_path}/service"})
    job = BucketCounter(spark, f"{tmp_path}/job", forward=sink)
    job.drain(log.add(ACROSS_MIDNIGHT).stream())
    totals = {
        "a-0-20200115": "3",
        "a-1-20200115": "1",
        "a-0-20200116": "1",
        "a-1-20200116": "1",
    }
    expected = [
        ("day_count", key, "F1", "DAY_CNT", total) for key, total in totals.items()
    ]
    columns = ["store_name", "row_key", "col_family"]
    assert_rows(job.stores.read().select(*columns, "qualifier", "cell_value"), expected)
    assert_rows(
        spark.read.parquet(f"{tmp_path}/service").selectExpr(
            *columns, "explode(cells)"
        ),
        expected,
    )


def test_last_window_of_day_is_labeled_with_next_date(spark, log, tmp_path):
    curve_df = IntradayCurve(spark, f"{tmp_path}/job", start_time=NEW_YEAR).drain(
        log.add(ACROSS_MIDNIGHT).stream()
    )
    assert_rows(
        curve_df.where("row_key LIKE 'a-0%'"),
        [
            ("a-0-20200115", "202001152358", 1),
            ("a-0-20200115", "202001160000", 3),
            ("a-0-20200116", "202001160002", 1),
        ],
    )


def test_window_spanning_midnight_adds_point_to_both_days(log):
    log.add(
        [make_change(0, "2020-01-15 23:59:00"), make_change(1, "2020-01-16 00:00:30")]
    )
    curve_df = counters.intraday_curve(log.read(), timedelta(minutes=7))
    assert_rows(
        curve_df,
        [
            ("a-0-20200115", "202001160004", 1, 1),
            ("a-0-20200116", "202001160004", 1, 1),
        ],
    )


def test_pooled_totals_are_keyed_by_last_message_in_each_window(log):
    totals_df = counters.pooled_totals(log.add(ACROSS_MIDNIGHT).read(), [DAY]).select(
        "row_key", "total"
    )
    assert_rows(
        totals_df,
        [
            ("a-1-20200115", 2),
            ("a-0-20200115", 4),
            ("a-0-20200116", 1),
            ("a-1-20200116", 2),
        ],
    )


def test_late_row_increments_all_subsequent_lifetime_totals(spark, log, tmp_path):
    log.add([make_change(0, "2020-01-15 10:00"), make_change(1, "2020-03-15 10:00")])
    log.add([]).add([make_change(2, "2020-02-15 10:00")]).add(
        [make_change(3, "2020-04-15 10:00")]
    )
    totals_df = LifetimeCounter(spark, f"{tmp_path}/job").drain(log.stream())
    assert_rows(
        totals_df, [(f"a-0-20200{month}151002", month) for month in (1, 2, 3, 4)]
    )


@pytest.mark.parametrize(("grain", "days"), [(DAY, 31), (HOUR, 7)])
def test_idle_state_is_evicted_without_resetting_counts(
    spark, log, tmp_path, grain, days
):
    clock = FakeClock()
    job = BucketCounter(spark, f"{tmp_path}/job", grain=grain, clock=clock)
    job.drain(
        log.add(
            [make_change(0, "2020-01-15 10:00"), make_change(1, "2020-01-15 10:01")]
        ).stream()
    )
    clock.now += timedelta(days=days, seconds=-1)
    assert job.running_cells().count() == 1
    clock.now += timedelta(seconds=1)
    assert job.running_cells().isEmpty()
    assert job.result().first()[1] == 2
    assert (
        job.drain(log.add([make_change(2, "2020-01-15 10:02")]).stream()).first()[1]
        == 3
    )


def test_evicted_curve_is_restored_from_store(spark, log, tmp_path):
    clock = FakeClock()
    job = IntradayCurve(
        spark, f"{tmp_path}/job", start_time=NEW_YEAR, day_cnt=1, clock=clock
    )
    job.drain(
        log.add(
            [make_change(0, "2020-01-15 10:00"), make_change(1, "2020-01-15 12:00")]
        ).stream()
    )
    clock.now += timedelta(days=2)
    assert job.running_cells().isEmpty()
    curve_df = job.drain(log.add([make_change(2, "2020-01-15 11:00")]).stream())
    assert_rows(
        curve_df, [("a-0-20200115", f"202001151{n}02", n + 1) for n in range(3)]
    )


def test_curve_seeks_across_full_log_when_files_are_out_of_order(spark, log, tmp_path):
    log.add([make_change(2, "2019-12-31 10:00"), make_change(0, "2019-12-30")]).add(
        [make_change(1, "2020-01-01 10:00")]
    )
    job = IntradayCurve(
        spark, f"{tmp_path}/job", start_time=NEW_YEAR, history=log.read()
    )
    assert_rows(
        job.drain(log.stream()).select("row_key"),
        [("a-0-20191231",), ("a-0-20200101",)],
    )


@pytest.mark.parametrize(
    "moment",
    [local_instant("1969-01-01"), local_instant("2999-01-01"), datetime(2020, 1, 1)],
)
def test_rejects_pre_epoch_future_or_naive_start_time(spark, tmp_path, moment):
    with pytest.raises(ValueError, match="start time"):
        IntradayCurve(spark, str(tmp_path), start_time=moment)


def test_insert_counter_reports_updated_days_and_quarantines_only_assigned_partition(
    spark, log, tmp_path
):
    insert = wire.encode(cdc.RECORD_TYPE, operation_type=5)
    # The truncated payloads are synthetic test data.
    log.add(
        [
            make_change(0, "2020-01-15", insert),
            make_change(1, "2020-01-16", insert),
            make_change(2, "2020-01-16", insert[:1]),
        ]
    )
    log.add(
        [
            make_change(3, "2020-01-16", insert),
            make_change(0, "2020-01-16", insert[:1], partition=1),
        ]
    )
    report_lines = []
    job = InsertCounter(
        spark, f"{tmp_path}/job", topic="a", partition_id=0, report=report_lines.append
    )
    job.drain(log.stream())
    assert sorted(report_lines) == [
        "a 2020-01-15 1",
        "a 2020-01-16 1",
        "a 2020-01-16 2",
    ]
    assert_rows(
        job.quarantine.read().select("msg_offset", "reason", "msg"),
        [(2, "undecodable", insert[:1])],
    )


def test_strict_mode_fails_on_malformed_message(spark, tmp_path):
    # The truncated payload is synthetic test data.
    log = AppendableLog(spark, tmp_path, "table_log").add(
        [("t", 0, 7, NEW_YEAR, NEW_YEAR, b'{"A":')]
    )
    with pytest.raises(Exception, match="rejected message t-0 at offset 7: malformed"):
        TableCounter(spark, f"{tmp_path}/job", strict=True).drain(log.stream())


def test_closed_windows_are_final_and_late_rows_are_counted_across_restarts(
    spark, log, tmp_path, caplog
):
    def run_and_count_dropped(*batches):
        for seconds in batches:
            log.add(
                [
                    make_change(second, NEW_YEAR + timedelta(seconds=second))
                    for second in seconds
                ]
            )
        job = ClosedWindowCounter(spark, f"{tmp_path}/job", delay=timedelta(0))
        query = job.start(log.stream())
        query.awaitTermination()
        expected = [
            (NEW_YEAR + timedelta(minutes=minutes), cnt)
            for minutes, cnt in ((2, 3), (4, 1), (6, 2))
        ]
        assert_rows(job.result().select("window_end", "cnt"), expected)
        assert query.lastProgress.stateOperators[0].numRowsTotal == 1
        return job.dropped_rows()

    assert run_and_count_dropped([10, 20], [130], [30, 250], [40, 41, 245], [1000]) == 2
    assert run_and_count_dropped([*range(500, 550), 1001]) == 52
    assert caplog.messages == [
        "dropped 2 late rows, 2 since the job began",
        "dropped 50 late rows, 52 since the job began",
    ]


def test_state_partitions_are_limited_without_changing_session_config(
    spark, log, tmp_path
):
    spark.conf.set("spark.sql.shuffle.partitions", 5_000)
    try:
        query = ClosedWindowCounter(spark, f"{tmp_path}/job").start(
            log.add(ACROSS_MIDNIGHT).stream()
        )
        assert spark.conf.get("spark.sql.shuffle.partitions") == "5000"
        query.awaitTermination()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", 8)
    assert query.lastProgress.stateOperators[0].numShufflePartitions == 16


def test_zero_delay_watermark_excludes_late_message_from_all_totals(
    spark, log, tmp_path
):
    job = ZeroDelayWatermarkCounter(spark, f"{tmp_path}/job")
    job.drain(
        log.add(
            [make_change(0, "2020-01-15 10:58"), make_change(1, "2020-01-15 11:00")]
        ).stream()
    )
    counts_df = job.drain(
        log.add(
            [make_change(2, "2020-01-15 10:59"), make_change(3, "2020-01-15 12:00")]
        ).stream()
    )
    assert_rows(
        counts_df.select("cnt", "hour_cnt", "day_cnt", "lifetime_cnt"),
        [(1, 1, 1, 1), (1, 1, 2, 2)],
    )


def test_total_expires_exactly_at_ttl(spark, log, tmp_path):
    log.add([make_change(0, "2020-01-01"), make_change(0, "2020-01-01", partition=1)])
    log.add(
        [
            make_change(1, "2020-01-02 23:59:59.999"),
            make_change(2, "2020-01-04 23:59:59.999"),
        ]
    )
    job = IdleExpiryTotals(spark, f"{tmp_path}/job", time_to_live=timedelta(days=2))
    assert_rows(
        job.drain(log.stream()).select("partition_id", "run_no", "total"),
        [(0, 1, 2), (0, 2, 1), (1, 1, 1)],
    )
    assert_rows(job.open_runs().select("partition_id", "total"), [(0, 1)])


def test_live_job_processes_new_messages_at_trigger_interval(spark, log, tmp_path):
    job = BucketCounter(spark, f"{tmp_path}/job", every=timedelta(milliseconds=200))
    query = job.start(log.add([make_change(0, "2020-01-15")]).stream(), live=True)
    try:
        query.processAllAvailable()
        log.add([make_change(1, "2020-01-15")])
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows(job.result(), [("a-0-20200115", 2)])
