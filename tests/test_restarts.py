"""Test that job results are unaffected by batch boundaries, restarts and batch replays."""

import pytest

from ordertide.operators.counters import HOUR
from ordertide.plans.volume import REPLAY_START
from ordertide.sources.stored import Tables
from ordertide.streaming import (
    changes,
    counters,
    delivery,
    extracts,
    orders,
    progress,
    stores,
    watermarked,
    windows,
)
from ordertide.streaming.job import MergeJob, ValidatingJob
from ordertide.workspace import DirectoryWriter
from tests.support import plain
from tests.support.compare import assert_rows
from tests.support.feeds import AppendableLog

# Rows in odd_tables are shuffled, so ANY_ORDER delivers rows weeks late and duplicates far apart.
ANY_ORDER, ARRIVAL_ORDER = False, True
JOBS = [
    (counters.BucketCounter, {"grain": HOUR}, "change_log", ANY_ORDER),
    (counters.LifetimeCounter, {}, "change_log", ANY_ORDER),
    (counters.LifetimeCounter, {}, "change_log", ARRIVAL_ORDER),
    (counters.IntradayCurve, {"start_time": REPLAY_START}, "change_log", ARRIVAL_ORDER),
    (counters.InsertCounter, {}, "change_log", ANY_ORDER),
    (counters.InsertWindowTotals, {}, "change_log", ARRIVAL_ORDER),
    (counters.TableCounter, {}, "table_log", ANY_ORDER),
    (watermarked.ClosedWindowCounter, {}, "change_log", ARRIVAL_ORDER),
    (watermarked.ClosedWindowTotals, {}, "change_log", ARRIVAL_ORDER),
    (windows.OnTimeCounter, {}, "change_log", ARRIVAL_ORDER),
    (windows.IdleExpiryTotals, {}, "change_log", ANY_ORDER),
    (stores.RelationIndex, {}, "relation_log", ANY_ORDER),
    (stores.RelationBatchWriter, {}, "relation_log", ANY_ORDER),
    (stores.RowPutForwarder, {}, "relation_log", ARRIVAL_ORDER),
    (stores.CellUpserter, {}, "cell_puts", ANY_ORDER),
    (extracts.ActionExtract, {}, "action_log", ANY_ORDER),
    (extracts.SegmentRouter, {}, "standard_log", ANY_ORDER),
    (orders.OrderDeduplicator, {}, "standard_log", ANY_ORDER),
    (orders.OrderLinkMatcher, {}, "standard_log relation_log", ANY_ORDER),
    (orders.OrderLinkMatcher, {}, "standard_log relation_log", ARRIVAL_ORDER),
    (changes.TableMirror, {}, "change_log", ANY_ORDER),
    (changes.HotRowFinder, {}, "change_log", ANY_ORDER),
    (delivery.MessageDump, {"keep_table": True}, "action_log", ANY_ORDER),
    (delivery.Archiver, {}, "change_log", ANY_ORDER),
    (delivery.Relay, {"group": "g"}, "action_log", ANY_ORDER),
    (progress.ProgressTracker, {}, "table_log", ANY_ORDER),
]


def select_job_stream(job_class, streams):
    if job_class is orders.OrderLinkMatcher:
        return orders.union_orders_and_links(*streams)
    if job_class is progress.ProgressTracker:
        return progress.union_log_positions({"log": streams[0]})
    return streams[0]


def split_into_batches(tables, table_name, in_arrival_order):
    rows = plain.table(tables, table_name)
    if in_arrival_order:
        rows = sorted(rows, key=lambda row: (row.arrived_at, row.msg_offset))
    rows = [tuple(vars(row).values()) for row in rows]
    return [rows[len(rows) * n // 3 : len(rows) * (n + 1) // 3] for n in range(3)]


def crash_before_the_commit(job, stream):
    """Fail a batch after its writes complete so that the next run replays it."""
    original_merge = job.merge

    def merge_and_crash(batch_df, write_id):
        original_merge(batch_df, write_id)
        raise RuntimeError("made-up crash")

    job.merge = merge_and_crash
    with pytest.raises(Exception, match="made-up crash"):
        job.drain(stream)


@pytest.mark.parametrize(
    ("job_class", "options", "table_names", "in_arrival_order"), JOBS
)
def test_incremental_runs_with_crash_match_single_run(
    spark, odd_tables, tmp_path, job_class, options, table_names, in_arrival_order
):
    names = table_names.split()
    baseline_job = job_class(spark, f"{tmp_path}/at_once", **options)
    expected = baseline_job.drain(
        select_job_stream(
            job_class, [Tables(spark, odd_tables).stream(name) for name in names]
        )
    )

    logs = [AppendableLog(spark, tmp_path, name) for name in names]
    for run_index, batches in enumerate(
        zip(*(split_into_batches(odd_tables, name, in_arrival_order) for name in names))
    ):
        stream = select_job_stream(
            job_class, [log.add(rows).stream() for log, rows in zip(logs, batches)]
        )
        job = job_class(spark, f"{tmp_path}/in_steps", **options)
        if run_index == 1 and isinstance(job, MergeJob):
            crash_before_the_commit(job, stream)
        else:
            job.drain(stream)

    assert not expected.isEmpty()
    assert_rows(job.result(), expected)
    if isinstance(job, ValidatingJob):
        assert not baseline_job.quarantine.read().isEmpty()
        assert_rows(job.quarantine.read(), baseline_job.quarantine.read())


@pytest.mark.parametrize(
    ("job_class", "table_names", "last_table"),
    [
        (counters.BucketCounter, "change_log", "stores"),
        (windows.IdleExpiryTotals, "change_log", "finished"),
        (stores.RelationBatchWriter, "relation_log", "puts"),
        (orders.OrderLinkMatcher, "standard_log relation_log", "seen"),
        (changes.TableMirror, "change_log", "journal"),
    ],
)
def test_restart_completes_partially_written_batch(
    spark, odd_tables, tmp_path, monkeypatch, job_class, table_names, last_table
):
    def write_or_fail(directory_writer, name, writer):
        if directory_writer.root.endswith(last_table):
            raise OSError("made-up failure")
        original_write(directory_writer, name, writer)

    original_write = DirectoryWriter.write
    names = table_names.split()
    logs = [AppendableLog(spark, tmp_path, name) for name in names]
    first_batches, second_batches, _ = zip(
        *(split_into_batches(odd_tables, name, ANY_ORDER) for name in names)
    )

    stream = select_job_stream(
        job_class, [log.add(rows).stream() for log, rows in zip(logs, first_batches)]
    )
    job_class(spark, f"{tmp_path}/job").drain(stream)
    for log, rows in zip(logs, second_batches):
        log.add(rows)
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="made-up failure"
    ):
        patch.setattr(DirectoryWriter, "write", write_or_fail)
        job_class(spark, f"{tmp_path}/job").drain(stream)

    resumed_df = job_class(spark, f"{tmp_path}/job").drain(stream)
    assert_rows(resumed_df, job_class(spark, f"{tmp_path}/at_once").drain(stream))
