"""Test that incremental batches read only the relevant partitions and forward only changed data."""

from contextlib import contextmanager
from datetime import timedelta

import pytest
from pyspark.sql.functions import spark_partition_id

from ordertide.functions import cdc
from ordertide.functions.time import local_instant
from ordertide.operators.reconcile import join_links_within_interval
from ordertide.streaming.changes import TableMirror
from ordertide.streaming.counters import BucketCounter, IntradayCurve
from ordertide.streaming.orders import OrderLinkMatcher, union_orders_and_links
from ordertide.streaming.stores import CellUpserter, RelationIndex, RowPutForwarder
from tests.support import plain
from tests.support.compare import assert_rows
from tests.support.feeds import (
    FakeOverwriteStore,
    AppendableLog,
    make_change,
    link,
    make_new_order,
    make_row_change,
)
from tests.test_restarts import ANY_ORDER, crash_before_the_commit, split_into_batches


@contextmanager
def unreadable(folder, pattern):
    """Temporarily corrupt the matching Parquet files so that any job reading them fails."""
    original_contents = {
        file: file.read_bytes() for file in folder.glob(f"{pattern}/*.parquet")
    }
    assert original_contents
    for file, content in original_contents.items():
        file.write_bytes(bytes(len(content)))
    yield
    for file, content in original_contents.items():
        file.write_bytes(content)


@pytest.mark.parametrize(
    ("job_class", "options"),
    [(BucketCounter, {}), (IntradayCurve, {"start_time": local_instant("2020-01-01")})],
)
def test_counter_reads_only_affected_day_partitions(
    spark, tmp_path, job_class, options
):
    log = AppendableLog(spark, tmp_path)
    job = job_class(spark, f"{tmp_path}/job", **options)
    job.drain(log.add(make_change(day, f"2020-01-1{day}") for day in range(5)).stream())
    with unreadable(tmp_path, "job/stores/*/*/day=2020011[0-3]"):
        job.start(
            log.add(
                [make_change(5, "2020-01-14"), make_change(6, "2020-01-15")]
            ).stream()
        ).awaitTermination()
    assert [row[-1] for row in job.result().orderBy("row_key").collect()] == [
        1,
        1,
        1,
        1,
        2,
        1,
    ]


def test_mirror_prunes_old_journal_partitions_and_skips_empty_quarantine(
    spark, tmp_path
):
    log = AppendableLog(spark, tmp_path)
    job = TableMirror(spark, f"{tmp_path}/job", trail_files=10)
    job.drain(
        log.add(
            make_row_change(n, 0, cdc.INSERT, f"row{n}", trail_seq=10 * n)
            for n in range(4)
        ).stream()
    )
    with unreadable(tmp_path, "job/journal/*/stretch=*_[0-2]"):
        job.start(
            log.add([make_row_change(4, 5, cdc.DELETE, "row0", trail_seq=30)]).stream()
        ).awaitTermination()
    assert_rows(job.result().select("row_id"), [("row1",), ("row2",), ("row3",)])
    assert not (tmp_path / "job/quarantine").exists()


def test_conflicting_redelivery_recomputes_only_affected_rows(spark, tmp_path):
    log = AppendableLog(spark, tmp_path)
    job = TableMirror(spark, f"{tmp_path}/job")

    def apply_changes(*changes):
        rows = (
            job.drain(log.add(changes).stream())
            .where("row_id IN ('row0', 'row1')")
            .collect()
        )
        return {row.row_id: row.column_values[1] for row in rows}

    inserts = [
        make_row_change(100 + n, n, cdc.INSERT, f"row{n}", c1="first")
        for n in range(50)
    ]
    updates = [
        make_row_change(200, 60, cdc.UPDATE, "row0", c1="hidden"),
        make_row_change(201, 70, cdc.UPDATE, "row0", c1="cut"),
    ]
    assert apply_changes(*inserts, *updates) == {"row0": "cut", "row1": "first"}
    assert apply_changes(make_row_change(9, 70, cdc.UPDATE, "row1", c1="whole")) == {
        "row0": "hidden",
        "row1": "whole",
    }
    rewritten_df = spark.read.parquet(f"{tmp_path}/job/mirror/part=2-*")
    assert_rows(rewritten_df.select("row_id").distinct(), [("row0",), ("row1",)])
    assert apply_changes(make_row_change(8, 70, cdc.DELETE, "row0")) == {
        "row1": "first"
    }
    job.compact(whole=True)
    assert apply_changes(make_row_change(7, 70, cdc.UPDATE, "row0", c1="cut")) == {
        "row0": "cut",
        "row1": "first",
    }


def test_late_link_reads_only_day_partitions_within_join_interval(spark, tmp_path):
    orders = AppendableLog(spark, tmp_path, "standard_log")
    links = AppendableLog(spark, tmp_path, "relation_log")
    job = OrderLinkMatcher(spark, f"{tmp_path}/job")
    stream_df = union_orders_and_links(orders.stream(), links.stream())
    orders.add(make_new_order(day, f"2020-01-1{day} 23:50", "T") for day in range(6))
    job.drain(stream_df)
    links.add([link(0, "2020-01-12 00:10", "T")])
    with unreadable(tmp_path, "job/seen/*/day=2020-01-1[0345]"):
        job.start(stream_df).awaitTermination()
    expected = [(n, 1_200_000 if n == 1 else None) for n in range(6)]
    assert_rows(job.result().select("order_offset", "link_delay_ms"), expected)


def test_interval_join_distributes_skewed_key_across_partitions(spark):
    metadata_exprs = [
        "timestamp_millis(id * 100) AS ts",
        "'t' AS topic",
        "0 AS partition_id",
        "id AS msg_offset",
    ]
    messages_df = spark.range(0, 3_000, 1, 1).selectExpr(
        *metadata_exprs, "'T' AS trade_id", "'APP' AS sys_code"
    )
    joined_df = join_links_within_interval(
        messages_df, messages_df, timedelta(minutes=30)
    )
    partition_sizes = [
        row[1] for row in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 3_000**2
    assert max(partition_sizes) < 3_000**2 / 4


@pytest.mark.parametrize(
    ("job_class", "table_name"),
    [(RelationIndex, "relation_log"), (CellUpserter, "cell_puts")],
)
def test_overwrite_sink_matches_store_after_late_rows_and_replay(
    spark, odd_tables, tmp_path, job_class, table_name
):
    log = AppendableLog(spark, tmp_path, table_name)
    sink = FakeOverwriteStore()
    for batch_index, rows in enumerate(
        split_into_batches(odd_tables, table_name, ANY_ORDER)
    ):
        job = job_class(spark, f"{tmp_path}/job", forward=sink)
        (crash_before_the_commit if batch_index == 1 else job_class.drain)(
            job, log.add(rows).stream()
        )
        stored_df = job.stores.read().select(
            "store_name", "row_key", "col_family", "qualifier", "cell_value"
        )
        assert_rows(
            stored_df, [(*cell_key, value) for cell_key, value in sink.cells.items()]
        )
    if job_class is RelationIndex:
        assert {len(put.cells) for put in sink.puts} == {5}


def test_forwarded_row_puts_converge_to_current_links_regardless_of_arrival_order(
    spark, odd_tables, tmp_path
):
    log = AppendableLog(spark, tmp_path, "relation_log")
    sink = FakeOverwriteStore()
    for batch_index, rows in enumerate(
        split_into_batches(odd_tables, "relation_log", ANY_ORDER)
    ):
        job = RowPutForwarder(
            spark, f"{tmp_path}/job", store_name="links", forward=sink
        )
        (crash_before_the_commit if batch_index == 1 else RowPutForwarder.drain)(
            job, log.add(rows).stream()
        )
    assert sink.cells == {
        (
            "links",
            plain.salted_key(current.trade_id, current.sys_code),
            "F1",
            name,
        ): vars(current)[name.lower()]
        for current in plain.current_links(odd_tables)
        for name in plain.LINK_MEMBERS
    }
