"""Test table, topic and file sinks: write failures, idempotency, compaction and file layout."""

import json

import pyarrow.parquet as pq
import pytest

from ordertide.functions.time import local_instant
from ordertide.plans import stores
from ordertide.sinks.tables import AppendTable, KeyedTable, SavedTable
from ordertide.sinks.topics import BrokerTopics
from ordertide.streaming.delivery import Archiver, MessageDump
from ordertide.streaming.extracts import ActionExtract
from tests.support.compare import assert_rows
from tests.support.feeds import AppendableLog, make_change
from tests.support.made_up import write_table

SCHEMA = "k bigint, v bigint"
# The invalid messages in this list are synthetic test data.
ACTIONS = [
    '{"ACTION": 0, "TABLE_DATA": {"FEE": 12345678901234567.89, "NOTE": null}}',
    '{"ACTION": "0", "TABLE_DATA": "{\\"ORDER_TIME\\": \\"2020-02-11 10:00:00\\"}"}',
    '{"ACTION": "1", "TABLE_DATA": {}}',
    '{"ACTION": "1"}',
    '{"ACTION":',
]


def row(spark, key, value):
    return spark.sql(f"SELECT {key}L AS k, {value}L AS v")


def create_failing_df(spark):
    return spark.range(0, 4, 1, 4).selectExpr(
        "id AS k", "if(id = 3, raise_error('made-up failure'), id) AS v"
    )


@pytest.fixture
def actions(spark, tmp_path):
    ts = local_instant("2020-02-10")
    return AppendableLog(spark, tmp_path, "action_log").add(
        ("t", 0, n, ts, ts, msg) for n, msg in enumerate(ACTIONS)
    )


def test_failed_write_leaves_each_table_type_unchanged(spark, tmp_path):
    saved = SavedTable(spark, f"{tmp_path}/saved")
    appended = AppendTable(spark, f"{tmp_path}/appended", SCHEMA)
    keyed = KeyedTable(spark, f"{tmp_path}/keyed", SCHEMA, ["k"])
    for table, write in (
        (saved, lambda df, _: saved.save(df)),
        (appended, appended.append),
        (keyed, keyed.add),
    ):
        write(row(spark, 1, 10), "first")
        with pytest.raises(Exception, match="made-up failure"):
            write(create_failing_df(spark), "second")
        assert_rows(table.read(), [(1, 10)])
        write(row(spark, 1, 20), "second")
        assert (1, 20) in table.read().collect()


def test_replayed_write_is_skipped_even_after_newer_writes(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["k"])
    for value, write_id in ((10, "a_1"), (20, "a_11"), (10, "a_1")):
        table.add(row(spark, 1, value), write_id)
    assert_rows(table.read(), [(1, 20)])


def test_batches_are_append_only_and_partial_compaction_skips_backfill(spark, tmp_path):
    def list_input_dirs():
        return sorted(file.split("/")[-2] for file in table.read().inputFiles())

    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["k"])
    table.add(spark.range(0, 1_000, 1, 1).selectExpr("id AS k", "0L AS v"), "backfill")
    for batch_id in range(2, 12):
        table.add(row(spark, batch_id % 3, batch_id), f"write_{batch_id}")
    expected = [(0, 9), (1, 10), (2, 11), *((key, 0) for key in range(3, 1_000))]
    assert spark.read.parquet(str(tmp_path)).count() == 1_010

    superseded_parts = KeyedTable(spark, str(tmp_path), SCHEMA, ["k"]).compact()
    assert len(superseded_parts) == 9 and len(list(tmp_path.iterdir())) == 12
    assert list_input_dirs() == [
        "part=1-1-backfill.0",
        "part=11-11-write_11.0",
        "part=2-10-compacted.0",
    ]
    table.add(row(spark, 2, -1), "write_11")
    assert_rows(table.read(), expected)

    table.compact(whole=True)
    assert list_input_dirs() == ["part=1-10-compacted.0", "part=11-11-write_11.0"]
    assert_rows(table.read(), expected)


def test_replace_deletes_only_older_versions_from_current_run(spark, tmp_path):
    KeyedTable(spark, str(tmp_path), SCHEMA, ["k"]).replace(
        row(spark, 0, 0), "earlier_run"
    )
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["k"])
    for version in range(1, 4):
        table.replace(row(spark, version, version), f"write_{version}")
    assert_rows(table.read(), [(3, 3)])
    assert list(tmp_path.glob("*earlier_run*")) and not list(
        tmp_path.glob("*write_1.*")
    )


def test_extract_without_day_filter_publishes_all_inserts_at_full_precision(
    spark, actions, tmp_path
):
    job = ActionExtract(spark, f"{tmp_path}/job")
    payloads_df = job.drain(actions.stream()).select("payload")
    assert_rows(
        payloads_df,
        [
            ('{"FEE": 12345678901234567.89}',),
            ('{"ORDER_TIME": "2020-02-11 10:00:00"}',),
        ],
    )
    expected_rejects = [
        ("no_order_row", ACTIONS[3].encode()),
        ("malformed", ACTIONS[4].encode()),
    ]
    assert_rows(job.rejects().select("reason", "msg"), expected_rejects)


def test_day_filter_matches_substring_and_requires_order_time(spark, actions, tmp_path):
    job = ActionExtract(spark, f"{tmp_path}/job", day="2020-02")
    assert_rows(job.drain(actions.stream()).select("msg_offset"), [(1,)])
    assert (0, "ORDER_TIME") in job.rejects().select(
        "msg_offset", "member_name"
    ).collect()


def test_consumer_groups_track_progress_independently(spark, actions, tmp_path):
    for group in ("one", "one", "two"):
        assert (
            ActionExtract(spark, f"{tmp_path}/job", group=group)
            .drain(actions.stream())
            .count()
            == 2
        )


def test_broker_records_have_topic_and_value_but_no_key(spark, actions, tmp_path):
    sink = BrokerTopics({"path": f"{tmp_path}/sent"}, connector="parquet")
    ActionExtract(spark, f"{tmp_path}/job", sink=sink, out_topic="out").start(
        actions.stream()
    ).awaitTermination()
    sent_df = spark.read.parquet(f"{tmp_path}/sent")
    headers_type = "array<struct<key:string,value:binary>>"
    assert dict(sent_df.dtypes) == {
        "topic": "string",
        "value": "binary",
        "headers": headers_type,
    }
    assert_rows(
        sent_df.selectExpr("topic", "string(map_from_entries(headers).reason)"),
        [
            ("out", None),
            ("out", None),
            ("rejected_messages", "no_order_row"),
            ("rejected_messages", "malformed"),
        ],
    )


def test_dump_writes_untruncated_messages_to_text_or_console(spark, tmp_path, capsys):
    log = AppendableLog(spark, tmp_path).add(
        [make_change(7, "2020-01-15", b"\xab" * 500)]
    )
    line = f"KafkaMsgDTO{{topic='a'timestep='1579017600000', partition=0, offset=7, mesg='{'AB' * 500}'}}\n"
    MessageDump(spark, f"{tmp_path}/files").drain(log.stream())
    assert (
        "".join(file.read_text() for file in tmp_path.glob("files/text/*/*.txt"))
        == line
    )
    MessageDump(spark, f"{tmp_path}/console", console=True).drain(log.stream())
    assert capsys.readouterr().out == line


def test_archive_deduplicates_raw_messages_and_partitions_by_day(spark, tmp_path):
    first = make_change(0, "2020-01-15", b"x")
    second = make_change(1, "2020-01-16", None)
    late = make_change(2, "2020-01-15", b"x")
    log = (
        AppendableLog(spark, tmp_path, maxFilesPerTrigger="1")
        .add([first, first, second])
        .add([late, first])
    )
    job = Archiver(spark, f"{tmp_path}/job")
    job.drain(log.stream())
    assert_rows(job.archive.read().select(*log.read().columns), [first, second, late])
    assert sorted(day.name for day in tmp_path.glob("job/archive/topic=a/*")) == [
        "day=2020-01-15",
        "day=2020-01-16",
    ]


def test_archive_ignores_uncommitted_task_output_after_crash(spark, tmp_path):
    message = make_change(0, "2020-01-15")
    orphan_file = (
        tmp_path
        / "job/archive/_temporary/0/task_1_m_000000/topic=a/day=2020-01-15/part-0.parquet"
    )
    write_table(orphan_file, "change_log", [message])
    summary_df = Archiver(spark, f"{tmp_path}/job").drain(
        AppendableLog(spark, tmp_path).add([message]).stream()
    )
    assert_rows(summary_df.select("msg_cnt"), [(1,)])


def test_bulk_files_pair_each_document_with_index_action_without_id(
    spark, odd_tables, tmp_path
):
    documents_df = stores.index_token_documents(
        spark, odd_tables, str(tmp_path), index="tags", clock_ms=7
    )
    lines = [
        json.loads(line)
        for file in tmp_path.glob("bulk/*.txt")
        for line in file.read_text().splitlines()
    ]
    assert lines[::2] == [{"index": {"_index": "tags"}}] * documents_df.count()
    assert_rows([(doc,) for doc in lines[1::2]], documents_df.select("doc"))
    assert {"x": "x7", "y": "y7"} in lines
    assert SavedTable(spark, f"{tmp_path}/null_lines").read().count() == 2


def test_key_range_cells_are_sorted_and_numbered_across_files(
    spark, given_tables, tmp_path
):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        cells = stores.write_key_ranges(
            spark, given_tables, str(tmp_path), ["c", "4"]
        ).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    for range_id in range(3):
        files = sorted(tmp_path.glob(f"*/range_id={range_id}/*.parquet"))
        written = [
            tuple(cell.values())[:3]
            for file in files
            for cell in pq.ParquetFile(file).read().to_pylist()
        ]
        assert len(files) > 1
        assert written == sorted(written)
        assert sorted(
            (c.range_pos, c[:3]) for c in cells if c.range_id == range_id
        ) == list(enumerate(written, 1))
