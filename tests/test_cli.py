"""Test that the CLI runs jobs and reports with the given options."""

from datetime import timedelta

import pytest

from ordertide import cli
from ordertide.plans import volume_sql
from ordertide.plans.volume import REPLAY_START
from ordertide.streaming.counters import BucketCounter, IntradayCurve
from ordertide.streaming.delivery import Delivery
from tests.support.compare import assert_matches_sql, assert_rows
from tests.support.feeds import AppendableLog, make_change


def run(command):
    cli.main(command.split())


def test_job_filters_topics_and_forwards_upserts(spark, odd_tables, tmp_path):
    (tmp_path / "service.properties").write_text(
        f"# where the stand-in service writes\npath={tmp_path}/service\n"
    )
    run(
        f"run daily-count --source {odd_tables}/change_log.parquet --folder {tmp_path}/job"
        f" --topics crm02,crm03 --forward parquet {tmp_path}/service.properties"
    )
    counts_df = BucketCounter(spark, f"{tmp_path}/job").result()
    expected_sql = f"FROM ({volume_sql.DAILY_MESSAGE_COUNT}) WHERE row_key SIMILAR TO 'crm0[23]-.*'"
    assert_matches_sql(counts_df, expected_sql, odd_tables)
    assert spark.read.parquet(f"{tmp_path}/service").count() == counts_df.count()


def test_job_fields_are_exposed_as_options(spark, odd_tables, tmp_path):
    run(
        f"run intraday-curve --source {odd_tables}/change_log.parquet --folder {tmp_path}"
        " --start-time 2020-01-15 --window 120s --day-cnt 3"
    )
    curve_df = IntradayCurve(spark, str(tmp_path), start_time=REPLAY_START).result()
    assert_matches_sql(curve_df, volume_sql.INTRADAY_CURVE, odd_tables)


def test_job_starts_from_committed_consumer_group_offsets(spark, tmp_path):
    log = AppendableLog(spark, tmp_path).add(
        make_change(offset, "2020-01-15") for offset in range(4)
    )
    commits = AppendableLog(spark, tmp_path, "consumer_offsets")
    commits.add(
        [("ours", "a", 0, 2, REPLAY_START), ("theirs", "a", 0, 3, REPLAY_START)]
    )
    run(
        f"run deliver --source {log.stored.path} --folder {tmp_path}/job --partitions a:0"
        f" --from-commits {commits.stored.path} ours --batch-bytes 1000000"
    )
    assert_rows(
        Delivery(spark, f"{tmp_path}/job").result().select("msg_offset"), [(2,), (3,)]
    )


@pytest.mark.parametrize(
    ("command", "output"),
    [
        (
            "match-orders --source {0}/standard_log.parquet --links {0}/relation_log.parquet",
            "pairs",
        ),
        (
            "republish-inserts --source {0}/change_log.parquet --dictionary {0}/source_columns.parquet",
            "topics",
        ),
        (
            "count-topics --source {0}/change_log.parquet --topics crm02",
            "topic-crm02/progress",
        ),
    ],
)
def test_multi_input_jobs_write_output(spark, odd_tables, tmp_path, command, output):
    run(f"run {command.format(odd_tables)} --folder {tmp_path}")
    assert not spark.read.parquet(f"{tmp_path}/{output}").isEmpty()


def test_compaction_runs_separately_and_lists_leftover_directories(
    spark, tmp_path, capsys
):
    log = AppendableLog(spark, tmp_path)
    for offset in range(4):
        log.add([make_change(offset, "2020-01-15")])
    command = f"run daily-count --source {log.stored.path} --folder {tmp_path}/job --batch-bytes 1"
    run(command)
    run(f"{command} --compact recent")
    assert [
        line.rpartition("/part=")[2][:3]
        for line in capsys.readouterr().out.splitlines()
    ] == ["2-2", "3-3"]
    assert_rows(BucketCounter(spark, f"{tmp_path}/job").result(), [("a-0-20200115", 4)])


def test_report_writes_result(spark, odd_tables, tmp_path):
    run(
        f"report balanced_split_points --tables-dir {odd_tables} --ranges 2 --result {tmp_path}/result"
    )
    assert {
        row.split_no for row in spark.read.parquet(f"{tmp_path}/result").collect()
    } == {1}


def test_index_converts_text_lines_to_bulk_load_files(spark, tmp_path):
    (tmp_path / "lines.txt").write_text("a,b\n")
    run(f"index tags --lines {tmp_path}/lines.txt --folder {tmp_path} --clock-ms 7")
    (bulk_file,) = tmp_path.glob("bulk/*.txt")
    assert bulk_file.read_text() == '{"index":{"_index":"tags"}}\n{"a":"a7","b":"b7"}\n'


@pytest.mark.parametrize(
    "options",
    ["--topics a --pattern a", "--every soon", "--partitions a", "--from-edge middle"],
)
def test_rejects_invalid_options(options):
    with pytest.raises(SystemExit):
        run(f"run daily-count --source x --folder y {options}")


def test_parses_durations():
    assert cli.duration("200ms") == timedelta(milliseconds=200)
    assert cli.duration("2m") == timedelta(minutes=2)
