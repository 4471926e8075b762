"""Test subscriptions and start positions for stored logs and the broker connector."""

import json

import pytest
from pyspark.sql.datasource import DataSource, DataSourceReader

from ordertide.functions.time import local_instant
from ordertide.operators.offsets import EARLIEST, LATEST, start_from_timestamp
from ordertide.plans import reading
from ordertide.sinks.tables import SavedTable
from ordertide.sources.broker import BrokerLog
from ordertide.sources.stored import read_lines
from ordertide.sources.subscription import StartPosition, Subscription
from ordertide.streaming.delivery import Delivery
from ordertide.streaming.progress import TopicCounters
from tests.support.compare import assert_rows
from tests.support.feeds import AppendableLog, make_change

# Dummy connection settings for testing.
KAFKA_OPTIONS = {
    "kafka.bootstrap.servers": "broker.invalid:9093",
    "kafka.ssl.key.password": "not-a-password",
}
OUT_OF_ORDER = [
    make_change(offset, f"2020-01-{day}") for offset, day in enumerate([10, 30, 15, 31])
]


@pytest.fixture
def log(spark, tmp_path):
    return AppendableLog(spark, tmp_path)


def collect_offsets(df):
    return sorted(row.msg_offset for row in df.collect())


def create_offsets_df(spark, *rows):
    return spark.createDataFrame(
        rows, "topic string, partition_id int, next_offset bigint"
    )


@pytest.mark.parametrize(
    "arguments", [{}, {"topics": []}, {"topics": "a", "pattern": "a"}]
)
def test_subscription_requires_exactly_one_mode(arguments):
    with pytest.raises(ValueError, match="exactly one"):
        Subscription(**arguments)


@pytest.mark.parametrize(
    ("subscription", "expected"),
    [
        (Subscription("a,b"), [0, 1, 2]),
        (Subscription(pattern="a|b"), [0, 1, 2]),
        (Subscription(partitions={"a": [1], "b": [0, 5]}), [1, 2]),
    ],
)
def test_subscriptions_match_full_topic_names(log, subscription, expected):
    topic_partitions = [("a", 0), ("a", 1), ("b", 0), ("ab", 0), ("A", 1), ("b\n", 0)]
    log.add(
        make_change(n, "2020-01-15", topic=topic, partition=partition)
        for n, (topic, partition) in enumerate(topic_partitions)
    )
    assert collect_offsets(log.stored.read(subscription)) == expected


def test_pattern_subscription_discovers_new_topics(spark, log, tmp_path):
    job = Delivery(spark, f"{tmp_path}/job")
    subscription = Subscription(pattern="crm[0-9]+")
    job.drain(
        log.add([make_change(0, "2020-01-15", topic="crm1")]).stored.stream(
            subscription
        )
    )
    log.add(
        [
            make_change(1, "2020-01-15", topic="crm2"),
            make_change(2, "2020-01-15", topic="crm2x"),
        ]
    )
    assert collect_offsets(job.drain(log.stored.stream(subscription))) == [0, 1]


def test_start_from_timestamp_seeks_to_offset_instead_of_filtering_by_time(log):
    df = log.add(OUT_OF_ORDER).read()
    assert collect_offsets(start_from_timestamp(df, local_instant("2020-01-20"))) == [
        1,
        2,
        3,
    ]
    assert collect_offsets(start_from_timestamp(df, local_instant("2020-02-20"))) == []


@pytest.mark.parametrize(
    ("start", "given", "expected"),
    [
        ({"edge": EARLIEST}, None, [0, 1, 2, 3]),
        ({"edge": LATEST}, None, []),
        ({"time": local_instant("2020-01-20")}, None, [1, 2, 3]),
        ({"time": local_instant("2020-02-20")}, None, []),
        ({"edge": LATEST}, 2, [2, 3]),
        ({"edge": LATEST}, 99, []),
    ],
)
def test_start_position_is_resolved_once_and_reused_on_restart(
    spark, log, tmp_path, start, given, expected
):
    job = Delivery(spark, f"{tmp_path}/job")
    initial_start = StartPosition(
        **start, offsets=given and create_offsets_df(spark, ("a", 0, given))
    )
    assert (
        collect_offsets(
            job.drain(
                log.add(OUT_OF_ORDER).stored.stream(
                    start=initial_start, job_folder=job.home
                )
            )
        )
        == expected
    )
    log.add([make_change(4, "2020-01-01"), make_change(5, "2020-01-01", topic="new")])
    assert collect_offsets(
        job.drain(log.stored.stream(start=StartPosition(LATEST), job_folder=job.home))
    ) == [*expected, 4, 5]


def test_topics_can_be_removed_added_and_resubscribed(spark, log, tmp_path):
    def append_and_count(topics, offset, start=StartPosition()):
        log.add(
            make_change(offset, "2020-01-15", topic=topic)
            for topic in ("a", "b", "c/d")
        )
        totals_df = TopicCounters(spark, f"{tmp_path}/job").drain(
            log.stored, topics, start
        )
        return {row.topic: row.cnt for row in totals_df.collect()}

    assert append_and_count(["a", "b"], 0) == {"a": 1, "b": 1}
    assert append_and_count(["b", "c/d"], 1, StartPosition(LATEST)) == {
        "a": 1,
        "b": 2,
        "c/d": 2,
    }
    assert append_and_count(["a"], 2, StartPosition(LATEST)) == {
        "a": 3,
        "b": 2,
        "c/d": 2,
    }


def test_broker_passes_options_through_without_exposing_secrets_in_repr(spark):
    broker = BrokerLog(spark, KAFKA_OPTIONS)
    assert "not-a-password" not in repr(broker)
    assert broker.reader_options(Subscription("a,b"), StartPosition(LATEST)) == {
        **KAFKA_OPTIONS,
        "subscribe": "a,b",
        "startingOffsets": "latest",
    }
    assert broker.reader_options(
        Subscription(pattern="a.*"), StartPosition(time=local_instant("2020-01-15"))
    ) == {
        **KAFKA_OPTIONS,
        "subscribePattern": "a.*",
        "startingTimestamp": "1579017600000",
        "startingOffsetsByTimestampStrategy": "latest",
    }
    subscription = Subscription(partitions={"a": [1, 2, 31]})
    offsets_df = create_offsets_df(
        spark, ("a", 31, 7), ("a", 2, -1), ("not subscribed", 0, 7)
    )
    options = broker.reader_options(subscription, StartPosition(offsets=offsets_df))
    assert json.loads(options["assign"]) == {"a": [1, 2, 31]}
    assert json.loads(options["startingOffsets"]) == {"a": {"1": -2, "2": -2, "31": 7}}


@pytest.mark.parametrize(
    "subscription", [Subscription("a,b"), Subscription(pattern="[ab]")]
)
def test_subscribed_partitions_use_explicit_offset_or_reset_policy(spark, subscription):
    catalog_df = create_offsets_df(
        spark, ("a", 0, 0), ("a", 1, 0), ("b", 0, 0), ("c", 0, 0)
    ).drop("next_offset")
    start = StartPosition(
        LATEST, offsets=create_offsets_df(spark, ("a", 0, 7), ("a", 9, 7), ("c", 0, 7))
    )
    options = BrokerLog(spark, KAFKA_OPTIONS, catalog=catalog_df).reader_options(
        subscription, start
    )
    assert json.loads(options["startingOffsets"]) == {
        "a": {"0": 7, "1": -1},
        "b": {"0": -1},
    }
    with pytest.raises(ValueError, match="are unknown"):
        BrokerLog(spark, KAFKA_OPTIONS).reader_options(subscription, start)
    with pytest.raises(ValueError, match="partitions of d are unknown"):
        BrokerLog(spark, KAFKA_OPTIONS, catalog=catalog_df).reader_options(
            Subscription("a,d"), start
        )


def test_start_plan_is_saved_as_connector_options(spark, odd_tables, tmp_path):
    plan_df = reading.subscription_start_plan(spark, odd_tables, str(tmp_path)).where(
        "group_name = 'day_counter'"
    )
    options = dict(SavedTable(spark, f"{tmp_path}/day_counter").read().collect())
    by_topic = json.loads(options["startingOffsets"])
    saved = [
        (topic, int(partition), offset)
        for topic in by_topic
        for partition, offset in by_topic[topic].items()
    ]
    assert_rows(
        plan_df.selectExpr("topic", "partition_id", "coalesce(start_offset, -1)"), saved
    )
    assert options["subscribe"] == ",".join(by_topic)
    with pytest.raises(ValueError, match="partitions of nowhere are unknown"):
        reading.subscription_start_plan(
            spark, odd_tables, topics="crm01,nowhere", group="ours"
        )


def test_broker_records_are_mapped_to_stored_log_schema(spark):
    sent_at = local_instant("2020-01-15")

    class SingleRecordReader(DataSourceReader):
        def read(self, partition):
            yield b"k", b"caf\xc3\xa9\xff", "a", 31, 7, sent_at

    class StandIn(DataSource):
        """Stub data source with the Kafka connector's schema; requires no broker."""

        def schema(self):
            return "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"

        def reader(self, schema):
            return SingleRecordReader()

    spark.dataSource.register(StandIn)
    df = BrokerLog(spark, KAFKA_OPTIONS, text_bodies=True, connector="StandIn").read(
        Subscription("a")
    )
    assert df.columns == [
        "topic",
        "partition_id",
        "msg_offset",
        "ts",
        "arrived_at",
        "msg_key",
        "msg",
    ]
    assert_rows(df.drop("arrived_at"), [("a", 31, 7, sent_at, b"k", "café�")])


def test_text_files_are_read_as_lines(spark, tmp_path):
    (tmp_path / "lines.txt").write_text("a,b\n\nc\n")
    assert_rows(
        read_lines(spark, f"{tmp_path}/lines.txt").select("line"),
        [("a,b",), ("",), ("c",)],
    )
