"""Log consumer jobs: subscriptions, starting offsets, progress tracking, dumps and archiving."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from ordertide.functions.keys import MESSAGE_KEY_COLUMNS, PARTITION
from ordertide.functions.time import TIMESTAMP_FORMAT, local_instant, format_timestamp
from ordertide.operators import decode, offsets
from ordertide.operators.changes import TRADE_TABLE
from ordertide.operators.offsets import EARLIEST, LATEST
from ordertide.plans.volume import REPLAY_START
from ordertide.sources.broker import save_start_settings
from ordertide.sources.stored import LOG_SCHEMAS, Tables
from ordertide.sources.subscription import ALL_TOPICS, StartPosition, Subscription
from ordertide.streaming.delivery import Archiver, Delivery, MessageDump
from ordertide.streaming.job import await_all_queries
from ordertide.streaming.progress import ProgressTracker, union_log_positions
from ordertide.workspace import resolve_output_dir, stage

CRM_TOPICS = Subscription(pattern="crm[0-9]+")
LATE_CONSUMER_START = StartPosition(LATEST, joined_at=local_instant("2020-02-01"))
OFFSET_RESET_POLICIES = {"day_counter": LATEST, "insert_counter": EARLIEST}


def read_topic_pattern(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Consume all topics matching a pattern as one stream of binary envelopes."""
    stream = Tables(spark, tables_dir).log("change_log").stream(CRM_TOPICS)
    return Delivery(spark, resolve_output_dir(spark, out_dir)).drain(
        decode.binary_envelope(stream)
    )


def read_assigned_partitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read messages from the partitions assigned to the trade table, with formatted local timestamps."""
    tables = Tables(spark, tables_dir)
    assigned_partitions = tables.read("partition_catalog").where(
        col("table_name") == TRADE_TABLE
    )
    messages = offsets.filter_partitions(tables.read("change_log"), assigned_partitions)
    return messages.select(
        *MESSAGE_KEY_COLUMNS,
        format_timestamp("ts", TIMESTAMP_FORMAT).alias("local_time"),
        "msg",
    )


def start_from_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay from manual offsets, falling back to the insert counter's commits, then the earliest offsets."""
    tables = Tables(spark, tables_dir)
    log = tables.read("change_log").select(*MESSAGE_KEY_COLUMNS, "ts")
    commits = offsets.latest_commits(tables.read("consumer_offsets"))
    candidates = {
        "given": commits.where("group_name = 'manual_replay'"),
        "committed": commits.where("group_name = 'insert_counter'"),
    }
    return offsets.read_from_offsets(
        log, offsets.resolve_log_start_offsets(log, candidates)
    )


def resume_from_committed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return unconsumed messages for two consumer groups, applying each group's offset reset policy."""
    tables = Tables(spark, tables_dir)
    log = tables.read("change_log").select(*MESSAGE_KEY_COLUMNS, "ts")
    pending_messages = offsets.resume_from_committed(
        log, tables.read("consumer_offsets"), OFFSET_RESET_POLICIES
    )
    return pending_messages.select("group_name", *log.columns)


def subscription_start_plan(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    topics: str | None = None,
    group: str | None = None,
    reset: str = EARLIEST,
    given_by: str = "manual_replay",
) -> DataFrame:
    """Resolve starting offsets per consumer group and subscribed partition, and save each group's connector settings.

    Offsets committed by ``given_by`` override a group's own, and ``reset`` is the offset reset policy for ``group``.
    If ``group`` is omitted, the groups and policies in ``OFFSET_RESET_POLICIES`` are used.
    """
    tables = Tables(spark, tables_dir)
    output_path = resolve_output_dir(spark, out_dir)
    subscription = Subscription(topics) if topics else ALL_TOPICS
    bounds = offsets.partition_bounds(
        tables.read("change_log"), tables.read("partition_catalog")
    )
    bounds = stage(bounds.where(subscription.matches()))
    commits = offsets.latest_commits(tables.read("consumer_offsets"))
    plans = []
    for name, reset_policy in (
        {group: reset} if group else OFFSET_RESET_POLICIES
    ).items():
        group_col = col("group_name")
        candidates = {
            "given": commits.where(group_col == given_by),
            "committed": commits.where(group_col == name),
        }
        start_offsets = stage(
            offsets.resolve_start_offsets(bounds, candidates, reset_policy)
        )
        save_start_settings(
            start_offsets,
            subscription.topic_list,
            reset_policy,
            f"{output_path}/{name}",
        )
        plans.append(
            start_offsets.select(
                lit(name).alias("group_name"), *PARTITION, "start_kind", "start_offset"
            )
        )
    return reduce(DataFrame.union, plans)


def start_from_latest(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Consume from the latest offsets, delivering only messages appended after the consumer joins."""
    return _deliver_from(
        LATE_CONSUMER_START,
        Tables(spark, tables_dir),
        resolve_output_dir(spark, out_dir),
    )


def start_from_timestamp(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replay each partition from its first message at or after a timestamp, including late-arriving messages."""
    return _deliver_from(
        StartPosition(time=REPLAY_START),
        Tables(spark, tables_dir),
        resolve_output_dir(spark, out_dir),
    )


def seek_offsets_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the starting offset and number of messages to replay for each partition and day."""
    return offsets.seek_offsets_by_day(Tables(spark, tables_dir).read("change_log"))


def consumed_offsets(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream all six logs and publish the consumed offsets of every partition."""
    tables = Tables(spark, tables_dir)
    positions = union_log_positions({name: tables.stream(name) for name in LOG_SCHEMAS})
    return ProgressTracker(spark, resolve_output_dir(spark, out_dir)).drain(positions)


def consumer_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each consumer group's lag per partition."""
    tables = Tables(spark, tables_dir)
    return offsets.consumer_lag(
        tables.read("change_log"), tables.read("consumer_offsets")
    )


def dump_messages(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Dump messages as text lines: envelopes for the change and action logs, bodies for the standard log."""
    tables = Tables(spark, tables_dir)
    output_path = resolve_output_dir(spark, out_dir)
    body_only_by_log = {"change_log": False, "action_log": False, "standard_log": True}
    jobs = {
        name: MessageDump(
            spark, f"{output_path}/{name}", body_only=body_only, keep_table=True
        )
        for name, body_only in body_only_by_log.items()
    }
    await_all_queries([job.start(tables.stream(name)) for name, job in jobs.items()])
    dumps = (
        job.result().select(lit(name).alias("log_name"), "line")
        for name, job in jobs.items()
    )
    return reduce(DataFrame.unionByName, dumps)


def dump_text_topic(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    topics: str | None = None,
    charset: str = "UTF-8",
    body_only: bool = False,
) -> DataFrame:
    """Decode the table log's binary messages and dump each one as a text line."""
    stream = (
        Tables(spark, tables_dir)
        .log("table_log")
        .stream(Subscription(topics) if topics else ALL_TOPICS)
    )
    job = MessageDump(
        spark,
        resolve_output_dir(spark, out_dir),
        body_only=body_only,
        charset=charset,
        keep_table=True,
    )
    return job.drain(stream)


def archive_message_log(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream the change log into an archive partitioned by topic and day, and summarize its contents."""
    job = Archiver(spark, resolve_output_dir(spark, out_dir))
    return job.drain(Tables(spark, tables_dir).stream("change_log"))


def _deliver_from(start: StartPosition, tables: Tables, folder: str) -> DataFrame:
    stream = tables.log("change_log").stream(start=start, job_folder=folder)
    return Delivery(tables.spark, folder).drain(
        stream.select(*MESSAGE_KEY_COLUMNS, "ts")
    )
