"""Command-line interface: run a streaming job, compute a report over a table directory, or index text lines."""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import logging
import re
import time
from collections.abc import Callable, Sequence
from datetime import timedelta
from pathlib import Path
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ordertide import plans
from ordertide.functions.time import LOCAL_ZONE, local_instant
from ordertide.operators.counters import DAY, HOUR
from ordertide.operators.offsets import EARLIEST, LATEST, latest_commits
from ordertide.session import build_session
from ordertide.sinks.connector import Connector
from ordertide.sinks.search import index_lines
from ordertide.sinks.topics import BrokerTopics
from ordertide.sources.broker import BrokerLog
from ordertide.sources.stored import LOG_SCHEMAS, SCHEMAS, StoredLog, read_lines
from ordertide.sources.subscription import ALL_TOPICS, StartPosition, Subscription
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
from ordertide.streaming.job import StreamJob, await_all_queries


class Command(NamedTuple):
    """A job class, its default source table, and its fixed constructor arguments."""

    job: type
    table: str
    fixed: dict = {}


COMMANDS = {
    "daily-count": Command(counters.BucketCounter, "change_log", {"grain": DAY}),
    "hourly-count": Command(counters.BucketCounter, "change_log", {"grain": HOUR}),
    "lifetime-count": Command(counters.LifetimeCounter, "change_log"),
    "intraday-curve": Command(counters.IntradayCurve, "change_log"),
    "insert-count": Command(counters.InsertCounter, "change_log"),
    "insert-window-totals": Command(counters.InsertWindowTotals, "change_log"),
    "table-count": Command(counters.TableCounter, "table_log"),
    "closed-windows": Command(watermarked.ClosedWindowCounter, "change_log"),
    "closed-window-totals": Command(watermarked.ClosedWindowTotals, "change_log"),
    "on-time-windows": Command(windows.OnTimeCounter, "change_log"),
    "no-slack-counts": Command(watermarked.ZeroDelayWatermarkCounter, "change_log"),
    "idle-expiry-totals": Command(windows.IdleExpiryTotals, "change_log"),
    "relation-index": Command(stores.RelationIndex, "relation_log"),
    "relation-batches": Command(stores.RelationBatchWriter, "relation_log"),
    "forward-puts": Command(stores.RowPutForwarder, "relation_log"),
    "upsert-cells": Command(stores.CellUpserter, "cell_puts"),
    "action-extract": Command(extracts.ActionExtract, "action_log"),
    "segment-extract": Command(extracts.SegmentExtract, "standard_log"),
    "route-segments": Command(extracts.SegmentRouter, "standard_log"),
    "republish-inserts": Command(extracts.InsertRepublisher, "change_log"),
    "dedupe-orders": Command(orders.OrderDeduplicator, "standard_log"),
    "match-orders": Command(orders.OrderLinkMatcher, "standard_log"),
    "mirror-tables": Command(changes.TableMirror, "change_log"),
    "hot-rows": Command(changes.HotRowFinder, "change_log"),
    "deliver": Command(delivery.Delivery, "change_log"),
    "dump": Command(delivery.MessageDump, "change_log"),
    "archive": Command(delivery.Archiver, "change_log"),
    "relay": Command(delivery.Relay, "change_log"),
    "track-progress": Command(progress.ProgressTracker, "change_log"),
    "count-topics": Command(progress.TopicCounters, "change_log"),
}


def duration(text: str) -> timedelta:
    """Parse a duration such as ``200ms``, ``30s``, ``2m``, ``12h`` or ``7d``."""
    units = {
        "ms": "milliseconds",
        "s": "seconds",
        "m": "minutes",
        "h": "hours",
        "d": "days",
    }
    match = re.fullmatch(rf"(\d+)({'|'.join(units)})", text)
    if not match:
        raise ValueError(text)
    return timedelta(**{units[match[2]]: int(match[1])})


def comma_list(text: str) -> list[str]:
    return text.split(",")


def partition_list(text: str) -> dict[str, list[int]]:
    """Parse comma-separated ``topic:partition`` pairs into partition IDs by topic."""
    assignments: dict[str, list[int]] = {}
    for pair in comma_list(text):
        topic, partition_id = pair.rsplit(":", 1)
        assignments.setdefault(topic, []).append(int(partition_id))
    return assignments


def settings_file(path: str) -> dict[str, str]:
    """Read ``key=value`` connection settings. Using a file keeps secrets out of ``ps`` output."""
    lines = (line.strip() for line in Path(path).read_text().splitlines())
    return dict(
        line.split("=", 1) for line in lines if line and not line.startswith("#")
    )


# Argument converters for job fields and report parameters, keyed by type annotation.
_OPTION_TYPES: dict[str, Callable] = {
    "str": str,
    "str | None": str,
    "int": int,
    "timedelta": duration,
    "datetime": local_instant,
    "Sequence[str]": comma_list,
}
_VALUE_FORMATS_HELP = f"Durations are written like 30s, 2m or 7d. Times are ISO, in {LOCAL_ZONE} unless they have an offset."


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("ordertide").setLevel(logging.INFO)
    args.execute(build_session(f"ordertide {args.name}"), args)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="ordertide", description=__doc__)
    modes = parser.add_subparsers(required=True)

    jobs = modes.add_parser("run", help="run a streaming job")
    job_parsers = jobs.add_subparsers(dest="name", required=True, metavar="JOB")
    for name, command in COMMANDS.items():
        _add_job_options(_add_subparser(job_parsers, name, command.job), command)

    reports = modes.add_parser(
        "report", help="compute a result over a folder of tables"
    )
    report_parsers = reports.add_subparsers(
        dest="name", required=True, metavar="REPORT"
    )
    for name, plan in plans.get_plans_by_name().items():
        _add_report_options(_add_subparser(report_parsers, name, plan), plan)

    _add_index_options(
        modes.add_parser(
            "index", help="turn comma-separated lines into search documents"
        )
    )
    return parser


def _add_subparser(subparsers, name: str, target) -> argparse.ArgumentParser:
    doc = inspect.getdoc(target).replace("``", "")
    return subparsers.add_parser(
        name, help=doc.splitlines()[0], description=doc, epilog=_VALUE_FORMATS_HELP
    )


def _add_report_options(parser: argparse.ArgumentParser, plan: Callable) -> None:
    parser.add_argument(
        "--result",
        metavar="PATH",
        help="write the result here instead of showing its top",
    )
    option_names = _add_options_from_signature(parser, plan, skip={"spark"})

    def execute(spark: SparkSession, args: argparse.Namespace) -> None:
        result_df = plan(spark, **{name: getattr(args, name) for name in option_names})
        if args.result:
            result_df.write.parquet(args.result)
        else:
            result_df.show()

    parser.set_defaults(execute=execute)


def _add_index_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("name", metavar="INDEX")
    parser.add_argument("--lines", required=True, metavar="PATH", help="text files")
    parser.add_argument("--folder", required=True, help="where the bulk-load files go")
    parser.add_argument(
        "--clock-ms", type=int, default=time.time_ns() // 1_000_000, help="default: now"
    )

    def execute(spark: SparkSession, args: argparse.Namespace) -> None:
        index_lines(
            read_lines(spark, args.lines), args.name, args.clock_ms, args.folder
        )

    parser.set_defaults(execute=execute)


def _add_job_options(parser: argparse.ArgumentParser, command: Command) -> None:
    _add_source_options(parser, command.table)
    parser.add_argument(
        "--live",
        action="store_true",
        help="keep running instead of ending when caught up",
    )
    if issubclass(command.job, StreamJob):
        parser.add_argument(
            "--compact",
            choices=["recent", "whole"],
            help="instead of running the job, merge its small folders and print those that may be removed",
        )
    option_names = _add_options_from_signature(
        parser, command.job, skip={"spark", *command.fixed}
    )
    fields = {field.name for field in dataclasses.fields(command.job)}
    if "sink" in fields:
        parser.add_argument(
            "--sink-broker",
            type=settings_file,
            metavar="FILE",
            help="publish to this broker",
        )
    if "forward" in fields:
        parser.add_argument(
            "--forward",
            nargs=2,
            metavar=("FORMAT", "FILE"),
            help="also send upserts through this connector",
        )
    if "dictionary" in fields:
        parser.add_argument(
            "--dictionary",
            required=True,
            metavar="PATH",
            help="the source_columns table",
        )
    if command.job is orders.OrderLinkMatcher:
        parser.add_argument(
            "--links",
            required=True,
            help="the relation log's path, or its broker topics",
        )

    def execute(spark: SparkSession, args: argparse.Namespace) -> None:
        job_kwargs = {name: getattr(args, name) for name in option_names}
        job = command.job(
            spark, **job_kwargs, **command.fixed, **_build_job_dependencies(spark, args)
        )
        if getattr(args, "compact", None):
            for directory in job.compact(whole=args.compact == "whole"):
                print(directory)
        else:
            _run_job(job, args)

    parser.set_defaults(execute=execute)


def _add_source_options(parser: argparse.ArgumentParser, table: str) -> None:
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--source", metavar="PATH", help="a stored log")
    source_group.add_argument(
        "--broker", type=settings_file, metavar="FILE", help="Kafka connector settings"
    )
    parser.add_argument(
        "--table",
        choices=sorted({*LOG_SCHEMAS, table}),
        default=table,
        help="the kind of log",
    )
    parser.add_argument(
        "--batch-bytes",
        type=int,
        metavar="N",
        help="read about this much of a stored log per batch",
    )

    topic_group = parser.add_mutually_exclusive_group()
    topic_group.add_argument(
        "--topics", metavar="A,B", help="default for a stored log: all"
    )
    topic_group.add_argument(
        "--pattern", metavar="REGEX", help="the topics whose whole name matches"
    )
    topic_group.add_argument(
        "--partitions",
        type=partition_list,
        metavar="TOPIC:N,...",
        help="only these partitions",
    )

    parser.add_argument(
        "--from-edge",
        choices=[EARLIEST, LATEST],
        default=EARLIEST,
        help="default: %(default)s",
    )
    parser.add_argument(
        "--from-time",
        type=local_instant,
        metavar="TIME",
        help="seek each partition to this time",
    )
    parser.add_argument(
        "--from-commits",
        nargs=2,
        metavar=("PATH", "GROUP"),
        help="a group's committed offsets",
    )
    parser.add_argument(
        "--catalog",
        metavar="PATH",
        help="the partition_catalog table, for commits on a broker",
    )


def _add_options_from_signature(
    parser: argparse.ArgumentParser, target: Callable, skip: set[str]
) -> list[str]:
    """Add an option for each parameter of ``target`` with a supported type, and return their names."""
    names = []
    for name, parameter in inspect.signature(target).parameters.items():
        flag = f"--{name.replace('_', '-')}"
        if name in skip or parameter.annotation not in {"bool", *_OPTION_TYPES}:
            continue
        if parameter.annotation == "bool":
            parser.add_argument(flag, action="store_true")
        elif parameter.default is parameter.empty:
            parser.add_argument(
                flag, type=_OPTION_TYPES[parameter.annotation], required=True
            )
        else:
            converter = _OPTION_TYPES[parameter.annotation]
            parser.add_argument(
                flag,
                type=converter,
                default=parameter.default,
                help="default: %(default)s",
            )
        names.append(name)
    return names


def _build_job_dependencies(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Build the job's constructor arguments for external services and side inputs."""
    dependencies = {}
    if getattr(args, "sink_broker", None):
        dependencies["sink"] = BrokerTopics(args.sink_broker)
    if getattr(args, "forward", None):
        dependencies["forward"] = Connector(
            args.forward[0], settings_file(args.forward[1])
        )
    if getattr(args, "dictionary", None):
        dependencies["dictionary"] = StoredLog(
            spark, args.dictionary, SCHEMAS["source_columns"]
        ).read()
    if hasattr(args, "start_time") and args.source:
        dependencies["history"] = _log(spark, args, args.table, args.source).read(
            _resolve_subscription(args)
        )
    return dependencies


def _run_job(job: StreamJob | progress.TopicCounters, args: argparse.Namespace) -> None:
    log = _log(job.spark, args, args.table, args.source)
    start = _resolve_start_position(job.spark, args)
    if isinstance(job, progress.TopicCounters):
        await_all_queries(
            job.start(log, Subscription(args.topics).topic_list, start, args.live)
        )
        return
    stream = log.stream(_resolve_subscription(args), start, job.home)
    if isinstance(job, progress.ProgressTracker):
        stream = progress.union_log_positions({args.table: stream})
    if isinstance(job, orders.OrderLinkMatcher):
        links = _log(job.spark, args, "relation_log", args.links)
        stream = orders.union_orders_and_links(
            stream,
            links.stream(ALL_TOPICS if args.source else Subscription(args.links)),
        )
    job.start(stream, args.live).awaitTermination()


def _log(
    spark: SparkSession, args: argparse.Namespace, table: str, path: str
) -> StoredLog | BrokerLog:
    if args.source is None:
        catalog = (
            StoredLog(spark, args.catalog, SCHEMAS["partition_catalog"]).read()
            if args.catalog
            else None
        )
        return BrokerLog(
            spark,
            args.broker,
            text_bodies=SCHEMAS[table].endswith("msg string"),
            catalog=catalog,
        )
    options = {"maxBytesPerTrigger": str(args.batch_bytes)} if args.batch_bytes else {}
    return StoredLog(spark, path, SCHEMAS[table], options)


def _resolve_subscription(args: argparse.Namespace) -> Subscription:
    selectors = args.topics, args.pattern, args.partitions
    if not any(selectors) and hasattr(args, "partition_id"):
        return Subscription(partitions={args.topic: [args.partition_id]})
    return (
        Subscription(*selectors)
        if any(selectors) or args.source is None
        else ALL_TOPICS
    )


def _resolve_start_position(
    spark: SparkSession, args: argparse.Namespace
) -> StartPosition:
    offsets: DataFrame | None = None
    if args.from_commits:
        path, group = args.from_commits
        commits = StoredLog(spark, path, SCHEMAS["consumer_offsets"]).read()
        offsets = latest_commits(commits.where(col("group_name") == group))
    # The intraday curve job does its own seek in a stored log; a broker can skip earlier messages at the source.
    replay_time = getattr(args, "start_time", None) if args.source is None else None
    return StartPosition(args.from_edge, args.from_time or replay_time, offsets)
