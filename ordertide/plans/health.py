"""The health of the logs: outages, gaps, peaks, capture progress and rejected messages."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ordertide.functions.keys import MESSAGE_KEY_COLUMNS
from ordertide.operators import changes, checkpoints, health, screening
from ordertide.operators.orders import ACTION_FEED, STANDARD_FEED, validate_orders
from ordertide.operators.relations import validate_links
from ordertide.operators.table_changes import validate_table_changes
from ordertide.sinks.quarantine import save_rejects
from ordertide.sources.stored import Tables
from ordertide.workspace import resolve_output_dir


def silent_partitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detect outages where an assigned partition received no messages for at least two hours."""
    tables = Tables(spark, tables_dir)
    return health.silent_partitions(
        tables.read("change_log"), tables.read("partition_catalog")
    )


def offset_gap_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count missing offsets, duplicate deliveries and out-of-order timestamps per partition."""
    return health.offset_gap_audit(Tables(spark, tables_dir).read("change_log"))


def partition_load_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report each partition's share of topic volume and peak two-minute window for capacity planning."""
    return health.partition_load_profile(Tables(spark, tables_dir).read("change_log"))


def capture_checkpoint_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count how often each source's CDC checkpoint advanced, stalled or regressed per day."""
    return health.capture_checkpoint_health(
        Tables(spark, tables_dir).read("checkpoint_log")
    )


def capture_checkpoint_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the published changes that would be replayed if CDC restarted from each checkpoint."""
    tables = Tables(spark, tables_dir)
    return checkpoints.restart_backlog(
        tables.read("checkpoint_log"), tables.read("change_log")
    )


def rejected_messages(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Quarantine invalid messages, or fail on the first one if ``strict`` is set."""
    tables = Tables(spark, tables_dir)
    validated_logs = {
        "change_log": changes.validate_records(tables.read("change_log")),
        "table_log": validate_table_changes(tables.read("table_log")),
        "relation_log": validate_links(tables.read("relation_log")),
        "action_log": validate_orders(
            tables.read("action_log"), ACTION_FEED, need_time=True
        ),
        "standard_log": validate_orders(
            tables.read("standard_log"), STANDARD_FEED, need_time=True
        ),
    }
    rejects = (
        screening.rejects(screening.fail_on_rejects(log) if strict else log, name)
        for name, log in validated_logs.items()
    )
    quarantined = save_rejects(
        reduce(DataFrame.unionByName, rejects), resolve_output_dir(spark, out_dir)
    )
    return quarantined.select("log_name", *MESSAGE_KEY_COLUMNS, "reason", "member_name")


def message_accounting(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count accepted, filtered and rejected messages per log and day as a completeness check."""
    tables = Tables(spark, tables_dir)
    logs_with_filters = {
        "change_log": (
            changes.validate_new_orders(tables.read("change_log")),
            "is_insert",
        ),
        "table_log": (validate_table_changes(tables.read("table_log")), "true"),
        "relation_log": (validate_links(tables.read("relation_log")), "true"),
        "action_log": (
            validate_orders(tables.read("action_log"), ACTION_FEED),
            "is_insert",
        ),
        "standard_log": (
            validate_orders(tables.read("standard_log"), STANDARD_FEED),
            "is_insert",
        ),
    }
    outcome_counts = (
        screening.count_message_outcomes(log, accept_condition).select(
            lit(name).alias("log_name"), "*"
        )
        for name, (log, accept_condition) in logs_with_filters.items()
    )
    return reduce(DataFrame.unionByName, outcome_counts)
