"""Resolve start offsets and track consumer progress in a stored log.

A start offsets table has one ``start_offset`` per partition. A start position acts as a seek, not a
time filter: every later offset is read regardless of its timestamp.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_set,
    create_map,
    explode,
    expr,
    lit,
    struct,
)

from ordertide.functions.keys import MESSAGE_KEY_COLUMNS, PARTITION
from ordertide.functions.time import LOCAL_ZONE, local_date
from ordertide.operators.keyed import aggregate, last_per_key
from ordertide.operators.skew import lookup_join, stage_if_large, prune_by_join_keys

EARLIEST, LATEST = "earliest", "latest"
_IN_RANGE = "next_offset BETWEEN coalesce(first_offset, 0) AND coalesce(end_offset, next_offset)"


def validate_offset_reset(edge: str) -> str:
    """Validate that the offset reset policy is ``earliest`` or ``latest``."""
    if edge not in (EARLIEST, LATEST):
        raise ValueError(
            f"the edge of a log is {EARLIEST!r} or {LATEST!r}, not {edge!r}"
        )
    return edge


def validate_start_time(start_time: datetime) -> datetime:
    """Validate that ``start_time`` is timezone-aware and between the Unix epoch and now."""
    if start_time.tzinfo is None:
        raise ValueError("a start time needs a time zone")
    if not 0 <= start_time.timestamp() <= datetime.now(UTC).timestamp():
        raise ValueError(f"a start time lies between 1970 and now, unlike {start_time}")
    return start_time


def filter_partitions(log: DataFrame, partitions: DataFrame) -> DataFrame:
    """Filter the log to the given ``partitions``. A small partition list also prunes the scan."""
    partition_keys = partitions.select(*PARTITION)
    return lookup_join(
        prune_by_join_keys(log, partition_keys), partition_keys, PARTITION, "left_semi"
    )


def partition_bounds(log: DataFrame, catalog: DataFrame | None = None) -> DataFrame:
    """Return each partition's ``first_offset`` and exclusive ``end_offset``.

    Both are null for a partition that appears only in ``catalog``.
    """
    if catalog is not None:
        log = log.select(*MESSAGE_KEY_COLUMNS).unionByName(
            catalog.select(*PARTITION), allowMissingColumns=True
        )
    return aggregate(
        log, PARTITION, first_offset="min(msg_offset)", end_offset="max(msg_offset) + 1"
    )


def latest_commits(commits: DataFrame) -> DataFrame:
    """Return the latest committed ``next_offset`` per consumer group and partition."""
    latest = last_per_key(
        commits, ["group_name", *PARTITION], ["committed_at", "next_offset"]
    )
    return latest.drop("committed_at")


def start_offsets_for_time(log: DataFrame, start_time: datetime) -> DataFrame:
    """Return each partition's earliest offset with ``ts`` at or after ``start_time``, if any."""
    matching_messages = log.where(col("ts") >= validate_start_time(start_time))
    return aggregate(matching_messages, PARTITION, start_offset="min(msg_offset)")


def start_offsets_at_end(
    log: DataFrame, joined_at: datetime | None = None
) -> DataFrame:
    """Return each partition's end offset, optionally as of just before the arrival time ``joined_at``."""
    arrived_messages = (
        log if joined_at is None else log.where(col("arrived_at") < joined_at)
    )
    return aggregate(arrived_messages, PARTITION, start_offset="max(msg_offset) + 1")


def resolve_log_start_offsets(
    log: DataFrame, candidates: Mapping[str, DataFrame], reset_policy: str = EARLIEST
) -> DataFrame:
    """Apply ``resolve_start_offsets`` to the partitions of ``log``."""
    return resolve_start_offsets(partition_bounds(log), candidates, reset_policy)


def resolve_start_offsets(
    bounds: DataFrame, candidates: Mapping[str, DataFrame], reset_policy: str = EARLIEST
) -> DataFrame:
    """Resolve start offsets within ``partition_bounds`` from candidate ``next_offset`` tables, in priority order.

    The first table containing a partition is used. If there is none, or its offset is out of range,
    ``reset_policy`` applies. ``start_kind`` is the name of the table or policy used.
    An empty partition has null bounds and accepts any non-negative offset.
    """
    joined = bounds
    for index, (kind, offsets) in enumerate(candidates.items()):
        candidate = struct(lit(kind).alias("kind"), "next_offset").alias(
            f"choice_{index}"
        )
        joined = joined.join(offsets.select(*PARTITION, candidate), PARTITION, "left")
    candidate_columns = ", ".join(f"choice_{index}" for index in range(len(candidates)))
    selected = joined.selectExpr(
        "*", f"coalesce({candidate_columns}) AS choice"
    ).select("*", "choice.*")
    fallback_col = (
        "first_offset"
        if validate_offset_reset(reset_policy) == EARLIEST
        else "end_offset"
    )
    return selected.selectExpr(
        *PARTITION,
        f"if({_IN_RANGE}, next_offset, {fallback_col}) AS start_offset",
        f"if({_IN_RANGE}, kind, '{reset_policy}') AS start_kind",
    )


def read_from_offsets(
    log: DataFrame, start_offsets: DataFrame, unlisted: bool = False
) -> DataFrame:
    """Return the messages at or after their partition's start offset.

    If ``unlisted`` is true, partitions missing from ``start_offsets`` are read in full.
    """
    joined = lookup_join(
        log, stage_if_large(start_offsets), PARTITION, "left" if unlisted else "inner"
    )
    return joined.where("start_offset IS NULL OR msg_offset >= start_offset").drop(
        "start_offset"
    )


def start_from_timestamp(log: DataFrame, start_time: datetime) -> DataFrame:
    """Replay each partition from its first message at or after ``start_time``."""
    return read_from_offsets(log, start_offsets_for_time(log, start_time))


def resume_from_committed(
    log: DataFrame, commits: DataFrame, resets: Mapping[str, str]
) -> DataFrame:
    """Return each consumer group's unconsumed messages, tagged with its ``group_name``.

    ``resets`` maps each group to the offset reset policy used when a commit is missing or out of range.
    """
    reset_policies = create_map(
        *(
            lit(x)
            for group in resets
            for x in (group, validate_offset_reset(resets[group]))
        )
    )
    group_partitions = partition_bounds(log).select(
        "*", explode(reset_policies).alias("group_name", "reset")
    )
    start_offsets = group_partitions.join(
        latest_commits(commits), ["group_name", *PARTITION], "left"
    ).selectExpr(
        "group_name",
        *PARTITION,
        f"""CASE WHEN {_IN_RANGE} THEN next_offset
                 WHEN reset = '{EARLIEST}' THEN first_offset ELSE end_offset END AS start_offset""",
    )
    return read_from_offsets(log, start_offsets)


def consumed_offsets(log: DataFrame, keys: Sequence[str] = PARTITION) -> DataFrame:
    """Return consumer progress per partition. On a stream, this is a running aggregate with bounded state."""
    return aggregate(
        log,
        keys,
        first_offset="min(msg_offset)",
        next_offset="max(msg_offset) + 1",
        last_ts="max_by(ts, msg_offset)",
        row_cnt="count(*)",
    )


def consumer_lag(log: DataFrame, commits: DataFrame) -> DataFrame:
    """Return the committed offset, end offset and pending message count per consumer group and partition.

    Offsets have gaps, so pending messages are counted rather than found by subtraction.
    """
    keys = ["group_name", *PARTITION]
    groups = commits.agg(collect_set("group_name")).scalar()
    group_partitions = partition_bounds(log).withColumn("groups", groups)
    group_partitions = group_partitions.withColumn("group_name", explode("groups"))
    commit_status = stage_if_large(
        group_partitions.join(latest_commits(commits), keys, "left").selectExpr(
            *keys,
            "next_offset AS committed_offset",
            "end_offset",
            f"""CASE WHEN next_offset IS NULL THEN 'uncommitted'
                     WHEN {_IN_RANGE} THEN 'ok' ELSE 'out_of_range' END AS status""",
        )
    )
    valid_offsets = commit_status.where("status = 'ok'").selectExpr(
        *keys, "committed_offset AS start_offset"
    )
    min_offsets = aggregate(valid_offsets, PARTITION, start_offset="min(start_offset)")
    unconsumed = read_from_offsets(
        log.select(*MESSAGE_KEY_COLUMNS, "ts"), min_offsets
    ).distinct()
    pending = aggregate(
        read_from_offsets(unconsumed, valid_offsets),
        keys,
        pending_cnt="count(*)",
        oldest_pending_ts="min(ts)",
    )
    return commit_status.join(pending, keys, "left").withColumn(
        "pending_cnt", expr("if(status = 'ok', coalesce(pending_cnt, 0), NULL)")
    )


def seek_offsets_by_day(log: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Return the replay start offset and replayed message count for every partition and day in the log."""
    messages = log.select(*MESSAGE_KEY_COLUMNS, local_date("ts", zone).alias("date"))
    daily_offsets = stage_if_large(_daily_start_offsets(messages))
    # A later day's replay includes a message only if it is stored after the next day's start offset.
    next_starts = daily_offsets.select(*PARTITION, "date", "next_start")
    late_messages = (
        lookup_join(messages, next_starts, [*PARTITION, "date"], "inner")
        .where("msg_offset >= next_start")
        .selectExpr(*MESSAGE_KEY_COLUMNS, "date AS own_date")
    )
    deltas = aggregate(
        _replay_spans(late_messages, daily_offsets),
        [*PARTITION, "date"],
        change="sum(change)",
    )
    earlier_days = "PARTITION BY topic, partition_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    daily_counts = daily_offsets.join(deltas, [*PARTITION, "date"], "left").selectExpr(
        "*", f"coalesce(sum(change) OVER ({earlier_days}), 0) AS older_cnt"
    )
    return daily_counts.selectExpr(
        *PARTITION,
        "string(date) AS day",
        "start_offset",
        "due_cnt + older_cnt AS replay_cnt",
        "older_cnt",
    )


def _replay_spans(late_messages: DataFrame, daily_offsets: DataFrame) -> DataFrame:
    """Emit two ``change`` deltas per late message: +1 on its own day and -1 on the last day that replays it.

    Each delta takes effect on the following day.
    """
    offset_index = stage_if_large(
        aggregate(
            daily_offsets,
            PARTITION,
            days="sort_array(collect_list(struct(date, start_offset)))",
        )
    )
    search_steps = "transform(sequence(int(log2(size(days) + 1)), 0), power -> shiftleft(1, power))"
    last_day_index = f"aggregate({search_steps}, 0, (at, step) -> if(get(days, at + step).start_offset <= msg_offset, at + step, at))"
    joined = lookup_join(late_messages, offset_index, PARTITION, "inner")
    return joined.selectExpr(
        *PARTITION,
        f"stack(2, own_date, 1, days[{last_day_index}].date, -1) AS (date, change)",
    )


def _daily_start_offsets(messages: DataFrame) -> DataFrame:
    """Return each day's start offset, the next day's, and the count of rows dated that day or later, per partition."""
    daily_stats = stage_if_large(
        aggregate(
            messages,
            [*PARTITION, "date"],
            first_offset="min(msg_offset)",
            last_offset="max(msg_offset)",
            cnt="count(*)",
        )
    )
    end_offsets = aggregate(daily_stats, PARTITION, end_offset="max(last_offset) + 1")
    with_dates = end_offsets.withColumn(
        "dates", daily_stats.agg(collect_set("date")).scalar()
    )
    partition_days = with_dates.withColumn("date", explode("dates")).join(
        daily_stats, [*PARTITION, "date"], "left"
    )
    window_prefix = "PARTITION BY topic, partition_id ORDER BY date DESC ROWS BETWEEN UNBOUNDED PRECEDING"
    return partition_days.selectExpr(
        *PARTITION,
        "date",
        f"coalesce(min(first_offset) OVER ({window_prefix} AND CURRENT ROW), end_offset) AS start_offset",
        f"min(first_offset) OVER ({window_prefix} AND 1 PRECEDING) AS next_start",
        f"coalesce(sum(cnt) OVER ({window_prefix} AND CURRENT ROW), 0) AS due_cnt",
    )
