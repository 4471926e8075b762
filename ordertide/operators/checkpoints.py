"""The backlog that a capture process would resend if it restarted from each of its checkpoints.

A change is in a checkpoint's backlog if it was published by the checkpoint's timestamp and is at or beyond
its position. To avoid a range join, each source's checkpoints are ranked by descending position, and each
change is assigned the number of checkpoints at higher positions. As in a Fenwick tree, the range [0, n) splits
into one aligned block per set bit of n, and a running sum over time gives the count within each block.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from ordertide.functions.keys import MESSAGE_KEY_COLUMNS
from ordertide.operators.changes import CHANGE_KEY_COLUMNS
from ordertide.operators.decode import decode_checkpoints, decode_flat_records
from ordertide.operators.keyed import aggregate
from ordertide.operators.ordered import build_ordered_groups, running_min, running_sum
from ordertide.operators.skew import lookup_join
from ordertide.workspace import stage


def restart_backlog(
    checkpoint_log_df: DataFrame, change_log_df: DataFrame
) -> DataFrame:
    """Return each checkpoint message's backlog size (``resend_cnt``) and the age of its oldest change (``lag_ms``)."""
    event_keys = [*CHANGE_KEY_COLUMNS, "ts"]
    position_columns = [
        "begin_trans_trail_seq AS trail_seq",
        "begin_trans_trail_rba AS trail_rba",
    ]
    decoded_df = decode_checkpoints(checkpoint_log_df).where("source != ''")
    checkpoints_df = stage(
        decoded_df.selectExpr(
            *MESSAGE_KEY_COLUMNS, "ts", "source", *position_columns
        ).distinct()
    )
    changes_df = aggregate(
        decode_flat_records(change_log_df, ["ts"], CHANGE_KEY_COLUMNS),
        CHANGE_KEY_COLUMNS,
        ts="min(ts)",
    ).selectExpr(*event_keys, "0 AS is_mark")
    events_df = changes_df.union(checkpoints_df.selectExpr(*event_keys, "1").distinct())
    return lookup_join(
        checkpoints_df, stage(_aggregate_backlog(_bucket_events(events_df))), event_keys
    ).selectExpr(
        *MESSAGE_KEY_COLUMNS,
        "ts",
        "source",
        "trail_seq AS begin_trans_trail_seq",
        "trail_rba AS begin_trans_trail_rba",
        "resend_cnt",
        "unix_millis(ts) - unix_millis(oldest) AS lag_ms",
    )


def _bucket_events(events_df: DataFrame) -> DataFrame:
    """Rank checkpoints as ``number`` and group changes that fall between the same checkpoints in position and time."""
    by_position_desc = build_ordered_groups(
        events_df, ["source"], ["-trail_seq", "-bigint(trail_rba)", "is_mark", "ts"]
    )
    ranked_df = by_position_desc.with_columns(number=running_sum("is_mark")).rows
    by_time = build_ordered_groups(
        ranked_df, ["source"], ["ts", "is_mark", "trail_seq", "trail_rba"]
    )
    bucketed_df = by_time.with_columns(period=running_sum("is_mark")).rows
    min_aggregations = {
        name: f"min({name})" for name in ("ts", "trail_seq", "trail_rba")
    }
    return stage(
        aggregate(
            bucketed_df,
            ["number", "period", "source", "is_mark"],
            cnt="sum(1 - is_mark)",
            **min_aggregations,
        )
    )


def _aggregate_backlog(buckets_df: DataFrame) -> DataFrame:
    num_bits = (buckets_df.selectExpr("max(number)").first()[0] or 1).bit_length()
    levels_sql = f"explode(filter(sequence(0, {num_bits - 1}), level -> getbit(number, level) = is_mark)) AS level"
    blocks_df = buckets_df.selectExpr("*", levels_sql).selectExpr(
        "*", "shiftright(number, level + 1) AS block"
    )
    block_groups = build_ordered_groups(
        blocks_df, ["block", "level", "source"], ["ts", "is_mark", "number", "period"]
    )
    running_totals = block_groups.with_columns(
        total=running_sum("cnt"), first_ts=running_min("if(is_mark = 0, ts, NULL)")
    )
    return aggregate(
        running_totals.rows.where("is_mark = 1"),
        [*CHANGE_KEY_COLUMNS, "ts"],
        resend_cnt="sum(total)",
        oldest="min(first_ts)",
    )
