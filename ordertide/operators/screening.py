"""Message validation and handling of rejected messages.

A *validated* log has two extra columns: ``reason``, the rejection reason (null for valid messages),
and ``member_name``, the name of the missing field when the reason is ``missing_member``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from ordertide.functions.keys import MESSAGE_KEY_COLUMNS
from ordertide.functions.time import LOCAL_ZONE, local_date
from ordertide.operators.keyed import aggregate


def validate_messages(
    parsed_df: DataFrame,
    reject_rules: Mapping[str, str],
    missing_field_sql: str = "NULL",
) -> DataFrame:
    """Tag each message with the first rejection reason that applies.

    Checks for a null body first, then ``reject_rules`` (reason to SQL condition) in order, then
    ``missing_field_sql``, a SQL expression that returns the name of a missing field.
    """
    conditions = {
        "null_body": "msg IS NULL",
        **reject_rules,
        "missing_member": f"{missing_field_sql} IS NOT NULL",
    }
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{reason}'" for reason, condition in conditions.items()
    )
    return parsed_df.selectExpr(
        "*",
        f"CASE {when_clauses} END AS reason",
        f"string(if(reason = 'missing_member', {missing_field_sql}, NULL)) AS member_name",
    )


def first_missing_field(struct_column: str, fields: Sequence[str]) -> str:
    """Return SQL naming the first of ``fields`` that is null in the struct. Empty strings count as present."""
    when_clauses = " ".join(
        f"WHEN {struct_column}.`{field}` IS NULL THEN '{field}'" for field in fields
    )
    return f"CASE {when_clauses} END"


def filter_valid_messages(validated_df: DataFrame) -> DataFrame:
    """Return the messages that passed validation."""
    return validated_df.where("reason IS NULL")


def drop_valid_bodies(validated_df: DataFrame, *columns: str) -> DataFrame:
    """Select the log position, validation result and ``columns``.

    Bodies are kept only for rejected messages, so the result is cheap to cache or stage.
    """
    body_sql = "if(reason IS NULL, NULL, binary(msg)) AS msg"
    return validated_df.selectExpr(
        *MESSAGE_KEY_COLUMNS, "ts", "reason", "member_name", body_sql, *columns
    )


def rejects(validated_df: DataFrame, log_name: str) -> DataFrame:
    """The rejected messages with their position, reason and untouched body."""
    rejected_df = validated_df.where("reason IS NOT NULL").withColumn(
        "log_name", lit(log_name)
    )
    return rejected_df.selectExpr(
        "log_name",
        *MESSAGE_KEY_COLUMNS,
        "ts",
        "reason",
        "member_name",
        "binary(msg) AS msg",
    )


def fail_on_rejects(validated_df: DataFrame) -> DataFrame:
    """Enforce strict mode: pass valid rows through and fail on a rejected message.

    The error identifies the message and is raised lazily, when its row is evaluated.
    """
    error_sql = f"format_string('rejected message %s-%d at offset %d: %s', {', '.join(MESSAGE_KEY_COLUMNS)}, reason)"
    return validated_df.where(f"assert_true(reason IS NULL, {error_sql}) IS NULL")


def count_message_outcomes(
    validated_df: DataFrame, accept_condition: str = "true", timezone: str = LOCAL_ZONE
) -> DataFrame:
    """Count input, accepted, filtered and rejected messages per local day.

    Valid messages are accepted if they satisfy the SQL ``accept_condition`` and filtered otherwise.
    """
    counts_df = aggregate(
        validated_df,
        [local_date("ts", timezone).alias("date")],
        input_cnt="count(*)",
        accepted_cnt=f"count_if(reason IS NULL AND ({accept_condition}))",
        rejected_cnt="count(reason)",
    )
    return counts_df.selectExpr(
        "string(date) AS day",
        "input_cnt",
        "accepted_cnt",
        "input_cnt - accepted_cnt - rejected_cnt AS filtered_cnt",
        "rejected_cnt",
    )
