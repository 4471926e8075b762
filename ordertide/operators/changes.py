"""Reports over the binary CDC log: operations, transactions, audit trails and missing changes.

Records with the same source and trail position are duplicates of a single *change*. Deduplication
keeps the message with the lowest log position.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, explode, expr, unix_millis, when

from ordertide.functions import cdc
from ordertide.functions.arrays import deduplicate_keep_last
from ordertide.functions.cdc import (
    DELETE,
    INSERT,
    UPDATE,
    column_image_sql,
    op_type_label,
    row_id,
)
from ordertide.functions.keys import LOG_ORDER, MESSAGE_KEY_COLUMNS, PARTITION
from ordertide.functions.time import LOCAL_ZONE, local_date, parse_local_time
from ordertide.operators.decode import decode_flat_records, with_decoded_record
from ordertide.operators.keyed import aggregate, first_per_key
from ordertide.operators.ordered import (
    build_ordered_groups,
    previous_non_null,
    build_state_history,
    row_number,
    running_sum,
)
from ordertide.operators.screening import validate_messages
from ordertide.operators.skew import lookup_join
from ordertide.workspace import stage

# The trade table, its topic and partition, and the index of its status column.
TRADE_TABLE = "ORD.TRADE_HEAD"
TRADE_TOPIC, TRADE_PARTITION = "crm01", 31
TRADE_STATUS_INDEX = 5
TRAIL_ORDER = ["trail_seq", "trail_rba"]
# The most selective column comes first, because Spark's sort compares the first key before the others.
CHANGE_KEY_COLUMNS = ["trail_rba", "trail_seq", "source"]
SOURCE_ROW_KEY_COLUMNS = ["row_id", "source", "table_name"]
ROW_FIELDS = ["operation_type", "table_name", "key_columns", "value_columns"]
IS_ROW_CHANGE = (
    f"size(key_columns) > 0 AND operation_type IN ({INSERT}, {UPDATE}, {DELETE})"
)
ROW_ID_SQL = f"{row_id('key_columns')} AS row_id"
IS_INSERT = f"record.operation_type = {INSERT}"


def validate_records(
    log_df: DataFrame, fields: Sequence[str] = ("operation_type",)
) -> DataFrame:
    """Reject undecodable messages and add ``record`` with the selected fields."""
    return validate_messages(
        with_decoded_record(log_df, fields), {"undecodable": "record IS NULL"}
    )


def partition_filter(topic: str, partition_id: int) -> Column:
    """Build a predicate that is pushed down to the scan, so other partitions are never decoded."""
    return (col("topic") == topic) & (col("partition_id") == partition_id)


def validate_new_orders(
    log_df: DataFrame, topic: str = TRADE_TOPIC, partition_id: int = TRADE_PARTITION
) -> DataFrame:
    """Return ``(ts, reason, is_insert)`` for the new-order counter, decoding only the given partition."""
    is_trade_partition = partition_filter(topic, partition_id)
    validated_df = validate_records(log_df.where(is_trade_partition)).selectExpr(
        "ts", "reason", f"{IS_INSERT} AS is_insert"
    )
    return validated_df.union(
        log_df.where(~is_trade_partition).selectExpr("ts", "NULL", "false")
    )


def effect(condition: Column, columns: Sequence[str]) -> Column:
    """Build a struct of the SQL expressions in ``columns``, or null unless ``condition`` holds."""
    return when(condition, expr(f"struct({', '.join(columns)})"))


def deduplicate_changes(
    decoded_df: DataFrame, condition: Column, columns: Sequence[str]
) -> DataFrame:
    """Return one row per change matching ``condition``, with its trail position and the SQL ``columns``.

    The filter must run after deduplication, since a truncated duplicate may differ from the
    others. Non-matching records are shuffled with only their position columns.
    """
    records_df = decoded_df.select(
        *CHANGE_KEY_COLUMNS,
        *MESSAGE_KEY_COLUMNS,
        effect(condition, columns).alias("effect"),
    )
    return (
        first_per_key(records_df, CHANGE_KEY_COLUMNS, MESSAGE_KEY_COLUMNS)
        .where("effect IS NOT NULL")
        .select(*CHANGE_KEY_COLUMNS, "effect.*")
    )


def extract_trade_inserts(
    log_df: DataFrame, table_name: str = TRADE_TABLE
) -> DataFrame:
    """Return ``(trade_id, ts)`` for every insert into the trade table."""
    decoded_df = decode_flat_records(
        log_df, ["ts"], ["operation_type", "table_name", "key_columns"]
    )
    inserts_df = decoded_df.where(
        (col("table_name") == table_name) & (col("operation_type") == INSERT)
    )
    return inserts_df.selectExpr(f"{row_id('key_columns')} AS trade_id", "ts")


def count_operations(log_df: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Count messages per topic, source table, day and operation."""
    decoded_df = decode_flat_records(
        log_df, ["topic", "ts"], ["table_name", "operation_type"]
    )
    group_keys = [
        "topic",
        "table_name",
        local_date("ts", zone).alias("day"),
        "operation_type",
    ]
    return aggregate(decoded_df, group_keys, msg_cnt="count(*)").select(
        "topic",
        "table_name",
        col("day").cast("string"),
        "operation_type",
        op_type_label(col("operation_type")).alias("op_label"),
        "msg_cnt",
    )


def check_partition_tables(log_df: DataFrame, catalog_df: DataFrame) -> DataFrame:
    """Compare the tables observed in each partition with the table that the catalog expects."""
    observed_df = aggregate(
        decode_flat_records(log_df, PARTITION, ["table_name", "operation_type"]),
        [*PARTITION, "table_name"],
        row_cnt="count(*)",
        insert_cnt=f"count_if(operation_type = {INSERT})",
    )
    expected_df = catalog_df.selectExpr(*PARTITION, "table_name AS catalog_table")
    return lookup_join(observed_df, expected_df, PARTITION).selectExpr(
        *PARTITION,
        "table_name",
        "catalog_table",
        "table_name <=> catalog_table AS expected",
        "row_cnt",
        "insert_cnt",
        "row_cnt / sum(row_cnt) OVER (PARTITION BY topic, partition_id) AS partition_share",
    )


def capture_latency_percentiles(
    log_df: DataFrame, accuracy: int = 1_000, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Compute percentiles of the latency from a source operation to its message, per topic and day.

    The percentiles are approximated from mergeable sketches, with a relative rank error of at most ``1 / accuracy``.
    """
    operation_ts = parse_local_time("operation_time", zone)
    latencies_df = decode_flat_records(
        log_df, ["topic", "ts"], ["operation_time"]
    ).select(
        "topic",
        local_date("ts", zone).alias("date"),
        (unix_millis("ts") - unix_millis(operation_ts)).alias("delay"),
    )
    percentiles_df = aggregate(
        latencies_df,
        ["date", "topic"],
        row_cnt="count(delay)",
        at=f"percentile_approx(delay, array(0.5, 0.95, 0.99), {accuracy})",
        max_ms="max(delay)",
    )
    return percentiles_df.where("row_cnt > 0").selectExpr(
        "topic",
        "string(date) AS day",
        "row_cnt",
        "at[0] AS p50_ms",
        "at[1] AS p95_ms",
        "at[2] AS p99_ms",
        "max_ms",
    )


def count_resent_changes(log_df: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Count new changes, resent changes and duplicate deliveries per topic and day."""
    decoded_df = decode_flat_records(
        log_df, LOG_ORDER, [*CHANGE_KEY_COLUMNS, "operation_type"]
    ).where("source != ''")
    derived_columns = [
        local_date("ts", zone).alias("date"),
        expr(f"operation_type = {INSERT} AS is_insert"),
    ]
    messages_df = stage(
        aggregate(
            decoded_df,
            [*CHANGE_KEY_COLUMNS, *MESSAGE_KEY_COLUMNS, *derived_columns],
            deliveries="count(*)",
        )
    )
    sent_counts_df = aggregate(
        messages_df,
        ["topic", "date"],
        row_cnt="sum(deliveries)",
        message_cnt="count(*)",
        insert_rows="sum(if(is_insert, deliveries, 0))",
    )
    unique_counts_df = aggregate(
        first_per_key(messages_df, CHANGE_KEY_COLUMNS, MESSAGE_KEY_COLUMNS),
        ["topic", "date"],
        fresh_cnt="count(*)",
        fresh_inserts="count_if(is_insert)",
    )
    joined_df = sent_counts_df.join(unique_counts_df, ["topic", "date"], "left").fillna(
        0, ["fresh_cnt", "fresh_inserts"]
    )
    return joined_df.selectExpr(
        "topic",
        "string(date) AS day",
        "row_cnt",
        "row_cnt - message_cnt AS repeated_cnt",
        "message_cnt - fresh_cnt AS resent_cnt",
        "fresh_cnt",
        "insert_rows - fresh_inserts AS surplus_insert_cnt",
    )


def summarize_transactions(log_df: DataFrame) -> DataFrame:
    """Return one row per source transaction, flagging whether all of its changes are present."""
    fields = ["xid", "csn", "trans_seq", "trans_flag", "table_name"]
    changes_df = deduplicate_changes(
        decode_flat_records(log_df, LOG_ORDER, [*CHANGE_KEY_COLUMNS, *fields]),
        col("xid") != "",
        [*fields, "ts", "struct(topic, partition_id) AS carrier"],
    )
    transaction_groups = build_ordered_groups(
        changes_df, ["source", "xid", "csn"], TRAIL_ORDER
    )
    has_valid_flag_sequence = f"""count_if(place = 1 AND trans_flag = {cdc.BEGINS}) = 1
        AND count_if(trans_flag = {cdc.CONTINUES}) = count(*) - 2
        AND max(if(trans_flag = {cdc.ENDS}, place, 0)) = count(*)"""
    is_standalone = f"count(*) = 1 AND min(trans_flag) = {cdc.STANDS_ALONE}"
    return transaction_groups.with_columns(place=row_number()).aggregate(
        change_cnt="count(*)",
        # Both sets are bounded by the number of tables and partitions, not of changes.
        table_cnt="bigint(size(collect_set(table_name)))",
        partition_cnt="bigint(size(collect_set(carrier)))",
        first_ts="min(ts)",
        last_ts="max(ts)",
        complete=f"bool_and(trans_seq = place - 1) AND ({is_standalone} OR {has_valid_flag_sequence})",
    )


def column_changes(log_df: DataFrame, dictionary_df: DataFrame) -> DataFrame:
    """Build the audit trail of updates, with one row per changed column."""
    change_struct_sql = f"""struct(c.index AS column_index, nullif(c.name, '') AS own_name,
        c.old_have AS old_known, {column_image_sql("c", "old")} AS old_text, {column_image_sql("c", "new")} AS new_text)"""
    change_array_sql = f"transform(filter(value_columns, c -> c.new_have), c -> {change_struct_sql}) AS edits"
    updates_df = deduplicate_changes(
        decode_flat_records(
            log_df, MESSAGE_KEY_COLUMNS, [*CHANGE_KEY_COLUMNS, *ROW_FIELDS]
        ),
        col("operation_type") == UPDATE,
        ["table_name", ROW_ID_SQL, change_array_sql],
    )
    changed_df = updates_df.selectExpr(
        "source", *TRAIL_ORDER, "table_name", "row_id", "inline(edits)"
    )
    changed_df = changed_df.where("NOT (old_known AND old_text <=> new_text)")
    names_df = dictionary_df.select("table_name", "column_index", "column_name")
    return lookup_join(changed_df, names_df, ["table_name", "column_index"]).selectExpr(
        "source",
        *TRAIL_ORDER,
        "table_name",
        "row_id",
        "column_index",
        "coalesce(own_name, column_name) AS column_name",
        "old_known",
        "old_text",
        "new_text",
    )


def status_history(
    log_df: DataFrame,
    table_name: str = TRADE_TABLE,
    status_index: int = TRADE_STATUS_INDEX,
    zone: str = LOCAL_ZONE,
) -> DataFrame:
    """Build each trade's SCD Type 2 status history in trail order. Deletes get the status ``DELETED``."""
    images_sql = f"transform(filter(value_columns, c -> c.index = {status_index}), c -> {column_image_sql('c', 'new')})"
    status_sql = f"if(operation_type = {DELETE}, 'DELETED', try_element_at({images_sql}, -1)) AS status"
    changes_df = deduplicate_changes(
        decode_flat_records(
            log_df,
            MESSAGE_KEY_COLUMNS,
            [*CHANGE_KEY_COLUMNS, *ROW_FIELDS, "operation_time"],
        ),
        (col("table_name") == table_name)
        & col("operation_type").isin(INSERT, UPDATE, DELETE),
        [f"{row_id('key_columns')} AS trade_id", status_sql, "operation_time"],
    )
    status_events_df = changes_df.where("status IS NOT NULL").withColumn(
        "valid_from", parse_local_time("operation_time", zone)
    )
    history_df = build_state_history(
        status_events_df.drop("operation_time"),
        ["trade_id", "source"],
        TRAIL_ORDER,
        ["status"],
    )
    return history_df.select(
        "source",
        "trade_id",
        "period_no",
        "status",
        "valid_from",
        "valid_to",
        "is_current",
    )


def find_before_image_mismatches(log_df: DataFrame) -> DataFrame:
    """Find updates and deletes whose before image differs from the last known value, indicating a missing change."""
    images_sql = f"""struct(c.index AS column_index, c.old_have, {column_image_sql("c", "old")} AS found_text,
        c.new_have, {column_image_sql("c", "new")} AS new_text)"""
    cells_sql = f"transform({deduplicate_keep_last('value_columns', 'index')}, c -> {images_sql}) AS cells"
    changes_df = deduplicate_changes(
        decode_flat_records(
            log_df, MESSAGE_KEY_COLUMNS, [*CHANGE_KEY_COLUMNS, *ROW_FIELDS]
        ),
        expr(IS_ROW_CHANGE),
        ["table_name", ROW_ID_SQL, "operation_type", cells_sql],
    )
    row_groups = build_ordered_groups(
        changes_df, SOURCE_ROW_KEY_COLUMNS, TRAIL_ORDER
    ).with_columns(resets=running_sum(f"int(operation_type != {UPDATE})"))
    # Only compare values within one lifecycle of a row, from its insert through its delete.
    lifecycle_id_sql = f"resets - int(operation_type = {DELETE})"
    column_groups = row_groups.inline("cells", by="column_index").with_columns(
        expected=previous_non_null(
            f"if(new_have, struct({lifecycle_id_sql} AS life, new_text AS text), NULL)"
        )
    )
    mismatches = column_groups.where(
        f"old_have AND expected.life = {lifecycle_id_sql} AND NOT expected.text <=> found_text"
    )
    return mismatches.rows.selectExpr(
        "source",
        *TRAIL_ORDER,
        "column_index",
        "table_name",
        "row_id",
        "expected.text AS expected_text",
        "found_text",
    )


def check_data_dictionary(
    log_df: DataFrame, dictionary_df: DataFrame, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Return every column observed in the records, with its data dictionary entry if it has one.

    ``misfit_cnt`` counts the after images that cannot be parsed as the declared type.
    """
    join_keys = ["table_name", "column_index"]
    decoded_df = decode_flat_records(
        log_df, ["ts"], ["table_name", "key_columns", "value_columns"]
    )
    columns_df = decoded_df.withColumn(
        "c", explode(concat("key_columns", "value_columns"))
    ).selectExpr(
        "table_name",
        "ts",
        "c.index AS column_index",
        f"{column_image_sql('c', 'new')} AS text",
    )
    data_type = col("data_type")
    text = col("text")
    matches_type = (
        when(data_type == "integer", text.rlike(r"\A-?[0-9]+\z"))
        .when(data_type == "decimal", text.rlike(r"\A-?[0-9]+(\.[0-9]+)?\z"))
        .when(
            data_type == "time",
            text.isNull() | parse_local_time(text, zone).isNotNull(),
        )
    )
    return aggregate(
        lookup_join(columns_df, dictionary_df, join_keys).withColumn(
            "fits", matches_type
        ),
        [*join_keys, "column_name", "data_type"],
        seen_cnt="count(*)",
        misfit_cnt="count_if(NOT fits)",
        first_ts="min(ts)",
    )


def column_names(dictionary_df: DataFrame) -> DataFrame:
    """Build a ``column_names`` map from column index to name for each ``table_name`` in the dictionary."""
    name_map_sql = "map_from_entries(collect_list(struct(column_index, column_name)))"
    return aggregate(dictionary_df, ["table_name"], column_names=name_map_sql)


def with_column_names(validated_df: DataFrame, dictionary_df: DataFrame) -> DataFrame:
    """Add the ``column_names`` of each record's table."""
    records_df = validated_df.withColumn("table_name", col("record.table_name"))
    return lookup_join(records_df, column_names(dictionary_df), ["table_name"])


def named_new_images() -> Column:
    """Build a map from column name to non-null after image. Apply ``with_column_names`` first."""
    name_sql = "coalesce(nullif(c.name, ''), try_element_at(column_names, c.index), concat('COL_', c.index))"
    non_null_columns_sql = "filter(concat(record.key_columns, record.value_columns), c -> c.new_have AND NOT c.new_null)"
    entries_sql = f"transform({non_null_columns_sql}, c -> struct({name_sql} AS name, {column_image_sql('c', 'new')} AS text))"
    return expr(f"map_from_entries({deduplicate_keep_last(entries_sql, 'name')})")
