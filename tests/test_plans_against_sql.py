"""Test that every plan expressible in plain SQL returns the same rows as its reference query."""

import pytest

from ordertide.plans import (
    health,
    health_sql,
    models,
    models_sql,
    reading,
    reading_sql,
    relations,
    relations_sql,
    stores,
    stores_sql,
    volume,
    volume_sql,
    windows,
    windows_sql,
)
from tests.support.compare import assert_matches_sql

STATEMENTS = {
    volume.daily_message_count: volume_sql.DAILY_MESSAGE_COUNT,
    volume.hourly_message_count: volume_sql.HOURLY_MESSAGE_COUNT,
    volume.lifetime_message_count: volume_sql.LIFETIME_MESSAGE_COUNT,
    volume.intraday_curve: volume_sql.INTRADAY_CURVE,
    volume.intraday_curve_wide: volume_sql.INTRADAY_CURVE_WIDE,
    volume.counter_backfill: volume_sql.COUNTER_BACKFILL,
    volume.pooled_bucket_count: volume_sql.POOLED_BUCKET_COUNT,
    volume.pooled_intraday_curve: volume_sql.POOLED_INTRADAY_CURVE,
    volume.volume_rollup: volume_sql.VOLUME_ROLLUP,
    volume.day_by_day_comparison: volume_sql.DAY_BY_DAY_COMPARISON,
    windows.closed_window_counts: windows_sql.CLOSED_WINDOW_COUNTS,
    windows.stream_running_total: windows_sql.CLOSED_WINDOW_TOTALS,
    windows.on_time_window_counts: windows_sql.ON_TIME_WINDOW_COUNTS,
    windows.live_watermark_counts: windows_sql.NO_SLACK_COUNTS,
    windows.late_message_report: windows_sql.LATE_MESSAGE_REPORT,
    windows.idle_expiry_totals: windows_sql.IDLE_EXPIRY_TOTALS,
    reading.read_topic_pattern: reading_sql.READ_TOPIC_PATTERN,
    reading.read_assigned_partitions: reading_sql.READ_ASSIGNED_PARTITIONS,
    reading.start_from_offsets: reading_sql.START_FROM_OFFSETS,
    reading.resume_from_committed: reading_sql.RESUME_FROM_COMMITTED,
    reading.start_from_latest: reading_sql.START_FROM_LATEST,
    reading.start_from_timestamp: reading_sql.START_FROM_TIMESTAMP,
    reading.subscription_start_plan: reading_sql.SUBSCRIPTION_START_PLAN,
    reading.seek_offsets_by_day: reading_sql.SEEK_OFFSETS_BY_DAY,
    reading.consumed_offsets: reading_sql.CONSUMED_OFFSETS,
    reading.consumer_lag: reading_sql.CONSUMER_LAG,
    reading.dump_messages: reading_sql.DUMP_MESSAGES,
    reading.archive_message_log: reading_sql.ARCHIVE_SUMMARY,
    health.silent_partitions: health_sql.SILENT_PARTITIONS,
    health.offset_gap_audit: health_sql.OFFSET_GAP_AUDIT,
    health.partition_load_profile: health_sql.PARTITION_LOAD_PROFILE,
    relations.audit_relation_store: relations_sql.RELATION_STORE_FAULTS,
    stores.latest_cells: stores_sql.LATEST_CELLS,
    stores.lookup_cells: stores_sql.LOOKUP_CELLS,
    stores.lookup_cells_as_of: stores_sql.LOOKUP_CELLS_AS_OF,
    stores.upsert_cell_stream: stores_sql.WIDE_STORE_ROWS,
    stores.write_key_ranges: stores_sql.KEY_RANGES,
    stores.key_range_balance: stores_sql.KEY_RANGE_BALANCE,
    stores.index_token_documents: stores_sql.TOKEN_DOCUMENTS,
    models.hourly_volume_anomalies: models_sql.HOURLY_VOLUME_ANOMALIES,
    models.day_total_from_curve: models_sql.DAY_TOTAL_FROM_CURVE,
}

# DuckDB parses the JSON in odd_tables differently, so the relation tests check it against a brute-force reference.
JSON_STATEMENTS = {
    relations.order_relation_index: relations_sql.ORDER_RELATION_INDEX,
    relations.relation_write_batches: relations_sql.RELATION_WRITE_BATCHES,
    relations.merge_relation_index: relations_sql.MERGED_RELATION_STORE,
    relations.relation_link_history: relations_sql.RELATION_LINK_HISTORY,
    relations.outer_order_index: relations_sql.OUTER_ORDER_INDEX,
}


@pytest.mark.parametrize("plan", STATEMENTS)
def test_plan_matches_reference_sql(spark, tables, plan):
    assert_matches_sql(plan(spark, tables), STATEMENTS[plan], tables)


@pytest.mark.parametrize("plan", JSON_STATEMENTS)
def test_relation_plan_matches_reference_sql(spark, given_tables, plan):
    assert_matches_sql(plan(spark, given_tables), JSON_STATEMENTS[plan], given_tables)
