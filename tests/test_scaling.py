"""Test that skew handling preserves results and physical plans avoid redundant work."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from ordertide.operators import frequent, offsets, ordered
from ordertide.operators.graph import connected_components, find_roots
from ordertide.operators.relations import current_links, valid_links
from ordertide.operators.skew import lookup_join, repartition_by_keys
from ordertide.operators.trades import build_search_documents
from ordertide.plans import (
    changes,
    fulfilment,
    health,
    orders,
    reading,
    relations,
    trades,
    volume,
)
from ordertide.session import HOT_KEY_ROWS
from ordertide.sinks.tables import deduplicate_by_partition
from ordertide.sources.stored import Tables
from ordertide.workspace import glob_paths, create_empty_df, stage, staging_scope
from tests.support.compare import assert_rows


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def extract_shuffle_keys(plan):
    """Return the key columns of each hash shuffle in a physical plan string."""
    return [
        re.findall(r"(\w+)#", keys)
        for keys in re.findall(r"Exchange hashpartitioning\((.*?)\)", plan)
    ]


@pytest.fixture
def skewed(spark, as_if_large):
    """Return skewed data: a hot key on a third of the rows, a null key on a fifth, and many low-frequency keys."""
    spark.conf.set(HOT_KEY_ROWS.key, 100)
    key_expr = (
        "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 10 > 2 THEN string(id % 97) END AS k"
    )
    return spark.range(6_000).selectExpr(
        "id", key_expr, "sha1(string(id)) AS at", "if(id % 400 = 0, id, NULL) AS rare"
    )


def test_sliced_windows_match_native_windows(skewed):
    groups = ordered.build_ordered_groups(skewed, ["k"], ["at"])
    assert (
        groups.frame.groupBy("k", "slice_no").count().agg(F.max("count")).first()[0]
        < 250
    )
    sliced = groups.with_columns(
        earlier=ordered.previous_non_null("rare"),
        later=ordered.next_value("id"),
        total=ordered.running_sum("id"),
        place=ordered.row_number(),
        size=ordered.group_size(),
    )
    functions = ["lag(rare) IGNORE NULLS", "lead(id)", "sum(id)", "row_number()"]
    window_exprs = [
        f"{function} OVER (PARTITION BY k ORDER BY at)" for function in functions
    ]
    expected_df = skewed.selectExpr(
        "*", *window_exprs, "count(*) OVER (PARTITION BY k)"
    )
    assert_rows(sliced.rows, expected_df)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi"])
def test_salted_join_matches_unsalted_join(spark, skewed, how):
    lookup_df = spark.createDataFrame(
        [("hot", 1), ("hot", 2), ("5", 3), (None, 4)], "k string, v int"
    )
    assert_rows(
        lookup_join(skewed, lookup_df, ["k"], how), skewed.join(lookup_df, "k", how)
    )


def test_salted_join_distributes_hot_key_across_tasks(spark, skewed):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        joined_df = lookup_join(
            skewed, skewed.select("k").distinct(), ["k"]
        ).withColumn("task", spark_partition_id())
        assert len({row.task for row in joined_df.collect() if row.k == "hot"}) > 4
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


@pytest.mark.parametrize("initial", [None, 20])
def test_repartition_uses_session_partition_count(spark, initial):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 5)
    if initial:
        session.conf.set(
            "spark.sql.adaptive.coalescePartitions.initialPartitionNum", initial
        )
    counts_df = repartition_by_keys(session.range(1_000), ["id"]).groupBy("id").count()
    assert len(
        {
            row.task
            for row in counts_df.withColumn("task", spark_partition_id()).collect()
        }
    ) == (initial or 5)


def test_chained_windows_and_aggregate_share_one_shuffle(spark):
    groups = ordered.build_ordered_groups(
        spark.range(100).selectExpr("id", "id DIV 7 AS k"), ["k"], ["id"]
    )
    windowed = (
        groups.with_columns(a=ordered.row_number())
        .where("a > 1")
        .with_columns(b=ordered.running_sum("a"))
    )
    assert get_executed_plan(windowed.aggregate(most="max(b)")).count("Exchange") == 1


def test_deduplication_reuses_output_partitioning_shuffle(skewed):
    deduped_df = deduplicate_by_partition(stage(skewed.union(skewed)), ["k"], ["id"])
    assert get_executed_plan(deduped_df).count(
        "REPARTITION_BY"
    ) == 1 and "Aggregate" not in get_executed_plan(deduped_df)
    assert_rows(deduped_df, skewed)


def test_hot_key_duplicates_are_reduced_before_shuffle(skewed, monkeypatch):
    staged_plans = []
    monkeypatch.setattr(
        "ordertide.sinks.tables.stage",
        lambda df: staged_plans.append(get_executed_plan(df)) or stage(df),
    )
    input_df = stage(
        skewed.selectExpr("if(k = 'hot', 0, id) AS id", "k", "id AS arrival")
    )
    deduped_df = deduplicate_by_partition(input_df, ["k"], ["id"], order="arrival")
    pre_shuffle_plans = [plan.rpartition("Exchange")[2] for plan in staged_plans]
    assert any("WindowGroupLimit" in plan for plan in pre_shuffle_plans)
    assert_rows(deduped_df, input_df.where("id = arrival"))
    assert (
        deduplicate_by_partition(input_df.drop("arrival"), ["k"], ["id"]).count()
        == 4_001
    )


def test_connected_components_handles_long_path_and_large_star(spark, as_if_large):
    path_df = spark.range(300).selectExpr("id AS a", "id + 1 AS b")
    star_df = spark.range(1_001, 3_000).selectExpr("1000L AS a", "id AS b")
    stats_df = (
        connected_components(path_df.union(star_df))
        .groupBy("component")
        .agg(F.min("node"), F.max("node"), count("*"))
    )
    assert_rows(stats_df.drop("component"), [(0, 300, 301), (1_000, 2_999, 2_000)])


def test_find_roots_handles_long_chain_and_path_into_cycle(spark):
    chain_df = spark.range(1, 1_500).selectExpr("id AS node", "id - 1 AS parent")
    cyclic_df = spark.range(2_000, 2_100).selectExpr(
        "id AS node", "if(id = 2099, 2036, id + 1) AS parent"
    )
    expected = [(n, 0, n) for n in range(1, 1_500)] + [
        (n, None, None) for n in range(2_000, 2_100)
    ]
    assert_rows(find_roots(chain_df.union(cyclic_df)).drop("parent"), expected)


def test_frequency_summary_has_bounded_size_and_error(spark):
    summary_df = create_empty_df(spark, frequent.SUMMARY_SCHEMA)
    num_counters = 20
    for batch in range(4):
        row_id = f"""CASE WHEN id < 110 THEN 'steady' WHEN id < 200 THEN 'burst{batch}'
                          ELSE string(id % 30 + {batch} * 30) END"""
        batch_df = spark.range(1_000).selectExpr(
            f"{row_id} AS row_id", "'s' AS source", "'t' AS table_name"
        )
        summary_df = stage(
            frequent.update_frequency_summary(summary_df, batch_df, num_counters)
        )
        assert summary_df.count() == num_counters + 1
    (heavy_hitter,) = frequent.frequent_rows(summary_df, num_counters).collect()
    assert (heavy_hitter.row_id, heavy_hitter.total_cnt) == ("steady", 4_000)
    assert 440 - 4_000 / num_counters <= heavy_hitter.approx_cnt <= 440


@pytest.mark.parametrize(
    "plan", [volume.pooled_bucket_count, health.offset_gap_audit, reading.consumer_lag]
)
def test_audits_prune_message_body_column(spark, given_tables, plan):
    assert "msg#" not in get_executed_plan(plan(spark, given_tables))


@pytest.mark.parametrize(
    "plan",
    [changes.cdc_operation_mix, changes.cdc_column_changes, changes.cdc_transactions],
)
def test_binary_bodies_are_decoded_once(spark, given_tables, plan):
    assert get_executed_plan(plan(spark, given_tables)).count("ArrowEvalPython") == 1


@pytest.mark.parametrize(
    ("plan", "levels"),
    [(relations.relation_link_history, 1), (orders.segment_order_cube, 2)],
)
def test_json_is_parsed_once_per_level_without_python_udfs(
    spark, given_tables, plan, levels
):
    executed_plan = get_executed_plan(plan(spark, given_tables))
    assert executed_plan.count("from_json") == levels
    assert "Python" not in executed_plan


@pytest.fixture
def documents_plan(spark, given_tables):
    """Return the physical plan for trade search documents, simulating a link table too large to broadcast."""
    read_table = Tables(spark, given_tables).read
    links_df = current_links(valid_links(read_table("relation_log")))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        return get_executed_plan(
            build_search_documents(
                read_table("change_log"), read_table("source_columns"), links_df
            )
        )
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_message_positions_are_pruned_after_deduplication(documents_plan):
    assert "origin#" not in documents_plan


def test_documents_are_not_reshuffled_for_link_join(documents_plan):
    documents_side = documents_plan.partition("ArrowEvalPython")[0]
    assert "SortMergeJoin [trade_id" in documents_side
    assert [
        keys for keys in extract_shuffle_keys(documents_side) if "trade_id" in keys
    ] == [["trade_id"]]


def test_slots_are_sorted_and_partially_aggregated_before_shuffle(documents_plan):
    assert ["table_name", "source", "row_id"] in extract_shuffle_keys(documents_plan)
    patterns = [
        r"Exchange hashpartitioning\(column_index",
        "partial_max",
        r"Sort \[column_index.*table_name.*row_id",
    ]
    assert re.search(".*\n.*".join(patterns), documents_plan)


def test_document_assembly_uses_single_sort(spark, odd_tables, monkeypatch):
    staged_plans = []
    monkeypatch.setattr(
        trades,
        "stage",
        lambda df: staged_plans.append(get_executed_plan(df)) or df.limit(0),
    )
    trades.index_trade_documents(spark, odd_tables)
    post_shuffle_plan = staged_plans[0].partition("Exchange")[0]
    assert (
        post_shuffle_plan.count("Sort [") == 1
        and "ObjectHashAggregate" not in post_shuffle_plan
    )
    assert spark.conf.get("spark.sql.execution.useObjectHashAggregateExec") == "true"


def test_table_counter_stages_counts_instead_of_messages(
    spark, given_tables, monkeypatch
):
    row_counts = []

    def stage_and_count(df):
        staged_df = stage(df)
        row_counts.append(staged_df.where("reject IS NULL").count())
        return staged_df

    monkeypatch.setattr("ordertide.streaming.counters.stage", stage_and_count)
    monkeypatch.setattr("ordertide.streaming.job.stage", stage_and_count)
    totals_df = fulfilment.table_daily_count(spark, given_tables)
    assert row_counts == [totals_df.count()]


def test_future_timestamp_does_not_cause_join_fan_out(spark, monkeypatch):
    row_counts = []

    def join_and_count(*args):
        joined_df = lookup_join(*args)
        row_counts.append(joined_df.count())
        return joined_df

    monkeypatch.setattr(offsets, "lookup_join", join_and_count)
    ts_expr = "timestamp_seconds(86400 * if(id = 0, 30, (id - 1) DIV 10)) AS ts"
    log_df = spark.range(301).selectExpr(
        "'t' AS topic", "0 AS partition_id", "id AS msg_offset", ts_expr
    )
    start_offsets_df = offsets.seek_offsets_by_day(log_df).select(
        "start_offset", "replay_cnt", "older_cnt"
    )
    assert_rows(start_offsets_df, [(0, 301, 10 * day) for day in range(31)])
    assert max(row_counts) == 301


def test_assigned_partition_filter_is_pushed_down(spark, given_tables):
    assert "PushedFilters: [In(topic" in get_executed_plan(
        reading.read_assigned_partitions(spark, given_tables)
    )


def test_staged_files_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    with staging_scope(spark):
        (staged_file,) = stage(spark.range(0, 3, 1, 1)).inputFiles()
        checkpoint_dir = (
            spark.conf.get("spark.checkpoint.dir", None)
            or spark.sparkContext.getCheckpointDir()
        )
        assert checkpoint_dir.removeprefix("file:") in staged_file
        assert glob_paths(spark, staged_file)
    assert not glob_paths(spark, staged_file)
