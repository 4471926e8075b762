"""Test invariants and quality thresholds for plans that have no single correct output."""

import math
from collections import Counter
from datetime import timedelta
from itertools import product

import numpy as np
import pytest

from ordertide.operators import clusters
from ordertide.plans import models, stores
from ordertide.plans.models import FORECAST_START
from ordertide.sinks.tables import SavedTable
from tests.support import plain
from tests.support.compare import assert_rows
from tests.support.made_up import write_table


def compute_hourly_profiles(tables):
    rows_by_partition = plain.group_by(
        plain.table(tables, "change_log"), lambda row: (row.topic, row.partition_id)
    )
    return {
        partition: np.bincount(
            [row.ts.astimezone(plain.SHANGHAI).hour for row in rows], minlength=24
        )
        / len(rows)
        for partition, rows in rows_by_partition.items()
    }


def compute_inertia(points, labels):
    return sum(
        ((points[labels == label] - points[labels == label].mean(0)) ** 2).sum()
        for label in set(labels)
    )


def test_forecast_beats_mean_baseline_on_holdout_days(spark, data_dir, tmp_path):
    tables = f"{data_dir}/sf0.1"
    log = plain.table(tables, "change_log")
    hour = timedelta(hours=1)
    train_hours = (
        FORECAST_START - plain.window_end(min(row.ts for row in log), 3600) + hour
    ) / hour
    train_counts = Counter(row.topic for row in log if row.ts < FORECAST_START)
    actual_counts = Counter(
        (row.topic, plain.window_end(row.ts, 3600) - hour) for row in log
    )

    rows = models.hourly_volume_forecast(spark, tables, str(tmp_path)).collect()
    forecast_keys = [
        (topic, FORECAST_START + n * hour) for topic in train_counts for n in range(144)
    ]
    assert_rows(
        [row[:3] for row in rows], [(*key, actual_counts[key]) for key in forecast_keys]
    )
    abs_error = sum(abs(row.actual_cnt - row.predicted_cnt) for row in rows)
    assert abs_error <= 0.9 * sum(
        abs(row.actual_cnt - train_counts[row.topic] / train_hours) for row in rows
    )
    assert (
        SavedTable(spark, f"{tmp_path}/rhythm").read().count()
        == len(train_counts) * 7 * 24
    )
    assert SavedTable(
        spark, f"{tmp_path}/errors"
    ).read().first().model_error == pytest.approx(abs_error / len(rows))


def test_forecast_has_no_future_data_leakage(spark, odd_tables, tmp_path):
    train_rows = (
        tuple(vars(row).values())
        for row in plain.table(odd_tables, "change_log")
        if row.ts < FORECAST_START
    )
    write_table(tmp_path / "change_log.parquet", "change_log", train_rows)
    with_future, without_future = (
        models.hourly_volume_forecast(spark, str(tables)).drop("actual_cnt").collect()
        for tables in (odd_tables, tmp_path)
    )
    assert_rows(with_future, without_future)
    assert len(without_future) == 144 * len({row.topic for row in without_future})
    assert all(0 <= row.predicted_cnt < math.inf for row in without_future)


def test_each_partition_is_assigned_to_nearest_centroid(spark, tables):
    profiles = compute_hourly_profiles(tables)
    rows = {
        row[:2]: row
        for row in models.partition_profile_clusters(spark, tables).collect()
    }
    assert rows.keys() == profiles.keys()
    centroids = [
        np.mean([profiles[key] for key in rows if rows[key].cluster_id == n], axis=0)
        for n in range(3)
    ]
    for key, row in rows.items():
        distances = np.linalg.norm(profiles[key] - centroids, axis=1)
        assert row.peak_hour == profiles[key].argmax()
        assert (
            row.distance == pytest.approx(distances[row.cluster_id]) == distances.min()
        )


def test_clustering_is_near_optimal_and_deterministic(spark, odd_tables):
    profiles = compute_hourly_profiles(odd_tables)
    points = np.stack(list(profiles.values()))
    min_inertia = min(
        compute_inertia(points, np.array(labels))
        for labels in product(range(3), repeat=len(points))
    )
    rows = {
        row[:2]: row
        for row in models.partition_profile_clusters(spark, odd_tables).collect()
    }
    assert (
        compute_inertia(points, np.array([rows[key].cluster_id for key in profiles]))
        <= 1.5 * min_inertia
    )
    assert_rows(models.partition_profile_clusters(spark, odd_tables), rows.values())


def test_outlier_profiles_form_singleton_clusters(spark):
    baseline_expr = "1 / 24 + pmod(hash(id, hour), 1000) * 7e-7"
    profile_expr = f"transform(sequence(0, 23), hour -> if(id < 2, double(hour = id), {baseline_expr})) AS profile"
    clustered_df = clusters.cluster_profiles(
        spark.range(40_002).selectExpr("id", profile_expr), 3
    )
    assert sorted(
        row[1] for row in clustered_df.groupBy("cluster_id").count().collect()
    ) == [1, 1, 40_000]


def test_cluster_count_is_capped_at_distinct_profile_count(spark):
    profiles_df = spark.range(5).selectExpr(
        "transform(sequence(0, 23), hour -> double(hour = id % 2)) AS profile"
    )
    assert len(clusters.fit_centroids(profiles_df, 3)) == 2


def test_split_points_divide_each_store_into_balanced_key_ranges(spark, tables):
    puts_by_store = plain.group_by(
        plain.table(tables, "cell_puts"), lambda put: put.store_name
    )
    keys_by_store = {
        store: sorted({put.row_key for put in rows})
        for store, rows in puts_by_store.items()
    }
    expected = [
        (store, n, row_keys[math.ceil(n * len(row_keys) / 8)], len(row_keys))
        for store, row_keys in keys_by_store.items()
        for n in range(1, 8)
        if len(row_keys) >= 8
    ]
    assert_rows(stores.balanced_split_points(spark, tables), expected)
