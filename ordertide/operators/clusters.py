"""K-means clustering of partitions by their hourly traffic profile.

A single k-means run often converges to a poor local optimum, so many k-means++ initializations run together.
Each iteration is one pass over all profiles, in which each task emits small partial aggregates per run.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ordertide.functions.keys import PARTITION
from ordertide.functions.time import LOCAL_ZONE, local_hour
from ordertide.operators.keyed import aggregate

# Pickle this module's functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_NUM_INITS = 64
_MIN_ITERATIONS = 4
# If no centroid moves further than this, another cluster's mean can be closer to a profile by at most twice this value.
_CONVERGENCE_TOLERANCE = 0.0005

Centroids = list[list[float]]


def build_hourly_profiles(log_df: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Compute each partition's ``profile``: the fraction of its messages in each hour of the day."""
    hourly_df = aggregate(
        log_df, [*PARTITION, local_hour("ts", zone).alias("hour")], cnt="count(*)"
    )
    partitions_df = aggregate(
        hourly_df,
        PARTITION,
        by_hour="map_from_entries(collect_list((hour, cnt)))",
        total="sum(cnt)",
    )
    share_sql = "coalesce(try_element_at(by_hour, hour), 0) / total"
    return partitions_df.selectExpr(
        *PARTITION, f"transform(sequence(0, 23), hour -> {share_sql}) AS profile"
    )


def cluster_profiles(profiles_df: DataFrame, num_clusters: int) -> DataFrame:
    """Add each profile's ``peak_hour``, its ``cluster_id`` and its ``distance`` from the cluster's mean."""
    nearest_cluster_sql = f"array_min(transform({_centroids_sql(fit_centroids(profiles_df, num_clusters))}, (c, id) -> ({_distance_sql('c')}, id))).id"
    assigned_df = profiles_df.selectExpr(
        "*",
        "int(array_position(profile, array_max(profile)) - 1) AS peak_hour",
        f"{nearest_cluster_sql} AS cluster_id",
    )
    means = [row.centre for row in sorted(compute_cluster_means(assigned_df).collect())]
    return assigned_df.withColumn(
        "distance", expr(_distance_sql(f"get({_centroids_sql(means)}, cluster_id)"))
    )


def fit_centroids(profiles_df: DataFrame, num_clusters: int) -> Centroids:
    """Return the lowest-cost run's ``num_clusters`` centroids, or fewer if there are too few distinct profiles."""
    centroids = _init_centroids(profiles_df, num_clusters)
    if not centroids.size:
        return []
    for iteration in count(1):
        sizes, costs, sums = _compute_cluster_totals(profiles_df, centroids)
        means = np.where(
            sizes[..., None] > 0, sums / np.maximum(sizes, 1)[..., None], centroids
        )
        # Round the costs so that floating-point summation order does not break ties between runs.
        best_run = np.argmin(
            np.where(sizes.all(axis=1), costs.sum(axis=1).round(9), np.inf)
        )
        if (
            iteration >= _MIN_ITERATIONS
            and np.linalg.norm(means[best_run] - centroids[best_run], axis=1).max()
            <= _CONVERGENCE_TOLERANCE
        ):
            return centroids[best_run].tolist()
        centroids = means


def compute_cluster_means(assigned_df: DataFrame) -> DataFrame:
    """Return one row per cluster, with its mean profile as ``centre``."""
    means_sql = ", ".join(f"avg(profile[{hour}])" for hour in range(24))
    return aggregate(assigned_df, ["cluster_id"], centre=f"array({means_sql})")


def _centroids_sql(centroids: Centroids) -> str:
    array_literals = (
        f"array({', '.join(f'{share!r}D' for share in centroid)})"
        for centroid in centroids
    )
    return f"cast(array({', '.join(array_literals)}) AS array<array<double>>)"


def _distance_sql(centroid_sql: str) -> str:
    return f"sqrt(aggregate(zip_with(profile, {centroid_sql}, (a, b) -> pow(a - b, 2)), 0D, (a, b) -> a + b))"


def _init_centroids(profiles_df: DataFrame, num_clusters: int) -> np.ndarray:
    """Sample each run's centroids with k-means++, weighting by squared distance to the nearest chosen centroid.

    Weighted sampling picks the profile with the smallest hash-derived exponential variate divided by its weight.
    """
    centroids = np.empty((_NUM_INITS, 0, 24))

    def sample_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            weights = _squared_distances(batch, centroids).min(axis=1, initial=2.0)
            priorities = weights / -np.log(_to_matrix(batch["draws"]).T)
            candidates = batch["profile"].take(priorities.argmax(axis=1))
            yield pa.record_batch(
                {
                    "start": np.arange(_NUM_INITS),
                    "speed": priorities.max(axis=1),
                    "profile": candidates,
                }
            )

    for centroid_index in range(num_clusters):
        uniform_sql = f"(pmod(xxhash64({centroid_index}, start, {', '.join(profiles_df.columns)}), 1e15) + 1) / (1e15 + 2)"
        draws_df = profiles_df.selectExpr(
            "profile",
            f"transform(sequence(1, {_NUM_INITS}), start -> {uniform_sql}) AS draws",
        )
        candidates_df = draws_df.mapInArrow(
            sample_candidates, "start bigint, speed double, profile array<double>"
        ).where("speed > 0")
        selected_rows = sorted(
            aggregate(
                candidates_df, ["start"], centre="max((speed, profile)).profile"
            ).collect()
        )
        if not selected_rows:
            break
        centroids = np.concatenate(
            [centroids, [[row.centre] for row in selected_rows]], axis=1
        )
    return centroids


def _compute_cluster_totals(
    profiles_df: DataFrame, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the cluster size, sum of squared distances and sum of profiles per run and centroid."""
    total_centroids = centroids.shape[0] * centroids.shape[1]

    def compute_partial_totals(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sq_distances = _squared_distances(batch, centroids)
            membership = (
                sq_distances.argmin(axis=1)[:, None]
                == np.arange(centroids.shape[1])[:, None]
            ).reshape(total_centroids, -1)
            costs = (membership * sq_distances.reshape(total_centroids, -1)).sum(axis=1)
            totals = np.column_stack(
                [
                    membership.sum(axis=1),
                    costs,
                    membership @ _to_matrix(batch["profile"]),
                ]
            )
            yield pa.record_batch(
                {"place": np.arange(totals.size), "total": totals.ravel()}
            )

    partial_totals_df = profiles_df.select("profile").mapInArrow(
        compute_partial_totals, "place bigint, total double"
    )
    summed_rows = sorted(
        aggregate(partial_totals_df, ["place"], total="sum(total)").collect()
    )
    totals = np.array([row.total for row in summed_rows]).reshape(
        *centroids.shape[:2], -1
    )
    return totals[..., 0], totals[..., 1], totals[..., 2:]


def _squared_distances(batch: pa.RecordBatch, centroids: np.ndarray) -> np.ndarray:
    """Return squared Euclidean distances with shape ``(runs, centroids, profiles)``."""
    points = _to_matrix(batch["profile"])
    sq_distances = [
        ((points - centroid) ** 2).sum(axis=1) for centroid in centroids.reshape(-1, 24)
    ]
    return np.reshape(sq_distances, (*centroids.shape[:2], len(points)))


def _to_matrix(list_array: pa.ListArray) -> np.ndarray:
    return list_array.flatten().to_numpy().reshape(len(list_array), -1)
