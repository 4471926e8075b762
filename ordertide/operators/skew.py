"""Join utilities that preserve parallelism when join keys are skewed."""

from __future__ import annotations

from collections.abc import Sequence
from math import isqrt

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, desc, expr

from ordertide.operators.keyed import aggregate
from ordertide.session import BROADCAST_BYTES, HOT_KEY_ROWS
from ordertide.workspace import stage

# Keys outside the top 1,000 each hold under 0.1% of the rows, so they do not need salting.
_MAX_SALTED_KEYS = 1_000
_MAX_SALT_BUCKETS = 10_000
_SAMPLES_PER_SALT_BUCKET = 20
_MAX_IN_LIST_VALUES = 1_000


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df``, which is derived from its input files."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within the broadcast threshold."""
    return estimate_size_bytes(df) <= BROADCAST_BYTES.get(df.sparkSession)


def stage_if_large(df: DataFrame) -> DataFrame:
    """Stage ``df`` for accurate size statistics and cheap reuse, unless it is small enough to broadcast."""
    return df if is_broadcastable(df) else stage(df)


def repartition_by_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition ``df`` by ``keys`` using the session's initial shuffle partition count.

    An explicit count stops AQE from coalescing partitions by compressed size, which underestimates
    the memory needed to aggregate highly compressible rows.
    """
    conf = df.sparkSession.conf
    initial_partitions = conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return df.repartition(
        int(initial_partitions or conf.get("spark.sql.shuffle.partitions")), *keys
    )


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a potentially skewed ``df`` to ``lookup_df``, which has few rows per key.

    A small lookup is broadcast. With a large one, the hot keys of a batch ``df`` are salted and only
    their lookup rows are replicated to each salt bucket. ``lookup_df`` should be a stored table or
    come from ``stage_if_large``, so that its size estimate is reliable.
    """
    join_keys = list(join_keys)
    if is_broadcastable(lookup_df):
        return df.join(broadcast(lookup_df), join_keys, how)
    if df.isStreaming:
        return df.join(lookup_df, join_keys, how)
    hot_keys_df = broadcast(stage(_find_hot_keys(df, join_keys)))
    # Include the input partition ID in the salt so that even exact duplicates spread across buckets.
    hashable_columns = (
        name
        for name, dtype in df.dtypes
        if "map<" not in dtype and "variant" not in dtype
    )
    hash_sql = f"hash(spark_partition_id(), {', '.join(hashable_columns)})"
    salt = expr(f"if(pieces IS NULL, 0, pmod({hash_sql}, pieces))")
    exploded_salts = expr("explode(sequence(0, coalesce(pieces, 1) - 1))")
    salted_df = (
        df.join(hot_keys_df, join_keys, "left").withColumn("salt", salt).drop("pieces")
    )
    replicated_df = (
        lookup_df.join(hot_keys_df, join_keys, "left")
        .withColumn("salt", exploded_salts)
        .drop("pieces")
    )
    return salted_df.join(replicated_df, [*join_keys, "salt"], how).drop("salt")


def salted_many_to_many_join(
    left_df: DataFrame, right_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Inner join two DataFrames that may both have many rows per key. Each side is scanned twice.

    Keys with high join fan-out are salted on both sides, and each pair of salt buckets is joined
    separately. The partition count is explicit because AQE would coalesce partitions by their small
    input size, ignoring their large output.
    """
    spark = left_df.sparkSession
    max_pairs = HOT_KEY_ROWS.get(spark)
    keys_df = left_df.selectExpr(*join_keys, "true AS is_left").union(
        right_df.selectExpr(*join_keys, "false")
    )
    key_counts_df = aggregate(
        keys_df, join_keys, lefts="count_if(is_left)", rights="count_if(NOT is_left)"
    )
    bucket_count_exprs = (
        f"int(ceil({side}s / {isqrt(max_pairs)})) AS {side}_pieces"
        for side in ("left", "right")
    )
    hot_keys_df = stage(
        key_counts_df.where(f"double(lefts) * rights > {max_pairs}").selectExpr(
            *join_keys, *bucket_count_exprs
        )
    )
    if hot_keys_df.isEmpty():
        return left_df.join(right_df, list(join_keys))
    salted_keys = [*join_keys, "left_piece", "right_piece"]

    def salt_and_repartition(df: DataFrame, side: str, other_side: str) -> DataFrame:
        salted_df = lookup_join(df, hot_keys_df, join_keys).selectExpr(
            *df.columns,
            f"pmod(hash({', '.join(df.columns)}), coalesce({side}_pieces, 1)) AS {side}_piece",
            f"explode(sequence(0, coalesce({other_side}_pieces, 1) - 1)) AS {other_side}_piece",
        )
        return salted_df.repartition(
            int(spark.conf.get("spark.sql.shuffle.partitions")), *salted_keys
        )

    return (
        salt_and_repartition(left_df, "left", "right")
        .join(salt_and_repartition(right_df, "right", "left"), salted_keys)
        .drop("left_piece", "right_piece")
    )


def filter_since_batch_start(
    table_df: DataFrame, batch_df: DataFrame, time_column: str
) -> DataFrame:
    """Filter ``table_df`` to rows at or after the earliest ``time_column`` value in ``batch_df``.

    The lower bound is a literal, so file statistics can be used to skip older files.
    """
    min_micros = batch_df.selectExpr(f"unix_micros(min({time_column}))").first()[0]
    return (
        table_df.limit(0)
        if min_micros is None
        else table_df.where(f"{time_column} >= timestamp_micros({min_micros})")
    )


def prune_by_join_keys(table_df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Prune files of ``table_df`` with IN filters built from ``keys_df``, if it has few enough distinct keys.

    The filters are pushed down to the scan. They can pass non-matching rows, so the join is still required.
    """
    key_rows = keys_df.distinct().take(_MAX_IN_LIST_VALUES + 1)
    if len(key_rows) <= _MAX_IN_LIST_VALUES:
        for name in keys_df.columns:
            table_df = table_df.where(
                col(name).isin(list({row[name] for row in key_rows}))
            )
    return table_df


def _find_hot_keys(df: DataFrame, join_keys: Sequence[str]) -> DataFrame:
    """Estimate the salt bucket count for each hot key. Sampling affects partitioning, never the join result."""
    fraction = min(1.0, _SAMPLES_PER_SALT_BUCKET / HOT_KEY_ROWS.get(df.sparkSession))
    sample_df = df.select(*join_keys).sample(fraction, seed=0)
    bucket_count_sql = (
        f"int(least(ceil(count(*) / {_SAMPLES_PER_SALT_BUCKET}), {_MAX_SALT_BUCKETS}))"
    )
    hot_keys_df = aggregate(sample_df, join_keys, pieces=bucket_count_sql).where(
        "pieces > 1"
    )
    return hot_keys_df.orderBy(desc("pieces")).limit(_MAX_SALTED_KEYS)
