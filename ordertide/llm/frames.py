"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    floor,
    from_json,
    lit,
    log2,
    sha2,
    substring,
    unhex,
)

from ordertide.operators.skew import lookup_join, estimate_size_bytes

# Spark's minimum file split size. Processing this much text still takes many seconds.
_MIN_SPLIT_BYTES = 4 << 20
_MIN_TASK_BYTES = 256 << 10


def text() -> Column:
    """Return the ``text`` column, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return expr("make_valid_utf8(coalesce(text, ''))")


def text_key() -> Column:
    """Return a 128-bit content hash of the text, independent of the row id."""
    return unhex(substring(sha2(text(), 256), 1, 32))


def json_literal(values: list, data_type: str) -> Column:
    """Encode a long list as JSON that the optimizer folds into one literal, avoiding a huge expression tree."""
    return from_json(lit(json.dumps(values, separators=(",", ":"))), data_type)


def spread(df: DataFrame) -> DataFrame:
    """Repartition ``df`` if its input files are too small to use all cores; otherwise return it unchanged."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimate_size_bytes(df)
    num_partitions = min(parallelism, size_bytes // _MIN_TASK_BYTES)
    if (
        size_bytes < parallelism * _MIN_SPLIT_BYTES
        and len(df.inputFiles()) < num_partitions
    ):
        return df.repartition(num_partitions)
    return df


def pack_row(df: DataFrame, **temp_cols: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct and add ``temp_cols`` without name collisions."""
    return df.select(
        F.struct("*").alias("row"),
        *(value.alias(name) for name, value in temp_cols.items()),
    )


def unpack_row(df: DataFrame, *added_cols: str) -> DataFrame:
    """Flatten the ``row`` struct and append ``added_cols``, which replace any fields with the same name."""
    original_cols = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in added_cols
    ]
    return df.select(
        *(col("row")[name].alias(name) for name in original_cols), *added_cols
    )


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of ``struct`` to ``df`` as a top-level column."""
    expanded_df = pack_row(df, fields=struct).select("row", "fields.*")
    return unpack_row(expanded_df, *expanded_df.columns[1:])


def join_on_text_key(docs: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Pack ``docs`` with ``pack_row`` and left join the materialized ``lookup_df`` on ``text_key``."""
    return lookup_join(pack_row(docs, text_key=text_key()), lookup_df, ["text_key"])


def compute_frequency_threshold(counts_df: DataFrame, max_rows: int) -> int:
    """Return a threshold such that at most ``max_rows`` rows have ``seen`` at or above it, or 0 if all rows fit.

    Uses a log-scale histogram with four bins per doubling to avoid a global sort.
    """
    histogram_df = counts_df.groupBy(floor(4 * log2("seen"))).agg(
        F.max("seen").alias("top"), count("*").alias("size")
    )
    remaining_rows = max_rows
    for bin_max, bin_size in sorted(
        histogram_df.select("top", "size").collect(), reverse=True
    ):
        remaining_rows -= bin_size
        if remaining_rows < 0:
            return bin_max + 1
    return 0
