"""Totals that persist across micro-batches and stay exact with arbitrarily late data.

Spark's built-in state is evicted by a watermark, which also drops late messages. These totals are stored
in keyed tables instead. Each batch is pre-aggregated, so a state update has only one row per key.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from ordertide.operators.keyed import aggregate
from ordertide.operators.skew import prune_by_join_keys
from ordertide.sinks.tables import KeyedTable, MergeTable
from ordertide.workspace import stage


def stored_since(table: MergeTable, batch: DataFrame, time_col: str) -> DataFrame:
    """Return the rows of ``table`` whose ``time_col`` is null or at least its minimum in ``batch``.

    The lower bound is a literal, so older files are skipped based on their statistics.
    """
    if not table.exists():
        return table.read()
    min_micros = batch.selectExpr(f"unix_micros(min({time_col}))").first()[0]
    if min_micros is None:
        return table.read().limit(0)
    return table.read().where(
        f"{time_col} IS NULL OR {time_col} >= timestamp_micros({min_micros})"
    )


class DailyCounts(MergeTable):
    """A table of ``cnt`` per ``day`` and string column ``key``, summed across batches."""

    def __init__(self, spark: SparkSession, path: str, key: str):
        self._keys = [key, "day"]
        schema = f"{key} string, day string, cnt bigint"
        super().__init__(
            spark,
            path,
            schema,
            lambda counts: aggregate(counts, self._keys, cnt="sum(cnt)"),
        )

    def count(self, counts: DataFrame, write_id: str) -> DataFrame:
        """Add a batch's ``cnt`` per key and return the updated totals for those keys."""
        self.add(counts, write_id)
        increments = self.as_written(write_id)
        return prune_by_join_keys(self.read(), increments.select("day")).join(
            increments, self._keys, "left_semi"
        )


class RunningSeries(KeyedTable):
    """Running totals per series and ``window_end``; ``key_types`` maps the series key columns to their types.

    A late count updates its own window and every later one. Each series also stores its grand total
    in a row with a null ``window_end``, so a batch reads nothing older than its own earliest window.
    """

    def __init__(self, spark: SparkSession, path: str, key_types: Mapping[str, str]):
        self._series = list(key_types)
        self._point = [*key_types, "window_end"]
        schema = f"{_to_ddl(key_types)}, window_end timestamp, cnt bigint, total bigint"
        super().__init__(spark, path, schema, self._point)

    def points(self) -> DataFrame:
        return self.read().where("window_end IS NOT NULL")

    def count(self, counts: DataFrame, write_id: str) -> DataFrame:
        """Add a batch's ``cnt`` per window and return the windows whose ``total`` is new or changed."""
        counts = counts.selectExpr(*self._point, "cnt", "bigint(NULL) AS before")
        if not self.exists():
            self.add(self._totals(counts), write_id)
        elif not self.has(write_id):
            counts = stage(counts)
            combined_df = counts.unionByName(self._stored_tails(counts))
            window_counts = aggregate(
                combined_df, self._point, cnt="sum(cnt)", before="min(before)"
            )
            self.add(self._totals(window_counts), write_id)
        return self.as_written(write_id).where("window_end IS NOT NULL")

    def _stored_tails(self, counts: DataFrame) -> DataFrame:
        """Read each affected series from its earliest affected window onward, with each row's prior total."""
        affected_series = aggregate(counts, self._series, since="min(window_end)")
        stored_df = stored_since(self, counts, "window_end").join(
            affected_series, self._series
        )
        affected_rows = stored_df.where("window_end IS NULL OR window_end >= since")
        return affected_rows.selectExpr(*self._point, "cnt", "total - cnt AS before")

    def _totals(self, window_counts: DataFrame) -> DataFrame:
        window_spec = (
            f"PARTITION BY {', '.join(self._series)} ORDER BY window_end NULLS LAST"
        )
        frame_prefix = f"{window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND"
        totals = window_counts.selectExpr(
            "*",
            f"""coalesce(min(before) OVER ({frame_prefix} UNBOUNDED FOLLOWING), 0)
                + sum(cnt) OVER ({frame_prefix} CURRENT ROW) AS total""",
            f"lead(window_end) OVER ({window_spec}) IS NULL AS is_last",
        )
        window_row = "(window_end, cnt, total)"
        grand_total_row = "(NULL AS window_end, 0L AS cnt, total)"
        return totals.where("window_end IS NOT NULL").selectExpr(
            *self._series,
            f"inline(if(is_last, array({window_row}, {grand_total_row}), array({window_row})))",
        )


def _to_ddl(column_types: Mapping[str, str]) -> str:
    return ", ".join(f"{name} {data_type}" for name, data_type in column_types.items())
