"""Skew-tolerant window functions over groups of any size.

A standard window sorts each group in one task. Here, hot groups are first range-partitioned into
slices at sampled sort key boundaries. The window runs per slice, and values needed from other slices
come from one summary row per slice. A group that is not hot is a single slice.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr, lit, monotonically_increasing_id

from ordertide.operators.keyed import aggregate
from ordertide.operators.skew import is_broadcastable
from ordertide.session import HOT_KEY_ROWS
from ordertide.workspace import stage

# Limits the number of slice boundaries, which are broadcast. Beyond this limit, slices grow instead.
_MAX_SLICES = 50_000
_SAMPLES_PER_SLICE = 16
# These columns identify a slice. The last two are null outside hot groups.
_SLICE_COLUMNS = ["slice_hash", "hot_group", "slice_no"]
_PRECEDING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_CUMULATIVE_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
_UNBOUNDED_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


@dataclass(frozen=True)
class SlicedWindowFunction:
    """A window function split into four SQL expression builders so that it can run per slice.

    ``within`` runs over the rows of a slice, ``summary`` aggregates a slice, ``across`` runs over a
    group's summaries, and ``combine`` merges a row's slice-local result with the value carried over
    from other slices.
    """

    within: Callable[[str], str]
    summary: Callable[[str], str]
    across: Callable[[str, str], str]
    combine: Callable[[str, str], str]


def previous_non_null(value: str) -> SlicedWindowFunction:
    """Return the last non-null ``value`` among the group's preceding rows."""
    return SlicedWindowFunction(
        within=lambda window: f"last({value}, true) OVER ({window} {_PRECEDING_FRAME})",
        summary=lambda sort_key: f"max_by({value}, if({value} IS NULL, NULL, {sort_key}))",
        across=lambda summary, window: f"last({summary}, true) OVER ({window} {_PRECEDING_FRAME})",
        combine=lambda local, carried: f"coalesce({local}, {carried})",
    )


def next_value(value: str) -> SlicedWindowFunction:
    """Return ``value`` from the group's next row. ``value`` must never be null."""
    return SlicedWindowFunction(
        within=lambda window: f"lead({value}) OVER ({window})",
        summary=lambda sort_key: f"min_by({value}, {sort_key})",
        across=lambda summary, window: f"lead({summary}) OVER ({window})",
        combine=lambda local, carried: f"coalesce({local}, {carried})",
    )


def running_sum(value: str) -> SlicedWindowFunction:
    """Return the sum of ``value`` up to and including each row. ``value`` must never be null."""
    return SlicedWindowFunction(
        within=lambda window: f"sum({value}) OVER ({window} {_CUMULATIVE_FRAME})",
        summary=lambda sort_key: f"sum({value})",
        across=lambda summary, window: f"sum({summary}) OVER ({window} {_PRECEDING_FRAME})",
        combine=lambda local, carried: f"{local} + coalesce({carried}, 0)",
    )


def running_min(value: str) -> SlicedWindowFunction:
    """Return the minimum non-null ``value`` up to and including each row."""
    return SlicedWindowFunction(
        within=lambda window: f"min({value}) OVER ({window} {_CUMULATIVE_FRAME})",
        summary=lambda sort_key: f"min({value})",
        across=lambda summary, window: f"min({summary}) OVER ({window} {_PRECEDING_FRAME})",
        combine=lambda local, carried: f"least({local}, {carried})",
    )


def row_number() -> SlicedWindowFunction:
    """Return the 1-based row number within each group, as a bigint."""
    return running_sum("1")


def group_size() -> SlicedWindowFunction:
    """Return the number of rows in each row's group."""
    return SlicedWindowFunction(
        within=lambda window: f"count(*) OVER ({window} {_UNBOUNDED_FRAME})",
        summary=lambda sort_key: "count(*)",
        across=lambda summary, window: f"sum({summary}) OVER ({window} {_UNBOUNDED_FRAME}) - {summary}",
        combine=lambda local, carried: f"{local} + coalesce({carried}, 0)",
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``keys`` and ordered by ``order``. Create instances with ``build_ordered_groups``."""

    frame: DataFrame
    keys: Sequence[str]
    order: str
    sliced: bool
    subkeys: Sequence[str] = ()

    @property
    def rows(self) -> DataFrame:
        return self.frame.drop(*_SLICE_COLUMNS)

    def where(self, condition: str) -> OrderedGroups:
        return replace(self, frame=self.frame.where(condition))

    def inline(self, array_col: str, by: str) -> OrderedGroups:
        """Explode the struct array ``array_col`` into rows and add its field ``by`` to the grouping keys."""
        exploded = self.frame.selectExpr("*", f"inline({array_col})").drop(array_col)
        return replace(self, frame=exploded, subkeys=[*self.subkeys, by])

    def aggregate(self, **agg_exprs: str) -> DataFrame:
        """Compute SQL aggregates per group. No extra shuffle is needed if there are no hot groups."""
        keys = [*self.keys, *self.subkeys]
        return aggregate(
            self.frame, keys if self.sliced else ["slice_hash", *keys], **agg_exprs
        ).drop("slice_hash")

    def with_columns(self, **window_funcs: SlicedWindowFunction) -> OrderedGroups:
        """Add a column for each named window function. Successive calls share one shuffle."""
        partition_keys = [
            *(_SLICE_COLUMNS if self.sliced else ["slice_hash"]),
            *self.keys,
            *self.subkeys,
        ]
        window = f"PARTITION BY {', '.join(partition_keys)} ORDER BY {self.order}"
        local_results = self.frame.selectExpr(
            "*",
            *(
                f"{func.within(window)} AS {name}"
                for name, func in window_funcs.items()
            ),
        )
        if not self.sliced:
            return replace(self, frame=local_results)
        carried = stage(self._carried(window_funcs))
        joined = local_results.join(
            broadcast(carried) if is_broadcastable(carried) else carried,
            [*_SLICE_COLUMNS, *self.subkeys],
            "left",
        )
        combined_exprs = (
            f"{func.combine(name, f'carried_{name}')} AS {name}"
            for name, func in window_funcs.items()
        )
        return replace(
            self, frame=joined.selectExpr(*self.frame.columns, *combined_exprs)
        )

    def _carried(self, window_funcs: dict[str, SlicedWindowFunction]) -> DataFrame:
        """Compute the values carried into each slice of a hot group from the group's other slices."""
        summaries = aggregate(
            self.frame.where("slice_no IS NOT NULL"),
            [*_SLICE_COLUMNS, *self.subkeys],
            **{
                name: func.summary(f"({self.order})")
                for name, func in window_funcs.items()
            },
        )
        window = (
            f"PARTITION BY {', '.join(['hot_group', *self.subkeys])} ORDER BY slice_no"
        )
        carried_exprs = (
            f"{func.across(name, window)} AS carried_{name}"
            for name, func in window_funcs.items()
        )
        return summaries.selectExpr(*_SLICE_COLUMNS, *self.subkeys, *carried_exprs)


def build_ordered_groups(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> OrderedGroups:
    """Prepare ``df`` for window functions. ``order`` must be unique within each group."""
    order_sql = ", ".join(order)
    if not is_broadcastable(df):
        df = _slice_hot_groups(
            stage(df), f"struct({', '.join(keys)})", f"({order_sql})"
        )
    is_sliced = "slice_no" in df.columns
    # Spark sorts fastest on a leading numeric column; keys with a common prefix would tie in prefix comparison.
    slice_hash = F.hash(*keys, "slice_no") if is_sliced else F.hash(*keys)
    return OrderedGroups(
        df.withColumn("slice_hash", slice_hash), keys, order_sql, is_sliced
    )


def build_state_history(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    state_columns: Sequence[str],
) -> DataFrame:
    """Build an SCD Type 2 history by keeping the rows where a group's ``state_columns`` change.

    ``df`` must have a ``valid_from`` column; ``period_no``, ``valid_to`` and ``is_current`` are added.
    """
    state_sql = f"struct({', '.join(state_columns)})"
    state_changes = (
        build_ordered_groups(df, keys, order)
        .with_columns(earlier=previous_non_null(state_sql))
        .where(f"NOT earlier <=> {state_sql}")
        .with_columns(place=row_number(), successor=next_value("struct(valid_from)"))
    )
    return state_changes.rows.selectExpr(
        *df.columns,
        "int(place) AS period_no",
        "successor.valid_from AS valid_to",
        "successor IS NULL AS is_current",
    )


def _slice_hot_groups(df: DataFrame, group_key: str, sort_key: str) -> DataFrame:
    """Add the slice columns if any group is hot. ``group_key`` and ``sort_key`` are SQL expressions."""
    row_count = df.count()
    rows_per_slice = max(HOT_KEY_ROWS.get(df.sparkSession), row_count // _MAX_SLICES)
    if row_count <= rows_per_slice:
        return df
    boundaries = stage(
        _compute_slice_boundaries(
            df.selectExpr(f"{group_key} AS group_key", f"{sort_key} AS place"),
            rows_per_slice,
        )
    )
    max_boundary_count = boundaries.selectExpr("max(size(cuts))").first()[0]
    if max_boundary_count is None:
        return df

    keyed_df = df.withColumn("group_key", expr(group_key))
    sliced_df = keyed_df.join(
        broadcast(boundaries.withColumn("slice_no", lit(0))), "group_key", "left"
    )
    # Binary search over the group's slice boundaries, unrolled so that it stays in whole-stage codegen.
    for power in reversed(range(max_boundary_count.bit_length())):
        probe_index = f"slice_no + {1 << power}"
        boundary_reached = f"try_element_at(cuts, {probe_index}) <= {sort_key}"
        sliced_df = sliced_df.withColumn(
            "slice_no", expr(f"if({boundary_reached}, {probe_index}, slice_no)")
        )
    return sliced_df.drop("group_key", "cuts")


def _compute_slice_boundaries(
    sort_keys_df: DataFrame, rows_per_slice: int
) -> DataFrame:
    """Sample ascending slice boundaries for each hot group. They affect only partitioning, never the result."""
    samples_per_slice = min(_SAMPLES_PER_SLICE, rows_per_slice)
    sample = sort_keys_df.sample(samples_per_slice / rows_per_slice, seed=0)
    ranked = sample.selectExpr(
        "*", "row_number() OVER (PARTITION BY group_key ORDER BY place) AS n"
    )
    boundaries = aggregate(
        ranked.where(f"n % {samples_per_slice} = 0"),
        ["group_key"],
        cuts="sort_array(collect_list(place))",
    )
    return boundaries.withColumn("hot_group", monotonically_increasing_id())
