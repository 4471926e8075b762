"""Per-key deduplication and aggregation. Partial aggregation reduces hot keys before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], **agg_exprs: str
) -> DataFrame:
    """Return the first row per key by ``order``. ``agg_exprs`` maps extra column names to SQL aggregates."""
    return _select_row_per_key(df, keys, order, "min", agg_exprs)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], **agg_exprs: str
) -> DataFrame:
    """Return the last row per key by ``order``. ``agg_exprs`` maps extra column names to SQL aggregates."""
    return _select_row_per_key(df, keys, order, "max", agg_exprs)


def aggregate(df: DataFrame, keys: Sequence, **agg_exprs: str) -> DataFrame:
    """Group by ``keys`` and compute ``agg_exprs``, which maps output column names to SQL aggregates."""
    return df.groupBy(*keys).agg(
        *(expr(f"{sql} AS {name}") for name, sql in agg_exprs.items())
    )


def _select_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    agg_func: str,
    agg_exprs: dict[str, str],
) -> DataFrame:
    row_columns = [name for name in df.columns if name not in agg_exprs]
    fields = [*order, *(name for name in row_columns if name not in {*keys, *order})]
    aggregated = aggregate(
        df, keys, picked=f"{agg_func}(struct({', '.join(fields)}))", **agg_exprs
    )
    return aggregated.selectExpr(
        *(name if name in keys else f"picked.{name}" for name in row_columns),
        *agg_exprs,
    )
