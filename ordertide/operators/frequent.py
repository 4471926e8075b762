"""Find the most frequently changed source rows (heavy hitters) using a fixed-size summary.

This is the Misra-Gries summary, merged as in Agarwal et al., "Mergeable summaries" (2012). With
``k`` counters and ``n`` messages, each count is underestimated by at most ``n / (k + 1)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from ordertide.operators.changes import ROW_ID_SQL, SOURCE_ROW_KEY_COLUMNS
from ordertide.operators.decode import decode_flat_records
from ordertide.operators.keyed import aggregate
from ordertide.workspace import stage

SUMMARY_SCHEMA = (
    "row_id string, source string, table_name string, cnt bigint, total_cnt bigint"
)


def extract_source_rows(log: DataFrame) -> DataFrame:
    """Extract the source row key from each message that has key columns."""
    decoded = decode_flat_records(log, [], ["source", "table_name", "key_columns"])
    return decoded.where("size(key_columns) > 0").selectExpr(
        "source", "table_name", ROW_ID_SQL
    )


def update_frequency_summary(
    summary: DataFrame, source_rows: DataFrame, num_counters: int
) -> DataFrame:
    """Merge ``extract_source_rows`` output into ``summary``, keeping at most ``num_counters`` non-zero counts."""
    increments = source_rows.selectExpr(
        *SOURCE_ROW_KEY_COLUMNS, "1L AS cnt", "1L AS added"
    )
    combined = increments.union(
        summary.selectExpr(*SOURCE_ROW_KEY_COLUMNS, "cnt", "0L")
    )
    counts = stage(
        aggregate(combined, SOURCE_ROW_KEY_COLUMNS, cnt="sum(cnt)", added="sum(added)")
    )
    message_totals = summary.agg(F.max("total_cnt").alias("cnt")).union(
        counts.agg(F.sum("added"))
    )
    sorted_counts = counts.orderBy(desc("cnt"), *SOURCE_ROW_KEY_COLUMNS)
    top_counts = aggregate(
        sorted_counts.limit(num_counters + 1),
        [],
        entries=f"collect_list(struct({', '.join(SOURCE_ROW_KEY_COLUMNS)}, cnt))",
        surplus=f"if(count(*) > {num_counters}, min(cnt), 0)",
    )
    decremented = top_counts.selectExpr("surplus", "inline(entries)").selectExpr(
        *SOURCE_ROW_KEY_COLUMNS, "cnt - surplus AS cnt"
    )
    return decremented.withColumn(
        "total_cnt", message_totals.agg(F.sum("cnt")).scalar()
    )


def frequent_rows(summary: DataFrame, num_counters: int) -> DataFrame:
    """Return all rows with a message share of at least ``2 / num_counters``, and none below ``1 / num_counters``."""
    return summary.where(f"cnt * {num_counters} >= total_cnt").selectExpr(
        "source", "table_name", "row_id", "cnt AS approx_cnt", "total_cnt"
    )
