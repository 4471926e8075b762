"""Volume audits: message counts by partition, table and time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ordertide.functions.time import local_instant, window_end_label
from ordertide.operators import cells, counters, offsets
from ordertide.operators.counters import DAY, HOUR
from ordertide.operators.keyed import aggregate
from ordertide.sinks.cells import CellStores
from ordertide.sources.stored import Tables
from ordertide.streaming.counters import (
    CURVE_STORE,
    BucketCounter,
    IntradayCurve,
    LifetimeCounter,
)
from ordertide.workspace import resolve_output_dir, stage

REPLAY_START = local_instant("2020-01-15")


def daily_message_count(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream change log message counts per topic, partition and local day into the daily store."""
    job = BucketCounter(spark, resolve_output_dir(spark, out_dir), grain=DAY)
    return job.drain(Tables(spark, tables_dir).stream("change_log"))


def hourly_message_count(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream change log message counts per topic, partition and local hour into the hourly store."""
    job = BucketCounter(spark, resolve_output_dir(spark, out_dir), grain=HOUR)
    return job.drain(Tables(spark, tables_dir).stream("change_log"))


def lifetime_message_count(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream each partition's running total, stored after every two-minute window."""
    job = LifetimeCounter(spark, resolve_output_dir(spark, out_dir))
    return job.drain(Tables(spark, tables_dir).stream("change_log"))


def intraday_curve(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replay the change log from ``REPLAY_START`` to build each partition's day-to-date curve."""
    log = Tables(spark, tables_dir).log("change_log")
    job = IntradayCurve(
        spark,
        resolve_output_dir(spark, out_dir),
        start_time=REPLAY_START,
        history=log.read(),
    )
    return job.drain(log.stream())


def intraday_curve_wide(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backfill the curve store from the full log and return one row per partition and day."""
    curve = counters.intraday_curve(Tables(spark, tables_dir).read("change_log"))
    stores = CellStores(spark, f"{resolve_output_dir(spark, out_dir)}/stores")
    stores.upsert(
        cells.series_to_cells(curve, "window_end", "total"), store_name=CURVE_STORE
    )
    return aggregate(stores.cells(CURVE_STORE), ["row_key"], points=cells.cell_map())


def counter_backfill(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backfill the daily and hourly counters from a recount of the log and return the corrections."""
    tables = Tables(spark, tables_dir)
    stores = CellStores(spark, f"{resolve_output_dir(spark, out_dir)}/stores")
    if not stores.exists():
        stores.upsert(
            cells.get_visible_cells(
                tables.read("cell_puts"), [DAY.store_name, HOUR.store_name]
            )
        )
    corrections = stage(
        counters.backfill_counters(tables.read("change_log"), stores.read())
    )
    stores.upsert(corrections.where("outcome IN ('inserted', 'updated')"))
    return corrections.selectExpr(
        "store_name", "row_key", "old_value", "cell_value AS new_value", "outcome"
    )


def pooled_bucket_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the final daily and hourly store values when all partitions are counted together."""
    totals = counters.pooled_totals(
        Tables(spark, tables_dir).read("change_log"), [DAY, HOUR]
    )
    return aggregate(totals, ["grain", "row_key"], pooled_cnt="max(total)")


def pooled_intraday_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return one day-to-date curve across all partitions, keying each point by its window's last message."""
    replayed = offsets.start_from_timestamp(
        Tables(spark, tables_dir).read("change_log"), REPLAY_START
    )
    return counters.pooled_totals(replayed, [DAY]).select(
        window_end_label("window_end").alias("window_end"),
        "row_key",
        col("total").alias("pooled_cnt"),
    )


def volume_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Roll up row, message and byte counts by day, topic and source table, with subtotals."""
    tables = Tables(spark, tables_dir)
    return counters.volume_rollup(
        tables.read("change_log"), tables.read("partition_catalog")
    )


def day_by_day_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare each topic's day-to-date volume with the same time of day on the previous seven days."""
    return counters.day_by_day_comparison(Tables(spark, tables_dir).read("change_log"))
