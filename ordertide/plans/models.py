"""Traffic seasonality models that provide baselines for the volume audits."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ordertide.functions.time import local_instant
from ordertide.operators import clusters, forecast
from ordertide.sinks.tables import SavedTable
from ordertide.sources.stored import Tables
from ordertide.workspace import resolve_output_dir, stage

logger = logging.getLogger(__name__)

FORECAST_START = local_instant("2020-02-11")
FIRST_SCORED_DAY = "2020-02-10"


def hourly_volume_forecast(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    start: datetime = FORECAST_START,
    hours: int = 144,
) -> DataFrame:
    """Fit a seasonal model per topic and forecast hourly counts. Save the model and its error metrics."""
    output_path = resolve_output_dir(spark, out_dir)
    counts = stage(forecast.hourly_counts(Tables(spark, tables_dir).read("change_log")))
    model = SavedTable(spark, f"{output_path}/rhythm").save(
        forecast.fit_seasonal_model(counts, start)
    )
    predictions = forecast.forecast_hours(counts, model, start, hours)
    errors = SavedTable(spark, f"{output_path}/errors").save(
        forecast.forecast_errors(predictions)
    )
    logger.info("mean absolute error %s, flat forecast %s", *errors.first())
    return predictions.drop("flat_cnt")


def hourly_volume_anomalies(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save baseline volumes per topic and hour of day, and compute an anomaly score for every hour."""
    counts = stage(forecast.hourly_counts(Tables(spark, tables_dir).read("change_log")))
    filled_counts = forecast.fill_missing_hours(counts, forecast.active_spans(counts))
    baselines = SavedTable(spark, resolve_output_dir(spark, out_dir)).save(
        forecast.fit_baselines(filled_counts)
    )
    return forecast.score_hours(filled_counts, baselines)


def day_total_from_curve(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    first_day: str = FIRST_SCORED_DAY,
) -> DataFrame:
    """Fit and save a linear regression of daily total on noon count per partition, then predict later days."""
    counts = stage(forecast.noon_counts(Tables(spark, tables_dir).read("change_log")))
    is_holdout = col("day") >= first_day
    models = SavedTable(spark, resolve_output_dir(spark, out_dir)).save(
        forecast.fit_day_totals(counts.where(~is_holdout))
    )
    return forecast.predict_day_totals(counts.where(is_holdout), models)


def partition_profile_clusters(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    cluster_cnt: int = 3,
) -> DataFrame:
    """Cluster partitions by hourly traffic profile, and save each cluster's centroid."""
    profiles = stage(
        clusters.build_hourly_profiles(Tables(spark, tables_dir).read("change_log"))
    )
    assignments = clusters.cluster_profiles(profiles, cluster_cnt)
    SavedTable(spark, resolve_output_dir(spark, out_dir)).save(
        clusters.compute_cluster_means(assignments)
    )
    return assignments.drop("profile")
