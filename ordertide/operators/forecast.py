"""Message volume models: hourly forecasts, hourly baselines, and daily totals predicted from morning counts.

Each model is a regular table that is fitted with aggregations and applied with a join.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, weekday

from ordertide.functions.keys import PARTITION
from ordertide.functions.time import LOCAL_ZONE, local_date, local_hour
from ordertide.operators.keyed import aggregate

# Prior weight, in messages, for smoothing each topic's hourly profile towards the global profile.
_GLOBAL_PROFILE_WEIGHT = 200
_LEVEL_DAYS = 7


def hourly_counts(log_df: DataFrame) -> DataFrame:
    """Return ``(topic, hour_no, cnt)`` for non-empty hours, numbered from the Unix epoch."""
    hour_no = expr("floor(unix_micros(ts) / 3600e6) AS hour_no")
    return aggregate(log_df, ["topic", hour_no], cnt="count(*)")


def hour_number(hour_start: datetime) -> int:
    """Return the ``hour_no`` of the hour that begins at ``hour_start``."""
    hours, remainder = divmod(
        timedelta(seconds=hour_start.timestamp()), timedelta(hours=1)
    )
    if remainder:
        raise ValueError(f"{hour_start} is not the start of an hour")
    return hours


def fill_missing_hours(
    counts_df: DataFrame, spans_df: DataFrame, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Zero-fill the gaps in ``hourly_counts`` from each topic's ``first_hour`` to its ``last_hour``."""
    hour_spine_df = spans_df.selectExpr(
        "topic", "explode(sequence(first_hour, last_hour)) AS hour_no"
    )
    filled_df = hour_spine_df.join(counts_df, ["topic", "hour_no"], "left").selectExpr(
        "topic",
        "timestamp_seconds(hour_no * 3600L) AS hour_start",
        "coalesce(cnt, 0) AS cnt",
    )
    return filled_df.withColumns(
        {
            "date": local_date("hour_start", zone),
            "clock_hour": local_hour("hour_start", zone),
        }
    )


def active_spans(counts_df: DataFrame) -> DataFrame:
    """Return each topic's first and last hour with messages."""
    return aggregate(
        counts_df, ["topic"], first_hour="min(hour_no)", last_hour="max(hour_no)"
    )


def fit_baselines(hourly_df: DataFrame) -> DataFrame:
    """Compute the median count and median absolute deviation (MAD) per topic and hour of day."""
    with_median_df = hourly_df.selectExpr(
        "*", "median(cnt) OVER (PARTITION BY topic, clock_hour) AS usual_cnt"
    )
    return aggregate(
        with_median_df,
        ["topic", "clock_hour", "usual_cnt"],
        spread="median(abs(cnt - usual_cnt))",
    )


def score_hours(hourly_df: DataFrame, baselines_df: DataFrame) -> DataFrame:
    """Score each hour's deviation from its baseline in MADs: drops are negative, spikes positive."""
    return hourly_df.join(baselines_df, ["topic", "clock_hour"]).selectExpr(
        "topic",
        "hour_start",
        "cnt",
        "usual_cnt",
        "spread",
        "(cnt - usual_cnt) / greatest(spread, 1) AS score",
    )


def fit_seasonal_model(
    counts_df: DataFrame, cutoff: datetime, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Fit ``expected_cnt`` per topic, weekday and hour of day on the hours before ``cutoff``.

    It is the product of a recent daily level, a weekday factor and the hour's share of a day. The
    first two are medians, which makes the forecast robust to holidays and one-day spikes.
    ``flat_cnt`` is the hourly mean, used as a naive benchmark for the model.
    """
    cutoff_hour = hour_number(cutoff)
    training_df = counts_df.where(f"hour_no < {cutoff_hour}")
    first_hour = training_df.agg(F.min("hour_no")).scalar()
    spans_df = (
        training_df.select("topic")
        .distinct()
        .withColumns({"first_hour": first_hour, "last_hour": lit(cutoff_hour - 1)})
    )
    hourly_df = fill_missing_hours(training_df, spans_df, zone)
    return (
        _fit_weekday_totals(hourly_df)
        .join(_fit_hourly_profiles(hourly_df), "topic")
        .selectExpr(
            "topic",
            "weekday",
            "clock_hour",
            "day_cnt * share AS expected_cnt",
            "flat_cnt",
        )
    )


def forecast_hours(
    counts_df: DataFrame,
    model_df: DataFrame,
    start: datetime,
    horizon_hours: int,
    zone: str = LOCAL_ZONE,
) -> DataFrame:
    """Return predicted and actual counts for ``horizon_hours`` hours from ``start``."""
    first_hour = hour_number(start)
    topics_df = model_df.select("topic").distinct()
    spans_df = topics_df.selectExpr(
        "*",
        f"{first_hour}L AS first_hour",
        f"{first_hour + horizon_hours - 1}L AS last_hour",
    )
    horizon_df = fill_missing_hours(counts_df, spans_df, zone).withColumn(
        "weekday", weekday("date")
    )
    return horizon_df.join(model_df, ["topic", "weekday", "clock_hour"]).selectExpr(
        "topic",
        "hour_start",
        "cnt AS actual_cnt",
        "expected_cnt AS predicted_cnt",
        "flat_cnt",
    )


def forecast_errors(forecast_df: DataFrame) -> DataFrame:
    """Return one row with the mean absolute errors of the model and the naive benchmark."""
    return forecast_df.selectExpr(
        "avg(abs(actual_cnt - predicted_cnt)) AS model_error",
        "avg(abs(actual_cnt - flat_cnt)) AS flat_error",
    )


def noon_counts(log_df: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Count messages before noon and in total, per partition and day."""
    with_hour_df = log_df.withColumn("clock_hour", local_hour("ts", zone))
    group_keys = [*PARTITION, local_date("ts", zone).alias("day")]
    daily_df = aggregate(
        with_hour_df,
        group_keys,
        noon_cnt="count_if(clock_hour < 12)",
        day_cnt="count(*)",
    )
    return daily_df.withColumn("day", col("day").cast("string"))


def fit_day_totals(daily_df: DataFrame) -> DataFrame:
    """Fit a linear regression of ``day_cnt`` on ``noon_cnt`` per partition; the slope is 0 if ``noon_cnt`` is constant."""
    slope_sql = "if(min(noon_cnt) = max(noon_cnt), 0, regr_slope(day_cnt, noon_cnt))"
    return aggregate(
        daily_df,
        PARTITION,
        slope=slope_sql,
        intercept=f"avg(day_cnt) - {slope_sql} * avg(noon_cnt)",
    )


def predict_day_totals(daily_df: DataFrame, coefficients_df: DataFrame) -> DataFrame:
    """Add ``predicted_cnt`` to the daily counts, dropping partitions without fitted coefficients."""
    return daily_df.join(coefficients_df, PARTITION).selectExpr(
        *daily_df.columns, "intercept + slope * noon_cnt AS predicted_cnt"
    )


def _fit_weekday_totals(hourly_df: DataFrame) -> DataFrame:
    """Estimate the expected ``day_cnt`` per topic and weekday."""
    daily_df = aggregate(hourly_df, ["topic", "date"], cnt="avg(cnt) * 24")
    centered_week_window = (
        "PARTITION BY topic ORDER BY date ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING"
    )
    moving_avg_df = daily_df.selectExpr(
        "*",
        "weekday(date) AS weekday",
        f"avg(cnt) OVER ({centered_week_window}) AS week_cnt",
        "row_number() OVER (PARTITION BY topic ORDER BY date DESC) AS age",
    )
    # Weekday factors are shared across topics, with each topic weighted by its volume.
    weighted_median_sql = "percentile(try_divide(cnt, week_cnt), 0.5, ceil(week_cnt))"
    with_factor_df = moving_avg_df.selectExpr(
        "*", f"{weighted_median_sql} OVER (PARTITION BY weekday) AS factor"
    )
    factors_sql = ", ".join(
        f"coalesce(max(if(weekday = {day}, factor, NULL)), 1)" for day in range(7)
    )
    topics_df = aggregate(
        with_factor_df,
        ["topic"],
        level=f"coalesce(median(try_divide(cnt, factor)) FILTER (WHERE age <= {_LEVEL_DAYS}), 0)",
        factors=f"array({factors_sql})",
    )
    weekdays_df = topics_df.selectExpr("*", "posexplode(factors) AS (weekday, factor)")
    return weekdays_df.selectExpr("topic", "weekday", "level * factor AS day_cnt")


def _fit_hourly_profiles(hourly_df: DataFrame) -> DataFrame:
    """Estimate each hour's ``share`` of a topic's daily volume. Unobserved hours are imputed with the topic's mean."""
    means_sql = ", ".join(
        f"coalesce(avg(if(clock_hour = {hour}, cnt, NULL)), avg(cnt))"
        for hour in range(24)
    )
    topics_df = aggregate(
        hourly_df,
        ["topic"],
        weight="sum(cnt)",
        flat_cnt="avg(cnt)",
        means=f"array({means_sql})",
    )
    topic_shares_df = topics_df.selectExpr(
        "*", "posexplode(means) AS (clock_hour, mean)"
    ).selectExpr("*", "mean / sum(mean) OVER (PARTITION BY topic) AS own")
    hour_window = "OVER (PARTITION BY clock_hour)"
    global_share_sql = f"sum(own * weight) {hour_window} / sum(weight) {hour_window}"
    smoothed_share_sql = f"(own * weight + {global_share_sql} * {_GLOBAL_PROFILE_WEIGHT}) / (weight + {_GLOBAL_PROFILE_WEIGHT})"
    return topic_shares_df.selectExpr(
        "topic", "clock_hour", "flat_cnt", f"{smoothed_share_sql} AS share"
    )
