"""DuckDB SQL queries for the closed-form volume models."""

from ordertide.plans.volume_sql import TIMED_LOG

HOURLY_VOLUME_ANOMALIES = """
WITH counted AS (
    SELECT topic, epoch_ms(ts) // 3600000 AS hour_no, count(*) AS seen FROM change_log GROUP BY ALL),
grid AS (
    SELECT topic, unnest(generate_series(min(hour_no), max(hour_no))) AS hour_no
    FROM counted GROUP BY topic),
centred AS (
    SELECT topic, hour_no, coalesce(seen, 0) AS cnt,
           median(coalesce(seen, 0)::DOUBLE) OVER (PARTITION BY topic, hour_no % 24) AS usual_cnt
    FROM grid LEFT JOIN counted USING (topic, hour_no))
SELECT topic, to_timestamp(hour_no * 3600) AS hour_start, cnt, usual_cnt,
       median(abs(cnt - usual_cnt)) OVER (PARTITION BY topic, hour_no % 24) AS spread,
       (cnt - usual_cnt) / greatest(spread, 1) AS score
FROM centred
"""

DAY_TOTAL_FROM_CURVE = f"""
WITH {TIMED_LOG},
days AS (
    SELECT topic, partition_id, strftime(local_ts, '%Y-%m-%d') AS day,
           count(*) FILTER (hour(local_ts) < 12) AS noon_cnt, count(*) AS day_cnt
    FROM timed GROUP BY ALL),
lines AS (
    SELECT topic, partition_id, count(DISTINCT noon_cnt) > 1 AS sloped,
           if(sloped, regr_slope(day_cnt, noon_cnt), 0) AS slope,
           if(sloped, regr_intercept(day_cnt, noon_cnt), avg(day_cnt)) AS intercept
    FROM days WHERE day < '2020-02-10' GROUP BY topic, partition_id)
SELECT days.*, intercept + slope * noon_cnt AS predicted_cnt
FROM days JOIN lines USING (topic, partition_id) WHERE day >= '2020-02-10'
"""
