"""DuckDB SQL equivalents of the volume audits."""

# The change log with each row's local timestamp and the local end time of its two-minute window.
TIMED_LOG = """
timed AS (
    SELECT *, timezone('Asia/Shanghai', ts) AS local_ts,
           time_bucket(INTERVAL 2 MINUTE, local_ts) + INTERVAL 2 MINUTE AS local_end,
           topic || '-' || partition_id || '-' AS prefix
    FROM change_log)"""

VISIBLE_PUTS = """
visible AS (
    SELECT * FROM cell_puts
    QUALIFY row_number() OVER (PARTITION BY store_name, row_key, col_family, qualifier
                               ORDER BY written_at DESC, put_id DESC) = 1)"""

REPLAYED_LOG = """
replayed AS (
    SELECT * FROM timed
    QUALIFY msg_offset >= min(if(local_ts >= TIMESTAMP '2020-01-15', msg_offset, NULL))
                          OVER (PARTITION BY topic, partition_id))"""

_LAST_PREFIX = "last(prefix ORDER BY ts, topic, partition_id, msg_offset)"

DAILY_MESSAGE_COUNT = f"""
WITH {TIMED_LOG}
SELECT prefix || strftime(local_ts, '%Y%m%d') AS row_key, count(*) AS day_cnt
FROM timed GROUP BY 1
"""

HOURLY_MESSAGE_COUNT = f"""
WITH {TIMED_LOG}
SELECT prefix || strftime(local_ts, '%Y%m%d%H') AS row_key, count(*) AS hour_cnt
FROM timed GROUP BY 1
"""

LIFETIME_MESSAGE_COUNT = f"""
WITH {TIMED_LOG}
SELECT prefix || strftime(local_end, '%Y%m%d%H%M') AS row_key,
       (sum(count(*)) OVER (PARTITION BY prefix ORDER BY local_end))::BIGINT AS minute_cnt
FROM timed GROUP BY prefix, local_end
"""

INTRADAY_CURVE = f"""
WITH {TIMED_LOG}, {REPLAYED_LOG}
SELECT DISTINCT prefix || strftime(local_ts, '%Y%m%d') AS row_key,
       strftime(local_end, '%Y%m%d%H%M') AS window_end,
       count(*) OVER (PARTITION BY prefix, local_ts::DATE ORDER BY local_end) AS cnt
FROM replayed
"""

INTRADAY_CURVE_WIDE = f"""
WITH {TIMED_LOG},
points AS (
    SELECT DISTINCT prefix || strftime(local_ts, '%Y%m%d') AS row_key,
           strftime(local_end, '%Y%m%d%H%M') AS label,
           count(*) OVER (PARTITION BY prefix, local_ts::DATE ORDER BY local_end) AS cnt
    FROM timed)
SELECT row_key, map(list(label ORDER BY label), list(cnt::VARCHAR ORDER BY label)) AS points
FROM points GROUP BY 1
"""

COUNTER_BACKFILL = f"""
WITH {VISIBLE_PUTS},
counted AS (
    SELECT 'day_count' AS store_name, row_key, day_cnt::VARCHAR AS cnt FROM ({DAILY_MESSAGE_COUNT})
    UNION ALL
    SELECT 'hour_count', row_key, hour_cnt::VARCHAR FROM ({HOURLY_MESSAGE_COUNT})),
held AS (
    SELECT store_name, row_key, cell_value FROM visible
    WHERE col_family = 'F1' AND (store_name = 'day_count' AND qualifier = 'DAY_CNT'
                                 OR store_name = 'hour_count' AND qualifier = 'HOUR_CNT'))
SELECT store_name, row_key, cell_value AS old_value, coalesce(cnt, cell_value) AS new_value,
       CASE WHEN cell_value IS NULL THEN 'inserted' WHEN cnt IS NULL THEN 'kept'
            WHEN cnt = cell_value THEN 'unchanged' ELSE 'updated' END AS outcome
FROM counted FULL JOIN held USING (store_name, row_key)
"""

POOLED_BUCKET_COUNT = f"""
WITH {TIMED_LOG},
bucketed AS (
    SELECT *, 'day' AS grain, strftime(local_ts, '%Y%m%d') AS bucket FROM timed
    UNION ALL
    SELECT *, 'hour', strftime(local_ts, '%Y%m%d%H') FROM timed),
writes AS (
    SELECT grain, local_end, {_LAST_PREFIX} || bucket AS row_key,
           sum(count(*)) OVER (PARTITION BY grain, bucket ORDER BY local_end) AS total
    FROM bucketed GROUP BY grain, bucket, local_end)
SELECT grain, row_key, arg_max(total, local_end)::BIGINT AS pooled_cnt FROM writes GROUP BY 1, 2
"""

POOLED_INTRADAY_CURVE = f"""
WITH {TIMED_LOG}, {REPLAYED_LOG}
SELECT strftime(local_end, '%Y%m%d%H%M') AS window_end,
       {_LAST_PREFIX} || strftime(local_ts::DATE, '%Y%m%d') AS row_key,
       (sum(count(*)) OVER (PARTITION BY local_ts::DATE ORDER BY local_end))::BIGINT AS pooled_cnt
FROM replayed GROUP BY local_ts::DATE, local_end
"""

VOLUME_ROLLUP = f"""
WITH {TIMED_LOG},
named AS (
    SELECT *, strftime(local_ts, '%Y-%m-%d') AS day
    FROM timed LEFT JOIN partition_catalog USING (topic, partition_id))
SELECT CASE grouping(day, topic, table_name)
           WHEN 0 THEN 'table' WHEN 1 THEN 'topic' WHEN 3 THEN 'day' ELSE 'all' END AS grain,
       day, topic, table_name, count(*) AS row_cnt,
       count(DISTINCT (topic, partition_id, msg_offset)) AS msg_cnt,
       sum(coalesce(octet_length(msg), 0))::BIGINT AS body_bytes
FROM named GROUP BY ROLLUP (day, topic, table_name) HAVING count(*) > 0
"""

DAY_BY_DAY_COMPARISON = f"""
WITH {TIMED_LOG},
steps AS (
    SELECT topic, local_ts::DATE AS date, count(*) AS added,
           date_diff('minute', local_ts::DATE::TIMESTAMP, local_end)::INT AS end_minute
    FROM timed GROUP BY ALL),
sums AS (
    SELECT s.topic, strftime(s.date, '%Y-%m-%d') AS day, s.end_minute,
           sum(if(o.date = s.date, o.added, 0))::BIGINT AS cnt,
           sum(if(o.date = s.date - 1, o.added, 0))::BIGINT AS prev_day_cnt,
           sum(if(o.date < s.date, o.added, 0)) / 7 AS week_avg
    FROM steps s JOIN steps o
      ON o.topic = s.topic AND o.date BETWEEN s.date - 7 AND s.date AND o.end_minute <= s.end_minute
    GROUP BY ALL)
SELECT *, cnt / nullif(week_avg, 0) AS ratio FROM sums
"""
