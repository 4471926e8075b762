"""DuckDB SQL equivalents of the windowed counts."""

_WINDOWED = """
windowed AS (
    SELECT *, time_bucket(INTERVAL 2 MINUTE, ts) + INTERVAL 2 MINUTE AS window_end FROM change_log)"""

CLOSED_WINDOW_COUNTS = f"""
WITH {_WINDOWED}
SELECT topic, partition_id, window_end - INTERVAL 2 MINUTE AS window_start, window_end,
       count(*) AS cnt
FROM windowed WHERE window_end <= (SELECT max(ts) - INTERVAL 120 HOUR FROM change_log) GROUP BY ALL
"""

CLOSED_WINDOW_TOTALS = f"""
SELECT topic, partition_id, window_end, cnt,
       (sum(cnt) OVER (PARTITION BY topic, partition_id ORDER BY window_end))::BIGINT AS total
FROM ({CLOSED_WINDOW_COUNTS})
"""

ON_TIME_WINDOW_COUNTS = f"""
WITH {_WINDOWED},
judged AS (
    SELECT *, max(ts) OVER (PARTITION BY topic, partition_id ORDER BY msg_offset) >= window_end AS late
    FROM windowed)
SELECT topic, partition_id, window_end,
       count(*) FILTER (NOT late) AS kept_cnt, count(*) FILTER (late) AS dropped_cnt
FROM judged GROUP BY ALL
"""

# Assumes the entire log is processed in a single batch.
NO_SLACK_COUNTS = f"""
WITH {_WINDOWED},
kept AS (
    SELECT *, timezone('Asia/Shanghai', ts) AS local_ts FROM windowed
    WHERE window_end <= (SELECT max(ts) FROM change_log))
SELECT DISTINCT topic, partition_id, window_end,
    count(*) OVER (PARTITION BY topic, partition_id, window_end) AS cnt,
    count(*) OVER (PARTITION BY topic, partition_id ORDER BY window_end) AS lifetime_cnt,
    count(*) OVER (PARTITION BY topic, partition_id, local_ts::DATE ORDER BY window_end) AS day_cnt,
    count(*) OVER (PARTITION BY topic, partition_id, date_trunc('hour', local_ts)
                   ORDER BY window_end) AS hour_cnt
FROM kept
"""

LATE_MESSAGE_REPORT = f"""
WITH {_WINDOWED},
clocked AS (
    SELECT topic, window_end, max(ts) OVER (
        ORDER BY epoch_us(arrived_at) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS clock
    FROM windowed),
delayed AS (SELECT *, unnest([0, 120, 3600, 86400]) AS delay_s FROM clocked)
SELECT topic, delay_s, count(*) AS row_cnt,
       count(*) FILTER (clock - to_seconds(delay_s) >= window_end) AS late_cnt,
       late_cnt / row_cnt AS late_share
FROM delayed GROUP BY topic, delay_s
"""

IDLE_EXPIRY_TOTALS = """
WITH arrivals AS (
    SELECT topic, partition_id, arrived_at, count(*) AS cnt,
           lag(arrived_at) OVER (PARTITION BY topic, partition_id ORDER BY arrived_at) AS previous
    FROM change_log GROUP BY topic, partition_id, arrived_at),
numbered AS (
    SELECT *, count(*) FILTER (previous IS NULL OR arrived_at >= previous + INTERVAL 168 HOUR)
              OVER (PARTITION BY topic, partition_id ORDER BY arrived_at) AS run
    FROM arrivals)
SELECT topic, partition_id, run::INT AS run_no, min(arrived_at) AS first_arrived_at,
       max(arrived_at) AS last_arrived_at, sum(cnt)::BIGINT AS total
FROM numbered GROUP BY ALL
"""
