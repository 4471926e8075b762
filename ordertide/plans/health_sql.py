"""DuckDB SQL queries for the log health checks."""

SILENT_PARTITIONS = """
WITH marks AS (
    SELECT topic, partition_id, ts FROM change_log
    UNION
    SELECT topic, partition_id, unnest((SELECT [min(ts), max(ts)] FROM change_log))
    FROM partition_catalog),
pairs AS (
    SELECT *, lag(ts) OVER (PARTITION BY topic, partition_id ORDER BY ts) AS silent_from FROM marks)
SELECT topic, partition_id, silent_from, ts AS silent_until,
       epoch_ms(ts) - epoch_ms(silent_from) AS silent_ms, table_name
FROM pairs JOIN partition_catalog USING (topic, partition_id)
WHERE table_name IS NOT NULL AND silent_ms >= 2 * 3600 * 1000
"""

OFFSET_GAP_AUDIT = """
WITH pairs AS (
    SELECT topic, partition_id, count(*) - 1 AS repeats,
           coalesce(msg_offset - lag(msg_offset) OVER stored - 1, 0) AS gap,
           ts < lag(ts) OVER stored AS backward
    FROM change_log GROUP BY topic, partition_id, msg_offset, ts
    WINDOW stored AS (PARTITION BY topic, partition_id ORDER BY msg_offset))
SELECT topic, partition_id, count(*) AS msg_cnt, sum(repeats)::BIGINT AS repeat_cnt,
       count(*) FILTER (gap > 0) AS gap_cnt, sum(gap)::BIGINT AS missing_offsets,
       max(gap) AS largest_gap, count(*) FILTER (backward) AS backward_cnt
FROM pairs GROUP BY ALL
"""

PARTITION_LOAD_PROFILE = """
WITH spans AS (
    SELECT topic, partition_id, ts, count(*) OVER (
        PARTITION BY topic, partition_id ORDER BY epoch_us(ts)
        RANGE BETWEEN CURRENT ROW AND 119999999 FOLLOWING) AS cnt
    FROM change_log)
SELECT topic, partition_id, count(*) AS row_cnt,
       count(*) / sum(count(*)) OVER (PARTITION BY topic) AS topic_share,
       max(cnt) AS peak_cnt, first(ts ORDER BY cnt DESC, ts) AS peak_start
FROM spans GROUP BY topic, partition_id
"""
