"""DuckDB SQL queries for subscriptions, starting offsets and consumer progress."""

from ordertide.plans.volume_sql import REPLAYED_LOG, TIMED_LOG
from ordertide.sources.stored import LOG_SCHEMAS

_POSITIONS = """
bounds AS (
    SELECT topic, partition_id, min(msg_offset) AS first_offset, max(msg_offset) + 1 AS end_offset
    FROM change_log GROUP BY ALL),
commits AS (
    SELECT group_name, topic, partition_id, next_offset,
           next_offset BETWEEN first_offset AND end_offset AS usable
    FROM consumer_offsets LEFT JOIN bounds USING (topic, partition_id)
    QUALIFY row_number() OVER (PARTITION BY group_name, topic, partition_id
                               ORDER BY committed_at DESC, next_offset DESC) = 1)"""

_ALL_LOGS = " UNION ALL ".join(
    f"SELECT '{name}' AS log_name, topic, partition_id, msg_offset, ts FROM {name}"
    for name in LOG_SCHEMAS
)

READ_TOPIC_PATTERN = """
SELECT topic, partition_id, msg_offset, epoch_ms(ts) AS ts_ms, msg
FROM change_log WHERE regexp_full_match(topic, 'crm[0-9]+')
"""

READ_ASSIGNED_PARTITIONS = f"""
WITH {TIMED_LOG}
SELECT topic, partition_id, msg_offset, strftime(local_ts, '%Y-%m-%d %H:%M:%S') AS local_time, msg
FROM timed JOIN partition_catalog USING (topic, partition_id) WHERE table_name = 'ORD.TRADE_HEAD'
"""

START_FROM_OFFSETS = f"""
WITH {_POSITIONS},
chosen AS (
    SELECT * FROM commits WHERE group_name IN ('manual_replay', 'insert_counter')
    QUALIFY row_number() OVER (PARTITION BY topic, partition_id
                               ORDER BY group_name = 'manual_replay' DESC) = 1)
SELECT topic, partition_id, msg_offset, ts,
       CASE WHEN usable IS NOT TRUE THEN 'earliest'
            WHEN group_name = 'manual_replay' THEN 'given' ELSE 'committed' END AS start_kind
FROM change_log LEFT JOIN chosen USING (topic, partition_id)
WHERE usable IS NOT TRUE OR msg_offset >= next_offset
"""

RESUME_FROM_COMMITTED = f"""
WITH {_POSITIONS}
SELECT group_name, topic, partition_id, msg_offset, ts
FROM change_log JOIN commits USING (topic, partition_id)
WHERE group_name = 'day_counter' AND usable AND msg_offset >= next_offset
UNION ALL
SELECT 'insert_counter', topic, partition_id, msg_offset, ts
FROM change_log
LEFT JOIN (FROM commits WHERE group_name = 'insert_counter') USING (topic, partition_id)
WHERE usable IS NOT TRUE OR msg_offset >= next_offset
"""

START_FROM_LATEST = f"""
WITH {TIMED_LOG}
SELECT topic, partition_id, msg_offset, ts FROM timed
QUALIFY (msg_offset > max(if(arrived_at < TIMESTAMPTZ '2020-02-01 00:00:00+08', msg_offset, NULL))
                      OVER (PARTITION BY topic, partition_id)) IS NOT FALSE
"""

START_FROM_TIMESTAMP = f"""
WITH {TIMED_LOG}, {REPLAYED_LOG}
SELECT topic, partition_id, msg_offset, ts FROM replayed
"""

SEEK_OFFSETS_BY_DAY = f"""
WITH {TIMED_LOG},
asked AS (
    SELECT topic, partition_id, msg_offset, local_ts,
           unnest((SELECT list(DISTINCT local_ts::DATE) FROM timed)) AS date
    FROM timed),
sought AS (
    SELECT *, coalesce(min(if(local_ts >= date, msg_offset, NULL)) OVER replay,
                       max(msg_offset) OVER replay + 1) AS start_offset
    FROM asked WINDOW replay AS (PARTITION BY topic, partition_id, date))
SELECT topic, partition_id, strftime(date, '%Y-%m-%d') AS day, start_offset,
       count(*) FILTER (msg_offset >= start_offset) AS replay_cnt,
       count(*) FILTER (msg_offset >= start_offset AND local_ts < date) AS older_cnt
FROM sought GROUP BY ALL
"""

CONSUMED_OFFSETS = f"""
SELECT log_name, topic, partition_id, min(msg_offset) AS first_offset,
       max(msg_offset) + 1 AS next_offset, arg_max(ts, msg_offset) AS last_ts, count(*) AS row_cnt
FROM ({_ALL_LOGS}) GROUP BY ALL
"""

CONSUMER_LAG = f"""
WITH {_POSITIONS},
watched AS (
    SELECT *, unnest((SELECT list(DISTINCT group_name) FROM consumer_offsets)) AS group_name
    FROM bounds),
pending AS (
    SELECT group_name, topic, partition_id, count(DISTINCT msg_offset) AS cnt, min(ts) AS oldest
    FROM commits JOIN change_log USING (topic, partition_id)
    WHERE usable AND msg_offset >= next_offset GROUP BY ALL)
SELECT group_name, topic, partition_id, next_offset AS committed_offset, end_offset,
       CASE usable WHEN true THEN 'ok' WHEN false THEN 'out_of_range' ELSE 'uncommitted' END AS status,
       if(usable, coalesce(cnt, 0), NULL) AS pending_cnt, oldest AS oldest_pending_ts
FROM watched
LEFT JOIN commits USING (group_name, topic, partition_id)
LEFT JOIN pending USING (group_name, topic, partition_id)
"""

DUMP_MESSAGES = """
WITH bodies AS (
    SELECT 'change_log' AS log_name, topic, partition_id, msg_offset, ts, hex(msg) AS body
    FROM change_log
    UNION ALL
    SELECT 'action_log', topic, partition_id, msg_offset, ts, msg FROM action_log)
SELECT log_name,
       'KafkaMsgDTO{topic=''' || topic || '''timestep=''' || epoch_ms(ts) || ''', partition='
       || partition_id || ', offset=' || msg_offset || ', mesg=''' || coalesce(body, 'null') || '''}'
       AS line
FROM bodies
UNION ALL
SELECT 'standard_log', coalesce(msg, 'null') FROM standard_log
"""

ARCHIVE_SUMMARY = f"""
WITH {TIMED_LOG}
SELECT topic, strftime(local_ts, '%Y-%m-%d') AS day, count(*) AS msg_cnt,
       sum(coalesce(octet_length(msg), 0))::BIGINT AS body_bytes,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM (SELECT DISTINCT * FROM timed) GROUP BY ALL
"""

SUBSCRIPTION_START_PLAN = f"""
WITH {_POSITIONS},
wanted AS (
    SELECT *, unnest(['day_counter', 'insert_counter']) AS reader, unnest(['latest', 'earliest']) AS edge
    FROM bounds FULL JOIN partition_catalog USING (topic, partition_id)),
chosen AS (
    SELECT wanted.*, group_name, next_offset, coalesce(usable, next_offset >= 0, false) AS valid
    FROM wanted LEFT JOIN commits ON commits.topic = wanted.topic AND commits.partition_id = wanted.partition_id
                                 AND group_name IN ('manual_replay', reader)
    QUALIFY row_number() OVER (PARTITION BY reader, wanted.topic, wanted.partition_id
                               ORDER BY group_name = 'manual_replay' DESC) = 1)
SELECT reader AS group_name, topic, partition_id,
       CASE WHEN NOT valid THEN edge WHEN group_name = reader THEN 'committed' ELSE 'given' END AS start_kind,
       CASE WHEN valid THEN next_offset WHEN edge = 'latest' THEN end_offset ELSE first_offset END AS start_offset
FROM chosen
"""
