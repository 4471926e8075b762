"""DuckDB SQL queries for the relation index.

DuckDB reformats decimal JSON values and keeps the first occurrence of a duplicate key, so these
queries are only valid for logs that contain neither.
"""

from ordertide.plans.volume_sql import VISIBLE_PUTS

_MEMBERS = (
    "['TRADE_ID', 'PROVINCE_CODE', 'IS_OUTER_ORDER', 'OUTER_ORDER_ID', 'SYS_CODE']"
)
_LOG_ORDER = "ts, topic, partition_id, msg_offset"

_LINKS = f"""
parsed AS (
    SELECT *, json_extract_string(if(json_valid(msg), msg, '{{}}'), {_MEMBERS}) AS members,
           list_count(members) = 5 AS valid,
           members[1] AS trade_id, members[2] AS province_code, members[3] AS is_outer_order,
           members[4] AS outer_order_id, members[5] AS sys_code
    FROM relation_log),
links AS (SELECT *, rank() OVER (ORDER BY {_LOG_ORDER}) AS place FROM parsed WHERE valid),
current_links AS (
    SELECT *, right(sha1(trade_id), 3) || sys_code || sha1(trade_id) AS row_key FROM links
    QUALIFY row_number() OVER (PARTITION BY trade_id, sys_code ORDER BY place DESC) = 1)"""

ORDER_RELATION_INDEX = f"""
WITH {_LINKS}
SELECT row_key, trade_id, province_code, is_outer_order, outer_order_id, sys_code FROM current_links
"""

RELATION_WRITE_BATCHES = f"""
WITH {_LINKS}
SELECT time_bucket(INTERVAL 30 SECOND, arrived_at) + INTERVAL 30 SECOND AS batch_end,
       count(*) FILTER (valid) AS put_cnt,
       count(DISTINCT (trade_id, sys_code)) FILTER (valid) AS key_cnt,
       count(*) FILTER (NOT valid) AS rejected_cnt
FROM parsed GROUP BY 1
"""

MERGED_RELATION_STORE = f"""
WITH {_LINKS}, {VISIBLE_PUTS},
writes AS (
    SELECT row_key, 'F1' AS col_family, unnest({_MEMBERS}) AS qualifier, unnest(members) AS written
    FROM current_links)
SELECT row_key, col_family, qualifier, coalesce(written, held.cell_value) AS cell_value,
       CASE WHEN held.cell_value IS NULL THEN 'inserted' WHEN written IS NULL THEN 'kept'
            WHEN written = held.cell_value THEN 'unchanged' ELSE 'updated' END AS outcome
FROM writes
FULL JOIN (FROM visible WHERE store_name = 'order_relation') held USING (row_key, col_family, qualifier)
"""

RELATION_STORE_FAULTS = f"""
WITH {VISIBLE_PUTS},
held AS (FROM visible WHERE store_name = 'order_relation'),
needs AS (
    SELECT row_key, 'F1' AS col_family, unnest({_MEMBERS}) AS qualifier
    FROM (SELECT DISTINCT row_key FROM held)),
found AS (FROM needs LEFT JOIN held USING (row_key, col_family, qualifier))
SELECT row_key, qualifier, if(cell_value IS NULL, 'missing', 'null_text') AS fault
FROM found WHERE cell_value IS NULL OR cell_value = 'null'
UNION ALL
SELECT row_key, 'TRADE_ID', 'wrong_key' FROM found trade JOIN found sys USING (row_key)
WHERE trade.qualifier = 'TRADE_ID' AND sys.qualifier = 'SYS_CODE'
  AND row_key != right(sha1(trade.cell_value), 3) || sys.cell_value || sha1(trade.cell_value)
"""

RELATION_LINK_HISTORY = f"""
WITH {_LINKS},
starts AS (
    FROM links
    QUALIFY members IS DISTINCT FROM lag(members) OVER (PARTITION BY trade_id, sys_code ORDER BY place))
SELECT trade_id, sys_code, (row_number() OVER link)::INT AS version_no, province_code,
       is_outer_order, outer_order_id, ts AS valid_from, lead(ts) OVER link AS valid_to
FROM starts WINDOW link AS (PARTITION BY trade_id, sys_code ORDER BY place)
"""

OUTER_ORDER_INDEX = f"""
WITH {_LINKS}
SELECT outer_order_id, trade_id, list(sys_code ORDER BY sys_code) AS sys_codes,
       row_number() OVER (PARTITION BY outer_order_id ORDER BY trade_id) AS trade_no,
       count(*) OVER (PARTITION BY outer_order_id) AS trade_cnt
FROM current_links WHERE is_outer_order = '1' AND outer_order_id != ''
GROUP BY outer_order_id, trade_id
"""
