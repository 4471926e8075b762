"""DuckDB SQL queries for compaction, lookups and bulk loading."""

from ordertide.plans.volume_sql import VISIBLE_PUTS

_RANGE_ID = "len([split FOR split IN ['10|', '30|', '50|', '70|', '90|'] IF split <= row_key])::INT"

LATEST_CELLS = """
SELECT store_name, row_key, col_family, qualifier,
       last(cell_value ORDER BY written_at, put_id) AS cell_value,
       max(written_at) AS written_at, count(DISTINCT put_id) AS put_cnt
FROM cell_puts GROUP BY ALL
"""

LOOKUP_CELLS = f"""
WITH {VISIBLE_PUTS}
SELECT request_id, put_id IS NOT NULL AS found, cell_value
FROM cell_requests LEFT JOIN visible USING (store_name, row_key, col_family, qualifier)
"""

LOOKUP_CELLS_AS_OF = """
SELECT request_id, put_id, cell_value, written_at
FROM cell_requests r LEFT JOIN cell_puts p
  ON r.store_name = p.store_name AND r.row_key = p.row_key AND r.col_family = p.col_family
 AND r.qualifier = p.qualifier AND p.written_at <= coalesce(r.as_of, 'infinity')
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY written_at DESC, put_id DESC) = 1
"""

WIDE_STORE_ROWS = f"""
WITH {VISIBLE_PUTS}
SELECT store_name, row_key, col_family,
       map(list(qualifier ORDER BY qualifier), list(cell_value ORDER BY qualifier)) AS cells,
       max(written_at) AS updated_at
FROM visible GROUP BY ALL
"""

KEY_RANGES = f"""
WITH {VISIBLE_PUTS},
ranged AS (
    SELECT row_key, col_family, qualifier, cell_value, {_RANGE_ID} AS range_id
    FROM visible WHERE store_name = 'order_relation')
SELECT *, row_number() OVER (PARTITION BY range_id ORDER BY row_key, col_family, qualifier) AS range_pos
FROM ranged
"""

KEY_RANGE_BALANCE = f"""
SELECT {_RANGE_ID} AS range_id, count(DISTINCT row_key) AS key_cnt, count(DISTINCT put_id) AS put_cnt,
       put_cnt / sum(put_cnt) OVER () AS put_share
FROM cell_puts WHERE store_name = 'order_relation' GROUP BY 1
"""

TOKEN_DOCUMENTS = """
WITH split AS (
    SELECT line_id, if(regexp_full_match(line, ',+'), [],
                       list_distinct(string_split(rtrim(line, ','), ','))) AS tokens
    FROM token_lines WHERE line IS NOT NULL)
SELECT line_id, map(tokens, [token || '1581292800000' FOR token IN tokens]) AS doc FROM split
"""
