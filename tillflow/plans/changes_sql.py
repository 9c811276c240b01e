"""DuckDB reference queries for ``changes``."""

from tillflow.plans.datasets_sql import (
    integer_of,
    money_of,
    parse_json_object_sql,
    total,
)

_VALIDATED_CHANGES = f"""
SELECT *, CASE WHEN len(string_split(topic, '.')) < 3 THEN 'bad_topic'
               WHEN op NOT IN ('c', 'r', 'u', 'd') THEN 'bad_op'
               WHEN before_json IS NOT NULL AND {parse_json_object_sql("before_json")} IS NULL
                 OR after_json IS NOT NULL AND {parse_json_object_sql("after_json")} IS NULL THEN 'bad_json'
               WHEN if(op = 'd', before_json, after_json) IS NULL THEN 'no_image' END AS reason
FROM db_changes
"""

CHANGES = f"""
SELECT seq, received_at, split_part(topic, '.', 2) AS database_name, split_part(topic, '.', 3) AS table_name,
       CASE op WHEN 'u' THEN 'update' WHEN 'd' THEN 'delete' ELSE 'insert' END AS change_type,
       coalesce(before_json, '{{}}') AS before_json, coalesce(after_json, '{{}}') AS after_json,
       TRY_CAST(before_json AS JSON) AS old_image, TRY_CAST(if(op = 'd', before_json, after_json) AS JSON) AS image,
       {integer_of("image->>'$.id'")} AS id
FROM ({_VALIDATED_CHANGES}) WHERE reason IS NULL AND database_name = 'shop'
"""


def _build_rule_match_sql(join_condition: str) -> str:
    return f"""
SELECT c.*, r.seq AS rule_seq, sink_type, sink_table,
       list_sort([name for name in json_keys(image)
                  if list_contains(string_split(sink_columns, ','), name) AND (image->>name) IS NOT NULL]) AS kept,
       CASE WHEN r.op IS NULL OR r.op = 'd' THEN 'no_rule'
            WHEN sink_type IN ('kafka', 'hbase') AND sink_table IS NOT NULL AND sink_columns IS NOT NULL THEN NULL
            ELSE 'bad_sink' END AS reason
FROM ({CHANGES}) c
LEFT JOIN route_rules r ON source_table = table_name AND operate_type = change_type AND {join_condition}
WHERE change_type <> 'delete'
QUALIFY row_number() OVER (PARTITION BY c.seq ORDER BY r.seq DESC) = 1
"""


def plain(value: str, fallback: str) -> str:
    """Build SQL that strips trailing fractional zeros from a JSON double ``value``; other types yield ``fallback``."""
    return rf"if(json_type({value}) = 'DOUBLE', regexp_replace(CAST({value} AS VARCHAR), '\.?0+$', ''), {fallback})"


ROUTED_CHANGES = f"SELECT * FROM ({_build_rule_match_sql('TRUE')}) WHERE reason IS NULL"

CAPTURE_CHANGES = f"SELECT seq, database_name, table_name, change_type, before_json, after_json FROM ({CHANGES})"

SNAPSHOT_THEN_CHANGES = f"""
SELECT 'snapshot' AS phase, CAST(0 AS BIGINT) AS seq, 'insert' AS change_type, id, sku_name, price FROM sku_info
UNION ALL
SELECT 'change', seq, change_type, id, image->>'$.sku_name', {money_of("image->>'$.price'")}
FROM ({CHANGES}) WHERE table_name = 'sku_info' AND id IS NOT NULL
"""

_JSON_MEMBER_EXPR = f"""to_json(name) || ':' || {plain("(image->name)", "CAST((image->name) AS VARCHAR)")}"""

ROUTE_DB_CHANGES = f"""
SELECT seq, table_name, change_type, sink_type, sink_table, coalesce(array_to_string(kept, ','), '') AS kept_columns,
       concat('{{', array_to_string([{_JSON_MEMBER_EXPR} for name in kept], ','), '}}') AS payload
FROM ({ROUTED_CHANGES})
"""

UNROUTED_CHANGES = f"SELECT seq, table_name, change_type, reason FROM ({_build_rule_match_sql('TRUE')}) WHERE reason IS NOT NULL"

ROUTE_WITH_CHANGING_RULES = f"""
SELECT seq, rule_seq, sink_type, sink_table, coalesce(array_to_string(kept, ','), '') AS kept_columns
FROM ({_build_rule_match_sql("r.received_at <= c.received_at")}) WHERE reason IS NULL
"""

CHANGE_QUARANTINE = f"SELECT seq, reason, topic, op, before_json, after_json FROM ({_VALIDATED_CHANGES}) WHERE reason IS NOT NULL"

CHANGE_FEED_GAPS = f"""
SELECT seq, table_name, id AS row_id, lag(seq) OVER of_row AS prev_seq,
       CASE WHEN change_type = lag(change_type) OVER of_row AND before_json = lag(before_json) OVER of_row
                 AND after_json = lag(after_json) OVER of_row THEN 'resent'
            WHEN change_type <> 'insert' AND before_json <> lag(after_json) OVER of_row THEN 'gap' END AS problem
FROM ({CHANGES}) WHERE id IS NOT NULL
WINDOW of_row AS (PARTITION BY table_name, id ORDER BY seq)
QUALIFY problem IS NOT NULL
"""

ORDER_STATUS_TRANSITIONS = f"""
WITH moves AS (
    SELECT seq, id, CAST(received_at AS DATE) AS dt, old_image->>'$.order_status' AS from_status,
           image->>'$.order_status' AS to_status, {money_of("image->>'$.total_amount'")} AS amount
    FROM ({CHANGES}) WHERE table_name = 'order_info' AND change_type = 'update' AND id IS NOT NULL
)
SELECT dt, from_status, to_status, count(*) AS change_ct, count(DISTINCT id) AS order_ct,
       {total("if(is_last, amount, 0)")} AS order_amount
FROM (SELECT *, seq = max(seq) OVER (PARTITION BY dt, from_status, to_status, id) AS is_last FROM moves)
WHERE from_status IS DISTINCT FROM to_status GROUP BY ALL
"""
