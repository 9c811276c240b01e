"""DuckDB reference queries for the ``dimensions`` plans."""

from tillflow.plans.changes_sql import CHANGES, ROUTED_CHANGES, plain
from tillflow.plans.datasets_sql import integer_of, money_of

_SKU_COLUMNS = ["sku_name", "price", "spu_id", "tm_id", "category3_id"]

SKU_CHANGES = f"""
SELECT seq, received_at, change_type, id, image->>'$.sku_name' AS sku_name, {money_of("image->>'$.price'")} AS price,
       {integer_of("image->>'$.spu_id'")} AS spu_id, {integer_of("image->>'$.tm_id'")} AS tm_id,
       {integer_of("image->>'$.category3_id'")} AS category3_id
FROM ({CHANGES}) WHERE table_name = 'sku_info' AND id IS NOT NULL
"""

_SINK_PRIMARY_KEYS = """
SELECT sink_table, coalesce(nullif(sink_pk, ''), 'id') AS key_field
FROM (SELECT * FROM route_rules QUALIFY seq = max(seq) OVER (PARTITION BY source_table, operate_type))
WHERE op <> 'd' AND sink_type = 'hbase' AND list_contains(string_split(sink_columns, ','), key_field)
QUALIFY seq = min(seq) OVER (PARTITION BY sink_table)
"""

CELL_WRITES = f"""
SELECT sink_table, {plain("(image->key_field)", "image->>key_field")} AS row_key, name AS column_name,
       {plain("(image->name)", "image->>name")} AS cell, seq, received_at
FROM ({ROUTED_CHANGES}) JOIN ({_SINK_PRIMARY_KEYS}) USING (sink_table), unnest(kept) AS fields(name)
WHERE sink_type = 'hbase' AND list_contains(kept, key_field)
"""

UPSERT_DIMENSIONS = f"""
SELECT sink_table, row_key, column_name, cell, max(seq) OVER (PARTITION BY sink_table, row_key) AS row_seq
FROM ({CELL_WRITES}) QUALIFY seq = max(seq) OVER (PARTITION BY sink_table, row_key, column_name)
"""

_LATEST_VALUE_EXPRS = ", ".join(
    f"any_value({name} ORDER BY seq DESC NULLS LAST) AS {name}" for name in _SKU_COLUMNS
)

MERGE_SKU_DIMENSION = f"""
SELECT id, {_LATEST_VALUE_EXPRS}, max(seq) AS last_seq
FROM (SELECT * FROM sku_info UNION ALL BY NAME SELECT * FROM ({SKU_CHANGES}) WHERE change_type <> 'delete')
GROUP BY id
"""

LIVE_USER_TABLE = f"""
WITH newest AS (
    SELECT * FROM ({CHANGES}) WHERE table_name = 'user_info' AND id IS NOT NULL
    QUALIFY seq = max(seq) OVER (PARTITION BY id)
)
SELECT id, birthday, gender FROM user_info ANTI JOIN newest USING (id)
UNION ALL
SELECT id, image->>'$.birthday', image->>'$.gender' FROM newest WHERE change_type <> 'delete'
"""

SKU_HISTORY = f"""
WITH states AS (
    SELECT *, if(change_type = 'delete', 'deleted', CAST(json_array(sku_name, price, tm_id) AS VARCHAR)) AS state
    FROM (SELECT * FROM sku_info UNION ALL BY NAME SELECT * FROM ({SKU_CHANGES}))
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY id ORDER BY seq NULLS FIRST)
),
periods AS (SELECT *, lead(received_at) OVER (PARTITION BY id ORDER BY seq NULLS FIRST) AS valid_to FROM states)
SELECT id AS sku_id, CAST(row_number() OVER (PARTITION BY id ORDER BY seq NULLS FIRST) AS INT) AS version_no,
       sku_name, price, tm_id, received_at AS valid_from, valid_to
FROM periods WHERE state <> 'deleted'
"""

EXPORT_SKU_DIMENSION = "SELECT id, sku_name, price, spu_id, tm_id, category3_id FROM sku_info WHERE price > 0"
