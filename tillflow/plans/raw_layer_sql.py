"""DuckDB SQL for the results of ``raw_layer``."""

from tillflow.plans.changes_sql import (
    CHANGE_QUARANTINE,
    CHANGES,
    ROUTED_CHANGES,
    UNROUTED_CHANGES,
)
from tillflow.plans.dimensions_sql import UPSERT_DIMENSIONS
from tillflow.plans.logs_sql import SPLIT_APP_LOGS

RAW_TOPICS_TO_DETAIL = f"""
SELECT feed, CAST(received_at AS DATE) AS dt, outcome, sink_table,
       count(*) AS record_ct, min(seq) AS first_seq, max(seq) AS last_seq
FROM (
    SELECT 'log' AS feed, seq, received_at, log_kind AS outcome, CAST(NULL AS VARCHAR) AS sink_table
    FROM ({SPLIT_APP_LOGS}) JOIN app_log USING (seq)
    UNION ALL
    SELECT 'db', seq, raw.received_at,
           CASE WHEN bad.reason IS NOT NULL THEN 'malformed' WHEN own.table_name IS NULL THEN 'other_database'
                WHEN raw.op = 'd' THEN 'delete'
                ELSE coalesce(lost.reason, if(sink_type = 'kafka', 'fact', 'dimension')) END,
           sink_table
    FROM db_changes raw LEFT JOIN ({CHANGE_QUARANTINE}) bad USING (seq) LEFT JOIN ({CHANGES}) own USING (seq)
    LEFT JOIN ({UNROUTED_CHANGES}) lost USING (seq) LEFT JOIN ({ROUTED_CHANGES}) sent USING (seq)
)
GROUP BY ALL
"""

# Union the snapshot rows into the change feed as inserts with negative sequence numbers.
BOOTSTRAP_DIMENSIONS = f"""
WITH snapshot(source, image) AS (
    SELECT 'user_info', to_json(u) FROM user_info u
    UNION ALL SELECT 'sku_info', to_json(s) FROM (SELECT * REPLACE (CAST(price AS DOUBLE) AS price) FROM sku_info) s
    UNION ALL SELECT 'spu_info', to_json(s) FROM spu_info s
    UNION ALL SELECT 'base_trademark', to_json({{id: id, tm_name: title}}) FROM base_lookup WHERE kind = 'trademark'
    UNION ALL SELECT 'base_category3', to_json({{id: id, name: title}}) FROM base_lookup WHERE kind = 'category3'
    UNION ALL SELECT 'base_province', to_json(p)
    FROM (SELECT id, title AS name, area_code, iso_code, iso_3166_2 FROM base_lookup WHERE kind = 'province') p
),
db_changes AS MATERIALIZED (
    SELECT * FROM main.db_changes UNION ALL BY NAME
    SELECT -row_number() OVER () AS seq, 's.shop.' || source AS topic, 'r' AS op, CAST(image AS VARCHAR) AS after_json
    FROM snapshot
)
SELECT * REPLACE (if(row_seq < 0, NULL, row_seq) AS row_seq) FROM ({UPSERT_DIMENSIONS})
"""
