"""DuckDB SQL for the results of ``orders``."""

from tillflow.plans.changes_sql import CHANGES
from tillflow.plans.datasets_sql import (
    ACTIONS,
    CLICKS,
    DETAILS,
    ORDERS,
    PAGES,
    PAYMENTS,
    integer_of,
    money_of,
    parse_timestamp_sql,
    total,
)
from tillflow.plans.dimensions_sql import CELL_WRITES, SKU_CHANGES

_JOINED_LINES = f"""
SELECT d.id AS detail_id, order_id, sku_id, order_price, sku_num, sku_name, province_id, order_status, user_id,
       total_amount, activity_reduce_amount, coupon_reduce_amount, original_total_amount, feight_fee,
       CAST(NULL AS DECIMAL(18, 2)) AS split_feight_fee, split_activity_amount, split_coupon_amount,
       split_total_amount, expire_time, o.create_time, operate_time,
       left(o.create_time, 10) AS create_date, substr(o.create_time, 12, 2) AS create_hour,
       o.t, CAST(epoch(d.t) - epoch(o.t) AS INT) AS lag_seconds
FROM ({ORDERS}) o JOIN ({DETAILS}) d ON o.id = d.order_id AND abs(epoch(d.t) - epoch(o.t)) <= 5
"""

_USERS = f"""
SELECT *, date_diff('day', {parse_timestamp_sql("birthday || ' 00:00:00'")}, TIMESTAMP '2024-01-01') AS days_old FROM user_info
"""

_ENRICHED_LINES = f"""
SELECT l.*, p.title AS province_name, p.area_code AS province_area_code, p.iso_code AS province_iso_code,
       p.iso_3166_2 AS province_3166_2_code, CAST(trunc(days_old / 365) AS INT) AS user_age, u.gender AS user_gender,
       s.spu_id, s.tm_id, s.category3_id, spu_name, b.title AS tm_name, c.title AS category3_name, days_old,
       concat_ws(',', if(u.id IS NULL, 'user', NULL), if(p.id IS NULL, 'province', NULL),
                 if(s.id IS NULL, 'sku', NULL), if(spu.id IS NULL, 'spu', NULL),
                 if(b.id IS NULL, 'trademark', NULL), if(c.id IS NULL, 'category3', NULL)) AS missing
FROM ({_JOINED_LINES}) l
LEFT JOIN ({_USERS}) u ON u.id = l.user_id
LEFT JOIN base_lookup p ON p.kind = 'province' AND p.id = l.province_id
LEFT JOIN sku_info s ON s.id = l.sku_id
LEFT JOIN spu_info spu ON spu.id = s.spu_id
LEFT JOIN base_lookup b ON b.kind = 'trademark' AND b.id = s.tm_id
LEFT JOIN base_lookup c ON c.kind = 'category3' AND c.id = s.category3_id
"""

SOLD_LINES = f"SELECT * EXCLUDE (lag_seconds, missing), CAST(t AS DATE) AS dt FROM ({_ENRICHED_LINES}) WHERE missing = ''"

PAID_LINES = f"""
SELECT p.id AS payment_id, subject, payment_type, p.create_time AS payment_create_time, callback_time,
       w.* EXCLUDE (expire_time, operate_time, create_date, create_hour, t, days_old)
           REPLACE (p.user_id AS user_id, p.total_amount AS total_amount, CAST(p.t AS DATE) AS dt)
           RENAME (create_time AS order_create_time)
FROM ({PAYMENTS}) p JOIN ({SOLD_LINES}) w ON p.order_id = w.order_id AND epoch(p.t) - epoch(w.t) BETWEEN -5 AND 900
"""

ORDER_WIDE = f"SELECT * EXCLUDE (t, days_old, dt) FROM ({SOLD_LINES})"

PAYMENT_WIDE = f"SELECT * EXCLUDE (dt) FROM ({PAID_LINES})"

ORDER_OUTER_JOIN = f"""
SELECT CASE WHEN d.id IS NULL THEN 'order_only' WHEN o.id IS NULL THEN 'line_only' ELSE 'both' END AS side,
       coalesce(o.id, d.order_id) AS order_id, o.t AS order_time, user_id, d.id AS detail_id, d.t AS detail_time, sku_id
FROM ({ORDERS} WHERE t IS NOT NULL) o
FULL JOIN ({DETAILS} WHERE t IS NOT NULL) d ON o.id = d.order_id AND abs(epoch(d.t) - epoch(o.t)) <= 10
"""

UNPAID_ORDERS = f"""
SELECT DISTINCT o.id AS order_id, o.t AS order_time, o.user_id, o.province_id, o.total_amount
FROM ({ORDERS} WHERE t IS NOT NULL) o
ANTI JOIN ({PAYMENTS}) p ON p.order_id = o.id AND epoch(p.t) - epoch(o.t) BETWEEN -5 AND 900
"""

VIEW_CART_JOIN = f"""
SELECT c.seq AS click_seq, a.id AS cart_id, a.user_id, a.sku_id, epoch_ms(a.t) - c.ts AS lag_ms
FROM ({CLICKS}) c JOIN ({ACTIONS}) a ON a.kind = 'cart' AND a.user_id = c.uid AND a.sku_id = c.sku_id
WHERE abs(lag_ms) <= 5000
"""

PREPARE_ORDER_FACTS = f"""
SELECT fact, id, order_id,
       CASE WHEN t IS NULL THEN 'none' WHEN {parse_timestamp_sql("create_time")} IS NULL THEN 'received_at'
            ELSE 'create_time' END AS time_source,
       epoch_ms(date_trunc('millisecond', t)) AS create_ts,
       strftime(t, '%Y-%m-%d') AS create_date, strftime(t, '%H') AS create_hour
FROM (
    SELECT 'order' AS fact, id, id AS order_id, create_time, t FROM ({ORDERS})
    UNION ALL SELECT 'detail', id, order_id, create_time, t FROM ({DETAILS})
    UNION ALL SELECT 'payment', id, order_id, create_time, t FROM ({PAYMENTS})
)
"""

ORDER_LINES = f"""
SELECT detail_id, order_id, sku_id, sku_name, sku_num, order_price, split_total_amount,
       user_id, province_id, order_status, total_amount, create_time, lag_seconds
FROM ({_JOINED_LINES})
"""

ENRICH_LINES_KEEP_MISSING = f"""
SELECT detail_id, order_id, sku_id, user_id, province_id, user_gender, user_age, province_name,
       spu_id, tm_id, category3_id, spu_name, tm_name, category3_name, missing
FROM ({_ENRICHED_LINES})
"""


def _coalesce_columns_sql(
    primary_alias: str, fallback_alias: str, cast_sql, *columns: str
) -> str:
    fallbacks = {
        name: cast_sql(f"({fallback_alias}.image->>'$.{name}')") for name in columns
    }
    return ", ".join(
        f"coalesce({primary_alias}.{name}, {fallback}) AS {name}"
        for name, fallback in fallbacks.items()
    )


FILL_PARTIAL_ORDERS = f"""
WITH copies AS (
    SELECT * FROM ({CHANGES}) WHERE change_type <> 'delete' QUALIFY seq = max(seq) OVER (PARTITION BY table_name, id)
)
SELECT DISTINCT d.id AS detail_id, d.order_id,
       {_coalesce_columns_sql("o", "h", str, "order_status")}, {_coalesce_columns_sql("o", "h", integer_of, "user_id")},
       {_coalesce_columns_sql("o", "h", money_of, "total_amount", "activity_reduce_amount", "coupon_reduce_amount")},
       {_coalesce_columns_sql("o", "h", money_of, "original_total_amount", "feight_fee")}, {_coalesce_columns_sql("o", "h", str, "create_time")},
       strftime(coalesce(o.t, {parse_timestamp_sql("(h.image->>'$.create_time')")}), '%Y-%m-%d') AS create_date,
       {_coalesce_columns_sql("d", "l", integer_of, "sku_id")}, {_coalesce_columns_sql("d", "l", str, "sku_name")},
       {_coalesce_columns_sql("d", "l", money_of, "order_price")}, {_coalesce_columns_sql("d", "l", integer_of, "sku_num")},
       split_total_amount, split_activity_amount, split_coupon_amount
FROM order_detail d JOIN ({ORDERS}) o ON o.id = d.order_id
LEFT JOIN copies h ON h.table_name = 'order_info' AND h.id = o.id
LEFT JOIN copies l ON l.table_name = 'order_detail' AND l.id = d.id
"""

ORDER_LINES_PRICE_AS_OF = f"""
SELECT d.id AS detail_id, d.sku_id, order_price, coalesce(c.price, s.price) AS list_price, c.seq AS price_seq
FROM ({DETAILS} WHERE t IS NOT NULL) d
LEFT JOIN (SELECT * FROM ({SKU_CHANGES}) WHERE change_type <> 'delete' AND price IS NOT NULL) c
       ON c.id = d.sku_id AND c.received_at <= d.t
LEFT JOIN sku_info s ON s.id = d.sku_id
QUALIFY row_number() OVER (PARTITION BY d.id ORDER BY c.received_at DESC, c.seq DESC) = 1
"""

GMV_RECONCILIATION = f"""
SELECT CAST(d.received_at AS DATE) AS dt,
       CASE WHEN o.id IS NULL THEN 'no_order' WHEN o.t IS NULL OR d.t IS NULL THEN 'bad_time'
            WHEN abs(epoch(d.t) - epoch(o.t)) > 5 THEN 'out_of_range'
            WHEN detail_id IS NULL THEN 'no_dimension' ELSE 'counted' END AS outcome,
       count(*) AS line_ct, {total("split_total_amount")} AS line_amount, {total("reported")} AS reported_amount
FROM (SELECT DISTINCT * FROM ({DETAILS})) d
LEFT JOIN (SELECT DISTINCT * FROM ({ORDERS})) o ON o.id = d.order_id
LEFT JOIN (SELECT detail_id, sum(split_total_amount) AS reported FROM ({SOLD_LINES}) GROUP BY ALL) ON detail_id = d.id
GROUP BY ALL
"""

MISSING_DIMENSION_KEYS = f"""
SELECT lookup,
       CASE lookup WHEN 'user' THEN user_id WHEN 'province' THEN province_id WHEN 'sku' THEN sku_id
                   WHEN 'spu' THEN spu_id WHEN 'trademark' THEN tm_id ELSE category3_id END AS id,
       count(*) AS line_ct, {total("split_total_amount")} AS blocked_amount, min(t) AS first_needed
FROM ({_ENRICHED_LINES}), unnest(string_split(regexp_replace(missing, 'sku,.*', 'sku'), ',')) AS failed(lookup)
WHERE missing <> '' GROUP BY ALL
"""

PAYMENT_DELAYS = f"""
SELECT CAST(t AS DATE) AS dt, payment_type, count(*) AS payment_ct, {total("total_amount")} AS amount,
       count(*) FILTER (delay BETWEEN -5 AND 900) AS in_range_ct, count(*) FILTER (delay IS NULL) AS no_order_ct,
       median(delay) AS median_delay
FROM (
    SELECT DISTINCT p.*, floor(epoch(p.t)) - epoch(o.t) AS delay
    FROM ({PAYMENTS}) p LEFT JOIN ({ORDERS}) o ON o.id = p.order_id
)
GROUP BY ALL
"""

_ORDER_STATUS_CODES = {
    "paid": 1002,
    "cancelled": 1003,
    "finished": 1004,
    "refunding": 1005,
    "refunded": 1006,
}

ORDER_LIFECYCLE = f"""
SELECT id AS order_id, any_value({integer_of("image->>'$.user_id'")} ORDER BY seq DESC) AS user_id,
       any_value({money_of("image->>'$.total_amount'")} ORDER BY seq DESC) AS total_amount,
       any_value(status ORDER BY seq DESC) AS order_status,
       any_value({parse_timestamp_sql("(image->>'$.create_time')")} ORDER BY seq DESC) AS created_at,
       {", ".join(f"min(t) FILTER (status = '{code}') AS {name}_at" for name, code in _ORDER_STATUS_CODES.items())}
FROM (
    SELECT *, image->>'$.order_status' AS status, coalesce({parse_timestamp_sql("(image->>'$.operate_time')")}, received_at) AS t
    FROM ({CHANGES}) WHERE table_name = 'order_info' AND change_type <> 'delete' AND id IS NOT NULL
)
GROUP BY id
"""

ORDER_SETTLEMENT = f"""
SELECT order_id, total_amount, coalesce(payments, 0) AS payment_ct, coalesce(paid, 0) AS paid_amount,
       coalesce(refunded, 0) AS refund_amount, CAST(paid_amount - refund_amount AS DECIMAL(28, 2)) AS net_amount,
       CASE WHEN id IS NULL THEN 'no_order' WHEN total_amount IS NULL THEN 'no_total'
            WHEN paid_amount = total_amount THEN 'settled' WHEN payment_ct = 0 THEN 'unpaid'
            WHEN paid_amount < total_amount THEN 'underpaid' ELSE 'overpaid' END AS outcome
FROM (SELECT DISTINCT id, id AS order_id, total_amount FROM order_info)
FULL JOIN (SELECT order_id, count(*) AS payments, {total("total_amount")} AS paid
           FROM (SELECT DISTINCT * FROM payment_info) GROUP BY order_id) USING (order_id)
FULL JOIN (SELECT order_id, {total("refund_amount")} AS refunded
           FROM (SELECT DISTINCT * FROM sku_actions WHERE kind = 'refund') GROUP BY order_id) USING (order_id)
WHERE order_id IS NOT NULL
"""

CHANNEL_ATTRIBUTION = f"""
SELECT CAST(sold.t AS DATE) AS dt, touch.seq IS NOT NULL AS attributed, ch, vc, count(DISTINCT order_id) AS order_ct,
       count(DISTINCT user_id) AS buyer_ct, {total("split_total_amount")} AS order_amount
FROM ({SOLD_LINES}) sold
ASOF LEFT JOIN (SELECT * FROM ({PAGES}) QUALIFY seq = max(seq) OVER (PARTITION BY uid, ts)) touch
ON user_id = uid AND sold.t >= touch.t
GROUP BY 1, 2, 3, 4
"""

# Full change history of each dimension cell. Values from the stored tables are valid from -infinity.
_CELL_HISTORY = f"""
SELECT sink_table, {integer_of("row_key")} AS id, column_name, cell, seq, received_at FROM ({CELL_WRITES})
UNION ALL
SELECT sink_table, id, name, image->>name, -1, TIMESTAMP '-infinity'
FROM (
    SELECT 'dim_user_info' AS sink_table, id, to_json(u) AS image FROM user_info u
    UNION ALL SELECT 'dim_sku_info', id, to_json(s) FROM sku_info s
    UNION ALL SELECT 'dim_spu_info', id, to_json(s) FROM spu_info s
    UNION ALL SELECT 'dim_base_' || kind, id, to_json({{id: id, name: title, tm_name: title}}) FROM base_lookup
), unnest(json_keys(image)) AS fields(name)
"""


def _cell_as_of_sql(table: str, key: str, column: str) -> str:
    return f"""(SELECT arg_max(cell, seq) FROM history h WHERE sink_table = 'dim_{table}' AND h.id = m.{key}
                AND column_name = '{column}' AND h.received_at <= m.moment)"""


_SKU_PARENT_TABLES = {
    "spu_id": "spu_info",
    "tm_id": "base_trademark",
    "category3_id": "base_category3",
}
_REQUIRED_DIMENSION_TABLES = {
    "user_id": "user_info",
    "province_id": "base_province",
    **_SKU_PARENT_TABLES,
}

# Look up dimensions when an order line arrives, then retry whenever a dimension row is created or its SKU changes.
AWAIT_DIMENSIONS = f"""
WITH history AS MATERIALIZED ({_CELL_HISTORY}),
pairs AS MATERIALIZED (
    SELECT row_number() OVER () AS pair, d.id AS detail_id, order_id, split_total_amount, user_id, province_id, sku_id,
           greatest(o.received_at, d.received_at) AS arrived_at
    FROM ({ORDERS}) o JOIN ({DETAILS}) d ON o.id = d.order_id AND abs(epoch(d.t) - epoch(o.t)) <= 5
),
births AS (SELECT sink_table, id, min(received_at) AS born FROM history GROUP BY ALL),
moments AS (
    SELECT *, arrived_at AS moment FROM pairs
    UNION SELECT pairs.*, born FROM pairs JOIN births ON born > arrived_at
    WHERE sink_table <> 'dim_sku_info' AND (sink_table <> 'dim_user_info' OR id = user_id)
    UNION SELECT pairs.*, received_at FROM pairs
    JOIN history ON sink_table = 'dim_sku_info' AND column_name = 'id' AND id = sku_id AND received_at > arrived_at
),
linked AS MATERIALIZED (
    SELECT *, {", ".join(f"TRY_CAST({_cell_as_of_sql('sku_info', 'sku_id', key)} AS BIGINT) AS {key}" for key in _SKU_PARENT_TABLES)}
    FROM moments m
),
released AS MATERIALIZED (
    SELECT * FROM linked m
    WHERE {" AND ".join(f"{_cell_as_of_sql(table, key, 'id')} IS NOT NULL" for key, table in _REQUIRED_DIMENSION_TABLES.items())}
    QUALIFY moment = min(moment) OVER (PARTITION BY pair)
),
described AS (
    SELECT pair, moment, {_cell_as_of_sql("user_info", "user_id", "gender")} AS user_gender,
           {_cell_as_of_sql("user_info", "user_id", "birthday")} || ' 00:00:00' AS birthday,
           {_cell_as_of_sql("base_province", "province_id", "name")} AS province_name,
           {_cell_as_of_sql("spu_info", "spu_id", "spu_name")} AS spu_name,
           {_cell_as_of_sql("base_trademark", "tm_id", "tm_name")} AS tm_name,
           {_cell_as_of_sql("base_category3", "category3_id", "name")} AS category3_name
    FROM released m
)
SELECT detail_id, order_id, split_total_amount,
       CASE WHEN moment IS NULL THEN 'unmatched' WHEN moment = arrived_at THEN 'direct' ELSE 'held' END AS outcome,
       moment AS released_at, user_gender,
       CAST(trunc(date_diff('day', {parse_timestamp_sql("birthday")}, CAST(moment AS DATE)) / 365) AS INT) AS user_age,
       province_name, spu_name, tm_name, category3_name
FROM pairs LEFT JOIN described USING (pair)
"""
