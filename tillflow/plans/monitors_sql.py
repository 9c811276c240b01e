"""DuckDB reference queries for the ``monitors`` plans."""

from tillflow.plans.datasets_sql import (
    ACTIONS,
    CLICKS,
    DETAILS,
    ORDERS,
    PAGES,
    sum_integers_sql,
    top_n_sql,
    parse_timestamp_sql,
    total,
    window,
)
from tillflow.plans.orders_sql import SOLD_LINES

PROVISIONAL_WINDOWS = f"""
SELECT mid, {window("t", 5)}, count(*) AS pv_ct, {sum_integers_sql("during_time")} AS dur_sum FROM ({PAGES}) GROUP BY ALL
"""

DAILY_ACTIONS = f"""
SELECT CAST(t AS DATE) AS dt, sku_id, kind, count(*) AS action_ct, min(t) AS first_time, max(t) AS last_time
FROM ({ACTIONS}) WHERE t IS NOT NULL AND sku_id IS NOT NULL GROUP BY ALL
"""

RUNNING_GMV = f"""
SELECT stt, order_amount,
       CAST(sum(order_amount) OVER (PARTITION BY dt ORDER BY stt) AS DECIMAL(28, 2)) AS running_amount
FROM (
    SELECT dt, date_trunc('minute', t) AS stt, {total("split_total_amount")} AS order_amount
    FROM ({SOLD_LINES}) GROUP BY ALL
)
"""

_HOURLY_CLICKS = f"""
SELECT stt, stt + INTERVAL 1 HOUR AS edt, sku_id, count(*) AS click_ct
FROM (SELECT sku_id, time_bucket(INTERVAL 10 MINUTE, t) - to_minutes(unnest(range(0, 60, 10))) AS stt FROM ({CLICKS}))
GROUP BY ALL
"""

TRENDING_SKUS = top_n_sql(_HOURLY_CLICKS, "click_ct DESC, sku_id", 10, group="stt, edt")

FEED_DELAYS = f"""
SELECT feed, date_trunc('hour', received_at) AS hour, count(*) AS row_ct, count(*) - count(t) AS untimed_ct,
       count(*) FILTER (delay > 2000) AS over_2s_ct, count(*) FILTER (delay > 14000) AS over_14s_ct,
       min(delay) AS min_delay_ms, max(delay) AS max_delay_ms
FROM (
    SELECT *, epoch_ms(date_trunc('millisecond', received_at)) - epoch_ms(t) AS delay
    FROM (
        SELECT 'page_log' AS feed, page_log.received_at, t FROM page_log LEFT JOIN ({PAGES}) USING (seq)
        UNION ALL SELECT 'order_info', received_at, t FROM ({ORDERS})
        UNION ALL SELECT 'order_detail', received_at, t FROM ({DETAILS})
        UNION ALL SELECT 'payment_info', received_at, {parse_timestamp_sql("create_time")} FROM payment_info
        UNION ALL SELECT 'sku_actions', received_at, t FROM ({ACTIONS})
    )
)
GROUP BY ALL
"""
