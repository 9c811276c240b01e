"""DuckDB reference queries for the ``merchandising`` plans that have exact results."""

from tillflow.plans.datasets_sql import sum_integers_sql, top_n_sql, total, tokenize_sql
from tillflow.plans.orders_sql import SOLD_LINES
from tillflow.plans.summaries_sql import (
    KEYWORD_STATS,
    PRODUCT_EVENTS,
    PRODUCT_STATS,
    SKU_CATALOG,
)

PRODUCT_ACTIVITY = PRODUCT_EVENTS

PRODUCT_FUNNEL = f"""
SELECT *, click_ct / nullif(display_ct, 0) AS click_rate, cart_ct / nullif(click_ct, 0) AS cart_rate,
       order_ct / nullif(click_ct, 0) AS order_rate, paid_order_ct / nullif(order_ct, 0) AS pay_rate
FROM (
    SELECT CAST(stt AS DATE) AS dt, sku_id, {sum_integers_sql("display_ct")} AS display_ct, {sum_integers_sql("click_ct")} AS click_ct,
           {sum_integers_sql("cart_ct")} AS cart_ct, {sum_integers_sql("order_ct")} AS order_ct, {sum_integers_sql("paid_order_ct")} AS paid_order_ct
    FROM ({PRODUCT_STATS}) GROUP BY ALL
)
"""

_PRODUCT_NAME_STATS = (
    f"SELECT stt, spu_name, order_ct, cart_ct, click_ct FROM ({PRODUCT_STATS})"
)

_KEYWORD_HEAT = f"""
SELECT *, search_ct + order_ct + cart_ct + click_ct AS raw_ct,
       10 * search_ct + 3 * order_ct + 2 * cart_ct + click_ct AS ct
FROM (
    SELECT CAST(stt AS DATE) AS dt, word AS keyword, {sum_integers_sql("ct")} AS search_ct, {sum_integers_sql("order_ct")} AS order_ct,
           {sum_integers_sql("cart_ct")} AS cart_ct, {sum_integers_sql("click_ct")} AS click_ct
    FROM (
        SELECT stt, keyword AS word, ct FROM ({KEYWORD_STATS})
        UNION ALL BY NAME SELECT * FROM ({tokenize_sql(_PRODUCT_NAME_STATS, "spu_name")})
    )
    GROUP BY ALL
)
WHERE raw_ct > 0
"""

KEYWORD_HEAT_ALL_SOURCES = top_n_sql(_KEYWORD_HEAT, "raw_ct DESC, keyword", 20)

BRAND_AFTER_SALES = f"""
SELECT tm_id, tm_name, {total("if(activity = 'order', amount, 0)")} AS order_amount,
       {total("if(activity = 'refund', amount, 0)")} AS refund_amount,
       count(*) FILTER (activity LIKE '%comment') AS comment_ct,
       count(*) FILTER (activity = 'good_comment') AS good_comment_ct,
       CAST(refund_amount AS DOUBLE) / CAST(nullif(order_amount, 0) AS DOUBLE) AS refund_rate,
       good_comment_ct / nullif(comment_ct, 0) AS good_rate
FROM ({PRODUCT_EVENTS}) JOIN ({SKU_CATALOG}) USING (sku_id)
WHERE activity IN ('order', 'refund', 'comment', 'good_comment') GROUP BY tm_id, tm_name
"""

SALES_BY_DEMOGRAPHICS = f"""
SELECT category3_id, user_gender, if(days_old >= 0, user_age // 10 * 10, NULL) AS age_band,
       count(DISTINCT user_id) AS buyer_ct, count(DISTINCT order_id) AS order_ct,
       {sum_integers_sql("sku_num")} AS sku_num, {total("split_total_amount")} AS order_amount
FROM ({SOLD_LINES}) GROUP BY ALL
"""

BOUGHT_TOGETHER = """
WITH items AS (
    SELECT *, count(*) OVER (PARTITION BY sku_id) AS ct
    FROM (SELECT DISTINCT order_id, sku_id FROM order_detail WHERE order_id IS NOT NULL AND sku_id IS NOT NULL)
)
SELECT a.sku_id AS sku_a, b.sku_id AS sku_b, count(*) AS pair_ct, a.ct AS a_ct, b.ct AS b_ct,
       count(*) * (SELECT count(DISTINCT order_id) FROM items) / (a.ct * b.ct) AS lift
FROM items a JOIN items b ON a.order_id = b.order_id AND a.sku_id < b.sku_id
GROUP BY a.sku_id, b.sku_id, a.ct, b.ct HAVING count(*) >= 2
"""
