"""DuckDB SQL for the results of ``summaries``."""

from pyspark.sql.types import StructField, StructType

from tillflow import schemas
from tillflow.plans.changes_sql import ROUTED_CHANGES
from tillflow.plans.datasets_sql import (
    ACTIONS,
    CLASSIFIED_PAGES,
    CLICKS,
    PAGES,
    sum_integers_sql,
    integer_of,
    money_of,
    parse_timestamp_sql,
    total,
    window,
    tokenize_sql,
)
from tillflow.plans.dimensions_sql import UPSERT_DIMENSIONS
from tillflow.plans.logs_sql import PARSED_PAGES
from tillflow.plans.orders_sql import PAID_LINES, SOLD_LINES

VISITOR_STATS = f"""
SELECT {window("t")}, vc, ch, ar, is_new, count(*) FILTER (is_visit) AS uv_ct, count(*) AS pv_ct,
       count(*) FILTER (is_entry) AS sv_ct, count(*) FILTER (outcome <> 'stayed') AS uj_ct,
       {sum_integers_sql("during_time")} AS dur_sum, min(ts) AS ts
FROM ({CLASSIFIED_PAGES}) GROUP BY ALL
"""

PRODUCT_EVENTS = f"""
SELECT * FROM (
    SELECT 'order' AS activity, sku_id, t AS event_time, order_id, sku_num, split_total_amount AS amount
    FROM ({SOLD_LINES})
    UNION ALL
    SELECT 'payment', sku_id, {parse_timestamp_sql("payment_create_time")}, order_id, NULL, split_total_amount FROM ({PAID_LINES})
    UNION ALL
    SELECT 'click', sku_id, t, NULL, NULL, NULL FROM ({CLICKS})
    UNION ALL
    SELECT 'display', {integer_of("shown.item", "[0-9]+")}, t, NULL, NULL, NULL
    FROM (SELECT t, unnest(displays) AS shown FROM ({PAGES})) WHERE shown.item_type = 'sku_id'
    UNION ALL
    SELECT if(kind = 'comment' AND appraise = '1201', 'good_comment', kind), sku_id, t, NULL, NULL, NULL
    FROM ({ACTIONS}) WHERE kind IN ('favor', 'cart', 'comment')
    UNION ALL
    SELECT kind, sku_id, t, order_id, NULL, refund_amount FROM ({ACTIONS}) WHERE kind = 'refund'
)
WHERE sku_id IS NOT NULL AND event_time IS NOT NULL
"""

SKU_CATALOG = """
SELECT s.id AS sku_id, sku_name, price AS sku_price, spu_id, spu_name, tm_id, b.title AS tm_name,
       category3_id, c.title AS category3_name
FROM sku_info s JOIN spu_info spu ON spu.id = spu_id
JOIN base_lookup b ON b.kind = 'trademark' AND b.id = tm_id
JOIN base_lookup c ON c.kind = 'category3' AND c.id = category3_id
"""

PRODUCT_STATS = f"""
SELECT {window("event_time")}, skus.*,
       count(*) FILTER (activity = 'display') AS display_ct, count(*) FILTER (activity = 'click') AS click_ct,
       count(*) FILTER (activity = 'favor') AS favor_ct, count(*) FILTER (activity = 'cart') AS cart_ct,
       {sum_integers_sql("sku_num")} AS order_sku_num, {total("if(activity = 'order', amount, 0)")} AS order_amount,
       count(DISTINCT order_id) FILTER (activity = 'order') AS order_ct,
       {total("if(activity = 'payment', amount, 0)")} AS payment_amount,
       count(DISTINCT order_id) FILTER (activity = 'payment') AS paid_order_ct,
       count(DISTINCT order_id) FILTER (activity = 'refund') AS refund_order_ct,
       {total("if(activity = 'refund', amount, 0)")} AS refund_amount,
       count(*) FILTER (activity IN ('comment', 'good_comment')) AS comment_ct,
       count(*) FILTER (activity = 'good_comment') AS good_comment_ct, epoch_ms(min(event_time)) AS ts
FROM ({PRODUCT_EVENTS}) events JOIN ({SKU_CATALOG}) skus ON skus.sku_id = events.sku_id GROUP BY ALL
"""

PROVINCE_STATS = f"""
SELECT {window("t")}, province_id, province_name, province_area_code, province_iso_code, province_3166_2_code,
       {total("split_total_amount")} AS order_amount, count(DISTINCT order_id) AS order_count, epoch_ms(min(t)) AS ts
FROM ({SOLD_LINES}) GROUP BY ALL
"""

_SEARCHES = f"SELECT t, ts, item FROM ({PAGES}) WHERE last_page_id = 'search'"

KEYWORD_STATS = f"""
SELECT word AS keyword, count(*) AS ct, 'search' AS source, {window("t")}, min(ts) AS ts
FROM ({tokenize_sql(_SEARCHES, "item")}) GROUP BY ALL
"""


def _cast_field_sql(field: StructField, expression: str) -> str:
    return {schemas.LONG: integer_of, schemas.MONEY: money_of, schemas.STRING: str}[
        field.dataType
    ](expression)


def _facts(topic: str, schema: StructType) -> str:
    extract_template = "if(list_contains(kept, '{0}'), image->>'$.{0}', NULL)"
    fields = (field for field in schema if field.name not in ("received_at", "kind"))
    columns = ", ".join(
        f"{_cast_field_sql(field, extract_template.format(field.name))} AS {field.name}"
        for field in fields
    )
    return f"SELECT {columns}, received_at FROM routed WHERE sink_type = 'kafka' AND sink_table = '{topic}'"


def _apply_dimension_changes_sql(
    base_query: str, sink_table: str, schema: StructType, **column_mapping: str
) -> str:
    pivot_template = "any_value(cell) FILTER (column_name = '{}')"
    fields = [field for field in schema if field.name not in ("id", "kind")]
    changed_columns = ", ".join(
        f"{_cast_field_sql(field, pivot_template.format(column_mapping.get(field.name, field.name)))} AS {field.name}"
        for field in fields
    )
    merged_columns = ", ".join(
        f"coalesce(c.{field.name}, s.{field.name}) AS {field.name}" for field in fields
    )
    return f"""
    SELECT id, {merged_columns} FROM ({base_query}) s
    FULL JOIN (SELECT {integer_of("row_key")} AS id, {changed_columns} FROM cells WHERE sink_table = '{sink_table}' GROUP BY 1) c
    USING (id)
    """


def _build_lookup_sql(kind: str, name_field: str) -> str:
    base_query = f"SELECT * FROM main.base_lookup WHERE kind = '{kind}'"
    merged_query = _apply_dimension_changes_sql(
        base_query, f"dim_base_{kind}", schemas.BASE_LOOKUP, title=name_field
    )
    return f"SELECT '{kind}' AS kind, * FROM ({merged_query})"


# CTEs that shadow each typed table with a version derived from the two raw feeds. Can be prepended to any query above.
RAW_FEED_CTES = f"""
WITH routed AS MATERIALIZED ({ROUTED_CHANGES}),
cells AS MATERIALIZED ({UPSERT_DIMENSIONS}),
page_log AS MATERIALIZED ({PARSED_PAGES}),
order_info AS ({_facts("dwd_order_info", schemas.ORDER_INFO)}),
order_detail AS ({_facts("dwd_order_detail", schemas.ORDER_DETAIL)}),
payment_info AS ({_facts("dwd_payment_info", schemas.PAYMENT_INFO)}),
sku_actions AS (
    SELECT 'favor' AS kind, * FROM ({_facts("dwd_favor_info", schemas.SKU_ACTIONS)})
    UNION ALL SELECT 'cart', * FROM ({_facts("dwd_cart_info", schemas.SKU_ACTIONS)})
    UNION ALL SELECT 'refund', * FROM ({_facts("dwd_order_refund_info", schemas.SKU_ACTIONS)})
    UNION ALL SELECT 'comment', * FROM ({_facts("dwd_comment_info", schemas.SKU_ACTIONS)})
),
user_info AS ({_apply_dimension_changes_sql("SELECT * FROM main.user_info", "dim_user_info", schemas.USER_INFO)}),
sku_info AS ({_apply_dimension_changes_sql("SELECT * FROM main.sku_info", "dim_sku_info", schemas.SKU_INFO)}),
spu_info AS ({_apply_dimension_changes_sql("SELECT * FROM main.spu_info", "dim_spu_info", schemas.SPU_INFO)}),
base_lookup AS (
    {_build_lookup_sql("province", "name")} UNION ALL {_build_lookup_sql("trademark", "tm_name")} UNION ALL {_build_lookup_sql("category3", "name")}
    UNION ALL BY NAME SELECT * FROM main.base_lookup WHERE kind = 'word'
)
"""

_HEADLINE_MEASURES = f"""
SELECT 'product' AS summary, stt, edt, order_amount AS measure FROM ({PRODUCT_STATS})
UNION ALL SELECT 'province', stt, edt, order_amount FROM ({PROVINCE_STATS})
UNION ALL SELECT 'visitor', stt, edt, pv_ct FROM ({VISITOR_STATS})
UNION ALL SELECT 'keyword', stt, edt, ct FROM ({KEYWORD_STATS})
"""

RUN_WAREHOUSE = f"""
{RAW_FEED_CTES}
SELECT summary, CAST(stt AS DATE) AS dt, count(*) AS row_ct, {total("measure")} AS total
FROM ({_HEADLINE_MEASURES}) GROUP BY ALL
"""

SERVE_SUMMARIES = f"""
SELECT summary, stt, edt, count(*) AS row_ct, {total("measure")} AS total FROM ({_HEADLINE_MEASURES}) GROUP BY ALL
"""
