"""DuckDB SQL for the results of ``reports``. Where possible, queries read the facts rather than the summaries."""

from tillflow.plans.datasets_sql import (
    CLASSIFIED_PAGES,
    sum_integers_sql,
    top_n_sql,
    total,
)
from tillflow.plans.orders_sql import SOLD_LINES
from tillflow.plans.summaries_sql import KEYWORD_STATS, PRODUCT_STATS, VISITOR_STATS


def _aggregate_sales_sql(group_keys: str, extra_aggregates: str = "") -> str:
    return f"SELECT {group_keys}, {total('split_total_amount')} AS order_amount {extra_aggregates} FROM ({SOLD_LINES}) GROUP BY ALL"


def _rank_by_sales_sql(
    id_column: str, name_column: str, extra_aggregates: str = ""
) -> str:
    return top_n_sql(
        _aggregate_sales_sql(f"dt, {id_column}, {name_column}", extra_aggregates)
        + " HAVING order_amount > 0",
        f"order_amount DESC, {id_column}",
        10,
    )


def _divide_half_up_sql(dividend: str, divisor: str) -> str:
    return f"(sign({dividend}) * ((2 * abs({dividend}) + {divisor}) // nullif(2 * {divisor}, 0)))"


DAILY_GMV = _aggregate_sales_sql("dt")

GMV_BY_PROVINCE = _aggregate_sales_sql("dt, province_id, province_name")

TOP_BRANDS = _rank_by_sales_sql("tm_id", "tm_name")

TOP_CATEGORIES = _rank_by_sales_sql("category3_id", "category3_name")

TOP_PRODUCTS = _rank_by_sales_sql(
    "spu_id", "spu_name", ", count(DISTINCT (order_id, sku_id)) AS order_ct"
)

TOP_BRAND_NAMES = top_n_sql(
    f"""SELECT CAST(stt AS DATE) AS dt, tm_name, {total("order_amount")} AS order_amount
        FROM ({PRODUCT_STATS}) GROUP BY ALL""",
    "order_amount DESC, tm_name NULLS LAST",
    5,
)

TOP_KEYWORDS = top_n_sql(
    f"""SELECT CAST(stt AS DATE) AS dt, keyword, {sum_integers_sql("ct")} AS raw_ct, {sum_integers_sql("10 * ct")} AS ct
        FROM ({KEYWORD_STATS}) GROUP BY ALL""",
    "raw_ct DESC, keyword",
    20,
)

VISITOR_STATS_FOR_DAY = (
    f"SELECT * FROM ({VISITOR_STATS}) WHERE CAST(stt AS DATE) = DATE '2024-01-01'"
)

VISITORS_BY_NEWNESS = f"""
SELECT dt, is_new, count(*) FILTER (is_visit) AS uv_ct, count(*) AS pv_ct, count(*) FILTER (is_entry) AS sv_ct,
       count(*) FILTER (outcome <> 'stayed') AS uj_ct, {sum_integers_sql("during_time")} AS dur_sum
FROM ({CLASSIFIED_PAGES}) GROUP BY ALL
"""

VISITOR_SCORECARD = f"""
WITH sides AS (
    SELECT dt, is_new IS NOT DISTINCT FROM '1' AS fresh,
           sum(uv_ct) AS uv, sum(pv_ct) AS pv, sum(sv_ct) AS sv, sum(uj_ct) AS uj, sum(dur_sum) AS dur
    FROM ({VISITORS_BY_NEWNESS}) GROUP BY ALL
),
hundredths AS (
    SELECT dt, fresh, 'uv' AS metric, 100 * uv AS n FROM sides
    UNION ALL SELECT dt, fresh, 'pv', 100 * pv FROM sides
    UNION ALL SELECT dt, fresh, 'bounce_rate', if(uv > 0, {_divide_half_up_sql("10000 * uj", "sv")}, 0) FROM sides
    UNION ALL SELECT dt, fresh, 'pages_per_session', if(uv > 0, {_divide_half_up_sql("100 * pv", "sv")}, 0) FROM sides
    UNION ALL
    SELECT dt, fresh, 'seconds_per_session', if(uv > 0, 10 * {_divide_half_up_sql(_divide_half_up_sql("dur", "sv"), "100")}, 0) FROM sides
)
SELECT dt, metric, {total("if(fresh, CAST(n AS BIGINT) * 0.01, 0)")} AS new_value,
       {total("if(fresh, 0, CAST(n AS BIGINT) * 0.01)")} AS old_value
FROM hundredths GROUP BY ALL
"""

VISITORS_BY_HOUR = f"""
SELECT dt, CAST(hour(t) AS INT) AS hr, count(*) FILTER (is_visit) AS uv_ct,
       count(*) FILTER (is_visit AND is_new = '1') AS new_uv, count(*) AS pv_ct,
       count(*) FILTER (outcome <> 'stayed') AS uj_ct
FROM ({CLASSIFIED_PAGES}) GROUP BY ALL
"""

HOURLY_SERIES = f"""
WITH busy AS ({VISITORS_BY_HOUR})
SELECT dt, lpad(CAST(hours.hr AS VARCHAR), 2, '0') AS hr,
       coalesce(uv_ct, 0) AS uv_ct, coalesce(pv_ct, 0) AS pv_ct, coalesce(new_uv, 0) AS new_uv
FROM (SELECT dt, unnest(range(24)) AS hr FROM (SELECT DISTINCT dt FROM busy)) hours LEFT JOIN busy USING (dt, hr)
"""
