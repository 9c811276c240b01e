"""DuckDB reference queries for the exact (non-approximate) results of ``audience``."""

from tillflow.plans.datasets_sql import (
    PAGES,
    sum_integers_sql,
    integer_of,
    tokenize_sql,
)

_SESSIONIZED_PAGES = f"""
SELECT *, count(*) FILTER (is_entry) OVER (PARTITION BY mid ORDER BY ts, seq) AS session_no FROM ({PAGES})
"""

VISIT_SESSIONS = f"""
SELECT first(seq ORDER BY ts, seq) AS first_seq, mid, min(ts) AS start_ts, max(ts) AS end_ts,
       first(page_id ORDER BY ts, seq) AS entry_page, last(page_id ORDER BY ts, seq) AS exit_page, count(*) AS pv_ct,
       {sum_integers_sql("during_time")} AS dur_sum, count(*) FILTER (page_id = 'payment') > 0 AS reached_payment
FROM ({_SESSIONIZED_PAGES}) GROUP BY mid, session_no
"""

PAGE_FLOW = f"""
SELECT dt, last_page_id, page_id, count(*) AS pv_ct, count(DISTINCT mid) AS device_ct,
       count(*) / sum(count(*)) OVER (PARTITION BY dt, last_page_id) AS move_share
FROM ({PAGES}) WHERE page_id IS NOT NULL GROUP BY dt, last_page_id, page_id
"""

DEVICE_RETENTION = f"""
SELECT cohort_dt, day_no, count(DISTINCT mid) AS device_ct,
       first(device_ct) OVER (PARTITION BY cohort_dt ORDER BY day_no) AS cohort_size,
       device_ct / cohort_size AS retention
FROM (
    SELECT mid, min(dt) OVER (PARTITION BY mid) AS cohort_dt, CAST(dt - cohort_dt AS INT) AS day_no
    FROM ({PAGES}) WHERE is_entry
)
GROUP BY cohort_dt, day_no
"""

_SEARCHES_WITH_OUTCOMES = f"""
SELECT seq, item, lead(page_id) OVER visit = 'good_detail' AS viewed,
       bool_or(page_id = 'payment') OVER (visit ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS paid
FROM ({_SESSIONIZED_PAGES}) WINDOW visit AS (PARTITION BY mid, session_no ORDER BY ts, seq) QUALIFY last_page_id = 'search'
"""

SEARCH_CONVERSION = f"""
SELECT word AS keyword, count(DISTINCT seq) AS search_ct, count(DISTINCT seq) FILTER (viewed) AS viewed_ct,
       count(DISTINCT seq) FILTER (paid) AS paid_ct
FROM ({tokenize_sql(_SEARCHES_WITH_OUTCOMES, "item")}) GROUP BY ALL
"""

DISPLAY_CLICK_THROUGH = f"""
WITH followed AS (
    SELECT page_id, displays,
           lead(if(page_id = 'good_detail' AND item_type = 'sku_id', {integer_of("item", "[0-9]+")}, NULL))
               OVER (PARTITION BY mid, session_no ORDER BY ts, seq) AS opened
    FROM ({_SESSIONIZED_PAGES})
)
SELECT page_id, pos, count(*) AS display_ct, count(*) FILTER (sku_id = opened) AS click_ct,
       click_ct / display_ct AS click_rate
FROM (
    SELECT page_id, CAST(i AS INT) AS pos, opened, {integer_of("displays[i].item", "[0-9]+")} AS sku_id
    FROM followed, unnest(range(1, len(displays) + 1)) AS p(i) WHERE displays[i].item_type = 'sku_id'
)
WHERE sku_id IS NOT NULL GROUP BY page_id, pos
"""
