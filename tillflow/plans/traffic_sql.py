"""DuckDB SQL for the results of ``traffic``."""

from tillflow.plans.datasets_sql import CLASSIFIED_PAGES, PAGES, window, tokenize_sql

UNIQUE_VISITS = f"SELECT mid, dt, seq, ts, uid, vc, ch, ar, is_new, page_id FROM ({CLASSIFIED_PAGES}) WHERE is_visit"

BOUNCES = f"""
SELECT seq, mid, ts, vc, ch, ar, is_new, page_id, outcome AS reason FROM ({CLASSIFIED_PAGES}) WHERE outcome <> 'stayed'
"""

DROP_RESENT_PAGES = f"""
SELECT min(seq) AS seq, mid, ts, page_id, last_page_id, item FROM ({PAGES})
GROUP BY mid, uid, vc, ch, ar, is_new, page_id, last_page_id, item, item_type, during_time, displays, ts
"""

DAILY_FIRST_VISITS = f"""
SELECT mid, dt, seq, ts, vc, ch, ar, is_new, page_id, count(*) OVER (PARTITION BY mid, dt) AS entry_ct
FROM ({CLASSIFIED_PAGES}) WHERE is_entry QUALIFY is_visit
"""

BOUNCE_REASONS = f"SELECT seq, mid, ts, page_id, gap_ms, outcome FROM ({CLASSIFIED_PAGES}) WHERE is_entry"

LATE_PAGE_AUDIT = f"""
SELECT seq, mid, ts, clock - ts AS behind_ms, epoch_ms(edt) <= clock - 14000 AS late_at_14s
FROM (
    SELECT *, {window("t")}, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS clock
    FROM ({PAGES})
)
WHERE epoch_ms(edt) <= clock - 2000
"""

SEARCH_WORDS = f"""
SELECT seq, word, count(*) AS ct, ts
FROM ({tokenize_sql("SELECT seq, ts, item FROM page_log WHERE last_page_id = 'search'", "item")}) GROUP BY ALL
"""
