"""DuckDB reference queries for the ``logs`` plans."""

from tillflow.plans.datasets_sql import integer_of, parse_json_object_sql

_VALIDATED_LOGS = f"""
SELECT *, doc->>'$.common.mid' AS mid, {integer_of("doc->>'$.ts'")} AS ts, doc->>'$.common.is_new' AS claimed_new,
       CASE WHEN (doc->>'$.start') IS NULL THEN 'page' ELSE 'start' END AS log_kind,
       CASE WHEN doc IS NULL THEN 'not_json' WHEN mid IS NULL THEN 'no_device' WHEN ts IS NULL THEN 'no_time'
            WHEN log_kind = 'page' AND json_type(doc, '$.page') IS DISTINCT FROM 'OBJECT' THEN 'no_page' END AS reason
FROM (SELECT *, {parse_json_object_sql("log_line")} AS doc FROM app_log)
"""

_REPAIRED_LOGS = f"""
SELECT *, CASE WHEN claimed_new = '1' AND row_number() OVER (PARTITION BY mid, claimed_new ORDER BY seq) > 1
               THEN '0' ELSE claimed_new END AS is_new
FROM ({_VALIDATED_LOGS}) WHERE reason IS NULL
"""

PARSED_PAGES = f"""
SELECT seq, received_at, mid, ts, is_new,
       doc->>'$.common.vc' AS vc, doc->>'$.common.ch' AS ch, doc->>'$.common.ar' AS ar,
       doc->>'$.page.page_id' AS page_id, doc->>'$.page.last_page_id' AS last_page_id,
       doc->>'$.page.item' AS item, doc->>'$.page.item_type' AS item_type,
       {integer_of("doc->>'$.page.during_time'")} AS during_time,
       from_json(doc->'$.displays', '[{{"item": "VARCHAR", "item_type": "VARCHAR"}}]') AS displays
FROM ({_REPAIRED_LOGS}) WHERE log_kind = 'page'
"""

ARCHIVE_RAW_LOGS = """
SELECT CAST(received_at AS DATE) AS dt, replace(replace(log_line, chr(13), ' '), chr(10), ' ') AS log_line FROM app_log
"""

SPLIT_APP_LOGS = f"""
WITH pages AS ({PARSED_PAGES})
SELECT seq, 'page' AS log_kind, 0 AS pos, mid, ts, is_new, page_id, item, item_type FROM pages
UNION ALL
SELECT seq, 'display', CAST(i AS INT), mid, ts, is_new, page_id, displays[i].item, displays[i].item_type
FROM pages, unnest(range(1, len(displays) + 1)) AS p(i)
UNION ALL
SELECT seq, 'start', 0, mid, ts, is_new, NULL, NULL, NULL FROM ({_REPAIRED_LOGS}) WHERE log_kind = 'start'
UNION ALL
SELECT seq, 'dirty', 0, NULL, NULL, NULL, NULL, NULL, NULL FROM ({_VALIDATED_LOGS}) WHERE reason IS NOT NULL
"""

LOG_QUARANTINE = (
    f"SELECT seq, reason, log_line FROM ({_VALIDATED_LOGS}) WHERE reason IS NOT NULL"
)

REPAIR_NEW_FLAG = (
    f"SELECT seq, mid, ts, log_kind, claimed_new, is_new FROM ({_REPAIRED_LOGS})"
)
