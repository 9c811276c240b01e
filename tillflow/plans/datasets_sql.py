"""Shared DuckDB SQL helpers and base datasets for the reference queries, written for readability rather than scale."""


def parse_timestamp_sql(text: str) -> str:
    """Build SQL that parses ``text`` as a strict ``yyyy-MM-dd HH:mm:ss`` timestamp, yielding null if invalid."""
    pattern = r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d"
    return f"if(regexp_full_match({text}, '{pattern}') AND {text} >= '0001', TRY_CAST({text} AS TIMESTAMP), NULL)"


def integer_of(text: str, pattern: str = "-?[0-9]+") -> str:
    """Build SQL that casts ``text`` to BIGINT, yielding null if it does not match ``pattern`` or overflows."""
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') THEN TRY_CAST({text} AS BIGINT) END"


def money_of(text: str) -> str:
    return f"TRY_CAST({text} AS DECIMAL(18, 2))"


def parse_json_object_sql(text: str) -> str:
    """Build SQL that parses ``text`` as JSON, yielding null unless it is a JSON object."""
    return f"CASE WHEN json_type(TRY_CAST({text} AS JSON)) = 'OBJECT' THEN TRY_CAST({text} AS JSON) END"


def total(expr: str) -> str:
    """Build SQL that sums a monetary expression, yielding 0 instead of null."""
    return f"CAST(coalesce(sum({expr}), 0) AS DECIMAL(28, 2))"


def sum_integers_sql(expr: str) -> str:
    """Build SQL that sums an integer expression, yielding 0 instead of null."""
    return f"CAST(coalesce(sum({expr}), 0) AS BIGINT)"


def window(time_expr: str, seconds: int = 10) -> str:
    """Build SQL for the ``stt`` and ``edt`` bounds of the tumbling window that contains ``time_expr``."""
    window_start = (
        f"time_bucket(INTERVAL {seconds} SECOND, {time_expr}, TIMESTAMP '1970-01-01')"
    )
    return f"{window_start} AS stt, {window_start} + INTERVAL {seconds} SECOND AS edt"


def top_n_sql(query: str, order_by: str, limit: int, group: str = "dt") -> str:
    """Build SQL that selects the top ``limit`` rows of ``query`` per group, with the rank in ``place``."""
    return f"""
SELECT {group}, CAST(row_number() OVER (PARTITION BY {group} ORDER BY {order_by}) AS INT) AS place, * EXCLUDE ({group})
FROM ({query}) QUALIFY place <= {limit}
"""


def tokenize_sql(query: str, text: str) -> str:
    """Build SQL that explodes ``query`` into one row per ``word`` occurrence in ``text``, using brute-force matching."""
    return rf"""
WITH texts AS ({query}),
words AS (
    SELECT DISTINCT title FROM base_lookup WHERE kind = 'word' AND regexp_full_match(title, '[\x{{4E00}}-\x{{9FFF}}]+')
)
SELECT texts.*, lower(run) AS word FROM texts, unnest(regexp_extract_all({text}, '[A-Za-z0-9]+')) AS runs(run)
UNION ALL
SELECT texts.*, title FROM texts JOIN words ON contains({text}, title), unnest(range(1, length({text}) + 1)) AS p(i)
WHERE substr({text}, i, length(title)) = title
"""


PAGES = """
SELECT *, epoch_ms(ts) AS t, CAST(epoch_ms(ts) AS DATE) AS dt, last_page_id IS NULL AS is_entry
FROM page_log WHERE ts BETWEEN -62135596800000 AND 253402300799999
"""

CLASSIFIED_PAGES = f"""
SELECT *, lead(ts) OVER device - ts AS gap_ms,
       is_entry AND seq = min(seq) OVER (PARTITION BY mid, dt, is_entry) AS is_visit,
       CASE WHEN NOT is_entry THEN NULL
            WHEN gap_ms IS NULL OR gap_ms >= 10000 THEN 'timeout'
            WHEN lead(is_entry) OVER device THEN 'reentry' ELSE 'stayed' END AS outcome
FROM ({PAGES}) WINDOW device AS (PARTITION BY mid ORDER BY ts, seq)
"""

CLICKS = f"""
SELECT *, {integer_of("item", "[0-9]+")} AS sku_id FROM ({PAGES})
WHERE page_id = 'good_detail' AND item_type = 'sku_id' AND sku_id IS NOT NULL
"""

ORDERS = f"SELECT *, {parse_timestamp_sql('create_time')} AS t FROM order_info"
DETAILS = f"SELECT *, {parse_timestamp_sql('create_time')} AS t FROM order_detail"
PAYMENTS = f"SELECT *, coalesce({parse_timestamp_sql('create_time')}, received_at) AS t FROM payment_info"
ACTIONS = f"SELECT *, {parse_timestamp_sql('create_time')} AS t FROM sku_actions"
