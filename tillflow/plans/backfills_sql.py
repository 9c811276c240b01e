"""DuckDB reference queries for ``backfills``. A backfilled table matches the streaming output with no late data."""

from tillflow.plans.orders_sql import PAID_LINES
from tillflow.plans.summaries_sql import (
    RAW_FEED_CTES,
    KEYWORD_STATS,
    PRODUCT_STATS,
    PROVINCE_STATS,
    RUN_WAREHOUSE,
    VISITOR_STATS,
)

RAW_LOGS_TO_VISITOR_STATS = RAW_FEED_CTES + VISITOR_STATS

CHANGES_TO_PROVINCE_STATS = RAW_FEED_CTES + PROVINCE_STATS

REBUILD_WAREHOUSE = RUN_WAREHOUSE

BACKFILL_VISITOR_STATS = VISITOR_STATS

BACKFILL_WIDE_TABLES = PAID_LINES

BACKFILL_PRODUCT_STATS = PRODUCT_STATS

BACKFILL_PROVINCE_STATS = PROVINCE_STATS

BACKFILL_KEYWORD_STATS = KEYWORD_STATS
