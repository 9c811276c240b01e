from datetime import date, datetime
from pathlib import Path

from comparison import collect_sorted_rows
from shop_builder import (
    at,
    change,
    entry,
    line,
    log_line,
    order,
    page,
    payment,
    make_route_rule,
    format_timestamp,
)

from tillflow.plans import backfills
from tillflow.streaming.runtime import DRAIN


def list_partition_files(output: str, table: str, day: str) -> list[Path]:
    files = sorted(Path(output, "tables", table, f"dt={day}").glob("*.parquet"))
    assert files
    return files


def test_backfill_handles_year_one_timestamp(spark, shop):
    shop.add("page_log", page("unset", 0, ts=-62_135_596_800_000))
    assert collect_sorted_rows(
        backfills.backfill_visitor_stats(spark, shop.dir).select("stt", "pv_ct")
    ) == [(datetime.min, 1)]


def test_single_day_backfill_joins_orders_across_day_boundaries(spark, shop, output):
    order_times = {1: -900, 2: 86_404}
    shop.add(
        "order_info",
        *(order(order_id, seconds) for order_id, seconds in order_times.items()),
    )
    shop.add(
        "order_detail", line(1, 1, order_times[1] - 5), line(2, 2, order_times[2] + 5)
    )
    shop.add("payment_info", payment(1, 1, -1))
    backfills.backfill_wide_tables(spark, shop.dir, output)
    previous_day_files = [
        list_partition_files(output, table, "2023-12-31")
        for table in ("order_wide", "payment_wide")
    ]

    shop.add(
        "payment_info", payment(2, 1, 0), payment(3, 2, 86_399), payment(4, 2, 86_400)
    )
    backfilled_df = backfills.backfill_wide_tables(
        spark, shop.dir, output, days=[date(2024, 1, 1)]
    )
    assert [row[0] for row in collect_sorted_rows(backfilled_df)] == [1, 2, 3]
    assert [
        list_partition_files(output, table, "2023-12-31")
        for table in ("order_wide", "payment_wide")
    ] == previous_day_files


def test_backfill_from_raw_feeds_is_idempotent(spark, shop, output):
    shop.add("app_log", log_line("a", 0))
    for table, row in {
        "order_info": order(1, 0),
        "order_detail": {"order_id": "1", "sku_id": 1},
    }.items():
        row |= {"create_time": format_timestamp(0)}
        shop.add(
            "route_rules",
            make_route_rule(table, "insert", "kafka", f"dwd_{table}", ",".join(row)),
        )
        shop.add("db_changes", change(table, "c", row))
    for _ in range(2):
        assert collect_sorted_rows(
            backfills.raw_logs_to_visitor_stats(spark, shop.dir, output).select("pv_ct")
        ) == [(1,)]
        assert collect_sorted_rows(
            backfills.changes_to_province_stats(spark, shop.dir, output).select(
                "order_count"
            )
        ) == [(1,)]
