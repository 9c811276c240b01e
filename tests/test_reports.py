from datetime import date
from decimal import Decimal

from comparison import collect_sorted_rows
from pyspark.sql import functions as F
from shop_builder import DAY_MS, click, entry, line, order, sku

from tillflow.operators import reports as figures
from tillflow.operators.orders import (
    aggregate_province_stats,
    wide_orders_with_event_time,
)
from tillflow.plans import backfills, datasets, reports
from tillflow.sources.shop import ShopReader

NEW_YEAR = date(2024, 1, 1)


def summary(spark, values_sql: str):
    return spark.sql(f"VALUES {values_sql}").withColumn("dt", F.lit(NEW_YEAR))


def compute_scorecard(spark, values_sql: str) -> dict:
    stats_df = summary(
        spark, f"{values_sql} AS stats(is_new, uv_ct, pv_ct, sv_ct, uj_ct, dur_sum)"
    )
    return {
        metric: (new, returning)
        for _, metric, new, returning in collect_sorted_rows(
            figures.build_visitor_scorecard(stats_df)
        )
    }


def test_scorecard_rounds_half_up_and_derives_seconds_from_whole_milliseconds(spark):
    scorecard = compute_scorecard(
        spark,
        "('1', 1, 36, 32, 1, 0), ('0', 1, 1, 1, 0, 2000), (NULL, 0, 2, 1, 0, 899)",
    )
    assert scorecard["bounce_rate"] == (Decimal("3.13"), 0)
    assert scorecard["pages_per_session"] == (Decimal("1.13"), Decimal("1.5"))
    assert scorecard["seconds_per_session"] == (0, Decimal("1.5"))


def test_scorecard_ratios_are_zero_without_visitors(spark):
    scorecard = compute_scorecard(spark, "('1', 0, 4, 2, 1, 5000)")
    assert scorecard.pop("pv") == (4, 0)
    assert set(scorecard.values()) == {(0, 0)}


def test_keywords_rank_by_count_not_weight(spark):
    stats_df = summary(
        spark,
        "('a', 2L, 'search'), ('b', 5L, 'CLICK'), ('c', 2L, 'other') AS stats(keyword, ct, source)",
    )
    assert collect_sorted_rows(figures.top_keywords(stats_df, 3).drop("dt")) == [
        (1, "b", 5, 5),
        (2, "a", 2, 20),
        (3, "c", 2, 0),
    ]


def test_reports_run_from_warehouse_without_source_data(spark, shop, output):
    shop.add("sku_info", sku(2, tm_id=2)).add(
        "base_lookup", {"id": 2, "kind": "trademark", "title": "Unsold"}
    )
    shop.add("order_info", order(1, 0)).add(
        "order_detail", line(1, 1, 0, "10.50"), line(2, 1, 0, "20.50")
    )
    shop.add("page_log", click("a", 0, 2))
    backfills.backfill_product_stats(spark, shop.dir, output)

    def run_report(report, **kwargs) -> list[tuple]:
        return collect_sorted_rows(report(spark, warehouse_dir=output, **kwargs))

    assert run_report(reports.daily_gmv, day=20240101) == [(NEW_YEAR, 31)]
    assert run_report(reports.daily_gmv, day=20240102) == [(date(2024, 1, 2), 0)]
    assert run_report(reports.top_products) == [(NEW_YEAR, 1, 1, "Lamp", 31, 1)]
    assert run_report(reports.top_brands) == [(NEW_YEAR, 1, 1, "Acme", 31)]
    assert run_report(reports.top_brand_names) == [
        (NEW_YEAR, 1, "Acme", 31),
        (NEW_YEAR, 2, "Unsold", 0),
    ]
    assert len(run_report(reports.top_brand_names, limit=1)) == 1
    assert run_report(reports.top_categories, day=0) == []


def test_hourly_series_fills_missing_hours_with_zeros(spark, shop):
    shop.add("page_log", entry("a", DAY_MS * 9 // 24, is_new="1"))
    expected = [(NEW_YEAR, f"{hour:02d}", *[int(hour == 9)] * 3) for hour in range(24)]
    assert collect_sorted_rows(reports.hourly_series(spark, shop.dir)) == expected


def test_province_amounts_are_rounded_to_amount_scale(spark, shop):
    shop.add("order_info", order(1, 0)).add(
        "order_detail", line(1, 1, 0, "10.50"), line(2, 1, 0, "20.50")
    )
    sales_df = wide_orders_with_event_time(
        datasets.build_wide_orders(ShopReader(spark, shop.dir))
    )
    amounts = [
        aggregate_province_stats(sales_df, amount_scale=scale).first().order_amount
        for scale in (2, 0)
    ]
    assert amounts == [31, 32]
