"""Compare sketch-based estimates with exact counts."""

import pytest
from comparison import collect_sorted_rows, run_sql
from shop_builder import DAY_MS, ShopBuilder, at, click
from tillflow.plans import merchandising
from tillflow.plans.datasets_sql import CLICKS, PAGES


def approx_count(count: int):
    return pytest.approx(count, rel=0.05, abs=2)


def test_rolling_weekly_brand_reach_approximates_exact_counts(spark, any_shop_dir):
    exact_sql = f"""
        WITH clicks AS (SELECT tm_id, dt, mid FROM ({CLICKS}) JOIN sku_info ON id = sku_id WHERE tm_id IS NOT NULL)
        SELECT tm_id, dt, count(*), count(DISTINCT mid),
               (SELECT count(DISTINCT mid) FROM clicks w WHERE w.tm_id = c.tm_id AND c.dt - w.dt BETWEEN 0 AND 6)
        FROM clicks c GROUP BY tm_id, dt
    """
    expected = [
        (*exact_values, approx_count(daily), approx_count(weekly))
        for *exact_values, daily, weekly in collect_sorted_rows(
            run_sql(exact_sql, any_shop_dir)
        )
    ]
    assert (
        collect_sorted_rows(
            merchandising.approx_rolling_brand_reach(spark, any_shop_dir)
        )
        == expected
    )


def test_brand_reach_is_computed_incrementally_from_stored_sketches(
    spark, shop, tmp_path, output
):
    shop.add(
        "page_log", click("expired", 0, 1), click("a", DAY_MS, 1), click("b", DAY_MS, 1)
    )
    merchandising.approx_rolling_brand_reach(spark, shop.dir, output)
    incremental_shop = ShopBuilder(tmp_path / "today").with_dimensions()
    clicks = click("a", 7 * DAY_MS, 1), click("late", DAY_MS, 1)
    incremental_shop.add(
        "page_log", *(row | {"received_at": at(7 * 86_400)} for row in clicks)
    )
    for _ in range(2):
        reach_rows = collect_sorted_rows(
            merchandising.approx_rolling_brand_reach(
                spark, incremental_shop.dir, output
            )
        )
        assert [row[2:] for row in reach_rows] == [(1, 1, 1), (3, 3, 4), (1, 1, 3)]
