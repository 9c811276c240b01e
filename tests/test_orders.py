from datetime import date, timedelta
from decimal import Decimal

import pytest
from comparison import collect_sorted_rows
from shop_builder import at, change, line, order, payment, make_route_rule, sku

from tillflow.plans import orders


def test_order_line_join_bounds_are_inclusive(spark, shop):
    shop.add("order_info", order(1, 80)).add(
        "order_detail", *(line(second, 1, second) for second in (74, 75, 85, 86))
    )
    assert collect_sorted_rows(
        orders.order_lines(spark, shop.dir).select("detail_id", "lag_seconds")
    ) == [(75, -5), (85, 5)]


def test_payments_are_buffered_across_restart_and_join_within_bounds(
    spark, shop, output
):
    shop.add("order_info", order(1, 100, total_amount=Decimal(10)))
    shop.add(
        "payment_info",
        *(payment(second, 1, second, user_id=7) for second in (94, 95, 1000, 1001))
    )
    shop.add("payment_info", payment(1, 1, 0, create_time="soon", received_at=at(1000)))
    assert orders.stream_payment_wide(spark, shop.dir, output).count() == 0
    shop.add("order_detail", line(1, 1, 100))
    payment_wide_df = orders.stream_payment_wide(spark, shop.dir, output)
    payers_df = payment_wide_df.select("payment_id", "user_id", "total_amount")
    assert collect_sorted_rows(payers_df) == [
        (1, None, None),
        (95, 7, None),
        (1000, 7, None),
    ]


def test_enrichment_lists_missing_dimensions_and_computes_age_in_365_day_years(
    spark, shop
):
    shop.add("sku_info", sku(2, tm_id=None)).add(
        "order_info", order(1, 0), order(2, 0, user_id=9)
    )
    shop.add(
        "order_detail",
        line(1, 1, 0),
        line(2, 1, 0, sku_id=2),
        line(3, 2, 0, sku_id=None),
    )
    enriched_df = orders.enrich_lines_keep_missing(
        spark, shop.dir, age_date=date(2022, 1, 1)
    )
    assert collect_sorted_rows(
        enriched_df.select("detail_id", "user_age", "missing")
    ) == [
        (1, 22, ""),
        (2, 22, "trademark"),
        (3, None, "user,sku,spu,trademark,category3"),
    ]


def test_later_orders_use_updated_and_inserted_dimension_rows(spark, shop):
    shop.add(
        "route_rules",
        make_route_rule(
            "base_trademark", "update", "hbase", "dim_base_trademark", "id,tm_name"
        ),
    )
    shop.add(
        "route_rules",
        make_route_rule("user_info", "insert", "hbase", "dim_user_info", "id,gender"),
    )
    shop.add(
        "db_changes",
        change("other", "c", {}, received_at=at(100)),
        change(
            "base_trademark", "u", {"id": 1, "tm_name": "Apex"}, received_at=at(200)
        ),
        change("user_info", "c", {"id": 2, "gender": "M"}, received_at=at(300)),
    )
    order_specs = [(1, 50, 1), (2, 60, 2), (3, 350, 2)]
    shop.add(
        "order_info",
        *(
            order(order_id, second, user_id=user_id, received_at=at(second))
            for order_id, second, user_id in order_specs
        )
    )
    shop.add(
        "order_detail",
        *(
            line(order_id, order_id, second, received_at=at(second))
            for order_id, second, _ in order_specs
        )
    )
    wide_df = orders.order_wide_live_dimensions(spark, shop.dir)
    assert collect_sorted_rows(
        wide_df.select("order_id", "tm_name", "user_gender")
    ) == [(1, "Acme", "F"), (3, "Apex", "M")]


@pytest.mark.parametrize(
    ("how", "unmatched"),
    [("inner", []), ("left", [("order_only", 2)]), ("right", [("line_only", 3)])],
)
def test_join_type_determines_which_unmatched_rows_are_emitted(
    spark, shop, how, unmatched
):
    shop.add("order_info", order(1, 0), order(2, 0)).add(
        "order_detail", line(1, 1, 10), line(2, 3, 0)
    )
    joined_df = orders.stream_order_outer_join(spark, shop.dir, how=how)
    assert collect_sorted_rows(joined_df.select("side", "order_id")) == [
        ("both", 1),
        *unmatched,
    ]


def test_order_is_reported_unpaid_only_after_payment_deadline(spark, shop, output):
    def run_unpaid_orders() -> list[int]:
        unpaid_df = orders.stream_unpaid_orders(
            spark, shop.dir, output, tolerance=timedelta(seconds=2)
        )
        return [row[0] for row in collect_sorted_rows(unpaid_df)]

    shop.add("order_info", order(1, 0), order(1, 0), order(2, 0), order(3, 800)).add(
        "payment_info", payment(1, 3, 800)
    )
    assert run_unpaid_orders() == []
    shop.add("order_info", order(4, 1000)).add(
        "payment_info", payment(2, 2, 900), payment(3, 1, 1000)
    )
    assert run_unpaid_orders() == [1]


def test_as_of_join_applies_price_from_its_arrival_time(spark, shop):
    price_updates = [(12, 10), (11, 10), (None, 15), (13, 20.001)]
    shop.add(
        "db_changes",
        *(
            change("sku_info", "u", {"id": 1, "price": price}, received_at=at(second))
            for price, second in price_updates
        )
    )
    shop.add("order_detail", *(line(second, 1, second) for second in (9, 10, 20, 21)))
    priced_df = orders.order_lines_price_as_of(spark, shop.dir).select(
        "detail_id", "list_price", "price_seq"
    )
    assert collect_sorted_rows(priced_df) == [
        (9, 10, None),
        (10, 11, 2),
        (20, 11, 2),
        (21, 13, 4),
    ]
