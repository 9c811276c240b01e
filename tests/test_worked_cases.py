"""Small test cases with hand-computed results, so jobs are not validated only against their reference SQL."""

from datetime import date, timedelta
from decimal import Decimal

from comparison import collect_sorted_rows
from shop_builder import (
    action,
    at,
    change,
    click,
    entry,
    line,
    order,
    page,
    payment,
    make_route_rule,
    format_timestamp,
)

from tillflow.plans import backfills, changes, merchandising, monitors, orders
from tillflow.streaming.runtime import DRAIN

DAY = date(2024, 1, 1)


def shown(*sku_ids: int) -> list[dict]:
    return [{"item": str(sku_id), "item_type": "sku_id"} for sku_id in sku_ids]


def test_trending_skus_count_click_in_every_overlapping_window(spark, shop):
    shop.add("page_log", click("a", 0, 2), click("a", 1, 1), click("a", 60_000, 2))
    minute = timedelta(minutes=1)
    top_skus_df = monitors.stream_trending_skus(
        spark, shop.dir, size=2 * minute, slide=minute, limit=1
    )
    assert collect_sorted_rows(top_skus_df.select("stt", "sku_id", "click_ct")) == [
        (at(-60), 1, 1),
        (at(0), 2, 2),
        (at(60), 2, 1),
    ]


def test_view_joins_cart_adds_for_same_user_and_sku_within_five_seconds(spark, shop):
    shop.add("page_log", click("a", 10_000, 1, uid=1))
    unrelated_actions = (
        action(1, "cart", 10, user_id=2),
        action(2, "cart", 10, sku_id=2),
        action(3, "favor", 10),
    )
    shop.add(
        "sku_actions",
        *(action(second, "cart", second) for second in (4, 5, 15, 16)),
        *unrelated_actions,
    )
    joined_df = orders.stream_view_cart_join(spark, shop.dir)
    assert collect_sorted_rows(joined_df.select("cart_id", "lag_ms")) == [
        (5, -5000),
        (15, 5000),
    ]


def test_cdc_record_fills_only_nulls_and_skips_split_amounts(spark, shop):
    shop.add("order_info", order(1, 0)).add(
        "order_detail", line(1, 1, 0, split_total_amount=None)
    )
    shop.add(
        "db_changes",
        change("order_info", "u", {"id": 1, "user_id": 7, "order_status": "1002"}),
    )
    shop.add(
        "db_changes",
        change(
            "order_detail", "u", {"id": 1, "sku_name": "Lamp", "split_total_amount": 5}
        ),
    )
    filled_df = orders.fill_partial_orders(spark, shop.dir)
    filled_df = filled_df.select(
        "user_id", "order_status", "sku_name", "split_total_amount"
    )
    assert collect_sorted_rows(filled_df) == [(1, "1002", "Lamp", None)]


def test_change_feed_gaps_distinguish_duplicate_from_missing_changes(spark, shop):
    row_images = [{"id": 1, "step": step} for step in range(4)]
    updates = (
        change("t", "u", row_images[step], row_images[step - 1]) for step in (1, 1, 3)
    )
    shop.add("db_changes", change("t", "c", row_images[0]), *updates)
    assert collect_sorted_rows(changes.change_feed_gaps(spark, shop.dir)) == [
        (3, "t", 1, 2, "resent"),
        (4, "t", 1, 3, "gap"),
    ]


def test_change_is_routed_by_rule_active_at_arrival_time(spark, shop):
    rule_changes = [(10, "c", "first"), (20, "u", "second"), (30, "d", "second")]
    shop.add(
        "route_rules",
        *(
            make_route_rule(
                "t", "insert", "kafka", sink, "id", op=op, received_at=at(s)
            )
            for s, op, sink in rule_changes
        ),
    )
    shop.add(
        "db_changes",
        *(
            change("t", "c", {"id": 1}, received_at=at(second))
            for second in (9, 10, 20, 30)
        ),
    )
    routed_df = changes.route_with_changing_rules(spark, shop.dir)
    assert collect_sorted_rows(routed_df.select("seq", "rule_seq", "sink_table")) == [
        (2, 1, "first"),
        (3, 2, "second"),
    ]


def test_status_transitions_count_each_order_once_at_latest_amount(spark, shop):
    unpaid_image = {"id": 1, "order_status": "1001"}
    paid_images = (
        {"id": 1, "order_status": "1002", "total_amount": amount} for amount in (5, 7)
    )
    shop.add(
        "db_changes",
        *(
            change("order_info", "u", image, unpaid_image)
            for image in (unpaid_image, *paid_images)
        ),
    )
    assert collect_sorted_rows(changes.order_status_transitions(spark, shop.dir)) == [
        (DAY, "1001", "1002", 2, 1, 7)
    ]


def test_feed_delays_count_events_exceeding_each_threshold(spark, shop):
    shop.add(
        "page_log", *(page("a", ms) for ms in (-14_001, -14_000, -2_000, 500, None))
    )
    assert collect_sorted_rows(monitors.feed_delays(spark, shop.dir)) == [
        ("page_log", at(0), 5, 1, 2, 1, -500, 14_001)
    ]


def test_median_payment_delay_interpolates_between_middle_values(spark, shop):
    shop.add("order_info", order(1, 10))
    shop.add(
        "payment_info",
        *(payment(second, 1, second) for second in (4, 20, 20, 31, 911)),
        payment(1, 2, 0),
    )
    assert collect_sorted_rows(orders.payment_delays(spark, shop.dir)) == [
        (DAY, None, 5, 0, 2, 1, 15.5)
    ]


def test_missing_dimension_keys_report_affected_sales(spark, shop):
    shop.add("order_info", order(1, 0), order(2, 5, user_id=8))
    shop.add(
        "order_detail",
        line(1, 1, 0),
        line(2, 1, 0, "3", sku_id=9),
        line(3, 2, 5, "4", sku_id=9),
        line(4, 7, 0),
    )
    expected_missing_keys = [("sku", 9, 2, 7, at(0)), ("user", 8, 1, 4, at(5))]
    assert (
        collect_sorted_rows(orders.missing_dimension_keys(spark, shop.dir))
        == expected_missing_keys
    )
    expected_outcomes = [
        (DAY, "counted", 1, 10, 10),
        (DAY, "no_dimension", 2, 7, 0),
        (DAY, "no_order", 1, 10, 0),
    ]
    assert (
        collect_sorted_rows(orders.gmv_reconciliation(spark, shop.dir))
        == expected_outcomes
    )


def test_product_funnel_reads_from_stored_summary(spark, shop, output):
    backfills.backfill_product_stats(
        spark, shop.add("page_log", click("a", 0, 1)).dir, output
    )
    shop.add("page_log", click("not summarized yet", 0, 1))
    assert collect_sorted_rows(
        merchandising.product_funnel(spark, shop.dir, stored_in=output).select(
            "click_ct"
        )
    ) == [(1,)]


def test_order_lifecycle_keeps_latest_values_and_earliest_milestones_across_runs(
    spark, shop, output
):
    row_images = [
        {
            "id": 1,
            "user_id": 4,
            "total_amount": 9,
            "order_status": "1002",
            "operate_time": format_timestamp(50),
        },
        {
            "id": "1",
            "user_id": "?",
            "order_status": "1002",
            "operate_time": format_timestamp(40),
        },
        {
            "id": 1,
            "total_amount": 8,
            "order_status": 1004,
            "create_time": format_timestamp(1),
        },
    ]
    for image in row_images:
        shop.add("db_changes", change("order_info", "u", image, received_at=at(99)))
        lifecycle_df = orders.order_lifecycle(spark, shop.dir, output)
    assert collect_sorted_rows(lifecycle_df) == [
        (1, 4, 8, "1004", at(1), at(40), None, at(99), None, None)
    ]


def test_order_settlement_classifies_all_outcomes(spark, shop):
    totals = {1: None, 2: Decimal(0), 3: Decimal(5), 4: Decimal(5), 5: Decimal(1)}
    shop.add(
        "order_info", *(order(n, 0, total_amount=total) for n, total in totals.items())
    )
    shop.add(
        "payment_info",
        *(payment(n, n, 0, total_amount=Decimal(3)) for n in (4, 4, 5)),
        payment(9, None, 0),
    )
    shop.add(
        "sku_actions", action(1, "refund", 0, order_id=6, refund_amount=Decimal(2))
    )
    assert collect_sorted_rows(
        orders.order_settlement(spark, shop.dir).select(
            "order_id", "net_amount", "outcome"
        )
    ) == [
        (1, 0, "no_total"),
        (2, 0, "settled"),
        (3, 0, "unpaid"),
        (4, 3, "underpaid"),
        (5, 3, "overpaid"),
        (6, -2, "no_order"),
    ]


def test_channel_attribution_uses_last_touch_at_or_before_order_time(spark, shop):
    touchpoints = [(10_000, "earlier"), (10_000, "last"), (10_001, "after")]
    shop.add(
        "page_log", *(page("a", ms, uid=1, ch=channel) for ms, channel in touchpoints)
    )
    shop.add("order_info", order(1, 9), order(2, 10)).add(
        "order_detail", line(1, 1, 9), *[line(2, 2, 10)] * 2
    )
    sales = collect_sorted_rows(orders.channel_attribution(spark, shop.dir))
    assert sales == [
        (DAY, False, None, None, 1, 1, 10),
        (DAY, True, "last", None, 1, 1, 20),
    ]


def test_buffered_order_line_uses_dimension_values_as_of_release_time(spark, shop):
    for table, columns in {"user_info": "id,gender", "sku_info": "id,tm_id"}.items():
        shop.add(
            "route_rules",
            make_route_rule(table, "update", "hbase", f"dim_{table}", columns),
        )
    dimension_updates = {
        10: ("sku_info", {"id": 1, "tm_id": 99}),
        20: ("user_info", {"id": 2, "gender": "M"}),
        30: ("sku_info", {"id": 1, "tm_id": 1}),
        31: ("user_info", {"id": 2, "gender": "F"}),
    }
    shop.add(
        "db_changes",
        *(
            change(table, "u", image, received_at=at(s))
            for s, (table, image) in dimension_updates.items()
        ),
    )
    shop.add("order_info", *(order(n, 0, user_id=n) for n in (1, 2, 3)))
    shop.add("order_detail", *(line(n, n, 0, received_at=at(5)) for n in (1, 2, 3)))
    order_lines_df = orders.stream_await_dimensions(spark, shop.dir, options=DRAIN)
    assert collect_sorted_rows(
        order_lines_df.select("order_id", "outcome", "released_at", "user_gender")
    ) == [
        (1, "direct", at(5), "F"),
        (2, "held", at(30), "M"),
        (3, "unmatched", None, None),
    ]
