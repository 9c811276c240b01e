"""Batch builders for the wide fact tables and summaries, computed from a shop's stored tables."""

from collections.abc import Collection, Mapping
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.folders import materialize
from tillflow.functions.numbers import sum_money
from tillflow.functions.times import is_in_days, is_millis_in_days
from tillflow.operators import orders, products, search, traffic
from tillflow.operators.windows import union_all
from tillflow.sources.shop import ShopReader
from tillflow.sources.warehouse import Warehouse

# Functions that take ``days`` read only the input needed to produce complete results for those days.
# They may also return partial results for adjacent days, which ``DayTable.replace`` filters out.
Days = Collection[date] | None


def build_joined_lines(shop: ShopReader, days: Days = None) -> DataFrame:
    """Join order lines to their headers, including orders placed just outside ``days`` but paid within them."""
    margin = orders.PAYMENT_DEADLINE
    headers_df = orders.filter_by_create_time(shop.table("order_info"), days, margin)
    details_df = orders.filter_by_create_time(
        shop.table("order_detail"), days, margin + orders.LINE_JOIN_WINDOW
    )
    return orders.join_order_lines(
        orders.orders_with_event_time(headers_df),
        orders.details_with_event_time(details_df),
    )


def build_wide_orders(
    shop: ShopReader, days: Days = None, age_date: date | None = None
) -> DataFrame:
    """Build the wide orders: order lines that match their header and all six dimensions."""
    return orders.order_wide(
        build_joined_lines(shop, days), shop.dimensions(), age_date
    )


def build_wide_payments(
    shop: ShopReader, wide_orders_df: DataFrame, days: Days = None
) -> DataFrame:
    """Join the shop's payments to ``wide_orders_df``."""
    payments_df = orders.payments_with_event_time(shop.table("payment_info"))
    if days is not None:
        payments_df = payments_df.filter(is_in_days(F.to_date("payment_time"), days))
    return orders.payment_wide(
        payments_df, orders.wide_orders_with_event_time(wide_orders_df, "order_time")
    )


def build_product_events(shop: ShopReader, days: Days = None) -> list[DataFrame]:
    """Build product events from page views, actions, orders and payments. The order join is computed only once."""
    wide_orders_df = build_wide_orders(shop, days).select(
        "order_id", "sku_id", "sku_num", "split_total_amount", "create_time"
    )
    wide_orders_df = materialize(wide_orders_df, "sold-lines")
    return [
        products.build_page_events(_pages(shop, days)),
        products.build_action_events(
            orders.filter_by_create_time(shop.table("sku_actions"), days, timedelta(0))
        ),
        products.build_order_events(wide_orders_df),
        products.build_payment_events(build_wide_payments(shop, wide_orders_df, days)),
    ]


def visitor_summary(shop: ShopReader, days: Days = None) -> DataFrame:
    """Build the visitor summary from page views."""
    return traffic.compute_visitor_stats_from_pages(_pages(shop, days))


def product_summary(shop: ShopReader, days: Days = None) -> DataFrame:
    """Build the product summary from all four event types."""
    return products.enrich_product_windows(
        products.aggregate_product_windows(build_product_events(shop, days)),
        shop.dimensions(),
    )


def sales_summary(shop: ShopReader, days: Days = None) -> DataFrame:
    """Build the product summary from order events only, which is all the sales reports need."""
    windows_df = products.aggregate_product_windows(
        [products.build_order_events(build_wide_orders(shop, days))]
    )
    return products.enrich_product_windows(windows_df, shop.dimensions())


def province_summary(shop: ShopReader, days: Days = None) -> DataFrame:
    """Build the province summary from the wide orders."""
    return orders.aggregate_province_stats(
        orders.wide_orders_with_event_time(build_wide_orders(shop, days))
    )


def keyword_summary(shop: ShopReader, days: Days = None) -> DataFrame:
    """Build the keyword summary from the searches in the page log."""
    return search.keyword_stats(
        traffic.add_page_event_time(_pages(shop, days)), shop.dictionary()
    )


SUMMARY_BUILDERS = {
    "visitor": visitor_summary,
    "product": product_summary,
    "province": province_summary,
    "keyword": keyword_summary,
}


def build_warehouse_overview(warehouse: Warehouse) -> DataFrame:
    """Return the daily row count and primary measure total for each stored summary."""
    return aggregate_headline_totals(
        {name: warehouse.summary(name).create().read() for name in SUMMARY_BUILDERS},
        "dt",
    )


def aggregate_headline_totals(
    summaries: Mapping[str, DataFrame], *period_cols: str
) -> DataFrame:
    """Return the row count and primary measure total for each of ``summaries``, grouped by ``period_cols``."""
    measure_cols = {
        "visitor": "pv_ct",
        "product": "order_amount",
        "province": "order_amount",
        "keyword": "ct",
    }
    measures_df = union_all(
        df.select(
            F.lit(name).alias("summary"),
            *period_cols,
            F.col(measure_cols[name]).alias("measure")
        )
        for name, df in summaries.items()
    )
    return measures_df.groupBy("summary", *period_cols).agg(
        F.count("*").alias("row_ct"), sum_money("measure").alias("total")
    )


def _pages(shop: ShopReader, days: Days) -> DataFrame:
    """Read the page views for ``days``, plus the lookahead needed to detect bounces at the end of each day."""
    pages_df = shop.table("page_log")
    return (
        pages_df
        if days is None
        else pages_df.filter(
            is_millis_in_days(F.col("ts"), days, traffic.BOUNCE_TIMEOUT)
        )
    )
