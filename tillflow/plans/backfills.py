"""Batch backfills of warehouse tables. Whole daily partitions are overwritten, so reruns never duplicate rows.

Backfills write to the same tables as the streaming jobs, recovering the data those jobs dropped as late. Pass ``days``
unless the input covers the full history; otherwise a single late record would overwrite its entire partition.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.functions.times import millis_to_date, to_millis, resolve_day
from tillflow.operators import orders, traffic
from tillflow.operators.changes import SHOP_DATABASE
from tillflow.plans import datasets
from tillflow.plans.raw_feeds import RawFeedShopReader
from tillflow.schemas import ORDER_WIDE, PAYMENT_WIDE
from tillflow.session import bounded_tasks, cached
from tillflow.sources.shop import ShopReader
from tillflow.sources.warehouse import Warehouse


def raw_logs_to_visitor_stats(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    days: Sequence[date] | None = None,
) -> DataFrame:
    """Rebuild the visitor summary for ``days`` (default: all) from raw logs, quarantining malformed lines."""
    warehouse = Warehouse(spark, output_dir)
    return _rebuild_summary(
        warehouse, "visitor", RawFeedShopReader(spark, data_dir, warehouse), days
    )


def changes_to_province_stats(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    days: Sequence[date] | None = None,
    database: str = SHOP_DATABASE,
) -> DataFrame:
    """Rebuild the province summary for ``days`` (default: all) from the raw CDC feed and return it.

    Also quarantines malformed changes and writes the six dimension tables with their changes merged in.
    """
    warehouse = Warehouse(spark, output_dir)
    return _rebuild_summary(
        warehouse,
        "province",
        RawFeedShopReader(spark, data_dir, warehouse, database),
        days,
    )


def rebuild_warehouse(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    days: Sequence[date] | None = None,
    database: str = SHOP_DATABASE,
) -> DataFrame:
    """Rebuild all four summaries for ``days`` (default: all) from the two raw feeds, including late data.

    This is the batch equivalent of ``run_warehouse`` and returns the same overview.
    """
    warehouse = Warehouse(spark, output_dir)
    shop = RawFeedShopReader(spark, data_dir, warehouse, database)
    for summary_name in datasets.SUMMARY_BUILDERS:
        _rebuild_summary(warehouse, summary_name, shop, days)
    return datasets.build_warehouse_overview(warehouse)


def backfill_visitor_stats(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    lateness: timedelta = traffic.LIVE_VISITOR_TOLERANCE,
) -> DataFrame:
    """Correct the visitor summary for page views that arrived more than ``lateness`` after their event time.

    Only the affected days are rebuilt. If the summary is empty, it is first populated from the on-time
    page views. Returns the corrected table.
    """
    shop = ShopReader(spark, data_dir)
    table = Warehouse(spark, output_dir).summary("visitor")
    pages_df = traffic.add_page_event_time(shop.table("page_log"))
    is_late = F.col("received_at") > F.col("event_time") + lateness
    if table.is_empty():
        table.replace(
            traffic.compute_visitor_stats_from_pages(pages_df.filter(~is_late))
        )

    # A page view just after midnight can also change the bounce outcome of an entry on the previous day.
    affected_dates = F.array(
        millis_to_date("ts"),
        millis_to_date(F.col("ts") - to_millis(traffic.BOUNCE_TIMEOUT)),
    )
    affected_days_df = (
        pages_df.filter(is_late)
        .select(F.explode(affected_dates).alias("dt"))
        .filter(F.year("dt").between(1, 9999))
    )
    days = [row.dt for row in affected_days_df.distinct().collect()]
    if days:
        table.replace(datasets.visitor_summary(shop, days), days)
    return table.read().drop("dt")


def backfill_wide_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    days: Sequence[date] | None = None,
    age_date: date | None = None,
) -> DataFrame:
    """Rebuild the wide order and wide payment tables for ``days`` (default: all) and return the payment table.

    Orders are partitioned by order date and payments by payment date.
    """
    shop = ShopReader(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    order_table = warehouse.day_table(
        "order_wide", ORDER_WIDE, F.to_date("create_date")
    )
    payment_table = warehouse.day_table(
        "payment_wide", PAYMENT_WIDE, F.to_date("payment_time")
    )
    with cached(
        datasets.build_wide_orders(shop, days, age_date or warehouse.today)
    ) as wide_orders_df:
        order_table.replace(wide_orders_df, days)
        payment_table.replace(
            datasets.build_wide_payments(shop, wide_orders_df, days), days
        )
    return payment_table.read()


def backfill_product_stats(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    days: Sequence[date] | None = None,
) -> DataFrame:
    """Rebuild the product summary for ``days`` (default: today) from stored page views and facts.

    If the summary is empty, a full load runs first. Returns the full table.
    """
    shop = ShopReader(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    if warehouse.summary("product").is_empty():
        _rebuild_summary(warehouse, "product", shop)
    return _rebuild_summary(
        warehouse, "product", shop, days or [warehouse.today or resolve_day(spark, 0)]
    )


def backfill_province_stats(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    days: Sequence[date] | None = None,
    amount_scale: int = 2,
) -> DataFrame:
    """Rebuild the province summary for ``days`` (default: all) from stored orders and return the full table.

    Each line amount is first rounded to ``amount_scale`` decimal places; use 0 to match accounts kept in whole units.
    """
    table = Warehouse(spark, output_dir).summary("province")
    sales_df = orders.wide_orders_with_event_time(
        datasets.build_wide_orders(ShopReader(spark, data_dir), days)
    )
    table.replace(
        orders.aggregate_province_stats(sales_df, amount_scale=amount_scale), days
    )
    return table.read().drop("dt")


def backfill_keyword_stats(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    days: Sequence[date] | None = None,
) -> DataFrame:
    """Rebuild the keyword summary for ``days`` (default: all). Run this after the dictionary changes."""
    return _rebuild_summary(
        Warehouse(spark, output_dir), "keyword", ShopReader(spark, data_dir), days
    )


def _rebuild_summary(
    warehouse: Warehouse,
    summary_name: str,
    shop: ShopReader,
    days: datasets.Days = None,
) -> DataFrame:
    table = warehouse.summary(summary_name)
    with bounded_tasks(shop.spark, shop.size()):
        table.replace(datasets.SUMMARY_BUILDERS[summary_name](shop, days), days)
    return table.read().drop("dt")
