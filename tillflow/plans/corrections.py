"""Corrections for sales windows that the streaming jobs finalized before their dimensions changed or arrived."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.folders import materialize
from tillflow.operators import routing
from tillflow.operators.dimensions import Dimensions, with_product
from tillflow.operators.orders import created_at
from tillflow.operators.windows import SUMMARY_WINDOW, assign_windows, union_all
from tillflow.plans import datasets
from tillflow.schemas import (
    ORDER_WIDE,
    PAGE_LOG,
    PROVINCE_ATTRIBUTES,
    ROUTED_CHANGE,
    WINDOW,
)
from tillflow.session import bounded_tasks
from tillflow.sources import topics
from tillflow.sources.shop import ShopReader
from tillflow.sources.warehouse import Warehouse

# The wide order columns that determine which summary rows an order line contributes to.
_LINE_COMPARISON_COLUMNS = [
    "order_id",
    "detail_id",
    "sku_id",
    "create_time",
    "province_id",
    *PROVINCE_ATTRIBUTES.names,
]


class TopicShopReader(ShopReader):
    """Shop reader backed by the page views, facts and dimensions that the streaming jobs wrote to ``warehouse``."""

    def __init__(self, spark: SparkSession, data_dir: str, warehouse: Warehouse):
        super().__init__(spark, data_dir)
        self.warehouse = warehouse

    def table(self, name: str) -> DataFrame:
        if name == "page_log":
            return self.warehouse.topics.read(topics.PAGES, PAGE_LOG)
        if name in routing.FACT_TABLES:
            return routing.build_fact_table(
                name, lambda topic: self.warehouse.topics.read(topic, ROUTED_CHANGE)
            )
        return super().table(name)

    def dimensions(self) -> Dimensions:
        return self.warehouse.dimensions.over(super().dimensions())


def correct_sales_windows(shop: TopicShopReader) -> None:
    """Recompute only the product and province windows affected by late dimensions. Streams must be drained first."""
    stale_windows_df = materialize(_find_stale_windows(shop), "stale-windows")
    days: list[date] = stale_windows_df.agg(F.collect_set(F.to_date("stt"))).first()[0]
    for summary_name in ("product", "province") if days else ():
        table = shop.warehouse.summary(summary_name)
        with bounded_tasks(shop.spark, shop.size()):
            corrected_df = datasets.SUMMARY_BUILDERS[summary_name](shop, days).join(
                stale_windows_df, "stt", "semi"
            )
            table.replace(
                table.read(days)
                .drop("dt")
                .join(stale_windows_df, "stt", "anti")
                .unionByName(corrected_df),
                days,
            )
    shop.warehouse.dimensions.release()


def _find_stale_windows(shop: TopicShopReader) -> DataFrame:
    """Return the windows of order lines that were held back or would now be enriched differently, and of their payments.

    Also includes windows whose SKU lookup failed when the window closed, or would fail now.
    """
    warehouse = shop.warehouse

    def with_sign(lines_df: DataFrame, sign: int) -> DataFrame:
        return lines_df.select(*_LINE_COMPARISON_COLUMNS, F.lit(sign).alias("sign"))

    signed_dfs = [
        with_sign(datasets.build_wide_orders(shop), 1),
        with_sign(warehouse.topics.read(topics.WIDE_ORDERS, ORDER_WIDE), -1),
        with_sign(warehouse.topics.read(topics.RELEASED_ORDER_LINES, ORDER_WIDE), 1),
    ]
    stale_lines_df = (
        union_all(signed_dfs)
        .groupBy(*_LINE_COMPARISON_COLUMNS)
        .agg(F.sum("sign").alias("sign"))
        .filter("sign != 0")
    )
    stale_lines_df = materialize(stale_lines_df, "stale-lines")
    stale_facts_df = union_all(
        [
            stale_lines_df,
            shop.table("payment_info").join(stale_lines_df, "order_id", "semi"),
        ]
    )
    product_windows_df = warehouse.summary("product").read().select("stt", "sku_id")
    matched_skus_df = with_product(
        product_windows_df.select("sku_id").distinct(), shop.dimensions()
    )
    window_dfs = [
        assign_windows(
            stale_facts_df.select(created_at().alias("event_time")), SUMMARY_WINDOW
        ),
        warehouse.topics.read(topics.UNMATCHED_PRODUCT_WINDOWS, WINDOW),
        product_windows_df.join(matched_skus_df, "sku_id", "anti"),
    ]
    return union_all(df.select("stt") for df in window_dfs).distinct()
