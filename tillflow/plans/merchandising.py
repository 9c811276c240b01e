"""Product and buyer analytics: engagement, sales, demographics, co-purchases and recommendations."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.functions.times import TRIAL_DAY
from tillflow.operators import graphs, merchandising, models, orders, products, sketches
from tillflow.operators.windows import union_all
from tillflow.plans import datasets
from tillflow.sources.shop import ShopReader
from tillflow.sources.warehouse import Warehouse


def product_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union all SKU impression, click, favourite, cart add, order, payment, refund and review events."""
    return union_all(datasets.build_product_events(ShopReader(spark, data_dir)))


def product_funnel(
    spark: SparkSession, data_dir: str, *, stored_in: str | None = None
) -> DataFrame:
    """Compute each SKU's daily conversion funnel from impressions to clicks, cart adds, orders and payments.

    If ``stored_in`` is set, the product summary is read from that warehouse instead of being recomputed.
    """
    return merchandising.compute_product_funnel(
        _load_summary(ShopReader(spark, data_dir), "product", stored_in)
    )


def keyword_heat_all_sources(
    spark: SparkSession, data_dir: str, *, limit: int = 20, stored_in: str | None = None
) -> DataFrame:
    """Rank each day's top keywords from searches and from the names of clicked, carted and ordered products.

    If ``stored_in`` is set, the summaries are read from that warehouse instead of being recomputed.
    """
    shop = ShopReader(spark, data_dir)
    keyword_stats_df, product_stats_df = (
        _load_summary(shop, name, stored_in) for name in ("keyword", "product")
    )
    return merchandising.rank_top_keywords(
        keyword_stats_df, product_stats_df, shop.dictionary(), limit
    )


def brand_after_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each brand's refund rate (by sales amount) and positive review rate."""
    shop = ShopReader(spark, data_dir)
    event_dfs = [
        products.build_order_events(datasets.build_wide_orders(shop)),
        products.build_action_events(shop.table("sku_actions")),
    ]
    return merchandising.compute_brand_after_sales(
        union_all(event_dfs), shop.dimensions()
    )


def sales_by_demographics(
    spark: SparkSession, data_dir: str, *, age_date: date = TRIAL_DAY
) -> DataFrame:
    """Aggregate sales by category, buyer gender and ten-year age band."""
    shop = ShopReader(spark, data_dir)
    enriched_df = orders.with_dimensions(
        datasets.build_joined_lines(shop), shop.dimensions(), age_date
    )
    return merchandising.aggregate_sales_by_demographics(enriched_df, age_date)


def bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SKU pairs that were ordered together more than once, with their lift."""
    return merchandising.find_co_purchased_skus(
        ShopReader(spark, data_dir).table("order_detail")
    )


def approx_rolling_brand_reach(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    trailing_days: int = 7,
) -> DataFrame:
    """Estimate the distinct devices that viewed each brand, per day and over a ``trailing_days`` rolling window.

    Each arrival-date partition stores one small sketch per brand and event date, and the result is computed from
    the stored sketches alone. A daily run therefore needs only that day's arrivals, and late clicks count
    towards their event date.
    """
    shop = ShopReader(spark, data_dir)
    sketch_table = Warehouse(spark, output_dir).day_table(
        "brand_reach_sketches", sketches.BRAND_DAY, F.col("dt")
    )
    sketch_table.replace(
        sketches.brand_day_sketches(shop.table("page_log"), shop.table("sku_info"))
    )
    return sketches.rolling_brand_reach(sketch_table.read(), trailing_days)


def sku_browse_rank(
    spark: SparkSession, data_dir: str, *, steps: int = 20, damping: float = 0.85
) -> DataFrame:
    """Rank SKUs by PageRank over the product-to-product navigation graph."""
    return graphs.compute_sku_pagerank(
        ShopReader(spark, data_dir).table("page_log"), steps, damping
    )


def sku_recommendations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    train_before: date = date(2024, 1, 3),
    limit: int = 10,
) -> DataFrame:
    """Write the top SKU recommendations for each signed-in user, excluding SKUs viewed before ``train_before``."""
    clicks_df = products.extract_product_clicks(
        ShopReader(spark, data_dir).table("page_log")
    )
    training_df = clicks_df.filter(
        F.col("ts") < F.unix_millis(F.lit(train_before).cast("timestamp"))
    )
    return Warehouse(spark, output_dir).store(
        "sku_recommendations", models.recommend_skus(training_df, limit)
    )


def buyer_segments(
    spark: SparkSession, data_dir: str, *, segments: int = 5
) -> DataFrame:
    """Segment buyers by recency, frequency and monetary value (RFM). Segment 1 has the lowest spend."""
    return models.segment_buyers(
        models.build_buyer_profiles(ShopReader(spark, data_dir).table("order_info")),
        segments,
    )


def _load_summary(shop: ShopReader, name: str, stored_in: str | None) -> DataFrame:
    if stored_in:
        return Warehouse(shop.spark, stored_in).summary(name).read()
    return datasets.SUMMARY_BUILDERS[name](shop).withColumn("dt", F.to_date("stt"))
