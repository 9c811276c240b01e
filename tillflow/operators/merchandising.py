"""Funnel, keyword, brand, demographic and market basket analyses over the product summary and order facts."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.folders import materialize
from tillflow.functions.numbers import sum_money, safe_divide, sum_or_zero
from tillflow.operators.dimensions import Dimensions, with_product
from tillflow.operators.ranking import get_top_n_per_group
from tillflow.operators.reports import KEYWORD_WEIGHTS
from tillflow.operators.search import split_words
from tillflow.operators.windows import union_all

# The basket self-join is salted with one join key per block of this many SKUs, to limit skew from large baskets.
PAIRING_BLOCK_SIZE = 256


def compute_product_funnel(product_stats: DataFrame) -> DataFrame:
    """Compute daily funnel counts and conversion rates per SKU. Stages count events, so a rate can exceed 1."""
    stages = ["display_ct", "click_ct", "cart_ct", "order_ct", "paid_order_ct"]
    daily_counts = product_stats.groupBy("dt", "sku_id").agg(
        *(F.sum(stage).alias(stage) for stage in stages)
    )
    return daily_counts.withColumns(
        {
            "click_rate": safe_divide("click_ct", "display_ct"),
            "cart_rate": safe_divide("cart_ct", "click_ct"),
            "order_rate": safe_divide("order_ct", "click_ct"),
            "pay_rate": safe_divide("paid_order_ct", "order_ct"),
        }
    )


def rank_top_keywords(
    keyword_stats: DataFrame,
    product_stats: DataFrame,
    dictionary: DataFrame,
    limit: int,
) -> DataFrame:
    """Return each day's top keywords across searches and the names of products ordered, added to cart or clicked."""
    weights = {
        f"{source.lower()}_ct": weight for source, weight in KEYWORD_WEIGHTS.items()
    }
    product_metrics = [name for name in weights if name != "search_ct"]
    active_products = product_stats.filter(F.greatest(*product_metrics) > 0)
    spu_counts = active_products.groupBy("dt", "spu_name").agg(
        *(F.sum(name).alias(name) for name in product_metrics)
    )
    sources = [
        keyword_stats.selectExpr("dt", "keyword", "ct AS search_ct"),
        split_words(spu_counts, "spu_name", dictionary).withColumnRenamed(
            "word", "keyword"
        ),
    ]
    counts = (
        union_all(sources)
        .groupBy("dt", "keyword")
        .agg(*(sum_or_zero(name).alias(name) for name in weights))
    )
    scored = counts.withColumns(
        {
            "raw_ct": sum(F.col(name) for name in weights),
            "ct": sum(F.col(name) * weight for name, weight in weights.items()),
        }
    )
    return get_top_n_per_group(
        scored, ["dt"], [F.desc("raw_ct"), F.asc("keyword")], limit
    )


def compute_brand_after_sales(events: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Compute each brand's refund rate by amount and its positive review rate from order and action events."""

    def is_activity(*activities: str) -> Column:
        return F.col("activity").isin(*activities)

    per_sku = (
        events.filter(is_activity("order", "refund", "comment", "good_comment"))
        .groupBy("sku_id", "activity")
        .agg(F.sum("amount").alias("amount"), F.count("*").alias("events"))
    )
    per_brand = (
        with_product(per_sku, dimensions)
        .groupBy("tm_id", "tm_name")
        .agg(
            sum_money(F.when(is_activity("order"), F.col("amount"))).alias(
                "order_amount"
            ),
            sum_money(F.when(is_activity("refund"), F.col("amount"))).alias(
                "refund_amount"
            ),
            sum_or_zero(
                F.when(is_activity("comment", "good_comment"), F.col("events"))
            ).alias("comment_ct"),
            sum_or_zero(F.when(is_activity("good_comment"), F.col("events"))).alias(
                "good_comment_ct"
            ),
        )
    )
    return per_brand.withColumns(
        {
            "refund_rate": safe_divide("refund_amount", "order_amount"),
            "good_rate": safe_divide("good_comment_ct", "comment_ct"),
        }
    )


def aggregate_sales_by_demographics(
    enriched_lines: DataFrame, age_date: date
) -> DataFrame:
    """Aggregate sales by category, gender and ten-year age band, with exact distinct buyer and order counts.

    Each order has one buyer, so pre-aggregating by buyer gives both counts without the row expansion that
    multiple distinct aggregates would cause.
    """
    age = F.col("user_age")
    with_age_band = enriched_lines.withColumn(
        "age_band", F.when(F.col("user_birthday") <= age_date, age - age % 10)
    )
    group_keys = ["category3_id", "user_gender", "age_band"]
    per_buyer = with_age_band.groupBy(*group_keys, "user_id").agg(
        F.count_distinct("order_id").alias("order_ct"),
        F.sum("sku_num").alias("sku_num"),
        F.sum("split_total_amount").alias("order_amount"),
    )
    return per_buyer.groupBy(*group_keys).agg(
        F.count("*").alias("buyer_ct"),
        F.sum("order_ct").alias("order_ct"),
        sum_or_zero("sku_num").alias("sku_num"),
        sum_money("order_amount").alias("order_amount"),
    )


def find_co_purchased_skus(
    order_detail: DataFrame, block: int = PAIRING_BLOCK_SIZE
) -> DataFrame:
    """Find SKU pairs that co-occur in at least two orders, with their lift. Results are exact for any basket size."""
    items = materialize(
        order_detail.select("order_id", "sku_id").dropna().distinct(), "basket-items"
    )
    basket_sizes = materialize(
        items.groupBy("order_id").agg(F.count("*").alias("size")), "basket-sizes"
    )
    with_size = items.join(basket_sizes, "order_id")
    skus = with_size.groupBy("sku_id").agg(
        F.count("*").alias("ct"), F.max(F.struct("size", "order_id")).alias("largest")
    )
    skus = materialize(skus.filter(F.col("ct") >= 2), "basket-skus")

    # Prefix filtering: two SKUs that share two baskets must share one that is the largest for neither. Each
    # SKU's largest basket can therefore be excluded, so a single very large order is never self-joined.
    candidates = _count_pairs(
        with_size.join(skus, "sku_id").filter(
            F.col("order_id") != F.col("largest.order_id")
        ),
        block,
    )
    for side in "ab":
        candidates = candidates.join(
            skus.toDF(f"sku_{side}", f"{side}_ct", f"{side}_largest"), f"sku_{side}"
        )

    # Only the smaller of the two excluded baskets can contain both SKUs, so probe it for the other SKU.
    use_a_basket = F.col("a_largest") <= F.col("b_largest")
    probes = candidates.withColumns(
        {
            "order_id": F.least("a_largest", "b_largest")["order_id"],
            "sku_id": F.when(use_a_basket, F.col("sku_b")).otherwise(F.col("sku_a")),
        }
    )
    probe_results = probes.join(
        items.withColumn("found", F.lit(1)), ["order_id", "sku_id"], "left"
    )
    pairs = probe_results.withColumn(
        "pair_ct", F.col("pair_ct") + F.coalesce("found", F.lit(0))
    )
    lift = (
        F.col("pair_ct")
        * float(basket_sizes.count())
        / (F.col("a_ct").cast("double") * F.col("b_ct"))
    )
    return pairs.filter(F.col("pair_ct") >= 2).select(
        "sku_a", "sku_b", "pair_ct", "a_ct", "b_ct", lift.alias("lift")
    )


def _count_pairs(items: DataFrame, block: int) -> DataFrame:
    num_blocks = F.ceil(F.col("size") / block)
    left = items.select(
        "order_id",
        F.col("sku_id").alias("sku_a"),
        F.explode(F.sequence(F.lit(0), num_blocks - 1)).alias("block"),
    )
    right = items.select(
        "order_id",
        F.col("sku_id").alias("sku_b"),
        F.pmod(F.xxhash64("sku_id"), num_blocks).alias("block"),
    )
    pairs = left.join(right, ["order_id", "block"]).filter(
        F.col("sku_a") < F.col("sku_b")
    )
    return pairs.groupBy("sku_a", "sku_b").agg(F.count("*").alias("pair_ct"))
