"""Daily dashboard metrics. Each report takes a stored summary table with a ``dt`` date column."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.functions.numbers import sum_money, divide_half_up, sum_or_zero
from tillflow.operators.ranking import get_top_n_per_group
from tillflow.operators.traffic import VISITOR_MEASURES
from tillflow.schemas import MONEY_TOTAL

# Word cloud weight of one keyword occurrence, by source. Unlisted sources have weight 0.
KEYWORD_WEIGHTS = {"SEARCH": 10, "ORDER": 3, "CART": 2, "CLICK": 1}


def aggregate_daily_sales(stats: DataFrame, *keys: str) -> DataFrame:
    """Sum the order amount (gross merchandise value) by day and ``keys``."""
    return stats.groupBy("dt", *keys).agg(
        sum_money("order_amount").alias("order_amount")
    )


def rank_top_brands(product_stats: DataFrame, limit: int) -> DataFrame:
    """Return each day's top brands with positive sales, breaking ties by lowest id."""
    return _rank_by_sales(
        aggregate_daily_sales(
            filter_windows_with_orders(product_stats), "tm_id", "tm_name"
        ),
        "tm_id",
        limit,
    )


def rank_top_categories(product_stats: DataFrame, limit: int) -> DataFrame:
    """Return each day's top categories with positive sales, breaking ties by lowest id."""
    sales = aggregate_daily_sales(
        filter_windows_with_orders(product_stats), "category3_id", "category3_name"
    )
    return _rank_by_sales(sales, "category3_id", limit)


def rank_top_products(product_stats: DataFrame, limit: int) -> DataFrame:
    """Return each day's top products by sales. An order with two SKUs of one product counts twice in ``order_ct``."""
    sales = (
        filter_windows_with_orders(product_stats)
        .groupBy("dt", "spu_id", "spu_name")
        .agg(
            sum_money("order_amount").alias("order_amount"),
            F.sum("order_ct").alias("order_ct"),
        )
    )
    return _rank_by_sales(sales, "spu_id", limit)


def rank_top_brand_names(product_stats: DataFrame, limit: int) -> DataFrame:
    """Return each day's top brand names by sales, combining brands that share a name and including zero sales."""
    order_by = [F.desc("order_amount"), F.asc_nulls_last("tm_name")]
    return get_top_n_per_group(
        aggregate_daily_sales(product_stats, "tm_name"), ["dt"], order_by, limit
    )


def top_keywords(keyword_stats: DataFrame, limit: int) -> DataFrame:
    """Return each day's top keywords by ``raw_ct``. The weighted ``ct`` only sets their size in the word cloud."""
    weights = F.map_from_arrays(
        F.lit(list(KEYWORD_WEIGHTS)), F.lit(list(KEYWORD_WEIGHTS.values()))
    )
    counts = keyword_stats.groupBy("dt", "keyword").agg(
        F.sum("ct").alias("raw_ct"),
        sum_or_zero(F.col("ct") * weights[F.upper("source")]).alias("ct"),
    )
    return get_top_n_per_group(
        counts, ["dt"], [F.desc("raw_ct"), F.asc("keyword")], limit
    )


def aggregate_visitors_by_new_flag(visitor_stats: DataFrame) -> DataFrame:
    """Sum the five visitor measures by day and ``is_new`` flag, including unexpected flag values."""
    return visitor_stats.groupBy("dt", "is_new").agg(
        *(F.sum(name).alias(name) for name in VISITOR_MEASURES)
    )


def build_visitor_scorecard(visitor_stats: DataFrame) -> DataFrame:
    """Compute five daily metrics for new devices versus all other devices."""

    def sum_measures(condition: Column) -> Column:
        return F.struct(
            *(
                sum_or_zero(F.when(condition, F.col(name))).alias(name)
                for name in VISITOR_MEASURES
            )
        )

    is_new = F.col("is_new").eqNullSafe("1")
    daily_totals = visitor_stats.groupBy("dt").agg(
        sum_measures(is_new).alias("new"), sum_measures(~is_new).alias("old")
    )
    new_metrics = _compute_scorecard_metrics(F.col("new"))
    old_metrics = _compute_scorecard_metrics(F.col("old"))
    metric_rows = (
        F.struct(
            F.lit(metric).alias("metric"),
            new_metrics[metric].alias("new_value"),
            old_metrics[metric].alias("old_value"),
        )
        for metric in new_metrics
    )
    return daily_totals.select("dt", F.inline(F.array(*metric_rows)))


def aggregate_visitors_by_hour(visitor_stats: DataFrame) -> DataFrame:
    """Aggregate traffic by hour, omitting empty hours.

    A device counts as a unique visitor only in the hour of its first visit.
    """
    return visitor_stats.groupBy("dt", F.hour("stt").alias("hr")).agg(
        F.sum("uv_ct").alias("uv_ct"),
        sum_or_zero(F.when(F.col("is_new") == "1", F.col("uv_ct"))).alias("new_uv"),
        F.sum("pv_ct").alias("pv_ct"),
        F.sum("uj_ct").alias("uj_ct"),
    )


def build_hourly_series(visitor_stats: DataFrame) -> DataFrame:
    """Return all 24 hours ('00' to '23') of each day with traffic, filling missing hours with zeros."""
    metric_columns = ["uv_ct", "pv_ct", "new_uv"]
    metrics_by_hour = F.map_from_entries(
        F.collect_list(F.struct("hr", F.struct(*metric_columns)))
    )
    daily_stats = (
        aggregate_visitors_by_hour(visitor_stats)
        .groupBy("dt")
        .agg(metrics_by_hour.alias("busy"))
    )
    all_hours = daily_stats.withColumn("hr", F.explode(F.sequence(F.lit(0), F.lit(23))))
    filled_metrics = (
        F.coalesce(F.col("busy")[F.col("hr")][name], F.lit(0)).alias(name)
        for name in metric_columns
    )
    return all_hours.select(
        "dt", F.format_string("%02d", "hr").alias("hr"), *filled_metrics
    )


def _compute_scorecard_metrics(totals: Column) -> dict[str, Column]:
    session_count = totals["sv_ct"]
    # The dashboard rounds average session duration twice: to whole milliseconds, then to tenths of a second.
    avg_duration_ms = divide_half_up(totals["dur_sum"], session_count)
    ratios = {
        "bounce_rate": divide_half_up(100 * totals["uj_ct"], session_count, places=2),
        "seconds_per_session": F.round(avg_duration_ms / 1000, 1),
        "pages_per_session": divide_half_up(totals["pv_ct"], session_count, places=2),
    }
    has_visits = (totals["uv_ct"] > 0) & (session_count > 0)
    metrics = {"uv": totals["uv_ct"], "pv": totals["pv_ct"]}
    metrics |= {
        name: F.when(has_visits, ratio).otherwise(0) for name, ratio in ratios.items()
    }
    return {name: value.cast(MONEY_TOTAL) for name, value in metrics.items()}


def filter_windows_with_orders(product_stats: DataFrame) -> DataFrame:
    """Keep product windows with at least one order. Most have only impressions, which predicate pushdown skips."""
    return product_stats.filter(F.col("order_ct") > 0)


def _rank_by_sales(sales: DataFrame, key: str, limit: int) -> DataFrame:
    return get_top_n_per_group(
        sales.filter(F.col("order_amount") > 0),
        ["dt"],
        [F.desc("order_amount"), F.asc(key)],
        limit,
    )
