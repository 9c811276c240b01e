"""Dashboard reports, computed from the stored summary tables.

With ``warehouse_dir``, a report reads only the summary table stored there. With ``data_dir``, the summary
is first built from the source tables and written to a temporary directory. ``day`` is an integer in
``yyyyMMdd`` format, or 0 for today; if omitted, the report covers all days.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.functions.times import TRIAL_DAY, resolve_day
from tillflow.operators import reports
from tillflow.operators.windows import union_all
from tillflow.plans import datasets
from tillflow.session import bounded_tasks
from tillflow.sources.shop import ShopReader
from tillflow.sources.warehouse import Warehouse

# A summary table's name and a function that builds the subset of it that a report needs.
_SummarySource = tuple[str, Callable[[ShopReader], DataFrame]]
_VISITOR_SOURCE: _SummarySource = "visitor", datasets.visitor_summary
_PRODUCT_SOURCE: _SummarySource = "product", datasets.product_summary
_SALES_SOURCE: _SummarySource = "product", datasets.sales_summary
_PROVINCE_SOURCE: _SummarySource = "province", datasets.province_summary
_KEYWORD_SOURCE: _SummarySource = "keyword", datasets.keyword_summary


def daily_gmv(
    spark: SparkSession,
    data_dir: str | None = None,
    warehouse_dir: str | None = None,
    *,
    day: int | None = None,
) -> DataFrame:
    """Return the total order amount per day, or 0 if the requested ``day`` has no sales."""
    stats = reports.filter_windows_with_orders(
        _load_summary(spark, data_dir, warehouse_dir, _SALES_SOURCE, day)
    )
    if day is not None:
        stats = union_all(
            [stats, spark.range(1).select(F.lit(resolve_day(spark, day)).alias("dt"))]
        )
    return reports.aggregate_daily_sales(stats)


def gmv_by_province(
    spark: SparkSession,
    data_dir: str | None = None,
    warehouse_dir: str | None = None,
    *,
    day: int | None = None,
) -> DataFrame:
    """Return the order amount per province and day, for the sales map."""
    stats = _load_summary(spark, data_dir, warehouse_dir, _PROVINCE_SOURCE, day)
    return reports.aggregate_daily_sales(stats, "province_id", "province_name")


def top_brands(
    spark: SparkSession,
    data_dir: str | None = None,
    warehouse_dir: str | None = None,
    *,
    day: int | None = None,
    limit: int = 10,
) -> DataFrame:
    """Return each day's best-selling brands."""
    return reports.rank_top_brands(
        _load_summary(spark, data_dir, warehouse_dir, _SALES_SOURCE, day), limit
    )


def top_categories(
    spark: SparkSession,
    data_dir: str | None = None,
    warehouse_dir: str | None = None,
    *,
    day: int | None = None,
    limit: int = 10,
) -> DataFrame:
    """Return each day's best-selling categories."""
    return reports.rank_top_categories(
        _load_summary(spark, data_dir, warehouse_dir, _SALES_SOURCE, day), limit
    )


def top_products(
    spark: SparkSession,
    data_dir: str | None = None,
    warehouse_dir: str | None = None,
    *,
    day: int | None = None,
    limit: int = 10,
) -> DataFrame:
    """Return each day's best-selling products, with their order counts."""
    return reports.rank_top_products(
        _load_summary(spark, data_dir, warehouse_dir, _SALES_SOURCE, day), limit
    )


def top_brand_names(
    spark: SparkSession,
    data_dir: str | None = None,
    warehouse_dir: str | None = None,
    *,
    day: int | None = None,
    limit: int = 5,
) -> DataFrame:
    """Return each day's best-selling brands, grouped by name rather than ID and including those with no sales."""
    return reports.rank_top_brand_names(
        _load_summary(spark, data_dir, warehouse_dir, _PRODUCT_SOURCE, day), limit
    )


def top_keywords(
    spark: SparkSession,
    data_dir: str | None = None,
    warehouse_dir: str | None = None,
    *,
    day: int | None = None,
    limit: int = 20,
) -> DataFrame:
    """Return each day's most searched keywords, with the weighted score that sizes them in the word cloud."""
    return reports.top_keywords(
        _load_summary(spark, data_dir, warehouse_dir, _KEYWORD_SOURCE, day), limit
    )


def visitor_stats_for_day(
    spark: SparkSession,
    data_dir: str | None = None,
    warehouse_dir: str | None = None,
    *,
    day: int | None = None,
) -> DataFrame:
    """Return the stored visitor summary rows whose window starts on ``day`` (today by default)."""
    if day is None:
        day = 0 if warehouse_dir else int(f"{TRIAL_DAY:%Y%m%d}")
    return _load_summary(spark, data_dir, warehouse_dir, _VISITOR_SOURCE, day).drop(
        "dt"
    )


def visitors_by_newness(
    spark: SparkSession,
    data_dir: str | None = None,
    warehouse_dir: str | None = None,
    *,
    day: int | None = None,
) -> DataFrame:
    """Return daily visitors, page views, sessions, bounces and total duration, grouped by the new-device flag."""
    return reports.aggregate_visitors_by_new_flag(
        _load_summary(spark, data_dir, warehouse_dir, _VISITOR_SOURCE, day)
    )


def visitor_scorecard(
    spark: SparkSession,
    data_dir: str | None = None,
    warehouse_dir: str | None = None,
    *,
    day: int | None = None,
) -> DataFrame:
    """Compare new and returning visitors per day: visitors, views, bounce rate, and duration and pages per session."""
    return reports.build_visitor_scorecard(
        _load_summary(spark, data_dir, warehouse_dir, _VISITOR_SOURCE, day)
    )


def visitors_by_hour(
    spark: SparkSession,
    data_dir: str | None = None,
    warehouse_dir: str | None = None,
    *,
    day: int | None = None,
) -> DataFrame:
    """Return visitors, new visitors, page views and bounces for each hour with traffic."""
    return reports.aggregate_visitors_by_hour(
        _load_summary(spark, data_dir, warehouse_dir, _VISITOR_SOURCE, day)
    )


def hourly_series(
    spark: SparkSession,
    data_dir: str | None = None,
    warehouse_dir: str | None = None,
    *,
    day: int | None = None,
) -> DataFrame:
    """Return 24 hourly data points per day for the traffic chart, zero-filling hours with no traffic."""
    return reports.build_hourly_series(
        _load_summary(spark, data_dir, warehouse_dir, _VISITOR_SOURCE, day)
    )


def _load_summary(
    spark: SparkSession,
    data_dir: str | None,
    warehouse_dir: str | None,
    source: _SummarySource,
    day: int | None,
) -> DataFrame:
    if (data_dir is None) == (warehouse_dir is None):
        raise ValueError("A report needs either data_dir or warehouse_dir")
    summary_name, build_summary = source
    table = Warehouse(spark, warehouse_dir).summary(summary_name)
    if warehouse_dir is None:
        shop = ShopReader(spark, data_dir)
        with bounded_tasks(spark, shop.size()):
            table.replace(build_summary(shop))
    return table.read(None if day is None else [resolve_day(spark, day)])
