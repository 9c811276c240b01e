"""Streaming and batch pipelines that join, enrich and audit orders, order lines and payments."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.functions.times import TRIAL_DAY
from tillflow.operators import order_audits, order_tracking, orders
from tillflow.operators.changes import SHOP_DATABASE, get_table_changes
from tillflow.operators.dimensions import failed_lookups
from tillflow.operators.windows import union_all
from tillflow.plans import datasets
from tillflow.schemas import (
    RELEASED_LINE,
    INPUT_TABLES,
    ORDER_MATCH,
    ORDER_WIDE,
    PAYMENT_WIDE,
    UNPAID_ORDER,
    VIEW_CART_PAIR,
)
from tillflow.sources import topics
from tillflow.sources.shop import ShopReader
from tillflow.sources.warehouse import Warehouse
from tillflow.streaming import orders as live
from tillflow.streaming.changes import (
    read_change_feed,
    order_progress,
    start_dimension_upserts,
    start_order_tracking,
)
from tillflow.streaming.orders import FACT_TOLERANCE
from tillflow.streaming.runtime import (
    REPLAY_OPTIONS,
    RunMode,
    RunOptions,
    StreamRun,
    run_jobs,
)


def stream_order_wide(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    age_date: date | None = None,
    tolerance: timedelta = FACT_TOLERANCE,
    options: RunOptions | None = None,
) -> DataFrame:
    """Join the order header and line streams, enrich with all six dimensions and return the wide order topic.

    A line matches a header within five seconds of it, and is dropped if any dimension lookup fails.
    """

    def start_queries(run: StreamRun) -> None:
        live.start_order_wide(
            run, run.feed("order_info"), run.feed("order_detail"), tolerance, age_date
        )

    return run_jobs(spark, data_dir, output_dir, options, start_queries).topics.read(
        topics.WIDE_ORDERS, ORDER_WIDE
    )


def order_wide_live_dimensions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    age_date: date | None = None,
    tolerance: timedelta = FACT_TOLERANCE,
    database: str = SHOP_DATABASE,
    options: RunOptions | None = None,
) -> DataFrame:
    """Build wide orders while a concurrent job applies the CDC feed to the dimension tables.

    Each micro-batch reads the dimensions as of its processing time, so orders for SKUs added during the
    run are enriched, and earlier orders keep the earlier names. A trial run replays the stored feeds
    to both running jobs. Returns the wide order topic.
    """

    def start_queries(run: StreamRun) -> None:
        start_dimension_upserts(run, read_change_feed(run), database)
        run.settle()
        live.start_order_wide(
            run, run.feed("order_info"), run.feed("order_detail"), tolerance, age_date
        )

    trial_options = RunOptions(
        RunMode.FOLLOW, trigger_interval=timedelta(milliseconds=100), replay_batches=3
    )
    return run_jobs(
        spark, data_dir, output_dir, options, start_queries, trial_options
    ).topics.read(topics.WIDE_ORDERS, ORDER_WIDE)


def stream_await_dimensions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    tolerance: timedelta | None = None,
    database: str = SHOP_DATABASE,
    options: RunOptions | None = None,
) -> DataFrame:
    """Buffer each order line until its user, province, SKU, product, brand and category dimensions have arrived.

    Returns every line with its ``outcome``: 'direct', 'held' or, if quarantined, 'unmatched'. Dimension attributes
    and the buyer's age are as of the line's release time. The header-line join waits up to ``tolerance``, which
    defaults to one day, or unbounded in a trial run. A trial run replays the feeds with two restarts.
    """

    def start_queries(run: StreamRun) -> None:
        start_dimension_upserts(
            run, read_change_feed(run, by_time=True), database, with_history=True
        )
        run.settle()
        feeds = map(run.feed, ["order_info", "order_detail", "db_changes"])
        live.start_awaiting_dimensions(
            run, *feeds, run.patience(tolerance, FACT_TOLERANCE)
        )

    output_topics = run_jobs(
        spark, data_dir, output_dir, options, start_queries, REPLAY_OPTIONS
    ).topics
    lines_df = union_all(
        output_topics.read(topic, RELEASED_LINE)
        for topic in (topics.PENDING_ORDER_LINES, topics.UNMATCHED_ORDER_LINES)
    )
    return lines_df.fillna("unmatched", ["outcome"])


def order_lifecycle(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    database: str = SHOP_DATABASE,
    options: RunOptions | None = None,
) -> DataFrame:
    """Maintain one current row per order, with its first paid, cancelled, finished, refunding and refunded times."""

    def start_queries(run: StreamRun) -> None:
        start_order_tracking(run, run.feed("db_changes"), database)

    return order_tracking.to_order_lifecycles(
        order_progress(
            run_jobs(spark, data_dir, output_dir, options, start_queries)
        ).read()
    )


def stream_payment_wide(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    age_date: date | None = None,
    tolerance: timedelta = FACT_TOLERANCE,
    options: RunOptions | None = None,
) -> DataFrame:
    """Join each payment to its wide order lines, if the order was placed in the preceding fifteen minutes.

    Also runs the wide order job. Returns the wide payment topic.
    """

    def start_queries(run: StreamRun) -> None:
        live.start_order_wide(
            run, run.feed("order_info"), run.feed("order_detail"), tolerance, age_date
        )
        run.settle()
        live.start_payment_wide(run, run.feed("payment_info"), tolerance)

    return run_jobs(spark, data_dir, output_dir, options, start_queries).topics.read(
        topics.WIDE_PAYMENTS, PAYMENT_WIDE
    )


def stream_order_outer_join(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    how: str = "full",
    retention: timedelta = timedelta(seconds=10),
    tolerance: timedelta = FACT_TOLERANCE,
    options: RunOptions | None = None,
) -> DataFrame:
    """Join order headers (left) to lines (right) at most ``retention`` apart, emitting unmatched rows once.

    ``how`` is inner, left, right or full. Outer joins show the rows that the wide order inner join drops.
    """

    def start_queries(run: StreamRun) -> None:
        live.start_order_matching(
            run,
            run.feed("order_info"),
            run.feed("order_detail"),
            how,
            retention,
            tolerance,
        )

    return run_jobs(spark, data_dir, output_dir, options, start_queries).topics.read(
        topics.ORDER_PAYMENT_MATCHES, ORDER_MATCH
    )


def stream_unpaid_orders(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    tolerance: timedelta = FACT_TOLERANCE,
    options: RunOptions | None = None,
) -> DataFrame:
    """Emit orders that were not paid within fifteen minutes, after waiting ``tolerance`` for late events."""

    def start_queries(run: StreamRun) -> None:
        live.start_unpaid_orders(
            run, run.feed("order_info"), run.feed("payment_info"), tolerance
        )

    return run_jobs(spark, data_dir, output_dir, options, start_queries).topics.read(
        topics.UNPAID_ORDERS, UNPAID_ORDER
    )


def stream_view_cart_join(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    before: timedelta = timedelta(seconds=5),
    after: timedelta = timedelta(seconds=5),
    tolerance: timedelta = FACT_TOLERANCE,
    options: RunOptions | None = None,
) -> DataFrame:
    """Interval-join product views to cart adds on user and SKU, within ``[-before, after]`` of the view time."""

    def start_queries(run: StreamRun) -> None:
        live.start_view_cart_pairs(
            run,
            run.feed("page_log"),
            run.feed("sku_actions"),
            (-before, after),
            tolerance,
        )

    return run_jobs(spark, data_dir, output_dir, options, start_queries).topics.read(
        topics.VIEW_CART_PAIRS, VIEW_CART_PAIR
    )


def prepare_order_facts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write order headers, lines and payments with their event time, quarantining rows that have none.

    Returns the assigned event time and its source for every row.
    """
    shop = ShopReader(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    fact_sources = {
        "order": (
            shop.table("order_info").withColumn("order_id", F.col("id")),
            orders.created_at(),
        ),
        "detail": (shop.table("order_detail"), orders.created_at()),
        "payment": (shop.table("payment_info"), orders.paid_at()),
    }
    summary_columns = [
        "id",
        "order_id",
        "time_source",
        "create_ts",
        "create_date",
        "create_hour",
    ]
    summary_dfs = []
    for fact_name, (fact_df, event_time) in fact_sources.items():
        stored_dfs = warehouse.store_checked(
            f"{fact_name}_facts", orders.with_event_time(fact_df, event_time)
        )
        summary_dfs += [
            df.select(F.lit(fact_name).alias("fact"), *summary_columns)
            for df in stored_dfs
        ]
    return union_all(summary_dfs)


def order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch-join order lines to headers within five seconds of them, without dimension enrichment."""
    lag_seconds = F.unix_seconds("detail_time") - F.unix_seconds("order_time")
    return datasets.build_joined_lines(ShopReader(spark, data_dir)).select(
        "detail_id",
        "order_id",
        "sku_id",
        "sku_name",
        "sku_num",
        "order_price",
        "split_total_amount",
        "user_id",
        "province_id",
        "order_status",
        "total_amount",
        "create_time",
        lag_seconds.cast("int").alias("lag_seconds"),
    )


def enrich_lines_keep_missing(
    spark: SparkSession, data_dir: str, *, age_date: date = TRIAL_DAY
) -> DataFrame:
    """Enrich joined order lines with all six dimensions, keeping unmatched lines and listing their failed lookups."""
    shop = ShopReader(spark, data_dir)
    enriched_df = orders.with_dimensions(
        datasets.build_joined_lines(shop),
        shop.dimensions(),
        age_date,
        on_missing="keep",
    )
    return enriched_df.select(
        "detail_id",
        "order_id",
        "sku_id",
        "user_id",
        "province_id",
        "user_gender",
        "user_age",
        "province_name",
        "spu_id",
        "tm_id",
        "category3_id",
        "spu_name",
        "tm_name",
        "category3_name",
        failed_lookups().alias("missing"),
    )


def fill_partial_orders(
    spark: SparkSession, data_dir: str, *, database: str = SHOP_DATABASE
) -> DataFrame:
    """Join order lines to their headers, filling null columns in both from the latest CDC record."""
    shop = ShopReader(spark, data_dir)
    return order_audits.fill_lines_from_changes(
        shop.table("order_info"),
        shop.table("order_detail"),
        _read_table_changes(shop, database, "order_info"),
        _read_table_changes(shop, database, "order_detail"),
    )


def order_lines_price_as_of(
    spark: SparkSession, data_dir: str, *, database: str = SHOP_DATABASE
) -> DataFrame:
    """Add the SKU's point-in-time list price to each order line, for comparison with the price charged."""
    shop = ShopReader(spark, data_dir)
    sku_changes_df = _read_table_changes(shop, database, "sku_info")
    return order_audits.with_list_price_as_of(
        shop.table("order_detail"), shop.table("sku_info"), sku_changes_df
    )


def gmv_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile daily reported sales with ordered amounts by cause: join misses, failed lookups and duplicates."""
    shop = ShopReader(spark, data_dir)
    return order_audits.reconcile_sales(
        shop.table("order_info"), shop.table("order_detail"), shop.dimensions()
    )


def missing_dimension_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the missing dimension keys that exclude order lines from reports, with the sales affected by each."""
    shop = ShopReader(spark, data_dir)
    return order_audits.find_missing_dimension_keys(
        datasets.build_joined_lines(shop), shop.dimensions()
    )


def payment_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute order-to-payment delays per day and payment method, and count payments that miss the payment join."""
    shop = ShopReader(spark, data_dir)
    return order_audits.compute_payment_delays(
        shop.table("payment_info"), shop.table("order_info")
    )


def order_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each order's total with its payments and refunds, and find orphaned payments and refunds."""
    return order_tracking.compute_settlements(
        *map(
            ShopReader(spark, data_dir).table,
            ["order_info", "payment_info", "sku_actions"],
        )
    )


def channel_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute daily sales to the app channel and version that the buyer last used before ordering (last touch)."""
    shop = ShopReader(spark, data_dir)
    return order_tracking.attribute_last_touch_sales(
        datasets.build_wide_orders(shop), shop.table("page_log")
    )


def _read_table_changes(shop: ShopReader, database: str, table: str) -> DataFrame:
    return get_table_changes(
        shop.table("db_changes"), database, table, INPUT_TABLES[table]
    )
