"""Real-time dashboard tables: page view counts, running sales, trending SKUs and feed health."""

import logging
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.operators.lateness import (
    EVENT_TIME_TABLES,
    compute_arrival_delays,
    get_event_time,
)
from tillflow.operators.traffic import LIVE_TOLERANCE
from tillflow.operators.windows import union_all
from tillflow.sources.shop import ShopReader
from tillflow.streaming import monitors
from tillflow.streaming.orders import FACT_TOLERANCE, start_order_wide
from tillflow.streaming.runtime import REPLAY_OPTIONS, RunOptions, StreamRun, run_jobs

log = logging.getLogger(__name__)


def stream_final_windows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    tolerance: timedelta = LIVE_TOLERANCE,
    options: RunOptions | None = None,
) -> DataFrame:
    """Count views per page in ten-second windows, emit each finalized window once and return the table.

    Page views that arrive after their window has closed are dropped. Each micro-batch records its drops in the
    warehouse's progress table, and the exact number of unpublished page views is logged at the end of the run.
    """

    def start_queries(run: StreamRun) -> None:
        monitors.start_page_counts(
            run, run.feed("page_log", "page_id", "ts"), tolerance
        )

    warehouse = run_jobs(
        spark, data_dir, output_dir, options, start_queries, REPLAY_OPTIONS
    )
    if unpublished_count := monitors.count_unpublished_pages(warehouse):
        log.warning(
            "%d pages were dropped as late or, unless the job has drained, are in open windows",
            unpublished_count,
        )
    return monitors.page_counts(warehouse).read().drop("dt")


def stream_provisional_windows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    tolerance: timedelta | None = None,
    options: RunOptions | None = None,
) -> DataFrame:
    """Maintain provisional per-device totals in five-second windows and return the table.

    Results stay visible and current even if the stream stalls. Late page views update their window within
    ``tolerance``, which also bounds the state size. It defaults to one week, or unbounded in a trial run.
    """

    def start_queries(run: StreamRun) -> None:
        monitors.start_device_activity(
            run,
            run.feed("page_log", "mid", "ts", "during_time"),
            run.patience(tolerance),
        )

    return monitors.device_activity(
        run_jobs(spark, data_dir, output_dir, options, start_queries, REPLAY_OPTIONS)
    ).read()


def stream_daily_actions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    retention: timedelta | None = None,
    options: RunOptions | None = None,
) -> DataFrame:
    """Maintain daily counts of favourites, cart adds, refunds and comments per SKU and return the table.

    Each action is counted exactly once, even across restarts and crashes. A day accepts late data for
    ``retention``, which defaults to one week, or unbounded in a trial run.
    """

    def start_queries(run: StreamRun) -> None:
        table = monitors.daily_actions(run.warehouse)
        monitors.start_daily_actions(
            run, run.feed("sku_actions"), table, run.patience(retention)
        )

    return monitors.daily_actions(
        run_jobs(spark, data_dir, output_dir, options, start_queries)
    ).read()


def stream_running_gmv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    tolerance: timedelta = FACT_TOLERANCE,
    options: RunOptions | None = None,
) -> DataFrame:
    """Maintain per-minute sales and the daily running total, and return the table.

    Also runs the wide order job. A late order line updates its minute and all later running totals for that day.
    """

    def start_queries(run: StreamRun) -> None:
        start_order_wide(
            run, run.feed("order_info"), run.feed("order_detail"), tolerance
        )
        run.settle()
        monitors.start_running_sales(run)

    return monitors.running_sales(
        run_jobs(spark, data_dir, output_dir, options, start_queries)
    ).read()


def stream_trending_skus(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    size: timedelta = timedelta(hours=1),
    slide: timedelta = timedelta(minutes=10),
    limit: int = 10,
    tolerance: timedelta = LIVE_TOLERANCE,
    options: RunOptions | None = None,
) -> DataFrame:
    """Rank the most viewed SKUs in windows of ``size`` that advance by ``slide``, and return all rankings."""

    def start_queries(run: StreamRun) -> None:
        monitors.start_trending_skus(
            run, run.feed("page_log"), size, slide, limit, tolerance
        )

    return (
        monitors.trending_skus(
            run_jobs(spark, data_dir, output_dir, options, start_queries)
        )
        .read()
        .drop("dt")
    )


def stream_reading_sums(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    size: timedelta = monitors.SHORT_WINDOW_DURATION,
    tolerance: timedelta = LIVE_TOLERANCE,
    options: RunOptions | None = None,
) -> DataFrame:
    """Sum readings per id and window from text files of ``id,epoch_millis,value`` lines in ``data_dir``.

    Malformed lines are routed to a quarantine topic. Returns the table of sums.
    """

    def start_queries(run: StreamRun) -> None:
        monitors.start_reading_sums(
            run, spark.readStream.text(data_dir), size, tolerance
        )

    return (
        monitors.reading_sums(
            run_jobs(spark, data_dir, output_dir, options, start_queries)
        )
        .read()
        .drop("dt")
    )


def feed_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly arrival delays for the page log and each fact feed, to tune watermarks and detect outages.

    A negative delay means the source clock runs ahead, which would advance a watermark too far.
    """
    shop = ShopReader(spark, data_dir)
    arrival_dfs = (
        shop.table(name).select(
            F.lit(name).alias("feed"),
            "received_at",
            get_event_time(name).alias("event_time"),
        )
        for name in EVENT_TIME_TABLES
    )
    return compute_arrival_delays(union_all(arrival_dfs))
