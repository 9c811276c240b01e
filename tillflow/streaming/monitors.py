"""Streaming jobs for real-time dashboards. Some append finalized windows; others upsert windows that are still open."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillflow.functions.numbers import sum_money, try_sum_or_zero, sum_or_zero
from tillflow.functions.times import is_valid_epoch_millis
from tillflow.operators import orders, products, traffic
from tillflow.operators.ranking import get_top_n_per_group
from tillflow.operators.windows import (
    SUMMARY_WINDOW,
    get_clock_column_name,
    assign_windows,
    aggregate_by_window,
    sum_by_window,
)
from tillflow.schemas import (
    DATE,
    DOUBLE,
    INT,
    LONG,
    STRING,
    TIMESTAMP,
    MONEY_TOTAL,
    WINDOW,
    build_schema,
)
from tillflow.sources import topics
from tillflow.sources.delimited import parse_delimited
from tillflow.sources.tables import DayTable, KeyedTable
from tillflow.sources.warehouse import Warehouse
from tillflow.streaming.orders import wide_orders
from tillflow.streaming.progress import progress
from tillflow.streaming.runtime import StreamingJob, StreamRun

READING_SCHEMA = build_schema(id=STRING, ts=LONG, vc=DOUBLE)
SHORT_WINDOW_DURATION = timedelta(seconds=5)


def page_counts(warehouse: Warehouse) -> DayTable:
    """Return the output table of ``start_page_counts``."""
    return warehouse.day_table(
        "page_counts",
        build_schema(WINDOW, page_id=STRING, pv_ct=LONG),
        F.to_date("stt"),
    )


def start_page_counts(
    run: StreamRun, pages_df: DataFrame, watermark_delay: timedelta
) -> None:
    """Append view counts per page when each window closes, then evict its state and drop its late events."""
    job = StreamingJob(run, "page_counts", holds_results=True)
    views_df = assign_windows(
        job.watermarked(traffic.add_page_event_time(pages_df), watermark_delay),
        SUMMARY_WINDOW,
    )
    job.start(
        aggregate_by_window(views_df, ["page_id"], pv_ct=F.count("*")),
        page_counts(run.warehouse).create().append,
    )


def count_unpublished_pages(warehouse: Warehouse) -> int:
    """Count page views that ``start_page_counts`` read but has not published. After a drain, these are the late drops."""
    input_counts_df = (
        progress(warehouse)
        .filter(F.col("job") == "page_counts")
        .selectExpr("timed_rows AS pages")
    )
    published_counts_df = page_counts(warehouse).read().selectExpr("-pv_ct AS pages")
    return (
        input_counts_df.unionByName(published_counts_df)
        .agg(sum_or_zero("pages"))
        .first()[0]
    )


def device_activity(warehouse: Warehouse) -> KeyedTable:
    """Return the output table of ``start_device_activity``."""
    schema = build_schema(build_schema(mid=STRING), WINDOW, pv_ct=LONG, dur_sum=LONG)
    return warehouse.keyed_table("device_activity", schema, ["mid", "stt"])


def start_device_activity(
    run: StreamRun, pages_df: DataFrame, watermark_delay: timedelta
) -> None:
    """Upsert each device's five-second aggregates after every batch, whether or not their windows have closed."""
    job = StreamingJob(run, "device_activity")
    table = device_activity(run.warehouse)
    views_df = assign_windows(
        job.watermarked(traffic.add_page_event_time(pages_df), watermark_delay),
        SHORT_WINDOW_DURATION,
    )
    activity_df = aggregate_by_window(
        views_df, ["mid"], pv_ct=F.count("*"), dur_sum=try_sum_or_zero("during_time")
    )
    job.start(
        activity_df, lambda updates_df, _batch_name: table.upsert(updates_df), "update"
    )


def daily_actions(warehouse: Warehouse) -> KeyedTable:
    """Return the output table of ``start_daily_actions``."""
    schema = build_schema(
        dt=DATE,
        sku_id=LONG,
        kind=STRING,
        action_ct=LONG,
        first_time=TIMESTAMP,
        last_time=TIMESTAMP,
    )
    return warehouse.keyed_table("daily_actions", schema, ["dt", "sku_id", "kind"])


def start_daily_actions(
    run: StreamRun, sku_actions_df: DataFrame, table: KeyedTable, retention: timedelta
) -> None:
    """Upsert daily counts per SKU and action kind, accepting late events for ``retention`` after the day ends.

    The table receives totals rather than increments, so writes are idempotent.
    """
    job = StreamingJob(run, "daily_actions")
    actions_df = sku_actions_df.select(
        "sku_id", "kind", orders.created_at().alias("time")
    ).dropna()
    actions_df = actions_df.withColumn("day", F.date_trunc("day", "time"))
    actions_df = job.watermarked(actions_df, retention + timedelta(days=1), "day")
    totals_df = actions_df.groupBy(
        get_clock_column_name("day"), F.to_date("day").alias("dt"), "sku_id", "kind"
    ).agg(
        F.count("*").alias("action_ct"),
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
    )
    job.start(
        totals_df, lambda updates_df, _batch_name: table.upsert(updates_df), "update"
    )


def running_sales(warehouse: Warehouse) -> KeyedTable:
    """Return the output table of ``start_running_sales``."""
    schema = build_schema(
        stt=TIMESTAMP, order_amount=MONEY_TOTAL, running_amount=MONEY_TOTAL
    )
    return warehouse.keyed_table("running_sales", schema, ["stt"])


def start_running_sales(run: StreamRun) -> None:
    """Upsert per-minute sales and the daily running total from the wide order topic.

    There is no watermark: the state is one sum per minute, so even a very late order line updates its day's totals.
    """
    table = running_sales(run.warehouse)
    sales_df = orders.wide_orders_with_event_time(wide_orders(run))
    minute_sales_df = sales_df.groupBy(
        F.date_trunc("minute", "event_time").alias("stt")
    ).agg(sum_money("split_total_amount").alias("order_amount"))

    def write_batch(updates_df: DataFrame, _batch_name: str) -> None:
        unchanged_df = (
            table.read().drop("running_amount").join(updates_df, "stt", "anti")
        )
        affected_days_df = updates_df.groupBy(F.to_date("stt").alias("dt")).agg(
            F.min("stt").alias("revised_from")
        )
        merged_df = (
            updates_df.unionByName(unchanged_df)
            .withColumn("dt", F.to_date("stt"))
            .join(affected_days_df, "dt")
        )
        running_total = (
            F.sum("order_amount")
            .over(Window.partitionBy("dt").orderBy("stt"))
            .cast(MONEY_TOTAL)
        )
        table.upsert(
            merged_df.withColumn("running_amount", running_total).filter(
                "stt >= revised_from"
            )
        )

    StreamingJob(run, "running_sales").start(
        minute_sales_df, write_batch, "update", cache=True
    )


def trending_skus(warehouse: Warehouse) -> DayTable:
    """Return the output table of ``start_trending_skus``."""
    schema = build_schema(WINDOW, place=INT, sku_id=LONG, click_ct=LONG)
    return warehouse.day_table("trending_skus", schema, F.to_date("stt"))


def start_trending_skus(
    run: StreamRun,
    pages_df: DataFrame,
    window_duration: timedelta,
    slide_duration: timedelta,
    limit: int,
    watermark_delay: timedelta,
) -> None:
    """Append the most clicked SKUs of each sliding window. All counts for a window are emitted in the same batch."""
    job = StreamingJob(run, "trending_skus", holds_results=True)
    table = trending_skus(run.warehouse).create()
    clicks_df = assign_windows(
        job.watermarked(products.extract_product_clicks(pages_df), watermark_delay),
        window_duration,
        slide_duration,
    )

    def write_batch(counts_df: DataFrame, batch_name: str) -> None:
        table.append(
            get_top_n_per_group(
                counts_df, ["stt", "edt"], [F.desc("click_ct"), F.asc("sku_id")], limit
            ),
            batch_name,
        )

    job.start(
        aggregate_by_window(clicks_df, ["sku_id"], click_ct=F.count("*")), write_batch
    )


def reading_sums(warehouse: Warehouse) -> DayTable:
    """Return the output table of ``start_reading_sums``."""
    schema = build_schema(build_schema(id=STRING), WINDOW, line_ct=LONG, vc_sum=DOUBLE)
    return warehouse.day_table("reading_sums", schema, F.to_date("stt"))


def start_reading_sums(
    run: StreamRun,
    lines_df: DataFrame,
    window_duration: timedelta,
    watermark_delay: timedelta,
) -> None:
    """Parse ``id,ts,vc`` text lines, sum ``vc`` per id and window, and quarantine invalid lines."""
    parsed_df = parse_delimited(lines_df, READING_SCHEMA)
    is_valid = F.col("readable") & is_valid_epoch_millis(F.col("ts"))
    rejected_df = parsed_df.filter(~is_valid).selectExpr("value AS line")
    StreamingJob(run, "rejected_readings").start_publishing(
        rejected_df, topics.REJECTED_READINGS
    )

    job = StreamingJob(run, "reading_sums", holds_results=True)
    readings_df = job.watermarked(
        parsed_df.filter(is_valid).withColumn("event_time", F.timestamp_millis("ts")),
        watermark_delay,
    )
    job.start(
        sum_by_window(readings_df, "id", "vc", window_duration),
        reading_sums(run.warehouse).create().append,
    )
