"""Late-data metrics for the input feeds, used to choose watermark delays for the streaming jobs."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.functions.times import is_valid_epoch_millis, to_millis
from tillflow.operators.orders import created_at
from tillflow.operators.routing import FACT_TABLES
from tillflow.operators.sequences import Sequences
from tillflow.operators.traffic import (
    LIVE_TOLERANCE,
    LIVE_VISITOR_TOLERANCE,
    add_page_event_time,
)
from tillflow.operators.windows import SUMMARY_WINDOW

# Tables whose rows have an event time in addition to their arrival time.
EVENT_TIME_TABLES = ["page_log", *FACT_TABLES]


def get_event_time(table: str) -> Column:
    """Return the event-time expression for one of the ``EVENT_TIME_TABLES``. Invalid timestamps become null."""
    ts = F.col("ts")
    return (
        F.when(is_valid_epoch_millis(ts), F.timestamp_millis(ts))
        if table == "page_log"
        else created_at()
    )


def is_future_dated(table: str, tolerance: timedelta) -> Column:
    """Check whether a row's event time is more than ``tolerance`` after its arrival time.

    Comparing against arrival time instead of the wall clock keeps the result deterministic.
    """
    return F.coalesce(
        get_event_time(table) > F.col("received_at") + tolerance, F.lit(False)
    )


def find_late_pages(pages: DataFrame) -> DataFrame:
    """Return page views that arrive after a streaming job may already have closed their window.

    ``behind_ms`` is the lag behind the maximum event time seen earlier in the feed. ``late_at_14s`` flags
    rows that are late even under the visitor summary's longer watermark delay.
    """
    pages = add_page_event_time(pages).select("seq", "mid", "ts")
    with_running_max = Sequences.of(pages, [], ["seq"]).with_earlier_max(
        pages, clock=F.col("ts")
    )
    window_ms = to_millis(SUMMARY_WINDOW)
    since_window_end = F.col("clock") - (
        F.col("ts") - F.pmod("ts", window_ms) + window_ms
    )
    return with_running_max.filter(
        since_window_end >= to_millis(LIVE_TOLERANCE)
    ).select(
        *pages.columns,
        (F.col("clock") - F.col("ts")).alias("behind_ms"),
        (since_window_end >= to_millis(LIVE_VISITOR_TOLERANCE)).alias("late_at_14s"),
    )


def compute_arrival_delays(arrivals: DataFrame) -> DataFrame:
    """Aggregate the delay from ``event_time`` to ``received_at`` by ``feed`` and arrival hour."""
    delay = F.unix_millis("received_at") - F.unix_millis("event_time")
    return arrivals.groupBy(
        "feed", F.date_trunc("hour", "received_at").alias("hour")
    ).agg(
        F.count("*").alias("row_ct"),
        F.count_if(delay.isNull()).alias("untimed_ct"),
        F.count_if(delay > to_millis(LIVE_TOLERANCE)).alias("over_2s_ct"),
        F.count_if(delay > to_millis(LIVE_VISITOR_TOLERANCE)).alias("over_14s_ct"),
        F.min(delay).alias("min_delay_ms"),
        F.max(delay).alias("max_delay_ms"),
    )
