"""Event-level page view jobs: first visits, bounces, deduplication, late arrivals and search keywords."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.functions.times import millis_to_date
from tillflow.operators import lateness, search, traffic
from tillflow.operators.traffic import BOUNCE_TIMEOUT, LIVE_TOLERANCE
from tillflow.schemas import BOUNCE, PAGE_LOG, SEGMENT
from tillflow.sources import topics
from tillflow.sources.shop import ShopReader
from tillflow.streaming.runtime import RunOptions, StreamRun, run_jobs
from tillflow.streaming.traffic import (
    VISIT_RETENTION,
    start_bounces,
    start_dropping_resent_pages,
    start_unique_visits,
)


def stream_unique_visits(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    retention: timedelta = VISIT_RETENTION,
    options: RunOptions | None = None,
) -> DataFrame:
    """Publish each device's first entry page of each day to the visit topic, and return the visits.

    The first page is chosen by arrival order. A day's state is kept for ``retention`` after the day ends.
    """

    def start_jobs(run: StreamRun) -> None:
        start_unique_visits(run, run.feed("page_log"), retention)

    visits = run_jobs(spark, data_dir, output_dir, options, start_jobs).topics.read(
        topics.UNIQUE_VISITS, PAGE_LOG
    )
    return visits.select(
        "mid",
        millis_to_date("ts").alias("dt"),
        "seq",
        "ts",
        "uid",
        *SEGMENT.names,
        "page_id",
    )


def stream_bounces(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    timeout: timedelta = BOUNCE_TIMEOUT,
    tolerance: timedelta = LIVE_TOLERANCE,
    options: RunOptions | None = None,
) -> DataFrame:
    """Publish entry pages with no follow-up page view within ``timeout`` to the bounce topic, and return them."""

    def start_jobs(run: StreamRun) -> None:
        start_bounces(run, run.feed("page_log"), tolerance, timeout)

    return run_jobs(spark, data_dir, output_dir, options, start_jobs).topics.read(
        topics.BOUNCES, BOUNCE
    )


def stream_drop_resent_pages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    retention: timedelta | None = None,
    options: RunOptions | None = None,
) -> DataFrame:
    """Deduplicate page views, keeping the first occurrence, so that client retries do not inflate traffic.

    Duplicates differ only in ``seq`` and ``received_at``. ``retention`` bounds the state size, at the cost of
    dropping views that are older than that on arrival; it defaults to one week, and is unlimited in a trial
    run. Returns the main columns of the deduplicated page views.
    """

    def start_jobs(run: StreamRun) -> None:
        start_dropping_resent_pages(run, run.feed("page_log"), run.patience(retention))

    deduplicated_pages = run_jobs(
        spark, data_dir, output_dir, options, start_jobs
    ).topics.read(topics.DISTINCT_PAGES, PAGE_LOG)
    return deduplicated_pages.select(
        "seq", "mid", "ts", "page_id", "last_page_id", "item"
    )


def daily_first_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each device's first visit per day from the stored page log, with its entry count for that day."""
    return traffic.get_daily_first_visits(ShopReader(spark, data_dir).table("page_log"))


def bounce_reasons(
    spark: SparkSession, data_dir: str, *, timeout: timedelta = BOUNCE_TIMEOUT
) -> DataFrame:
    """Classify each stored entry page as a timeout, a re-entry or a non-bounce, based on the next page view."""
    outcomes = traffic.classify_entries(
        ShopReader(spark, data_dir).table("page_log"), timeout
    )
    return outcomes.select("seq", "mid", "ts", "page_id", "gap_ms", "outcome")


def late_page_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the page views that arrive too late for the streaming jobs' 2-second and 14-second watermark delays."""
    return lateness.find_late_pages(ShopReader(spark, data_dir).table("page_log"))


def search_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each search query and count the occurrences of each word in it."""
    shop = ShopReader(spark, data_dir)
    words = search.searched_words(shop.table("page_log"), shop.dictionary())
    return (
        words.groupBy("seq", "word", "ts")
        .agg(F.count("*").alias("ct"))
        .select("seq", "word", "ct", "ts")
    )
