"""Device journey analytics: sessionization, page flow, retention and conversion.

A *session* starts at an entry page, or at a device's first page, and runs until the device's next entry.
Inactivity and day boundaries do not end a session.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.folders import materialize
from tillflow.functions.numbers import parse_id, safe_divide, try_sum_or_zero
from tillflow.functions.times import millis_to_date
from tillflow.operators.joins import enable_skew_split
from tillflow.operators.products import PRODUCT_DETAIL_PAGE_ID
from tillflow.operators.search import searched_words
from tillflow.operators.traffic import (
    build_device_sequences,
    is_entry,
    add_page_event_time,
)

PAYMENT_PAGE = "payment"


def build_sessions(pages: DataFrame) -> DataFrame:
    """Return one row per session with its entry and exit pages, page views, duration and whether it reached payment."""
    pages = add_page_event_time(pages)
    entry_seq = F.when(is_entry(), F.col("seq"))
    with_previous_entry = build_device_sequences(pages).with_previous(
        pages, earlier_entry=entry_seq
    )
    page = F.struct("ts", "seq", "page_id")
    # Pages before a device's first entry have a null session key, so they also form a single session.
    sessions = with_previous_entry.groupBy(
        "mid", F.coalesce(entry_seq, "earlier_entry")
    ).agg(
        F.min(page).alias("first"),
        F.max(page).alias("last"),
        F.count("*").alias("pv_ct"),
        try_sum_or_zero("during_time").alias("dur_sum"),
        F.bool_or(F.col("page_id").eqNullSafe(PAYMENT_PAGE)).alias("reached_payment"),
    )
    return sessions.selectExpr(
        "first.seq AS first_seq",
        "mid",
        "first.ts AS start_ts",
        "last.ts AS end_ts",
        "first.page_id AS entry_page",
        "last.page_id AS exit_page",
        "pv_ct",
        "dur_sum",
        "reached_payment",
    )


def compute_page_flow(pages: DataFrame) -> DataFrame:
    """Count daily page-to-page transitions and each one's share of all transitions from the same origin page."""
    pages = add_page_event_time(pages).filter(F.isnotnull("page_id"))
    # Wrapping the join key in a struct makes it null-safe, as last_page_id is null on app entry.
    origin = F.struct(millis_to_date("ts").alias("dt"), "last_page_id").alias("origin")
    transitions = pages.groupBy(origin, "page_id").agg(
        F.count("*").alias("pv_ct"), F.count_distinct("mid").alias("device_ct")
    )
    transitions = materialize(transitions, "page-moves")
    origin_totals = transitions.groupBy("origin").agg(
        F.sum("pv_ct").alias("departures")
    )
    return transitions.join(enable_skew_split(origin_totals), "origin").select(
        "origin.*",
        "page_id",
        "pv_ct",
        "device_ct",
        safe_divide("pv_ct", "departures").alias("move_share"),
    )


def compute_device_retention(pages: DataFrame) -> DataFrame:
    """Compute day-N retention for cohorts of devices grouped by the date of their first app entry."""
    entries = add_page_event_time(pages).filter(is_entry())
    # Both collected arrays hold at most one element per calendar day, regardless of row or device count.
    devices = entries.groupBy("mid").agg(
        F.collect_set(millis_to_date("ts")).alias("days")
    )
    active_days = devices.select(
        F.array_min("days").alias("cohort_dt"), F.explode("days").alias("dt")
    )
    counts = active_days.groupBy(
        "cohort_dt", F.datediff("dt", "cohort_dt").alias("day_no")
    ).agg(F.count("*").alias("device_ct"))
    cohorts = counts.groupBy("cohort_dt").agg(
        F.collect_list(F.struct("day_no", "device_ct")).alias("curve"),
        F.max("device_ct").alias("cohort_size"),
    )
    curves = cohorts.select("cohort_dt", F.inline("curve"), "cohort_size")
    return curves.withColumn("retention", safe_divide("device_ct", "cohort_size"))


def compute_search_conversion(pages: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Count searches per keyword, and how many led directly to a product page or to a payment in the same session."""
    pages = add_page_event_time(pages)
    is_payment = F.col("page_id").eqNullSafe(PAYMENT_PAGE)
    with_outcomes = build_device_sequences(pages).with_next(
        pages,
        viewed=~is_entry() & F.col("page_id").eqNullSafe(PRODUCT_DETAIL_PAGE_ID),
        # Determined by whichever comes first: a payment or the entry that ends the session.
        paid=F.when(is_entry(), False).when(is_payment, True),
    )
    keywords = (
        searched_words(with_outcomes, dictionary)
        .select("seq", "word", "viewed", "paid")
        .distinct()
    )
    return keywords.groupBy(F.col("word").alias("keyword")).agg(
        F.count("*").alias("search_ct"),
        F.count_if("viewed").alias("viewed_ct"),
        F.count_if("paid").alias("paid_ct"),
    )


def compute_display_click_through(pages: DataFrame) -> DataFrame:
    """Compute SKU click-through rate per page and position, counting a click when the next page is that SKU's."""
    pages = add_page_event_time(pages)
    is_sku = F.col("item_type") == "sku_id"
    opened_sku = F.when(
        ~is_entry() & (F.col("page_id") == PRODUCT_DETAIL_PAGE_ID) & is_sku,
        parse_id(F.col("item")),
    )
    # with_next skips nulls, so wrap the nullable SKU in a struct to always get the immediately following page.
    with_next_page = build_device_sequences(pages).with_next(
        pages, next_page=F.struct(opened_sku.alias("sku_id"))
    )
    impressions = with_next_page.select(
        "page_id", "next_page", F.posexplode("displays").alias("index", "display")
    )
    displayed_sku = F.when(
        F.col("display.item_type") == "sku_id", parse_id(F.col("display.item"))
    )
    by_position = impressions.filter(displayed_sku.isNotNull()).groupBy(
        "page_id", (F.col("index") + 1).alias("pos")
    )
    was_clicked = displayed_sku == F.col("next_page.sku_id")
    counts = by_position.agg(
        F.count("*").alias("display_ct"), F.count_if(was_clicked).alias("click_ct")
    )
    return counts.withColumn("click_rate", safe_divide("click_ct", "display_ct"))
