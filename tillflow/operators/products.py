"""Build product events from logs and database facts, and aggregate them into the product summary.

Every event has an ``activity``, a ``sku_id`` and an ``event_time``. Events from the database also have
``order_id``, ``sku_num`` and ``amount``, which are null where they do not apply.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.functions.documents import evaluate_once
from tillflow.functions.numbers import sum_money, parse_id, sum_or_zero
from tillflow.functions.times import parse_time
from tillflow.operators.dimensions import Dimensions, with_product
from tillflow.operators.traffic import add_page_event_time
from tillflow.operators.windows import (
    SUMMARY_WINDOW,
    min_event_timestamp,
    assign_windows,
    aggregate_by_window,
    union_all,
)
from tillflow.schemas import PRODUCT_STATS

PRODUCT_DETAIL_PAGE_ID = "good_detail"
POSITIVE_REVIEW_CODE = "1201"
ACTION_KINDS = ["favor", "cart", "refund", "comment"]


def extract_product_clicks(pages: DataFrame) -> DataFrame:
    """Return product detail page views with their ``event_time`` and ``sku_id``."""
    return _extract_sku_items(
        add_page_event_time(pages).filter(F.col("page_id") == PRODUCT_DETAIL_PAGE_ID)
    )


def build_page_events(pages: DataFrame) -> DataFrame:
    """Build a 'click' event per product detail page view and a 'display' event per SKU impression on any page."""

    def build_event(activity: str, item: Column, item_type: Column) -> Column:
        return F.struct(
            F.lit(activity).alias("activity"),
            item.alias("item"),
            item_type.alias("item_type"),
        )

    click = build_event(
        "click",
        F.col("item"),
        F.when(F.col("page_id") == PRODUCT_DETAIL_PAGE_ID, F.col("item_type")),
    )
    impressions = F.transform(
        "displays",
        lambda display: build_event("display", display["item"], display["item_type"]),
    )
    events = add_page_event_time(pages).select(
        "event_time",
        F.inline(F.array_append(F.coalesce(impressions, F.array()), click)),
    )
    return _extract_sku_items(events).select("activity", "sku_id", "event_time")


def build_action_events(sku_actions: DataFrame) -> DataFrame:
    """Build favourite, add-to-cart, refund and comment events. An add-to-cart is one event regardless of quantity."""
    kind = F.col("kind")
    is_positive_review = (kind == "comment") & (
        F.col("appraise") == POSITIVE_REVIEW_CODE
    )
    return _build_events(
        sku_actions.filter(kind.isin(ACTION_KINDS)),
        activity=F.when(is_positive_review, "good_comment").otherwise(kind),
        time="create_time",
        order_id=F.when(kind == "refund", F.col("order_id")),
        sku_num=F.lit(None),
        amount=F.when(kind == "refund", F.col("refund_amount")),
    )


def build_order_events(wide_orders: DataFrame) -> DataFrame:
    """Build an 'order' event per order line, using the header's timestamp."""
    amount = F.col("split_total_amount")
    return _build_events(
        wide_orders,
        F.lit("order"),
        "create_time",
        F.col("order_id"),
        F.col("sku_num"),
        amount,
    )


def build_payment_events(wide_payments: DataFrame) -> DataFrame:
    """Build a 'payment' event per paid line, using the line's amount and the payment's creation time."""
    amount = F.col("split_total_amount")
    return _build_events(
        wide_payments,
        F.lit("payment"),
        "payment_create_time",
        F.col("order_id"),
        F.lit(None),
        amount,
    )


def aggregate_product_windows(
    event_dfs: Sequence[DataFrame], window_size: timedelta = SUMMARY_WINDOW
) -> DataFrame:
    """Aggregate product metrics per SKU and window. At least one input must have an ``order_id`` column.

    Inputs with ``order_id`` are pre-aggregated by order, which gives exact distinct order counts without
    holding a set of ids for a hot SKU. Page events, which make up most of the volume, skip that step.
    """
    db_events = assign_windows(
        union_all(df for df in event_dfs if "order_id" in df.columns), window_size
    )
    order_totals = aggregate_by_window(
        db_events,
        ["sku_id", "activity", "order_id"],
        events=F.count("*"),
        sku_num=F.sum("sku_num"),
        amount=F.sum("amount"),
        event_time=F.min("event_time"),
    )
    page_event_dfs = (
        assign_windows(df, window_size)
        for df in event_dfs
        if "order_id" not in df.columns
    )
    all_events = union_all(
        [order_totals, *(df.withColumn("events", F.lit(1)) for df in page_event_dfs)]
    )

    def when_activity(column: str, *activities: str) -> Column:
        return F.when(F.col("activity").isin(*activities), F.col(column))

    return aggregate_by_window(
        all_events,
        ["sku_id"],
        display_ct=sum_or_zero(when_activity("events", "display")),
        click_ct=sum_or_zero(when_activity("events", "click")),
        favor_ct=sum_or_zero(when_activity("events", "favor")),
        cart_ct=sum_or_zero(when_activity("events", "cart")),
        order_sku_num=sum_or_zero(when_activity("sku_num", "order")),
        order_amount=sum_money(when_activity("amount", "order")),
        order_ct=F.count(when_activity("order_id", "order")),
        payment_amount=sum_money(when_activity("amount", "payment")),
        paid_order_ct=F.count(when_activity("order_id", "payment")),
        refund_order_ct=F.count(when_activity("order_id", "refund")),
        refund_amount=sum_money(when_activity("amount", "refund")),
        comment_ct=sum_or_zero(when_activity("events", "comment", "good_comment")),
        good_comment_ct=sum_or_zero(when_activity("events", "good_comment")),
        ts=min_event_timestamp(),
    ).drop("window")


def enrich_product_windows(windows: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Add product attributes to the output of ``aggregate_product_windows``, dropping SKUs with a missing dimension."""
    return with_product(windows, dimensions).select(*PRODUCT_STATS.names)


def _extract_sku_items(df: DataFrame) -> DataFrame:
    sku_items = df.filter(F.col("item_type") == "sku_id").withColumn(
        "sku_id", evaluate_once(parse_id(F.col("item")))
    )
    return sku_items.filter(F.isnotnull("sku_id"))


def _build_events(
    df: DataFrame,
    activity: Column,
    time: str,
    order_id: Column,
    sku_num: Column,
    amount: Column,
) -> DataFrame:
    events = df.select(
        activity.alias("activity"),
        "sku_id",
        evaluate_once(parse_time(F.col(time))).alias("event_time"),
        order_id.alias("order_id"),
        sku_num.cast("long").alias("sku_num"),
        amount.alias("amount"),
    )
    return events.filter(F.isnotnull("sku_id") & F.isnotnull("event_time"))
