"""Order lifecycle tracking, payment settlement and channel attribution."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.folders import materialize
from tillflow.functions.numbers import sum_money
from tillflow.functions.times import parse_time
from tillflow.operators.changes import drop_deletes
from tillflow.operators.orders import created_at
from tillflow.operators.sequences import Sequences
from tillflow.operators.traffic import add_page_event_time
from tillflow.operators.windows import union_all
from tillflow.schemas import LONG, MONEY, STRING, TIMESTAMP, MONEY_TOTAL, build_schema

# Maps each milestone timestamp column to the order status code that sets it.
MILESTONES = {
    "paid_at": "1002",
    "cancelled_at": "1003",
    "finished_at": "1004",
    "refunding_at": "1005",
    "refunded_at": "1006",
}
_LATEST_VALUE_SCHEMA = build_schema(
    user_id=LONG, total_amount=MONEY, order_status=STRING, created_at=TIMESTAMP
)
# Each latest value is stored with the seq of its source change, so updates can be merged in any order.
ORDER_PROGRESS_SCHEMA = build_schema(
    order_id=LONG,
    **{
        field.name: build_schema(seq=LONG, value=field.dataType)
        for field in _LATEST_VALUE_SCHEMA
    },
    **dict.fromkeys(MILESTONES, TIMESTAMP),
)


def extract_progress_updates(order_changes: DataFrame) -> DataFrame:
    """Convert typed order inserts and updates to ``ORDER_PROGRESS_SCHEMA`` rows."""
    changes = drop_deletes(order_changes).withColumn("created_at", created_at())
    change_time = F.coalesce(parse_time(F.col("operate_time")), "received_at")
    versioned_values = {
        name: F.when(F.isnotnull(name), F.struct("seq", F.col(name).alias("value")))
        for name in _LATEST_VALUE_SCHEMA.names
    }
    milestone_times = {
        name: F.when(F.col("order_status") == code, change_time)
        for name, code in MILESTONES.items()
    }
    return changes.withColumns(
        {"order_id": F.col("id")} | versioned_values | milestone_times
    ).select(*ORDER_PROGRESS_SCHEMA.names)


def merge_progress_updates(updates: DataFrame) -> DataFrame:
    """Merge updates idempotently into one row per order, keeping the latest values and earliest milestone times."""
    latest_values = (F.max(name).alias(name) for name in _LATEST_VALUE_SCHEMA.names)
    return updates.groupBy("order_id").agg(
        *latest_values, *(F.min(name).alias(name) for name in MILESTONES)
    )


def to_order_lifecycles(progress: DataFrame) -> DataFrame:
    return progress.withColumns(
        {name: F.col(name)["value"] for name in _LATEST_VALUE_SCHEMA.names}
    )


def compute_settlements(
    order_info: DataFrame, payment_info: DataFrame, sku_actions: DataFrame
) -> DataFrame:
    """Reconcile each order's total with its payments and refunds, ignoring duplicate deliveries."""
    refunds = sku_actions.filter(F.col("kind") == "refund")
    entries = [
        order_info.selectExpr("id AS order_id", "id AS header_id", "total_amount"),
        payment_info.selectExpr(
            "order_id", "id AS payment_id", "total_amount AS paid_amount"
        ),
        refunds.selectExpr("order_id", "id AS refund_id", "refund_amount"),
    ]
    entries_by_order = (
        union_all(entries)
        .filter(F.isnotnull("order_id"))
        .distinct()
        .groupBy("order_id")
    )
    order_totals = entries_by_order.agg(
        F.count("header_id").alias("header_ct"),
        F.max("total_amount").alias("total_amount"),
        F.count("payment_id").alias("payment_ct"),
        sum_money("paid_amount").alias("paid_amount"),
        sum_money("refund_amount").alias("refund_amount"),
    )
    paid_amount = F.col("paid_amount")
    due_amount = F.col("total_amount")
    outcome = (
        F.when(F.col("header_ct") == 0, "no_order")
        .when(due_amount.isNull(), "no_total")
        .when(paid_amount == due_amount, "settled")
        .when(F.col("payment_ct") == 0, "unpaid")
        .when(paid_amount < due_amount, "underpaid")
        .otherwise("overpaid")
    )
    net_amount = (paid_amount - F.col("refund_amount")).cast(MONEY_TOTAL)
    return order_totals.withColumns(
        {"net_amount": net_amount, "outcome": outcome}
    ).drop("header_ct")


def attribute_last_touch_sales(wide_orders: DataFrame, pages: DataFrame) -> DataFrame:
    """Attribute daily sales to the channel and app version of the buyer's last page view as of the order time.

    Orders and page views are unioned into one timeline per buyer. Page views sort first on equal timestamps.
    """
    orders = wide_orders.groupBy(
        "order_id", "user_id", F.unix_millis(created_at()).alias("ts")
    )
    orders = orders.agg(F.sum("split_total_amount").alias("amount"))
    orders = orders.selectExpr(
        "user_id", "ts", "1 AS turn", "order_id AS seq", "amount"
    )
    touchpoints = add_page_event_time(pages).filter(F.isnotnull("uid"))
    touchpoints = touchpoints.selectExpr(
        "uid AS user_id", "ts", "0 AS turn", "seq", "struct(ch, vc) AS touch"
    )
    timeline = materialize(union_all([orders, touchpoints]), "touch-timeline")
    buyer_sequences = Sequences.of(timeline, ["user_id"], ["ts", "turn", "seq"])
    attributed_orders = buyer_sequences.with_previous(
        timeline, touch=F.col("touch")
    ).filter("turn = 1")
    attributed_orders = attributed_orders.selectExpr(
        "to_date(timestamp_millis(ts)) AS dt",
        "touch IS NOT NULL AS attributed",
        "touch.*",
        "user_id",
        "amount",
    )
    return attributed_orders.groupBy("dt", "attributed", "ch", "vc").agg(
        F.count("*").alias("order_ct"),
        F.count_distinct("user_id").alias("buyer_ct"),
        sum_money("amount").alias("order_amount"),
    )
