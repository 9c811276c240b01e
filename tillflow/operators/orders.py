"""Event times, interval joins and wide fact tables for orders, order lines and payments."""

from collections.abc import Collection
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.functions.documents import evaluate_once
from tillflow.functions.numbers import sum_money
from tillflow.functions.times import get_time_bounds, parse_time
from tillflow.operators.dimensions import (
    Dimensions,
    with_product,
    with_province,
    with_user,
)
from tillflow.operators.joins import interval_join
from tillflow.operators.windows import (
    SUMMARY_WINDOW,
    min_event_timestamp,
    assign_windows,
    aggregate_by_window,
)
from tillflow.schemas import (
    MONEY,
    ORDER_WIDE,
    PAYMENT_WIDE,
    PROVINCE_ATTRIBUTES,
    PROVINCE_STATS,
    UNPAID_ORDER,
)

# A header and its lines are written in one transaction, so their timestamps differ by no more than this.
LINE_JOIN_WINDOW = timedelta(seconds=5)
# An order must be paid within 15 minutes. Allow for clock skew between the order and payment services.
PAYMENT_DEADLINE = timedelta(minutes=15)
PAYMENT_CLOCK_SKEW = timedelta(seconds=5)


def created_at() -> Column:
    """Parse ``create_time`` as a timestamp, returning null if it is invalid."""
    return parse_time(F.col("create_time"))


def paid_at() -> Column:
    """Return the payment time, falling back to ``received_at`` so payments with invalid timestamps still count."""
    return F.coalesce(created_at(), "received_at")


def with_event_time(facts: DataFrame, event_time: Column) -> DataFrame:
    """Add ``event_time`` as epoch milliseconds, date and hour, plus its source and a ``reason`` if it is null."""
    time_source = F.when(created_at().isNotNull(), "create_time").when(
        event_time.isNotNull(), "received_at"
    )
    time_columns = {
        "reason": F.when(event_time.isNull(), "no_time"),
        "time_source": time_source.otherwise("none"),
        "create_ts": F.unix_millis(event_time),
    }
    return facts.withColumns(time_columns | _derive_date_hour_columns(event_time))


def orders_with_event_time(order_info: DataFrame) -> DataFrame:
    """Return order headers with a valid ``order_time``, keyed by ``order_id``."""
    orders = order_info.withColumnRenamed("id", "order_id").withColumn(
        "order_time", evaluate_once(created_at())
    )
    return orders.filter(F.isnotnull("order_time")).drop("received_at")


def details_with_event_time(order_detail: DataFrame) -> DataFrame:
    """Return order lines with a valid ``detail_time``, keyed by ``detail_id``."""
    details = order_detail.withColumnRenamed("id", "detail_id").withColumn(
        "detail_time", evaluate_once(created_at())
    )
    return details.filter(F.isnotnull("detail_time")).drop("create_time", "received_at")


def payments_with_event_time(payment_info: DataFrame) -> DataFrame:
    """Return all payments with their ``payment_time``, keyed by ``payment_id``."""
    payments = payment_info.withColumn("payment_time", evaluate_once(paid_at())).drop(
        "received_at"
    )
    return payments.withColumnsRenamed(
        {"id": "payment_id", "create_time": "payment_create_time"}
    )


def wide_orders_with_event_time(
    wide_orders: DataFrame, time_column: str = "event_time"
) -> DataFrame:
    """Add the order header's timestamp as ``time_column``, dropping rows where it is invalid."""
    return wide_orders.withColumn(time_column, evaluate_once(created_at())).filter(
        F.isnotnull(time_column)
    )


def filter_by_create_time(
    facts: DataFrame, days: Collection[date] | None, margin: timedelta
) -> DataFrame:
    """Keep facts created within the range of ``days`` plus or minus ``margin``, using predicate pushdown."""
    return (
        facts
        if days is None
        else facts.filter(F.col("create_time").between(*get_time_bounds(days, margin)))
    )


def join_order_lines(
    orders: DataFrame,
    details: DataFrame,
    tolerance: timedelta = LINE_JOIN_WINDOW,
    how: str = "inner",
    num_salts: int = 1,
) -> DataFrame:
    """Interval-join headers (the left side for ``how``) to lines whose event time is within ``tolerance``."""
    swapped_how = {"left": "right", "right": "left"}.get(how, how)
    time_columns = ("detail_time", "order_time")
    return interval_join(
        details,
        orders,
        ["order_id"],
        time_columns,
        (-tolerance, tolerance),
        swapped_how,
        num_salts,
    )


def with_dimensions(
    lines: DataFrame,
    dimensions: Dimensions,
    age_date: date | None = None,
    on_missing: str = "drop",
) -> DataFrame:
    """Add the attributes of all six dimensions to order lines."""
    lines = with_user(lines, dimensions, age_date, on_missing)
    lines = with_province(lines, dimensions, on_missing)
    return with_product(lines, dimensions, on_missing)


def order_wide(
    lines: DataFrame, dimensions: Dimensions, age_date: date | None = None
) -> DataFrame:
    """Build the wide order fact table from joined lines, dropping those with a missing dimension."""
    return to_wide_orders(with_dimensions(lines, dimensions, age_date))


def to_wide_orders(enriched: DataFrame) -> DataFrame:
    """Project enriched lines to the wide order schema. Freight is not allocated to lines."""
    derived_columns = _derive_date_hour_columns(F.col("order_time")) | {
        "split_feight_fee": F.lit(None).cast(MONEY)
    }
    return enriched.withColumns(derived_columns).select(*ORDER_WIDE.names)


def payment_wide(
    payments: DataFrame, wide_orders: DataFrame, num_salts: int = 1
) -> DataFrame:
    """Return one row per payment and order line, for payments made within the deadline.

    ``payments`` must have ``payment_time``; ``wide_orders`` needs only ``order_id`` and ``order_time``.
    The payment's ``user_id`` and ``total_amount`` replace the order's.
    """
    lines = wide_orders.drop("user_id", "total_amount").withColumnRenamed(
        "create_time", "order_create_time"
    )
    paid_lines = _join_payments(lines, payments, "inner", num_salts)
    return paid_lines.select(
        *(name for name in PAYMENT_WIDE.names if name in paid_lines.columns),
        "payment_time"
    )


def find_unpaid_orders(
    orders: DataFrame, payments: DataFrame, num_salts: int = 1
) -> DataFrame:
    """Return orders with no payment within the join interval. Duplicate deliveries are preserved."""
    joined = _join_payments(
        orders, payments.drop("user_id", "total_amount"), "left", num_salts
    )
    return joined.filter(F.isnull("payment_time")).select(*UNPAID_ORDER.names)


def aggregate_province_stats(
    sales: DataFrame, window_size: timedelta = SUMMARY_WINDOW, amount_scale: int = 2
) -> DataFrame:
    """Aggregate sales and exact distinct order counts per province and window from wide orders with ``event_time``.

    Pre-aggregating by order avoids holding a set of order ids in memory, even for a high-volume province.
    Each line is first rounded to ``amount_scale`` decimal places; use 0 to match accounts kept in whole units.
    """
    province_columns = ["province_id", *PROVINCE_ATTRIBUTES.names]
    amount = F.col("split_total_amount")
    order_totals = aggregate_by_window(
        assign_windows(sales, window_size),
        [*province_columns, "order_id"],
        amount=F.sum(
            amount if amount_scale >= MONEY.scale else F.round(amount, amount_scale)
        ),
        event_time=F.min("event_time"),
    )
    stats = aggregate_by_window(
        order_totals,
        province_columns,
        order_amount=sum_money("amount"),
        order_count=F.count("order_id"),
        ts=min_event_timestamp(),
    )
    return stats.select(*PROVINCE_STATS.names)


def _join_payments(
    orders: DataFrame, payments: DataFrame, how: str, num_salts: int
) -> DataFrame:
    time_columns = ("order_time", "payment_time")
    bounds = (-PAYMENT_CLOCK_SKEW, PAYMENT_DEADLINE)
    return interval_join(
        orders, payments, ["order_id"], time_columns, bounds, how, num_salts
    )


def _derive_date_hour_columns(timestamp: Column) -> dict[str, Column]:
    return {
        "create_date": F.date_format(timestamp, "yyyy-MM-dd"),
        "create_hour": F.date_format(timestamp, "HH"),
    }
