"""Backfill and audit order facts, deduplicating records from at-least-once delivery."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillflow.folders import materialize
from tillflow.functions.numbers import sum_money, sum_or_zero
from tillflow.operators.changes import drop_deletes
from tillflow.operators.dimensions import (
    DIMENSION_LOOKUPS,
    SKU_FOREIGN_KEYS,
    Dimensions,
    failed_lookups,
    lookup,
)
from tillflow.operators.joins import enable_skew_split
from tillflow.operators.orders import (
    LINE_JOIN_WINDOW,
    PAYMENT_CLOCK_SKEW,
    PAYMENT_DEADLINE,
    created_at,
    details_with_event_time,
    orders_with_event_time,
    payments_with_event_time,
    with_dimensions,
)
from tillflow.operators.ranking import get_latest_per_key
from tillflow.operators.sequences import Sequences
from tillflow.schemas import ORDER_AMOUNTS

_FILLED_FROM_HEADER = [
    "order_status",
    "user_id",
    *ORDER_AMOUNTS.names,
    "create_time",
    "create_date",
]
_FILLED_FROM_LINE = ["sku_id", "sku_name", "order_price", "sku_num"]
_NEVER_FILLED = ["split_total_amount", "split_activity_amount", "split_coupon_amount"]


def fill_nulls(
    df: DataFrame, fallback_df: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Fill nulls in ``columns`` with values from ``fallback_df``, joined on ``key``."""
    joined = df.join(
        fallback_df.select(key, F.struct(*columns).alias("_second")), key, "left"
    )
    return joined.withColumns(
        {name: F.coalesce(name, f"_second.{name}") for name in columns}
    ).drop("_second")


def fill_lines_from_changes(
    order_info: DataFrame,
    order_detail: DataFrame,
    header_changes: DataFrame,
    line_changes: DataFrame,
) -> DataFrame:
    """Join order lines to their headers, filling nulls in both from their latest CDC after images."""

    def get_latest_images(changes: DataFrame) -> DataFrame:
        return get_latest_per_key(drop_deletes(changes), ["id"], "seq")

    def with_create_date(headers: DataFrame) -> DataFrame:
        return headers.withColumn(
            "create_date", F.date_format(created_at(), "yyyy-MM-dd")
        )

    headers = (
        with_create_date(order_info)
        .select("id", *_FILLED_FROM_HEADER)
        .dropDuplicates(["id"])
    )
    headers = fill_nulls(
        headers,
        with_create_date(get_latest_images(header_changes)),
        "id",
        _FILLED_FROM_HEADER,
    )
    lines = fill_nulls(
        order_detail.dropDuplicates(["id"]),
        get_latest_images(line_changes),
        "id",
        _FILLED_FROM_LINE,
    )
    lines = lines.selectExpr(
        "id AS detail_id", "order_id", *_FILLED_FROM_LINE, *_NEVER_FILLED
    )
    joined = lines.join(
        enable_skew_split(headers).withColumnRenamed("id", "order_id"), "order_id"
    )
    return joined.select(
        "detail_id",
        "order_id",
        *_FILLED_FROM_HEADER,
        *_FILLED_FROM_LINE,
        *_NEVER_FILLED,
    )


def with_list_price_as_of(
    order_detail: DataFrame, skus: DataFrame, sku_changes: DataFrame
) -> DataFrame:
    """Return each order line with its SKU's list price as of the line's creation time.

    The as-of join unions lines and price changes into one timeline per SKU, so its cost scales with the
    sum of their row counts rather than the product. Price changes sort first on equal timestamps.
    """
    lines = (
        details_with_event_time(order_detail)
        .select("detail_id", "sku_id", "order_price", "detail_time")
        .distinct()
    )
    lines = lines.selectExpr(
        "sku_id",
        "unix_micros(detail_time) AS at",
        "1 AS turn",
        "detail_id AS tie",
        "detail_id",
        "order_price",
    )
    price_changes = drop_deletes(sku_changes).filter(F.isnotnull("price"))
    price_changes = price_changes.selectExpr(
        "id AS sku_id",
        "unix_micros(received_at) AS at",
        "0 AS turn",
        "seq AS tie",
        "struct(seq, price) AS change",
    )
    timeline = materialize(
        lines.unionByName(price_changes, allowMissingColumns=True), "price-timeline"
    )
    sku_sequences = Sequences.of(timeline, ["sku_id"], ["at", "turn", "tie"])
    priced_lines = sku_sequences.with_previous(timeline, change=F.col("change")).filter(
        F.col("turn") == 1
    )
    return lookup(
        priced_lines, skus.select("id", "price"), "sku_id", on_missing="keep"
    ).select(
        "detail_id",
        "sku_id",
        "order_price",
        F.coalesce("change.price", "price").alias("list_price"),
        F.col("change.seq").alias("price_seq"),
    )


def reconcile_sales(
    order_info: DataFrame, order_detail: DataFrame, dimensions: Dimensions
) -> DataFrame:
    """Reconcile order lines against reported sales, by arrival date and processing outcome.

    ``line_amount`` is the deduplicated amount ordered. ``reported_amount`` is the amount in the summaries,
    which count a line once per combination of line delivery and header delivery.
    """
    lines = order_detail.groupBy(
        "id",
        "order_id",
        "sku_id",
        "split_total_amount",
        created_at().alias("detail_time"),
        F.to_date("received_at").alias("dt"),
    ).agg(F.count("*").alias("line_copies"))
    headers = order_info.groupBy(
        F.col("id").alias("order_id"),
        "user_id",
        "province_id",
        created_at().alias("order_time"),
    ).agg(F.count("*").alias("header_copies"))
    enriched = with_dimensions(
        lines.join(headers, "order_id", "left"), dimensions, on_missing="keep"
    )
    lag_seconds = F.unix_seconds("detail_time") - F.unix_seconds("order_time")
    outcome = (
        F.when(F.isnull("header_copies"), "no_order")
        .when(lag_seconds.isNull(), "bad_time")
        .when(F.abs(lag_seconds) > LINE_JOIN_WINDOW.total_seconds(), "out_of_range")
        .when(failed_lookups() != "", "no_dimension")
        .otherwise("counted")
    )
    reported_amount = F.col("split_total_amount") * (
        F.col("line_copies") * F.col("header_copies")
    )
    return (
        enriched.withColumn("outcome", outcome)
        .groupBy("dt", "outcome")
        .agg(
            F.count("*").alias("line_ct"),
            sum_money("split_total_amount").alias("line_amount"),
            sum_money(F.when(F.col("outcome") == "counted", reported_amount)).alias(
                "reported_amount"
            ),
        )
    )


def find_missing_dimension_keys(lines: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Find foreign keys with no dimension row, along with the line count and sales amount each one blocks.

    The product, brand and category of a missing SKU are not reported, since the fix is to add the SKU.
    """

    def build_lookup_failure(key: str, name: str) -> Column:
        was_attempted = (
            F.isnotnull("found_sku_id") if key in SKU_FOREIGN_KEYS else F.lit(True)
        )
        failure = F.struct(F.lit(name).alias("lookup"), F.col(key).alias("id"))
        return F.when(was_attempted & F.isnull(f"found_{key}"), failure)

    failures = F.array_compact(
        F.array(
            *(
                build_lookup_failure(key, name)
                for key, name in DIMENSION_LOOKUPS.items()
            )
        )
    )
    enriched = with_dimensions(lines, dimensions, on_missing="keep")
    blocked_lines = enriched.select(
        F.inline(failures), "split_total_amount", "order_time"
    )
    return blocked_lines.groupBy("lookup", "id").agg(
        F.count("*").alias("line_ct"),
        sum_money("split_total_amount").alias("blocked_amount"),
        F.min("order_time").alias("first_needed"),
    )


def compute_payment_delays(payment_info: DataFrame, order_info: DataFrame) -> DataFrame:
    """Compute total payments, payments within the join interval and median delay per day and payment method.

    The median is exact. It is computed from a histogram with one-second buckets, whose size does not
    grow with the number of payments.
    """
    payments = payments_with_event_time(payment_info).select(
        "payment_id", "order_id", "payment_type", "total_amount", "payment_time"
    )
    orders = (
        orders_with_event_time(order_info)
        .groupBy("order_id")
        .agg(F.min("order_time").alias("order_time"))
    )
    delays = payments.distinct().join(enable_skew_split(orders), "order_id", "left")
    histogram = delays.groupBy(
        F.to_date("payment_time").alias("dt"),
        "payment_type",
        (F.unix_seconds("payment_time") - F.unix_seconds("order_time")).alias("delay"),
    ).agg(F.count("*").alias("payments"), F.sum("total_amount").alias("amount"))

    delay = F.col("delay")
    payment_count = F.col("payments")
    window_spec = Window.partitionBy("dt", "payment_type")
    matched_count = F.sum(F.when(delay.isNotNull(), payment_count))
    cumulative = histogram.withColumns(
        {
            "so_far": matched_count.over(window_spec.orderBy("delay")),
            "in_all": matched_count.over(window_spec),
        }
    )
    lower_median = F.min(F.when(2 * F.col("so_far") >= F.col("in_all"), delay))
    upper_median = F.min(F.when(2 * F.col("so_far") > F.col("in_all"), delay))
    in_range = delay.between(
        -PAYMENT_CLOCK_SKEW.total_seconds(), PAYMENT_DEADLINE.total_seconds()
    )
    return cumulative.groupBy("dt", "payment_type").agg(
        F.sum(payment_count).alias("payment_ct"),
        sum_money("amount").alias("amount"),
        sum_or_zero(F.when(in_range, payment_count)).alias("in_range_ct"),
        sum_or_zero(F.when(delay.isNull(), payment_count)).alias("no_order_ct"),
        ((lower_median + upper_median) / 2).alias("median_delay"),
    )
