"""Explicit schemas for the input tables, topics and warehouse tables. Schema inference is never used."""

from collections.abc import Iterable

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
    VariantType,
)

STRING = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampType()
MONEY = DecimalType(18, 2)
MONEY_TOTAL = DecimalType(28, 2)


def build_schema(
    *base_schemas: Iterable[StructField], **columns: DataType
) -> StructType:
    """Build a schema from the fields of ``base_schemas`` followed by ``columns``, all nullable."""
    base_fields = [field for base_schema in base_schemas for field in base_schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


def get_database_schema(schema: StructType) -> StructType:
    """Return a table's schema in the source database, without the ``received_at`` column added at ingestion."""
    return build_schema(field for field in schema if field.name != "received_at")


# Clickstream logs. mid is the device ID, uid the user ID, vc the app version, ch the channel and ar the area.

SEGMENT = build_schema(vc=STRING, ch=STRING, ar=STRING, is_new=STRING)
DISPLAYS = ArrayType(build_schema(item=STRING, item_type=STRING))
APP_LOG = build_schema(seq=LONG, received_at=TIMESTAMP, log_line=STRING)
PAGE_LOG = build_schema(
    build_schema(seq=LONG, received_at=TIMESTAMP, mid=STRING, uid=LONG),
    SEGMENT,
    page_id=STRING,
    last_page_id=STRING,
    item=STRING,
    item_type=STRING,
    during_time=LONG,
    displays=DISPLAYS,
    ts=LONG,
)
BOUNCE = build_schema(
    build_schema(seq=LONG, mid=STRING, ts=LONG), SEGMENT, page_id=STRING, reason=STRING
)

# Change data capture (CDC) events and their routing rules.

DB_CHANGES = build_schema(
    seq=LONG,
    received_at=TIMESTAMP,
    topic=STRING,
    op=STRING,
    before_json=STRING,
    after_json=STRING,
)
CHANGE = build_schema(
    seq=LONG,
    received_at=TIMESTAMP,
    database_name=STRING,
    table_name=STRING,
    change_type=STRING,
    before_json=STRING,
    after_json=STRING,
)
ROUTE_RULES = build_schema(
    seq=LONG,
    received_at=TIMESTAMP,
    op=STRING,
    source_table=STRING,
    operate_type=STRING,
    sink_type=STRING,
    sink_table=STRING,
    sink_columns=STRING,
    sink_pk=STRING,
    sink_extend=STRING,
)
ROUTED_CHANGE = build_schema(
    seq=LONG,
    received_at=TIMESTAMP,
    table_name=STRING,
    change_type=STRING,
    sink_type=STRING,
    sink_table=STRING,
    payload=VariantType(),
)

# Fact tables. The source database misspells freight as "feight".

ORDER_AMOUNTS = build_schema(
    total_amount=MONEY,
    activity_reduce_amount=MONEY,
    coupon_reduce_amount=MONEY,
    original_total_amount=MONEY,
    feight_fee=MONEY,
)
ORDER_INFO = build_schema(
    build_schema(id=LONG, province_id=LONG, user_id=LONG, order_status=STRING),
    ORDER_AMOUNTS,
    expire_time=STRING,
    create_time=STRING,
    operate_time=STRING,
    received_at=TIMESTAMP,
)
ORDER_DETAIL = build_schema(
    id=LONG,
    order_id=LONG,
    sku_id=LONG,
    sku_name=STRING,
    order_price=MONEY,
    sku_num=LONG,
    split_total_amount=MONEY,
    split_activity_amount=MONEY,
    split_coupon_amount=MONEY,
    create_time=STRING,
    received_at=TIMESTAMP,
)
PAYMENT_INFO = build_schema(
    id=LONG,
    order_id=LONG,
    user_id=LONG,
    total_amount=MONEY,
    subject=STRING,
    payment_type=STRING,
    create_time=STRING,
    callback_time=STRING,
    received_at=TIMESTAMP,
)
SKU_ACTIONS = build_schema(
    id=LONG,
    kind=STRING,
    user_id=LONG,
    sku_id=LONG,
    order_id=LONG,
    sku_num=LONG,
    refund_amount=MONEY,
    appraise=STRING,
    create_time=STRING,
    received_at=TIMESTAMP,
)

# Dimension tables. A SKU is a sellable item, an SPU its parent product and tm its trademark (brand).

USER_INFO = build_schema(id=LONG, birthday=STRING, gender=STRING)
SKU_INFO = build_schema(
    id=LONG, sku_name=STRING, price=MONEY, spu_id=LONG, tm_id=LONG, category3_id=LONG
)
SPU_INFO = build_schema(id=LONG, spu_name=STRING)
BASE_LOOKUP = build_schema(
    id=LONG,
    kind=STRING,
    title=STRING,
    area_code=STRING,
    iso_code=STRING,
    iso_3166_2=STRING,
)

INPUT_TABLES = {
    "app_log": APP_LOG,
    "page_log": PAGE_LOG,
    "db_changes": DB_CHANGES,
    "route_rules": ROUTE_RULES,
    "order_info": ORDER_INFO,
    "order_detail": ORDER_DETAIL,
    "payment_info": PAYMENT_INFO,
    "sku_actions": SKU_ACTIONS,
    "user_info": USER_INFO,
    "sku_info": SKU_INFO,
    "spu_info": SPU_INFO,
    "base_lookup": BASE_LOOKUP,
}

# Wide fact tables: order lines and payments enriched with dimension attributes.

PROVINCE_ATTRIBUTES = build_schema(
    province_name=STRING,
    province_area_code=STRING,
    province_iso_code=STRING,
    province_3166_2_code=STRING,
)
_LINE_FACTS = build_schema(
    build_schema(
        detail_id=LONG,
        order_id=LONG,
        sku_id=LONG,
        order_price=MONEY,
        sku_num=LONG,
        sku_name=STRING,
    ),
    build_schema(province_id=LONG, order_status=STRING, user_id=LONG),
    ORDER_AMOUNTS,
    split_feight_fee=MONEY,
    split_activity_amount=MONEY,
    split_coupon_amount=MONEY,
    split_total_amount=MONEY,
)
_LINE_DIMENSIONS = build_schema(
    PROVINCE_ATTRIBUTES,
    user_age=INT,
    user_gender=STRING,
    spu_id=LONG,
    tm_id=LONG,
    category3_id=LONG,
    spu_name=STRING,
    tm_name=STRING,
    category3_name=STRING,
)
ORDER_WIDE = build_schema(
    _LINE_FACTS,
    build_schema(
        expire_time=STRING,
        create_time=STRING,
        operate_time=STRING,
        create_date=STRING,
        create_hour=STRING,
    ),
    _LINE_DIMENSIONS,
)
PAYMENT_WIDE = build_schema(
    build_schema(
        payment_id=LONG,
        subject=STRING,
        payment_type=STRING,
        payment_create_time=STRING,
        callback_time=STRING,
    ),
    _LINE_FACTS,
    build_schema(order_create_time=STRING),
    _LINE_DIMENSIONS,
)

# Output schemas of the other streaming joins.

ORDER_MATCH = build_schema(
    side=STRING,
    order_id=LONG,
    order_time=TIMESTAMP,
    user_id=LONG,
    detail_id=LONG,
    detail_time=TIMESTAMP,
    sku_id=LONG,
)
RELEASED_LINE = build_schema(
    build_schema(
        detail_id=LONG,
        order_id=LONG,
        split_total_amount=MONEY,
        outcome=STRING,
        released_at=TIMESTAMP,
    ),
    build_schema(
        user_gender=STRING,
        user_age=INT,
        province_name=STRING,
        spu_name=STRING,
        tm_name=STRING,
        category3_name=STRING,
    ),
)
UNPAID_ORDER = build_schema(
    order_id=LONG,
    order_time=TIMESTAMP,
    user_id=LONG,
    province_id=LONG,
    total_amount=MONEY,
)
VIEW_CART_PAIR = build_schema(
    click_seq=LONG, cart_id=LONG, user_id=LONG, sku_id=LONG, lag_ms=LONG
)

# Aggregates over the window [stt, edt). ts is the row's earliest event time, in epoch milliseconds.

WINDOW = build_schema(stt=TIMESTAMP, edt=TIMESTAMP)
VISITOR_STATS = build_schema(
    WINDOW,
    SEGMENT,
    uv_ct=LONG,
    pv_ct=LONG,
    sv_ct=LONG,
    uj_ct=LONG,
    dur_sum=LONG,
    ts=LONG,
)
PRODUCT_STATS = build_schema(
    WINDOW,
    sku_id=LONG,
    sku_name=STRING,
    sku_price=MONEY,
    spu_id=LONG,
    spu_name=STRING,
    tm_id=LONG,
    tm_name=STRING,
    category3_id=LONG,
    category3_name=STRING,
    display_ct=LONG,
    click_ct=LONG,
    favor_ct=LONG,
    cart_ct=LONG,
    order_sku_num=LONG,
    order_amount=MONEY_TOTAL,
    order_ct=LONG,
    payment_amount=MONEY_TOTAL,
    paid_order_ct=LONG,
    refund_order_ct=LONG,
    refund_amount=MONEY_TOTAL,
    comment_ct=LONG,
    good_comment_ct=LONG,
    ts=LONG,
)
PROVINCE_STATS = build_schema(
    WINDOW,
    build_schema(province_id=LONG),
    PROVINCE_ATTRIBUTES,
    order_amount=MONEY_TOTAL,
    order_count=LONG,
    ts=LONG,
)
KEYWORD_STATS = build_schema(
    build_schema(keyword=STRING, ct=LONG, source=STRING), WINDOW, ts=LONG
)
