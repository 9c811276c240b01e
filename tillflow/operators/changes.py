"""Validate and normalize the change data capture (CDC) feed, and extract per-table changes from it.

An *image* is the JSON object of a full row before or after a change.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillflow.folders import materialize
from tillflow.functions.documents import (
    VARIANT_MAP_SCHEMA,
    to_json_record,
    evaluate_once,
    parse_json_object,
    string_struct_schema,
    cast_fields,
    normalize_json_numbers,
)
from tillflow.functions.numbers import sum_money, try_parse_as, parse_integer
from tillflow.operators.sequences import Sequences
from tillflow.schemas import CHANGE, DB_CHANGES, MONEY, get_database_schema

SHOP_DATABASE = "shop"

# The feed's operation codes. A snapshot read counts as an insert.
CHANGE_TYPES = {"c": "insert", "r": "insert", "u": "update", "d": "delete"}

# Sentinel sequence number for rows that were stored before the feed began.
SNAPSHOT_SEQ = -(2**63)

_ID_ONLY_SCHEMA = string_struct_schema(["id"])


def validate_changes(
    feed: DataFrame,
    image_schema: str = _ID_ONLY_SCHEMA,
    before_schema: str | None = None,
) -> DataFrame:
    """Add each change's database, table, type and parsed images, plus a ``reason`` if it is malformed."""
    topic_parts = F.split("topic", r"\.")
    op_to_change_type = F.map_from_arrays(
        F.lit(list(CHANGE_TYPES)), F.lit(list(CHANGE_TYPES.values()))
    )
    annotated = feed.withColumns(
        {
            "database_name": F.get(topic_parts, 1),
            "table_name": F.get(topic_parts, 2),
            "change_type": op_to_change_type[F.col("op")],
        }
    )
    has_bad_json = (F.isnotnull("before_json") & F.isnull("before")) | (
        F.isnotnull("after_json") & F.isnull("after")
    )
    required_image = F.when(F.col("op") == "d", F.col("before_json")).otherwise(
        F.col("after_json")
    )
    reason = (
        F.when(F.isnull("table_name"), "bad_topic")
        .when(F.isnull("change_type"), "bad_op")
        .when(has_bad_json, "bad_json")
        .when(required_image.isNull(), "no_image")
    )
    return with_row_images(annotated, image_schema, before_schema).withColumn(
        "reason", reason
    )


def validate_for_routing(feed: DataFrame) -> DataFrame:
    """Validate changes and parse every field of the after image. Only malformed changes retain their raw JSON."""
    raw_json_columns = {
        name: F.when(F.isnotnull("reason"), F.col(name))
        for name in ("before_json", "after_json")
    }
    return validate_changes(feed, VARIANT_MAP_SCHEMA, _ID_ONLY_SCHEMA).withColumns(
        raw_json_columns
    )


def parse_cdc_for_routing(records: DataFrame) -> DataFrame:
    """Parse CDC topic records into the output schema of ``validate_for_routing``. Snapshots sort before all changes."""
    seq = F.when(F.col("snapshot"), SNAPSHOT_SEQ).otherwise(F.col("seq"))
    null_columns = dict.fromkeys(
        ["topic", "op", "reason", "before_json", "after_json"],
        F.lit(None).cast("string"),
    )
    return with_row_images(
        records.withColumn("seq", seq), VARIANT_MAP_SCHEMA, _ID_ONLY_SCHEMA
    ).withColumns(null_columns)


def with_row_images(
    changes: DataFrame, image_schema: str, before_schema: str | None = None
) -> DataFrame:
    """Add the ``before`` and ``after`` images, parsed with ``image_schema``, or null if they are not JSON objects."""
    after_json = (
        normalize_json_numbers(F.col("after_json"))
        if image_schema == VARIANT_MAP_SCHEMA
        else F.col("after_json")
    )
    images = F.struct(
        parse_json_object(F.col("before_json"), before_schema or image_schema).alias(
            "before"
        ),
        parse_json_object(after_json, image_schema).alias("after"),
    )
    return changes.select("*", evaluate_once(images).alias("_images")).select(
        *changes.columns, "_images.*"
    )


def malformed_changes(validated: DataFrame) -> DataFrame:
    """Return the malformed changes from all databases, with their original columns and ``reason``."""
    return validated.filter(F.isnotnull("reason")).select(*DB_CHANGES.names, "reason")


def normalize_changes(
    validated: DataFrame, database: str, tables: Sequence[str] | None = None
) -> DataFrame:
    """Return the valid changes for ``database``, optionally limited to ``tables``. A missing image becomes ``{}``."""
    valid_changes = validated.filter(
        F.isnull("reason") & (F.col("database_name") == database)
    )
    if tables is not None:
        valid_changes = valid_changes.filter(F.col("table_name").isin(list(tables)))
    return valid_changes.fillna("{}", ["before_json", "after_json"]).select(
        *CHANGE.names, "before", "after"
    )


def drop_deletes(changes: DataFrame) -> DataFrame:
    """Filter out deletes. Changes with a null or unknown type are kept."""
    return changes.filter(~F.col("change_type").eqNullSafe("delete"))


def with_typed_columns(changes: DataFrame, schema: StructType) -> DataFrame:
    """Add typed columns from the after image (the before image for deletes), dropping rows without an integer id."""
    image = F.when(F.col("change_type") == "delete", F.col("before")).otherwise(
        F.col("after")
    )
    return (
        changes.select("*", *cast_fields(image, schema))
        .filter(F.isnotnull("id"))
        .drop("before", "after")
    )


def get_table_changes(
    feed: DataFrame, database: str, table: str, schema: StructType
) -> DataFrame:
    """Return one table's changes as typed rows with ``seq``, ``received_at`` and ``change_type``."""
    schema = get_database_schema(schema)
    changes = normalize_changes(
        validate_changes(feed, string_struct_schema(schema.names)), database, [table]
    )
    return with_typed_columns(changes, schema).select(
        "seq", "received_at", "change_type", *schema.names
    )


def snapshot_to_changes(snapshot: DataFrame, database: str, table: str) -> DataFrame:
    """Convert a table snapshot to normalized inserts with ``seq`` 0."""
    return snapshot.select(
        F.lit(0).cast("long").alias("seq"),
        F.current_timestamp().alias("received_at"),
        F.lit(database).alias("database_name"),
        F.lit(table).alias("table_name"),
        F.lit("insert").alias("change_type"),
        F.lit("{}").alias("before_json"),
        to_json_record("*").alias("after_json"),
    )


def find_feed_gaps(feed: DataFrame, database: str) -> DataFrame:
    """Find changes that duplicate their row's previous change, or whose before image differs from its after image."""
    changes = normalize_changes(validate_changes(feed), database)
    is_delete = F.col("change_type") == "delete"
    # Compare digests instead of the images, which can be large, to reduce the shuffle size.
    digests = changes.select(
        "seq",
        "table_name",
        parse_integer(
            F.when(is_delete, F.col("before.id")).otherwise(F.col("after.id"))
        ).alias("row_id"),
        "change_type",
        F.unhex(F.sha2("before_json", 256)).alias("before"),
        F.unhex(F.sha2("after_json", 256)).alias("after"),
    )
    digests = materialize(digests.filter(F.isnotnull("row_id")), "change-links")
    content = F.struct("change_type", "before", "after")
    row_sequences = Sequences.of(digests, ["table_name", "row_id"], ["seq"])
    lagged = row_sequences.with_previous(
        digests, prev_seq=F.col("seq"), previous=content
    )
    is_gap = (F.col("change_type") != "insert") & (
        F.col("before") != F.col("previous.after")
    )
    problem = F.when(content == F.col("previous"), "resent").when(is_gap, "gap")
    problems = lagged.select(
        "seq", "table_name", "row_id", "prev_seq", problem.alias("problem")
    )
    return problems.filter(F.isnotnull("problem"))


def summarize_status_transitions(feed: DataFrame, database: str) -> DataFrame:
    """Aggregate the update count, distinct order count and order amount by arrival date and status transition."""
    validated = validate_changes(
        feed, string_struct_schema(["id", "order_status", "total_amount"])
    )
    updates = normalize_changes(validated, database, ["order_info"]).filter(
        F.col("change_type") == "update"
    )
    transitions = updates.select(
        "seq",
        F.to_date("received_at").alias("dt"),
        F.col("before.order_status").alias("from_status"),
        F.col("after.order_status").alias("to_status"),
        parse_integer(F.col("after.id")).alias("id"),
        try_parse_as(F.col("after.total_amount"), MONEY).alias("amount"),
    ).filter(F.isnotnull("id") & ~F.equal_null("from_status", "to_status"))
    group_keys = ["dt", "from_status", "to_status"]
    per_order = transitions.groupBy(*group_keys, "id").agg(
        F.count("*").alias("change_ct"), F.max_by("amount", "seq").alias("amount")
    )
    return per_order.groupBy(*group_keys).agg(
        F.sum("change_ct").alias("change_ct"),
        F.count("*").alias("order_ct"),
        sum_money("amount").alias("order_amount"),
    )
