"""Route CDC records to fact topics and dimension tables using data-driven rules."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillflow.functions.documents import (
    evaluate_once,
    variant_to_string,
    string_struct_schema,
    cast_fields,
)
from tillflow.operators.changes import drop_deletes
from tillflow.operators.ranking import get_latest_per_key
from tillflow.operators.windows import union_all
from tillflow.schemas import INPUT_TABLES, get_database_schema

# A rule's sink_type values for fact topics and dimension tables.
FACT_SINK = "kafka"
DIMENSION_SINK = "hbase"

# Fact topics consumed by downstream jobs. The routing rules must populate them.
ORDER_TOPICS = {
    "order_info": "dwd_order_info",
    "order_detail": "dwd_order_detail",
    "payment_info": "dwd_payment_info",
}
ACTION_TOPICS = {
    "favor": "dwd_favor_info",
    "cart": "dwd_cart_info",
    "refund": "dwd_order_refund_info",
    "comment": "dwd_comment_info",
}
FACT_TABLES = [*ORDER_TOPICS, "sku_actions"]

_RULE_KEY = ["source_table", "operate_type"]


def get_current_rules(rule_changes: DataFrame) -> DataFrame:
    """Return the latest version of each rule, excluding deleted rules."""
    return get_latest_per_key(rule_changes, _RULE_KEY, "seq").filter(F.col("op") != "d")


def match_current_rules(changes: DataFrame, rule_changes: DataFrame) -> DataFrame:
    """Join each insert and update to the current rule for its table and change type.

    ``changes`` is the output of ``validate_for_routing``. The result has the rule's sink, the selected
    after-image fields in ``kept``, and a ``reason`` if the change cannot be routed. Each sink table has one
    ``sink_pk``, taken from its oldest rule whose ``sink_columns`` include that rule's key, or null if none does.
    """
    rule_pk = F.coalesce(F.nullif("sink_pk", F.lit("")), F.lit("id"))
    includes_pk = F.array_contains(F.split("sink_columns", ","), rule_pk)
    table_window = Window.partitionBy("sink_type", "sink_table")
    table_pk = F.min_by(rule_pk, F.when(includes_pk, F.col("seq"))).over(table_window)
    return _join_rules(
        changes,
        get_current_rules(rule_changes).withColumn("sink_pk", table_pk),
        F.lit(True),
    )


def match_rules_as_of_arrival(changes: DataFrame, rule_changes: DataFrame) -> DataFrame:
    """Like ``match_current_rules``, but use the rule version in effect when each change arrived."""
    later_versions_window = (
        Window.partitionBy(*_RULE_KEY)
        .orderBy(F.desc("seq"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    rule_versions = rule_changes.withColumn(
        "rule_until", F.min("received_at").over(later_versions_window)
    ).filter(F.col("op") != "d")
    arrival_time = F.col("received_at")
    is_effective = (F.col("rule_since") <= arrival_time) & (
        F.isnull("rule_until") | (arrival_time < F.col("rule_until"))
    )
    return _join_rules(changes, rule_versions, is_effective)


def get_routed_changes(matched: DataFrame) -> DataFrame:
    """Return successfully routed changes, with their selected fields as a variant object in ``payload``."""
    return matched.filter(F.isnull("reason")).withColumn(
        "payload", F.to_variant_object("kept")
    )


def build_fact_table(
    table_name: str, read_topic: Callable[[str], DataFrame]
) -> DataFrame:
    """Build one of the ``FACT_TABLES`` by casting the routed changes from ``read_topic`` to its schema.

    Each row keeps the ``received_at`` of its source change.
    """
    schema = get_database_schema(INPUT_TABLES[table_name])

    def read_typed_topic(topic: str) -> DataFrame:
        row = evaluate_once(
            F.col("payload").try_cast(string_struct_schema(schema.names))
        ).alias("row")
        return (
            read_topic(topic)
            .select("received_at", row)
            .select(*cast_fields(F.col("row"), schema), "received_at")
        )

    if table_name in ORDER_TOPICS:
        return read_typed_topic(ORDER_TOPICS[table_name])
    return union_all(
        read_typed_topic(topic).withColumn("kind", F.lit(kind))
        for kind, topic in ACTION_TOPICS.items()
    )


def get_unrouted_changes(matched: DataFrame) -> DataFrame:
    """Return changes that could not be routed, with the reason 'no_rule' or 'bad_sink'."""
    return matched.filter(F.isnotnull("reason")).select(
        "seq", "received_at", "table_name", "change_type", "reason"
    )


def format_field_names(fields: Column | str) -> Column:
    """Return the keys of a field map as a sorted, comma-separated string."""
    return F.array_join(F.sort_array(F.map_keys(fields)), ",")


def get_dimension_definitions(rule_changes: DataFrame) -> DataFrame:
    """Return the distinct ``(sink_table, column_name)`` pairs defined by the current dimension rules."""
    rules = get_current_rules(rule_changes).filter(
        _has_valid_sink() & (F.col("sink_type") == DIMENSION_SINK)
    )
    return rules.select(
        "sink_table", F.explode(F.split("sink_columns", ",")).alias("column_name")
    ).distinct()


def extract_dimension_cells(matched: DataFrame) -> DataFrame:
    """Explode dimension changes into one row per written field, dropping changes with no primary key value."""
    changes = matched.filter(
        F.isnull("reason") & (F.col("sink_type") == DIMENSION_SINK)
    )
    keyed_changes = changes.withColumn(
        "row_key", variant_to_string(F.col("kept")[F.col("sink_pk")])
    ).filter(F.isnotnull("row_key"))
    cells = keyed_changes.select(
        "sink_table",
        "row_key",
        "seq",
        "received_at",
        F.explode("kept").alias("column_name", "cell"),
    )
    return cells.withColumn("cell", variant_to_string(F.col("cell")))


def _join_rules(
    changes: DataFrame, rules: DataFrame, extra_condition: Column
) -> DataFrame:
    rules = rules.withColumnsRenamed({"seq": "rule_seq", "received_at": "rule_since"})
    rules = rules.withColumn("listed", F.split("sink_columns", ","))
    key_condition = (F.col("table_name") == F.col("source_table")) & (
        F.col("change_type") == F.col("operate_type")
    )
    selected_fields = F.map_filter(
        "after",
        lambda name, value: F.array_contains("listed", name)
        & ~F.is_variant_null(value),
    )
    reason = (
        F.when(F.isnull("rule_seq"), "no_rule")
        .when(_has_valid_sink(), None)
        .otherwise("bad_sink")
    )
    return (
        drop_deletes(changes)
        .join(rules, key_condition & extra_condition, "left")
        .select(
            "seq",
            "received_at",
            "table_name",
            "change_type",
            "rule_seq",
            "sink_type",
            "sink_table",
            "sink_pk",
            selected_fields.alias("kept"),
            reason.alias("reason"),
        )
    )


def _has_valid_sink() -> Column:
    is_known_type = F.col("sink_type").isin(FACT_SINK, DIMENSION_SINK)
    return is_known_type & F.isnotnull("sink_table") & F.isnotnull("sink_columns")
