"""Change data capture (CDC) jobs: ingestion, routing and data quality checks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.functions.documents import VARIANT_MAP_SCHEMA, string_struct_schema
from tillflow.operators import changes, routing
from tillflow.operators.changes import SHOP_DATABASE
from tillflow.schemas import CHANGE, BOOLEAN, INPUT_TABLES, ROUTED_CHANGE, build_schema
from tillflow.sources import topics
from tillflow.sources.shop import ShopReader
from tillflow.sources.warehouse import Warehouse
from tillflow.streaming.changes import (
    read_change_feed,
    publish_snapshot,
    start_change_capture,
    start_change_routing,
)
from tillflow.streaming.runtime import RunOptions, StreamRun, run_jobs


def capture_changes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    database: str = SHOP_DATABASE,
    tables: Sequence[str] | None = None,
    options: RunOptions | None = None,
) -> DataFrame:
    """Normalize the raw CDC feed of a database, optionally limited to ``tables``, into a single change topic.

    Malformed changes go to a quarantine topic and never fail the job. Tables added in a later run are
    backfilled. Returns the contents of the change topic.
    """

    def start_queries(run: StreamRun) -> None:
        start_change_capture(run, run.feed("db_changes"), database, tables)

    return (
        run_jobs(spark, data_dir, output_dir, options, start_queries)
        .topics.read(topics.CHANGES, CHANGE)
        .drop("received_at")
    )


def snapshot_then_changes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    table: str = "sku_info",
    startup: str = "initial",
    columns: Sequence[str] = ("sku_name", "price"),
    database: str = SHOP_DATABASE,
    options: RunOptions | None = None,
) -> DataFrame:
    """Publish a table's initial snapshot (skipped if ``startup`` is 'latest'), then its changes, to the change topic.

    This lets a consumer replicate the table from the topic alone. Returns each record's ``phase``, sequence
    number and change type, along with the id and any of ``columns`` that exist in the table.
    """
    if startup not in ("initial", "latest"):
        raise ValueError(f"startup must be 'initial' or 'latest', not {startup!r}")

    def start_queries(run: StreamRun) -> None:
        if startup == "initial":
            publish_snapshot(run, database, table)
        start_change_capture(run, run.feed("db_changes"), database, [table])

    output_topics = run_jobs(spark, data_dir, output_dir, options, start_queries).topics
    records_df = output_topics.read(
        topics.CHANGES, build_schema(CHANGE, snapshot=BOOLEAN)
    ).filter(F.col("table_name") == table)
    selected_schema = build_schema(
        [field for field in INPUT_TABLES[table] if field.name in ("id", *columns)]
    )
    typed_df = changes.with_typed_columns(
        changes.with_row_images(
            records_df, string_struct_schema(selected_schema.names)
        ),
        selected_schema,
    )
    phase = F.when(F.col("snapshot"), "snapshot").otherwise("change")
    return typed_df.select(
        phase.alias("phase"), "seq", "change_type", *selected_schema.names
    )


def route_db_changes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    database: str = SHOP_DATABASE,
    options: RunOptions | None = None,
) -> DataFrame:
    """Route inserts and updates to fact topics and dimension tables, keeping the columns listed in the routing rules.

    Rules can be updated while the job is running. Returns every routed change as written to its sink.
    """

    def start_queries(run: StreamRun) -> None:
        start_change_routing(run, read_change_feed(run), database)

    records_df = run_jobs(
        spark, data_dir, output_dir, options, start_queries
    ).topics.read_all(ROUTED_CHANGE)
    return records_df.filter(F.isnotnull("sink_type")).select(
        "seq",
        "table_name",
        "change_type",
        "sink_type",
        "sink_table",
        routing.format_field_names(F.col("payload").cast(VARIANT_MAP_SCHEMA)).alias(
            "kept_columns"
        ),
        F.to_json("payload").alias("payload"),
    )


def unrouted_changes(
    spark: SparkSession, data_dir: str, *, database: str = SHOP_DATABASE
) -> DataFrame:
    """Return the changes that the current rules cannot route, because no rule matches or its sink is invalid."""
    shop = ShopReader(spark, data_dir)
    matched_df = routing.match_current_rules(
        _read_changes(shop, database), shop.table("route_rules")
    )
    return routing.get_unrouted_changes(matched_df).drop("received_at")


def route_with_changing_rules(
    spark: SparkSession, data_dir: str, *, database: str = SHOP_DATABASE
) -> DataFrame:
    """Return each change's sink under the rule in effect at its arrival time, ignoring later rule updates."""
    shop = ShopReader(spark, data_dir)
    routed_df = routing.get_routed_changes(
        routing.match_rules_as_of_arrival(
            _read_changes(shop, database), shop.table("route_rules")
        )
    )
    kept_columns = routing.format_field_names("kept").alias("kept_columns")
    return routed_df.select("seq", "rule_seq", "sink_type", "sink_table", kept_columns)


def change_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine malformed changes unmodified, with the failure reason, so they can be fixed and replayed."""
    malformed_df = changes.malformed_changes(
        changes.validate_changes(ShopReader(spark, data_dir).table("db_changes"))
    )
    quarantined_df = Warehouse(spark, output_dir).store(
        "malformed_changes", malformed_df
    )
    return quarantined_df.select(
        "seq", "reason", "topic", "op", "before_json", "after_json"
    )


def change_feed_gaps(
    spark: SparkSession, data_dir: str, *, database: str = SHOP_DATABASE
) -> DataFrame:
    """Return redelivered changes and changes whose before image indicates that an earlier change is missing."""
    return changes.find_feed_gaps(
        ShopReader(spark, data_dir).table("db_changes"), database
    )


def order_status_transitions(
    spark: SparkSession, data_dir: str, *, database: str = SHOP_DATABASE
) -> DataFrame:
    """Return the daily order count and order amount for each status transition."""
    return changes.summarize_status_transitions(
        ShopReader(spark, data_dir).table("db_changes"), database
    )


def _read_changes(shop: ShopReader, database: str) -> DataFrame:
    return changes.normalize_changes(
        changes.validate_for_routing(shop.table("db_changes")), database
    )
