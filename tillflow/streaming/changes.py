"""Streaming jobs that process the change data capture (CDC) feed."""

import json
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.operators import changes, order_tracking, routing
from tillflow.schemas import (
    CHANGE,
    BOOLEAN,
    INPUT_TABLES,
    LONG,
    ROUTED_CHANGE,
    build_schema,
)
from tillflow.session import cached
from tillflow.sources import topics
from tillflow.sources.tables import KeyedTable
from tillflow.sources.warehouse import Warehouse
from tillflow.streaming.runtime import StreamingJob, StreamRun


def start_change_capture(
    run: StreamRun,
    cdc_df: DataFrame,
    database: str,
    tables: Sequence[str] | None = None,
) -> None:
    """Publish the changes of one database, optionally limited to ``tables``, to the change topic.

    Tables requested by earlier runs on the same warehouse are still captured. Tables added later get a separate
    job that reads the feed from the beginning, so no change is missed or captured twice.
    """
    registry_dir = run.warehouse.folder / "checkpoints" / "captured_tables"
    table_groups = [
        json.loads((registry_dir / file_name).read_text())
        for file_name in registry_dir.names()
    ]
    if None not in table_groups:
        new_tables = (
            None if tables is None else sorted(set(tables).difference(*table_groups))
        )
        if new_tables != []:
            (registry_dir / f"{len(table_groups):06d}.json").write_text(
                json.dumps(new_tables)
            )
            table_groups.append(new_tables)
    for index, group in enumerate(table_groups):
        _start_capture_job(
            StreamingJob(run, f"capture_changes_{index}"),
            cdc_df,
            database,
            group,
            [*chain(*table_groups[:index])],
        )


def read_captured_changes(run: StreamRun) -> DataFrame:
    """Read the change topic, including snapshot records, as a stream ready for routing."""
    return changes.parse_cdc_for_routing(
        run.topics.stream(topics.CHANGES, build_schema(CHANGE, snapshot=BOOLEAN))
    )


def read_change_feed(run: StreamRun, by_time: bool = False) -> DataFrame:
    """Read and validate the raw CDC feed as a stream ready for routing."""
    return changes.validate_for_routing(run.feed("db_changes", by_time=by_time))


def publish_snapshot(run: StreamRun, database: str, table: str) -> None:
    """Publish a stored table to the change topic as inserts flagged ``snapshot``, unless already published."""
    done_marker = run.warehouse.folder / "checkpoints" / f"snapshot_{table}.done"
    if not done_marker.exists():
        snapshot_df = changes.snapshot_to_changes(
            run.shop.database_table(table), database, table
        )
        records_df = topics.to_topic_records(
            snapshot_df.withColumn("snapshot", F.lit(True)), topics.CHANGES
        )
        run.topics.publish(records_df, f"snapshot_{table}")
        done_marker.write_text("")


def start_change_routing(
    run: StreamRun, validated_df: DataFrame, database: str
) -> None:
    """Route each raw or captured change to a fact topic or dimension table according to the current rules.

    The rules are reloaded for every micro-batch. Dimensions are written first, so a fact is never
    published before a dimension row from the same batch is stored.
    """
    job = StreamingJob(run, "route_changes")

    def write_batch(batch: DataFrame, batch_name: str) -> None:
        with _apply_routing_rules(
            run, changes.normalize_changes(batch, database)
        ) as matched_df:
            is_fact = F.col("sink_type") == routing.FACT_SINK
            topic = F.when(is_fact, F.col("sink_table")).otherwise(
                topics.DIMENSION_CHANGES
            )
            routed_df = topics.to_topic_records(
                routing.get_routed_changes(matched_df).select(*ROUTED_CHANGE.names),
                topic,
            )
            dead_letter_outputs = {
                topics.MALFORMED_CHANGES: changes.malformed_changes(batch),
                topics.UNROUTED_CHANGES: routing.get_unrouted_changes(matched_df),
            }
            job.publish(batch_name, dead_letter_outputs, routed_df)

    _ensure_dimension_tables(run, run.shop.table("route_rules"))
    job.start(validated_df, write_batch, cache=True)


def start_dimension_upserts(
    run: StreamRun, validated_df: DataFrame, database: str, with_history: bool = False
) -> None:
    """Run only the dimension upserts of ``start_change_routing``, for when facts come from another source."""

    def write_batch(batch: DataFrame, _batch_name: str) -> None:
        with _apply_routing_rules(run, batch) as matched_df:
            if with_history:
                run.warehouse.dimensions.history.upsert(
                    routing.extract_dimension_cells(matched_df)
                )

    _ensure_dimension_tables(run, run.shop.table("route_rules"))
    StreamingJob(run, "upsert_dimensions").start(
        changes.normalize_changes(validated_df, database), write_batch
    )


def order_progress(warehouse: Warehouse) -> KeyedTable:
    """Return the output table of ``start_order_tracking``."""
    return warehouse.keyed_table(
        "order_progress", order_tracking.ORDER_PROGRESS_SCHEMA, ["order_id"]
    )


def start_order_tracking(run: StreamRun, cdc_df: DataFrame, database: str) -> None:
    """Merge each order change into the order's stored row. The table is the only state, so nothing is dropped as late."""
    table = order_progress(run.warehouse)
    order_changes_df = changes.get_table_changes(
        cdc_df, database, "order_info", INPUT_TABLES["order_info"]
    )

    def write_batch(updates_df: DataFrame, _batch_name: str) -> None:
        existing_df = table.read_unmerged().join(updates_df, "order_id", "semi")
        table.upsert(
            order_tracking.merge_progress_updates(updates_df.unionByName(existing_df))
        )

    StreamingJob(run, "order_progress").start(
        order_tracking.extract_progress_updates(order_changes_df),
        write_batch,
        cache=True,
    )


def routed_facts(run: StreamRun, table: str) -> DataFrame:
    """Read a fact table as a typed stream from the topics written by ``start_change_routing``."""
    return routing.build_fact_table(
        table, lambda topic: run.topics.stream(topic, ROUTED_CHANGE)
    )


def start_mirroring(
    run: StreamRun, cdc_df: DataFrame, database: str, table: str
) -> None:
    """Keep a mirror of a stored table in sync. Changes replace whole rows, and deletes are written as tombstones."""
    mirror_table = _get_mirror_table(run.warehouse, table)
    if mirror_table.version() == 0:
        snapshot_columns = {"seq": F.lit(changes.SNAPSHOT_SEQ), "deleted": F.lit(False)}
        mirror_table.upsert(run.shop.table(table).withColumns(snapshot_columns))
    changes_df = changes.get_table_changes(cdc_df, database, table, INPUT_TABLES[table])
    changes_df = changes_df.withColumn("deleted", F.col("change_type") == "delete")
    StreamingJob(run, f"mirror_{table}").start(
        changes_df, lambda batch, _batch_name: mirror_table.upsert(batch)
    )


def read_mirror_table(warehouse: Warehouse, table: str) -> DataFrame:
    """Return the current, non-deleted rows of the mirror maintained by ``start_mirroring``."""
    return (
        _get_mirror_table(warehouse, table)
        .read()
        .filter(~F.col("deleted"))
        .drop("seq", "deleted")
    )


def _get_mirror_table(warehouse: Warehouse, table: str) -> KeyedTable:
    schema = build_schema(INPUT_TABLES[table], seq=LONG, deleted=BOOLEAN)
    return warehouse.keyed_table(f"live_{table}", schema, ["id"], order="seq")


def _ensure_dimension_tables(run: StreamRun, rules_df: DataFrame) -> None:
    run.warehouse.dimensions.ensure(routing.get_dimension_definitions(rules_df))


@contextmanager
def _apply_routing_rules(run: StreamRun, batch: DataFrame) -> Iterator[DataFrame]:
    """Match a batch of changes to the current rules, upsert any dimension rows and yield the cached matches."""
    rules_df = run.shop.table("route_rules")
    _ensure_dimension_tables(run, rules_df)
    with cached(routing.match_current_rules(batch, rules_df)) as matched_df:
        cells_df = routing.extract_dimension_cells(matched_df)
        if cells_df.count():
            run.warehouse.dimensions.cells.upsert(cells_df)
        yield matched_df


def _start_capture_job(
    job: StreamingJob,
    cdc_df: DataFrame,
    database: str,
    tables: list[str] | None,
    excluded_tables: list[str],
) -> None:
    """Capture ``tables`` (all if None), except the ``excluded_tables`` that earlier jobs already capture.

    The first job also publishes malformed changes and changes from other databases to their own topics.
    """

    def write_batch(validated_df: DataFrame, batch_name: str) -> None:
        captured_df = changes.normalize_changes(validated_df, database, tables).filter(
            ~F.col("table_name").isin(excluded_tables)
        )
        outputs = {topics.CHANGES: captured_df.select(*CHANGE.names)}
        if not excluded_tables:
            other_database_df = validated_df.filter(
                F.isnull("reason") & (F.col("database_name") != database)
            )
            outputs[topics.OTHER_DATABASE_CHANGES] = other_database_df.select(
                *topics.POSITION_SCHEMA.names, "topic"
            )
            outputs[topics.MALFORMED_CHANGES] = changes.malformed_changes(validated_df)
        job.publish(batch_name, outputs)

    job.start(changes.validate_changes(cdc_df), write_batch, cache=True)
