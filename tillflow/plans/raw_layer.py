"""Jobs that ingest through the two raw topics, so that all downstream data can be rebuilt by replaying them."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.operators.changes import SHOP_DATABASE
from tillflow.operators.routing import FACT_SINK
from tillflow.operators.windows import union_all
from tillflow.schemas import STRING, build_schema
from tillflow.sources import topics
from tillflow.sources.shop import DIMENSION_TABLES
from tillflow.streaming import changes, logs
from tillflow.streaming.runtime import (
    SINGLE_RESTART_OPTIONS,
    RunOptions,
    StreamRun,
    run_jobs,
)

_AUDIT_RECORD_SCHEMA = build_schema(
    topics.POSITION_SCHEMA,
    change_type=STRING,
    reason=STRING,
    sink_type=STRING,
    sink_table=STRING,
)


def raw_topics_to_detail(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    database: str = SHOP_DATABASE,
    options: RunOptions | None = None,
) -> DataFrame:
    """Ingest the feeds into the two raw topics, then split logs and route changes reading only from those topics.

    A trial run stops halfway through the feeds and resumes. Returns record counts per feed, arrival date,
    outcome and sink. Excluding display records, the counts reconcile with the input.
    """

    def start_jobs(run: StreamRun) -> None:
        logs.start_archiving(run, run.feed("app_log"))
        changes.start_change_capture(run, run.feed("db_changes"), database)
        run.settle()
        logs.start_log_splitting(run, run.topics.stream_raw_logs())
        changes.start_change_routing(run, changes.read_captured_changes(run), database)

    return _summarize_written_records(
        run_jobs(
            spark, data_dir, output_dir, options, start_jobs, SINGLE_RESTART_OPTIONS
        ).topics
    )


def bootstrap_dimensions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    tables: Sequence[str] = tuple(DIMENSION_TABLES.values()),
    database: str = SHOP_DATABASE,
    options: RunOptions | None = None,
) -> DataFrame:
    """Bootstrap a new warehouse's dimensions from a snapshot of ``tables``, then apply incremental changes.

    Snapshot rows are published to the change topic and routed as regular inserts. Returns every cell of every
    dimension table. ``row_seq`` identifies the last change applied to the row, and is null for snapshot-only rows.
    """

    def start_jobs(run: StreamRun) -> None:
        for table in tables:
            changes.publish_snapshot(run, database, table)
        changes.start_change_capture(run, run.feed("db_changes"), database)
        run.settle()
        changes.start_change_routing(run, changes.read_captured_changes(run), database)

    return run_jobs(
        spark, data_dir, output_dir, options, start_jobs
    ).dimensions.all_cells()


def _summarize_written_records(transport: topics.TopicTransport) -> DataFrame:
    def tag_records(feed: str, records: DataFrame, outcome: Column | str) -> DataFrame:
        return records.withColumns({"feed": F.lit(feed), "outcome": F.lit(outcome)})

    def read_topic(topic: str) -> DataFrame:
        return transport.read(topic, _AUDIT_RECORD_SCHEMA)

    sink_outcome = F.when(F.col("sink_type") == FACT_SINK, "fact").otherwise(
        "dimension"
    )
    tagged_dfs = [
        *(
            tag_records("log", read_topic(topic), log_kind)
            for log_kind, topic in topics.LOG_TOPICS.items()
        ),
        tag_records("db", read_topic(topics.MALFORMED_CHANGES), "malformed"),
        tag_records("db", read_topic(topics.OTHER_DATABASE_CHANGES), "other_database"),
        tag_records(
            "db",
            read_topic(topics.CHANGES).filter(F.col("change_type") == "delete"),
            "delete",
        ),
        tag_records("db", read_topic(topics.UNROUTED_CHANGES), F.col("reason")),
        tag_records(
            "db",
            transport.read_all(_AUDIT_RECORD_SCHEMA).filter(F.isnotnull("sink_type")),
            sink_outcome,
        ),
    ]
    grouped = union_all(tagged_dfs).groupBy(
        "feed", F.to_date("received_at").alias("dt"), "outcome", "sink_table"
    )
    return grouped.agg(
        F.count("*").alias("record_ct"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
    )
