"""Pipelines that archive, validate, repair and split raw app logs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.folders import materialize
from tillflow.operators import logs
from tillflow.operators.windows import union_all
from tillflow.schemas import INT, LONG, STRING, build_schema
from tillflow.sources import topics
from tillflow.sources.shop import ShopReader
from tillflow.sources.warehouse import Warehouse
from tillflow.streaming.logs import start_archiving, start_log_splitting
from tillflow.streaming.runtime import RunOptions, StreamRun, run_jobs

_LOG_SUMMARY_SCHEMA = build_schema(
    seq=LONG,
    log_kind=STRING,
    pos=INT,
    mid=STRING,
    ts=LONG,
    is_new=STRING,
    page_id=STRING,
    item=STRING,
    item_type=STRING,
)


def archive_raw_logs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    options: RunOptions | None = None
) -> DataFrame:
    """Archive every log line to text files partitioned by arrival date and forward it to the raw log topic.

    Lines are not parsed, so records rejected by downstream jobs remain recoverable. Embedded line breaks
    are replaced with spaces in the archive. Returns the archived logs.
    """

    def start_queries(run: StreamRun) -> None:
        start_archiving(run, run.feed("app_log"))

    return (
        run_jobs(spark, data_dir, output_dir, options, start_queries)
        .log_archive()
        .read()
        .select("dt", "log_line")
    )


def split_app_logs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    options: RunOptions | None = None
) -> DataFrame:
    """Validate the log stream, repair its new-device flag and split it into start, page and display topics.

    Returns one summary row per record in the three topics and the quarantine topic. ``pos`` is the
    position on the page for display records and 0 for all others.
    """

    def start_queries(run: StreamRun) -> None:
        start_log_splitting(run, run.feed("app_log"))

    output_topics = run_jobs(spark, data_dir, output_dir, options, start_queries).topics
    summary_dfs = (
        output_topics.read(topic, _LOG_SUMMARY_SCHEMA).withColumn(
            "log_kind", F.lit(log_kind)
        )
        for log_kind, topic in topics.LOG_TOPICS.items()
    )
    return union_all(summary_dfs).fillna(0, ["pos"])


def log_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write valid logs as typed records, quarantine invalid lines and return those with their rejection reason."""
    validated_df = logs.validate_logs(ShopReader(spark, data_dir).table("app_log"))
    _, quarantined_df = Warehouse(spark, output_dir).store_checked(
        "logs", logs.to_storage_format(validated_df)
    )
    return quarantined_df.select("seq", "reason", "log_line")


def repair_new_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid logs with the reported new-device flag and a corrected one that is set at most once per device."""
    valid_df = logs.filter_clean_logs(
        logs.validate_logs(ShopReader(spark, data_dir).table("app_log"))
    )
    flags_df = materialize(
        valid_df.select("seq", "mid", "ts", "log_kind", "is_new"), "log-flags"
    )
    return logs.repair_new_flag(flags_df).select(
        "seq", "mid", "ts", "log_kind", "claimed_new", "is_new"
    )
