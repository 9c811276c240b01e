"""Streaming jobs that process raw app logs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.operators import logs
from tillflow.sources import topics
from tillflow.sources.tables import DayTable
from tillflow.streaming.runtime import StreamingJob, StreamRun
from tillflow.streaming.state import note_first_arrivals, read_first_arrivals

_BYTE_ORDER_MARK = "\ufeff"


def start_archiving(run: StreamRun, lines_df: DataFrame) -> None:
    """Append every line, unparsed, to the text archive and forward it to the raw log topic."""
    job = StreamingJob(run, "archive_logs")
    archive = run.warehouse.log_archive().create()

    def write_batch(batch_df: DataFrame, batch_name: str) -> None:
        _write_archive_batch(
            archive,
            batch_df.withColumn(
                "log_line", F.regexp_replace("log_line", r"[\r\n]", " ")
            ),
            batch_name,
        )
        run.topics.publish_raw_logs(batch_df, batch_name)

    job.start(lines_df, write_batch, cache=True)


def start_log_splitting(run: StreamRun, lines_df: DataFrame) -> None:
    """Quarantine dirty lines, repair the new-device flag and write the start, page and display topics.

    State for devices that have reported themselves as new never expires.
    """
    job = StreamingJob(run, "split_logs")
    claims_df = logs.filter_new_device_claims(
        logs.filter_clean_logs(
            logs.validate_logs(logs.prefilter_new_device_claims(lines_df))
        )
    )

    def write_batch(batch_df: DataFrame, batch_name: str) -> None:
        logs_df, first_claims_df = read_first_arrivals(batch_df)
        repaired_df = logs.repair_new_flag(
            logs.filter_clean_logs(logs_df), first_claims_df
        )
        pages_df = logs.extract_page_logs(repaired_df)
        outputs = {
            topics.DIRTY_LOGS: logs.filter_dirty_logs(logs_df),
            topics.STARTS: logs.extract_start_logs(repaired_df),
            topics.PAGES: pages_df,
            topics.DISPLAYS: logs.extract_display_logs(pages_df),
        }
        job.publish(batch_name, outputs)

    validated_df = logs.clear_clean_raw_text(logs.validate_logs(lines_df))
    job.start(
        note_first_arrivals(validated_df, claims_df, ["mid"]),
        write_batch,
        "update",
        cache=True,
    )


def _write_archive_batch(
    archive: DayTable, lines_df: DataFrame, batch_name: str
) -> None:
    """Append a batch to the archive, preserving any byte order mark (BOM) at the start of a line.

    Readers strip a BOM at the start of a file, so such lines go to separate files that begin with an extra BOM.
    """
    has_bom = F.col("log_line").startswith(_BYTE_ORDER_MARK)
    archive.append(lines_df.filter(~has_bom), batch_name)
    date_column = archive.day.cast("string")
    for (partition_date,) in (
        lines_df.filter(has_bom).select(date_column).distinct().collect()
    ):
        is_first_in_partition = F.monotonically_increasing_id() == F.shiftleft(
            F.spark_partition_id().cast("long"), 33
        )
        prefixed_line = F.concat(
            F.when(is_first_in_partition, _BYTE_ORDER_MARK).otherwise(""), "log_line"
        )
        bom_lines_df = lines_df.filter(
            has_bom & (date_column == partition_date)
        ).withColumn("log_line", prefixed_line)
        archive.append(
            bom_lines_df, f"{batch_name}-marked-{partition_date}", rebalance=False
        )
