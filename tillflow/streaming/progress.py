"""Monitoring for streaming jobs: per-batch metrics and sample output for debugging."""

import json
import logging

from pyspark.sql import DataFrame
from pyspark.sql.streaming.listener import StreamingQueryProgress

from tillflow.schemas import LONG, STRING, build_schema
from tillflow.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_BATCH_METRICS_SCHEMA = build_schema(
    job=STRING,
    batch=LONG,
    duration_ms=LONG,
    watermark=STRING,
    input_rows=LONG,
    timed_rows=LONG,
    dropped_as_late=LONG,
    expired_state=LONG,
)


def record_batch_metrics(
    warehouse: Warehouse, job_name: str, query_progress: StreamingQueryProgress
) -> None:
    """Write the metrics of a completed batch, and log a warning if it dropped late rows."""
    dropped_count = sum(
        operator.numRowsDroppedByWatermark for operator in query_progress.stateOperators
    )
    if dropped_count:
        log.warning(
            "%s dropped %d late rows in batch %d",
            job_name,
            dropped_count,
            query_progress.batchId,
        )
    record = {
        "job": job_name,
        "batch": query_progress.batchId,
        "duration_ms": query_progress.batchDuration,
        "watermark": query_progress.eventTime.get("watermark"),
        "input_rows": query_progress.numInputRows,
        "timed_rows": sum(
            metrics["rows"] for metrics in query_progress.observedMetrics.values()
        ),
        "dropped_as_late": dropped_count,
        "expired_state": sum(
            operator.numRowsRemoved for operator in query_progress.stateOperators
        ),
    }
    (
        warehouse.folder / "progress" / f"{job_name}-{query_progress.batchId:010d}.json"
    ).write_text(json.dumps(record))


def progress(warehouse: Warehouse) -> DataFrame:
    """Return one row of metrics per job and completed batch, including input, late and evicted state row counts.

    ``timed_rows`` counts the rows that reached the watermark operator of a job with ``holds_results`` set.
    Partial aggregation runs before the state store, so for aggregations one row in ``dropped_as_late``
    represents all the late input for one window and key in that batch.
    """
    return warehouse.spark.read.json(
        (warehouse.folder / "progress").create().path, _BATCH_METRICS_SCHEMA
    )


def print_sample(df: DataFrame, label: str, num_rows: int = 10) -> None:
    """Print ``label``, the row count of ``df`` and its first ``num_rows`` rows."""
    print(f"{label}: {df.count()} rows")
    df.show(num_rows, truncate=200)
