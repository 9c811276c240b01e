"""Epoch-aligned event-time windows shared by batch and streaming jobs.

A watermarked stream defines its watermark on a separate *clock* column alongside the event time. Operators
use the clock column only to let Spark evict state; all results are computed from the event time itself.
"""

from collections.abc import Iterable, Sequence
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.functions.times import to_interval_string, to_millis

SUMMARY_WINDOW = timedelta(seconds=10)


def get_clock_column_name(time_col: str) -> str:
    """Return the name of the clock (watermark) column for the event-time column ``time_col``."""
    return f"{time_col}_clock"


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def assign_windows(
    events_df: DataFrame, size: timedelta, slide: timedelta | None = None
) -> DataFrame:
    """Add the window bounds ``[stt, edt)`` for ``event_time``. With ``slide``, emit one row per sliding window."""
    clock_col = get_clock_column_name("event_time")
    window_args = (to_interval_string(size), to_interval_string(slide or size))
    if clock_col in events_df.columns:
        # Use the window that contains the event and is aligned with the clock's window (the same one if the times match).
        event_ms = F.unix_millis("event_time")
        window_start = F.timestamp_millis(
            event_ms - F.pmod(event_ms - F.unix_millis("window.start"), to_millis(size))
        )
        events_df = (
            events_df.withColumn("window", F.window(clock_col, *window_args))
            .withColumn("stt", window_start)
            .drop(clock_col)
        )
    else:
        events_df = events_df.withColumn(
            "stt", F.window("event_time", *window_args).start
        )
    return events_df.withColumn(
        "edt", F.timestamp_millis(F.unix_millis("stt") + to_millis(size))
    )


def aggregate_by_window(
    windowed_df: DataFrame, keys: Sequence[str], **measures: Column
) -> DataFrame:
    """Aggregate the output of ``assign_windows``, or of this function, by window and ``keys``."""
    window_cols = [
        name for name in ("window", "stt", "edt") if name in windowed_df.columns
    ]
    return windowed_df.groupBy(*window_cols, *keys).agg(
        *(expr.alias(name) for name, expr in measures.items())
    )


def min_event_timestamp() -> Column:
    """Return the earliest event time in epoch milliseconds. Unlike processing time, it is stable across rebuilds."""
    return F.unix_millis(F.min("event_time"))


def sum_by_window(
    readings_df: DataFrame, key_col: str, value_col: str, size: timedelta
) -> DataFrame:
    """Count the readings (``line_ct``) and sum ``value_col`` per ``key_col`` and tumbling window."""
    measures = {"line_ct": F.count("*"), f"{value_col}_sum": F.sum(value_col)}
    return aggregate_by_window(
        assign_windows(readings_df, size), [key_col], **measures
    ).select(key_col, "stt", "edt", *measures)
