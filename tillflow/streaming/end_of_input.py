"""Flush a stream's remaining windows at the end of input.

Spark emits a window or an unmatched row only when a later event advances the watermark past it, so the
most recent ones would stay in the state store indefinitely. A job therefore also reads a signal directory
that is empty until the job is drained. A line written there becomes a sentinel event, later than any real
event, which advances the watermark and is then filtered out.
"""

from datetime import timedelta
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.folders import Folder
from tillflow.functions.times import to_interval_string
from tillflow.operators.windows import get_clock_column_name, union_all

# About 30,000 years from now: exceeds every valid event time by more than any watermark delay.
_MAX_EVENT_TIME_MILLIS = 10**15


class EndOfInputMarker:
    """End-of-input signal for the job checkpointed in ``job_folder``, emitted if ``is_draining`` is true."""

    def __init__(self, job_folder: Folder, is_draining: bool):
        signal_dir = (job_folder / "end_of_input").create()
        signal_file = signal_dir / "end.txt"
        self._confirmation = job_folder / "drained"
        self._reached = is_draining
        # An interrupted drain may be retried. Any other run after a drain rejects new rows, as they would all be late.
        self._closed = self._confirmation.exists() or (
            signal_file.exists() and not is_draining
        )
        if is_draining:
            signal_file.write_text("end\n")
        self._signal = job_folder.spark.readStream.text(signal_dir.path)
        self._input_numbers = count(1)

    def watermarked(
        self, df: DataFrame, time_column: str, watermark_delay: timedelta
    ) -> DataFrame:
        """Add a watermark on the clock column for ``time_column`` that advances past all rows at the end of input."""
        clock_column = get_clock_column_name(time_column)
        sentinel_time = F.timestamp_millis(F.lit(_MAX_EVENT_TIME_MILLIS))
        if self._closed:
            df = df.filter(
                F.isnull(
                    F.assert_true(
                        F.isnull(time_column),
                        "This job was drained and takes no more input",
                    )
                )
            )
        # Spark prunes inputs with no data in a batch. A key that is nullable only through one of them would
        # change the state schema between batches, so every column is explicitly made nullable.
        nullable_exprs = (
            f"if({time_column} IS NULL, NULL, {name}) AS {name}" for name in df.columns
        )
        union_df = union_all(
            [
                df.selectExpr(*nullable_exprs),
                self._signal.select(sentinel_time.alias(clock_column)),
            ]
        )
        # observe() also blocks predicate pushdown, so later filters cannot drop the sentinel before the watermark sees it.
        observed_df = union_df.withWatermark(
            clock_column, to_interval_string(watermark_delay)
        ).observe(
            f"input_{next(self._input_numbers)}", F.count(time_column).alias("rows")
        )
        return observed_df.filter(F.col(clock_column) < sentinel_time)

    def confirm(self) -> None:
        """Record that the drain completed, if this run was draining."""
        if self._reached:
            self._confirmation.write_text("")
