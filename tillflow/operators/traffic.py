"""Page view metrics: daily visits, bounces and the visitor summary.

An *entry* is a page view with a null ``last_page_id`` (an empty string still counts as a previous page).
Arrival order is given by ``seq``; a device's event order is given by ``ts``, then ``seq``.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.functions.numbers import try_sum_or_zero, sum_or_zero
from tillflow.functions.times import millis_to_date, is_valid_epoch_millis, to_millis
from tillflow.operators.sequences import Sequences
from tillflow.operators.windows import (
    SUMMARY_WINDOW,
    min_event_timestamp,
    assign_windows,
    aggregate_by_window,
    union_all,
)
from tillflow.schemas import BOUNCE, SEGMENT, VISITOR_STATS

BOUNCE_TIMEOUT = timedelta(seconds=10)

# Watermark delays for out-of-order events in the streaming jobs. The visitor summary also allows for
# the time it takes to detect a bounce.
LIVE_TOLERANCE = timedelta(seconds=2)
BOUNCE_DELAY = BOUNCE_TIMEOUT + timedelta(seconds=2)
LIVE_VISITOR_TOLERANCE = LIVE_TOLERANCE + BOUNCE_DELAY

# Daily unique devices, page views, sessions, bounces and total duration in milliseconds.
VISITOR_MEASURES = ["uv_ct", "pv_ct", "sv_ct", "uj_ct", "dur_sum"]


def is_entry() -> Column:
    return F.isnull("last_page_id")


def add_page_event_time(pages_df: DataFrame) -> DataFrame:
    """Keep rows with a valid ``ts`` and add it as the ``event_time`` timestamp."""
    return pages_df.filter(is_valid_epoch_millis(F.col("ts"))).withColumn(
        "event_time", F.timestamp_millis("ts")
    )


def build_device_sequences(pages_df: DataFrame) -> Sequences:
    """Build the ``Sequences`` that partitions timestamped page views by device and sorts them in event order."""
    return Sequences.of(pages_df, ["mid"], ["ts", "seq"])


def get_daily_first_visits(pages_df: DataFrame) -> DataFrame:
    """Return the first entry by arrival order for each device and day, with that day's entry count."""
    entries_df = add_page_event_time(pages_df).filter(is_entry())
    first_entry = F.min_by(F.struct("seq", "ts", *SEGMENT.names, "page_id"), "seq")
    visits_df = entries_df.groupBy("mid", millis_to_date("ts").alias("dt")).agg(
        first_entry.alias("first"), F.count("*").alias("entry_ct")
    )
    return visits_df.select("mid", "dt", "first.*", "entry_ct")


def classify_entries(
    pages_df: DataFrame,
    timeout: timedelta = BOUNCE_TIMEOUT,
    sequences: Sequences | None = None,
) -> DataFrame:
    """Return the entries with ``gap_ms`` (time to the device's next page view) and an ``outcome``.

    The outcome is 'timeout' if no page view follows in less than ``timeout``, 'reentry' if the next
    page view is also an entry, and 'stayed' otherwise.
    """
    return _add_page_outcomes(pages_df, timeout, sequences).filter(is_entry())


def filter_bounces(outcomes_df: DataFrame) -> DataFrame:
    """Return the entries whose outcome is not 'stayed', with ``outcome`` renamed to ``reason``."""
    bounces_df = outcomes_df.filter(F.col("outcome") != "stayed")
    return bounces_df.withColumnRenamed("outcome", "reason").select(*BOUNCE.names)


def build_visitor_measures(
    pages_df: DataFrame, visits_df: DataFrame, bounces_df: DataFrame
) -> list[DataFrame]:
    """Return the per-row visitor summary measures for page views, daily visits and bounces."""
    return [
        _project_measures(pages_df, **_build_page_measures()),
        _project_measures(visits_df, uv_ct=F.lit(1)),
        _project_measures(bounces_df, uj_ct=F.lit(1)),
    ]


def aggregate_visitor_stats(
    measures_df: DataFrame, window_size: timedelta = SUMMARY_WINDOW
) -> DataFrame:
    """Sum the unioned ``build_visitor_measures`` output by window, version, channel, area and new-visitor flag."""
    agg_exprs = {name: sum_or_zero(name) for name in VISITOR_MEASURES} | {
        "dur_sum": try_sum_or_zero("dur_sum")
    }
    stats_df = aggregate_by_window(
        assign_windows(measures_df, window_size),
        SEGMENT.names,
        **agg_exprs,
        ts=min_event_timestamp()
    )
    return stats_df.select(*VISITOR_STATS.names)


def compute_visitor_stats_from_pages(pages_df: DataFrame) -> DataFrame:
    """Compute the visitor summary from stored page views. Views, sessions and bounces share one sorted pass."""
    is_bounce = is_entry() & (F.col("outcome") != "stayed")
    page_measures_df = _project_measures(
        _add_page_outcomes(pages_df, BOUNCE_TIMEOUT, None),
        **_build_page_measures(),
        uj_ct=is_bounce.cast("int")
    )
    return aggregate_visitor_stats(
        union_all(
            [
                page_measures_df,
                _project_measures(get_daily_first_visits(pages_df), uv_ct=F.lit(1)),
            ]
        )
    )


def _add_page_outcomes(
    pages_df: DataFrame, timeout: timedelta, sequences: Sequences | None
) -> DataFrame:
    pages_df = add_page_event_time(pages_df).drop("event_time")
    with_next_df = (sequences or build_device_sequences(pages_df)).with_next(
        pages_df, next_ts=F.col("ts"), next_is_entry=is_entry()
    )
    gap_ms = F.col("next_ts") - F.col("ts")
    outcome_within_timeout = F.when(F.col("next_is_entry"), "reentry").otherwise(
        "stayed"
    )
    outcome = F.when(gap_ms < to_millis(timeout), outcome_within_timeout).otherwise(
        "timeout"
    )
    return with_next_df.withColumns({"gap_ms": gap_ms, "outcome": outcome}).drop(
        "next_ts", "next_is_entry"
    )


def _build_page_measures() -> dict[str, Column]:
    return {
        "pv_ct": F.lit(1),
        "sv_ct": is_entry().cast("int"),
        "dur_sum": F.col("during_time"),
    }


def _project_measures(df: DataFrame, **measures: Column) -> DataFrame:
    return (
        add_page_event_time(df)
        .withColumns(measures)
        .select("event_time", *SEGMENT.names, *measures)
    )
