"""Lifecycle management for streaming jobs: starting, stopping, resuming and signalling the end of input."""

import threading
from collections.abc import Callable
from dataclasses import dataclass, field, replace
from datetime import timedelta
from enum import StrEnum
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillflow.functions.times import to_interval_string
from tillflow.operators.dimensions import Dimensions
from tillflow.operators.lateness import EVENT_TIME_TABLES, is_future_dated
from tillflow.operators.orders import (
    LINE_JOIN_WINDOW,
    PAYMENT_CLOCK_SKEW,
    PAYMENT_DEADLINE,
)
from tillflow.operators.windows import get_clock_column_name, union_all
from tillflow.session import cached, overridden
from tillflow.sources.messages import read_kafka_feed
from tillflow.sources.replay import StreamReplayer
from tillflow.sources.shop import ShopReader
from tillflow.sources.topics import FUTURE_ROWS, to_topic_records, is_batch_size_limited
from tillflow.sources.warehouse import Warehouse
from tillflow.streaming.end_of_input import EndOfInputMarker
from tillflow.streaming.progress import record_batch_metrics, print_sample
from tillflow.streaming.settings import BATCH_SETTINGS, build_query_settings

# A watermark delay so long that no valid event time is late and no state expires before the end of input.
UNBOUNDED_RETENTION = timedelta(days=3_000_000)

# State TTL for long-running jobs, where exact results would otherwise require keeping state indefinitely.
LIVE_RETENTION = timedelta(days=7)

# From this input size up, per-row processing cost outweighs the fixed overhead of a batch.
_BACKLOG_THRESHOLD_BYTES = 32 * 2**20

# A query copies the session config on start, so threads that share a session must start queries one at a time.
_QUERY_START_LOCK = threading.Lock()


class RunMode(StrEnum):
    """Controls when streaming jobs stop.

    ``FOLLOW`` runs indefinitely. ``CATCH_UP`` processes the available input and stops, keeping open windows for the
    next run. ``DRAIN`` treats the input as complete: it processes the remainder, then permanently closes every window.
    """

    FOLLOW = "follow"
    CATCH_UP = "catch-up"
    DRAIN = "drain"


def _option_field(default, help_text: str):
    return field(default=default, metadata={"help": help_text})


@dataclass(frozen=True)
class RunOptions:
    """Runtime options for streaming jobs."""

    mode: RunMode = _option_field(
        RunMode.DRAIN,
        "follow: keep running; catch-up: stop when done; drain: also close all windows",
    )
    trigger_interval: timedelta = _option_field(
        timedelta(seconds=5), "how often to look for input when following"
    )
    files_per_batch: int | None = _option_field(
        None, "the most input files in one batch, oldest first"
    )
    replay_batches: int = _option_field(
        1, "feed the stored input again, in this many deliveries by time of arrival"
    )
    cover_disorder: bool = _option_field(
        False,
        "in a replay of pages and facts, wait as long as it takes to drop nothing",
    )
    join_salts: int = _option_field(
        4,
        "tasks that share a burst of one key in a stream join; fixed by the first run",
    )
    state_partitions: int | None = _option_field(
        None, "partitions of each job's state; fixed by the first run"
    )
    fastest_input: bool = _option_field(
        False, "go by the fastest input's watermark, so that an idle one delays nothing"
    )
    future_limit: timedelta | None = _option_field(
        None, "quarantine rows stamped this long after their arrival"
    )
    debug: bool = _option_field(
        False, "print a labelled sample of every topic that a batch writes to"
    )


DRAIN = RunOptions()
CATCH_UP = RunOptions(RunMode.CATCH_UP)
SINGLE_RESTART_OPTIONS = RunOptions(replay_batches=2)
REPLAY_OPTIONS = RunOptions(replay_batches=3)


class StreamRun:
    """A group of jobs sharing one shop reader and warehouse. Exiting the ``with`` block awaits their termination."""

    def __init__(
        self,
        shop: ShopReader,
        warehouse: Warehouse,
        options: RunOptions,
        replay: StreamReplayer | None = None,
    ):
        self.spark = shop.spark
        self.shop = shop
        self.warehouse = warehouse
        self.topics = warehouse.topics
        self.options = options
        self.replay = replay
        self.feeds: set[str] = set()
        self.running: list[StreamingJob] = []
        self._guarded: set[str] = set()

    def __enter__(self) -> "StreamRun":
        return self

    def __exit__(self, exc_type, exc_value, traceback) -> None:
        try:
            if exc_value is None:
                self._wait()
        finally:
            self._stop()

    @cached_property
    def takes_backlog(self) -> bool:
        """Whether the jobs may process a large backlog in a single batch and then stop."""
        is_single_batch = (
            self.options.mode != RunMode.FOLLOW and not self.options.files_per_batch
        )
        return is_single_batch and self.shop.size() >= _BACKLOG_THRESHOLD_BYTES

    def feed(self, name: str, *columns: str, by_time: bool = False) -> DataFrame:
        """Read an input table as a stream, quarantining rows dated beyond ``future_limit``.

        If ``columns`` are given, a replay copies only those. ``by_time`` makes a replay order rows by
        ``received_at`` even where that conflicts with ``seq``.
        """
        self.feeds.add(name)
        check_future_dates = (
            self.options.future_limit is not None and name in EVENT_TIME_TABLES
        )
        if self.replay:
            df = self.replay.stream(
                name, () if check_future_dates else columns, by_time
            )
        else:
            df = read_kafka_feed(self.spark, name) or self.shop.stream(
                name, self.options.files_per_batch
            )
        if check_future_dates:
            self.start_guard(name, df)
            df = self.credible(name, df)
        return df.select(*columns) if columns else df

    def credible(self, table: str, df: DataFrame) -> DataFrame:
        """Filter out rows dated beyond ``future_limit``, which would advance the watermark and make subsequent rows late."""
        limit = self.options.future_limit
        return df if limit is None else df.filter(~is_future_dated(table, limit))

    def start_guard(self, table: str, df: DataFrame) -> None:
        """Start a job that quarantines the future-dated rows filtered out by ``credible``, at most once per table."""
        limit = self.options.future_limit
        if limit is not None and table not in self._guarded:
            self._guarded.add(table)
            future_dated_df = df.filter(is_future_dated(table, limit)).withColumn(
                "feed", F.lit(table)
            )
            StreamingJob(self, f"guard_{table}").start_publishing(
                future_dated_df, FUTURE_ROWS
            )

    def seq_spacing(self, name: str) -> int:
        """Return the mean gap between consecutive ``seq`` values in a stored feed, or 1 if this run reads no such table."""
        if name not in self.feeds or not self.shop.location(name).exists():
            return 1
        row_count, min_seq, max_seq = (
            self.shop.table(name)
            .agg(F.count("seq"), F.min("seq"), F.max("seq"))
            .first()
        )
        return max((max_seq - min_seq) // row_count, 1) if row_count else 1

    def extra_tolerance(self) -> timedelta:
        """Return the additional watermark delay for ``cover_disorder``.

        This is the maximum out-of-orderness of the feeds read so far, plus the most a join can shift an event time.
        Raw feeds have no event time until parsed, so jobs that read only raw feeds wait for the end of input.
        """
        if not (self.replay and self.options.cover_disorder):
            return timedelta(0)
        feed_delays = [
            self.replay.disorder(name)
            for name in self.feeds
            if name in EVENT_TIME_TABLES
        ]
        return (
            max(feed_delays, default=UNBOUNDED_RETENTION)
            + PAYMENT_DEADLINE
            + PAYMENT_CLOCK_SKEW
            + 2 * LINE_JOIN_WINDOW
        )

    def patience(
        self, retention: timedelta | None, live_default: timedelta = LIVE_RETENTION
    ) -> timedelta:
        """Return ``retention`` if set, else ``live_default``. Trial runs have finite input, so they default to unbounded."""
        if retention is not None:
            return retention
        return UNBOUNDED_RETENTION if self.warehouse.is_trial else live_default

    def dimensions_for(self, batch_df: DataFrame) -> Dimensions:
        """Return the current dimensions, so that each batch picks up changes without a restart."""
        return self.warehouse.dimensions.over(self.shop.dimensions(), batch_df)

    def settle(self) -> None:
        """Wait for the running jobs to finish before downstream jobs start. In ``FOLLOW`` mode they run concurrently."""
        if self.options.mode != RunMode.FOLLOW:
            self._wait()

    def play_through(self) -> None:
        """Replay all input to jobs in ``FOLLOW`` mode, one job at a time for each replay batch, then stop them."""
        for _ in range(self.replay.deliveries):
            self.replay.advance()
            for job in self.running:
                for table in job.feeds_by_then:
                    self.replay.land(table)
                job.query.processAllAvailable()
        self._stop()

    def _stop(self) -> None:
        for job in self.running:
            job.query.stop()
        self.warehouse.dimensions.release()

    def _wait(self) -> None:
        while self.running:
            for job in list(self.running):
                if job.has_finished():
                    self.running.remove(job)


class StreamingJob:
    """One streaming query with its own checkpoint.

    Set ``holds_results`` if the job emits rows only after the watermark passes them, as windowed
    aggregations and outer joins do. Such a job also listens for the end-of-input signal.
    """

    def __init__(self, run: StreamRun, name: str, holds_results: bool = False):
        self.run = run
        self.name = name
        self.folder = run.warehouse.folder / "checkpoints" / name
        self.feeds_by_then = set(run.feeds)
        self.query: StreamingQuery | None = None
        self.end_of_input = (
            EndOfInputMarker(self.folder, run.options.mode == RunMode.DRAIN)
            if holds_results
            else None
        )
        self.after_drain: Callable[[], None] | None = None
        self._last_recorded = -1

    def watermarked(
        self, df: DataFrame, watermark_delay: timedelta, time_column: str = "event_time"
    ) -> DataFrame:
        """Add a watermark that trails ``time_column`` by ``watermark_delay``.

        By default, a job with several inputs uses the minimum of their watermarks.
        """
        clock_column = get_clock_column_name(time_column)
        watermark_delay = watermark_delay + self.run.extra_tolerance()
        # The watermark starts at the Unix epoch, so clamp earlier timestamps, which would otherwise always be late.
        df = df.withColumn(
            clock_column, F.greatest(time_column, F.timestamp_millis(F.lit(1)))
        )
        if self.end_of_input is None:
            return df.withWatermark(clock_column, to_interval_string(watermark_delay))

        return self.end_of_input.watermarked(df, time_column, watermark_delay)

    def start(
        self,
        df: DataFrame,
        write_fn: Callable[[DataFrame, str], None],
        output_mode: str = "append",
        cache: bool = False,
    ) -> None:
        """Call ``write_fn(batch_df, batch_name)`` on every micro-batch. After a crash, the last batch is reprocessed.

        Set ``cache`` if ``write_fn`` reuses or joins its batch: the batch is then computed only
        once, and joins are planned using its actual size.
        """

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            batch_name = f"{self.name}-{batch_id:010d}"
            with overridden(batch_df.sparkSession, BATCH_SETTINGS):
                if not cache:
                    write_fn(batch_df, batch_name)
                    return
                with cached(batch_df):
                    if batch_df.count():
                        write_fn(batch_df, batch_name)

        options = self.run.options
        writer = df.writeStream.outputMode(output_mode).foreachBatch(write_batch)
        if options.mode == RunMode.FOLLOW:
            writer = writer.trigger(
                processingTime=to_interval_string(options.trigger_interval)
            )
        else:
            writer = writer.trigger(availableNow=True)
        settings = build_query_settings(
            self.run.spark,
            holds_results=self.end_of_input is not None,
            fastest_input=options.fastest_input,
            state_partitions=options.state_partitions,
            is_trial=self.run.warehouse.is_trial,
            takes_backlog=self.run.takes_backlog,
        )
        with _QUERY_START_LOCK, overridden(self.run.spark, settings):
            self.query = writer.start(
                queryName=f"{self.name} in {self.run.warehouse.folder.path}",
                checkpointLocation=(self.folder / "query").path,
            )
        self.run.running.append(self)

    def start_publishing(self, df: DataFrame, topic: str) -> None:
        """Start a query that publishes every row of ``df`` to ``topic``."""
        self.start(
            df, lambda batch_df, batch_name: self.publish(batch_name, {topic: batch_df})
        )

    def publish(
        self,
        batch_name: str,
        outputs: dict[str, DataFrame],
        routed_df: DataFrame | None = None,
    ) -> None:
        """Publish ``outputs``, keyed by topic, along with any records in ``routed_df``, which specify their own topic."""
        records_by_topic = {
            topic: to_topic_records(df, topic) for topic, df in outputs.items()
        }
        if routed_df is not None:
            records_by_topic["routed"] = routed_df
        if self.run.options.debug:
            for label, df in records_by_topic.items():
                print_sample(df, f"{batch_name} > {label}")
        self.run.topics.publish(union_all(records_by_topic.values()), batch_name)

    def has_finished(self) -> bool:
        """Poll the query, record metrics for new batches and return whether it has terminated. Raises if it failed."""
        finished = self.query.awaitTermination(1)
        self._record_progress()
        if finished and self.end_of_input:
            self.end_of_input.confirm()
        if finished and self.after_drain and self.run.options.mode == RunMode.DRAIN:
            self.after_drain()
        return finished

    def _record_progress(self) -> None:
        last_progress = self.query.lastProgress
        if last_progress is None:
            return
        for query_progress in (
            [last_progress]
            if last_progress.batchId <= self._last_recorded + 1
            else self.query.recentProgress
        ):
            if (
                query_progress.batchId > self._last_recorded
                and "addBatch" in query_progress.durationMs
            ):
                record_batch_metrics(self.run.warehouse, self.name, query_progress)
                self._last_recorded = query_progress.batchId


def run_jobs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    options: RunOptions | None,
    start_jobs: Callable[[StreamRun], None],
    trial_options: RunOptions = DRAIN,
) -> Warehouse:
    """Run the jobs started by ``start_jobs`` and return the warehouse they wrote to.

    Without ``options``, jobs with an ``output_dir`` use ``CATCH_UP``, since draining is irreversible, and
    trial runs use ``trial_options``. In a replay, jobs in ``FOLLOW`` mode run until the replay ends; others
    are restarted for each replay batch, and the requested mode applies only to the last one.
    """
    options = options or (CATCH_UP if output_dir else trial_options)
    shop = ShopReader(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    replay = (
        StreamReplayer(shop, warehouse.folder / "replay", options.replay_batches)
        if options.replay_batches > 1
        else None
    )
    if replay and options.mode == RunMode.FOLLOW:
        with StreamRun(shop, warehouse, options, replay) as run:
            start_jobs(run)
            run.play_through()
        return warehouse

    def run_in_mode(mode: RunMode) -> None:
        with StreamRun(shop, warehouse, replace(options, mode=mode), replay) as run:
            start_jobs(run)

    for batch_number in range(1, options.replay_batches + 1):
        if replay:
            replay.advance()
        # Catch up before draining, or the end-of-input signal would precede rows that a rate limit defers to later batches.
        is_rate_limited = options.files_per_batch or is_batch_size_limited(spark)
        if batch_number < options.replay_batches or (
            options.mode == RunMode.DRAIN and is_rate_limited
        ):
            run_in_mode(RunMode.CATCH_UP)
    run_in_mode(options.mode)
    return warehouse
