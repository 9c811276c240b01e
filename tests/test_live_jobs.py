"""Test streaming jobs with late data, restarts, crashes and continuous execution."""

import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date, timedelta

import pytest
from comparison import read_topic_records, collect_sorted_rows, run_sql
from pyspark.errors import StreamingQueryException
from shop_builder import (
    DAY_MS,
    action,
    at,
    change,
    entry,
    line,
    log_line,
    order,
    page,
    make_route_rule,
)

from tillflow.plans import changes, monitors, orders, traffic
from tillflow.plans.datasets_sql import PAGES, window
from tillflow.plans.summaries_sql import PROVINCE_STATS
from tillflow.plans.traffic_sql import LATE_PAGE_AUDIT
from tillflow.sources import topics
from tillflow.sources.tables import DayTable, KeyedTable
from tillflow.sources.warehouse import Warehouse
from tillflow.streaming.monitors import count_unpublished_pages
from tillflow.streaming.progress import progress
from tillflow.streaming.runtime import DRAIN, RunMode, RunOptions


def wait_until(condition) -> None:
    deadline = time.monotonic() + 120
    while not condition():
        assert time.monotonic() < deadline
        time.sleep(0.2)


def test_final_window_is_not_updated_and_late_rows_are_reported(spark, shop, output):
    def run_window_counts(**kwargs) -> list[tuple]:
        return collect_sorted_rows(
            monitors.stream_final_windows(spark, shop.dir, output, **kwargs).select(
                "stt", "pv_ct"
            )
        )

    shop.add("page_log", page("a", 9_999), page("a", 10_000), page("a", 19_000))
    assert run_window_counts() == [(at(0), 1)]
    shop.add("page_log", page("a", 5_000), page("a", 10_001))
    assert run_window_counts(options=DRAIN) == [(at(0), 1), (at(10), 3)]
    assert (
        sum(row.dropped_as_late for row in progress(Warehouse(spark, output)).collect())
        == 1
    )
    assert count_unpublished_pages(Warehouse(spark, output)) == 1


def test_drained_job_raises_on_new_input(spark, shop, output):
    shop.add("page_log", page("a", 0))
    for _ in range(2):
        assert (
            monitors.stream_final_windows(
                spark, shop.dir, output, options=DRAIN
            ).count()
            == 1
        )
    shop.add("page_log", page("a", 60_000))
    with pytest.raises(StreamingQueryException, match="was drained"):
        monitors.stream_final_windows(spark, shop.dir, output, options=DRAIN)


def test_final_windows_drop_only_late_pages_and_log_dropped_count(
    spark, sample_dir, caplog
):
    bounds_sql = f"""
        SELECT {window("t")}, page_id, count(*) FILTER (seq NOT IN (SELECT seq FROM ({LATE_PAGE_AUDIT}))), count(*)
        FROM ({PAGES}) GROUP BY ALL
    """
    rows = collect_sorted_rows(monitors.stream_final_windows(spark, sample_dir))
    counts, dropped_count = {tuple(key): count for *key, count in rows}, 0
    assert len(counts) == len(rows)
    for *key, on_time_count, total_count in collect_sorted_rows(
        run_sql(bounds_sql, sample_dir)
    ):
        actual_count = counts.pop(tuple(key), 0)
        assert on_time_count <= actual_count <= total_count
        dropped_count += total_count - actual_count
    assert not counts
    assert any(
        message.startswith(f"{dropped_count} pages were dropped")
        for message in caplog.messages
    ) == (dropped_count > 0)


def test_provisional_window_is_emitted_immediately_and_updated_by_late_rows(
    spark, shop, output
):
    def run_window_sums() -> list[tuple]:
        windows_df = monitors.stream_provisional_windows(spark, shop.dir, output)
        return collect_sorted_rows(windows_df.select("stt", "pv_ct", "dur_sum"))

    shop.add("page_log", page("a", 0, during_time=5), page("a", 900_000_000))
    assert run_window_sums() == [(at(0), 1, 5), (at(900_000), 1, 0)]
    shop.add("page_log", page("a", 4_999, during_time=2))
    assert run_window_sums() == [(at(0), 2, 7), (at(900_000), 1, 0)]


def test_duration_overflow_nulls_window_sum_without_failing_job(spark, shop, output):
    shop.add(
        "page_log", *[page("a", 0, during_time=2**62)] * 2, page("b", 0, during_time=1)
    )
    sums_df = monitors.stream_provisional_windows(spark, shop.dir, output)
    assert collect_sorted_rows(sums_df.select("mid", "pv_ct", "dur_sum")) == [
        ("a", 2, None),
        ("b", 1, 1),
    ]


def test_late_order_line_updates_running_totals_for_same_day_only(spark, shop, output):
    def add_orders_and_run(*seconds: int) -> list[tuple]:
        shop.add("order_info", *(order(s, s) for s in seconds)).add(
            "order_detail", *(line(s, s, s) for s in seconds)
        )
        return collect_sorted_rows(monitors.stream_running_gmv(spark, shop.dir, output))

    assert add_orders_and_run(-180, -60, 0) == [
        (at(-180), 10, 10),
        (at(-60), 10, 20),
        (at(0), 10, 10),
    ]
    assert add_orders_and_run(-179) == [
        (at(-180), 20, 20),
        (at(-60), 10, 30),
        (at(0), 10, 10),
    ]


@pytest.mark.parametrize(
    ("job", "sink", "method", "measure"),
    [
        (monitors.stream_daily_actions, KeyedTable, "upsert", "action_ct"),
        (monitors.stream_final_windows, DayTable, "append", "pv_ct"),
        (traffic.stream_unique_visits, topics.FileTopicTransport, "publish", "1"),
    ],
)
def test_restart_after_post_write_crash_is_idempotent(
    spark, shop, output, monkeypatch, job, sink, method, measure
):
    original_write = getattr(sink, method)

    def write_then_crash(self, df, *args) -> None:
        original_write(self, df, *args)
        if df.count():
            raise RuntimeError("crash")

    shop.add("page_log", entry("a", 0), entry("b", 60_000))
    shop.add("sku_actions", action(1, "cart", 0), action(2, "cart", 1))
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="crash"
    ):
        patch.setattr(sink, method, write_then_crash)
        job(spark, shop.dir, output)
    shop.add("page_log", entry("c", 60_000)).add("sku_actions", action(3, "cart", 2))
    assert (
        job(spark, shop.dir, output, options=DRAIN)
        .selectExpr(f"sum({measure})")
        .first()[0]
        == 3
    )


def test_batch_recomputed_after_cache_loss_returns_same_rows(
    spark, shop, output, monkeypatch
):
    original_publish = topics.FileTopicTransport.publish

    def clear_cache_then_publish(self, records, batch) -> None:
        spark.catalog.clearCache()
        original_publish(self, records, batch)

    monkeypatch.setattr(topics.FileTopicTransport, "publish", clear_cache_then_publish)
    shop.add("page_log", entry("a", 0), entry("a", 1)).add(
        "order_info", order(1, 0)
    ).add("order_detail", line(1, 1, 0))
    jobs = (
        traffic.stream_unique_visits,
        traffic.stream_bounces,
        orders.stream_order_wide,
    )
    assert [job(spark, shop.dir, output, options=DRAIN).count() for job in jobs] == [
        1,
        2,
        1,
    ]


@pytest.mark.parametrize(
    "job",
    [orders.stream_order_wide, traffic.stream_unique_visits, traffic.stream_bounces],
)
def test_state_expires_as_event_time_advances(spark, shop, output, job):
    for day in (0, 3, 6):
        second = day * 86_400
        shop.add("page_log", entry("a", day * DAY_MS))
        shop.add("order_info", order(day, second)).add(
            "order_detail", line(day, day, second)
        )
    job(
        spark, shop.dir, output, options=RunOptions(RunMode.CATCH_UP, files_per_batch=3)
    )
    assert (
        sum(
            batch.expired_state
            for batch in progress(Warehouse(spark, output)).collect()
        )
        > 0
    )


def test_future_limit_prevents_future_timestamps_from_advancing_watermark(
    spark, shop, output
):
    run_options = RunOptions(RunMode.CATCH_UP, future_limit=timedelta(hours=1))
    shop.add("page_log", page("a", 0), page("broken", 100_000 * DAY_MS))
    monitors.stream_final_windows(spark, shop.dir, output, options=run_options)
    shop.add("page_log", page("a", 1), page("a", 12_000))
    counts_df = monitors.stream_final_windows(
        spark, shop.dir, output, options=run_options
    )
    assert collect_sorted_rows(counts_df.select("stt", "pv_ct")) == [(at(0), 2)]
    assert [
        (row["feed"], row["mid"])
        for row in read_topic_records(output, topics.FUTURE_ROWS)
    ] == [("page_log", "broken")]


def test_drain_uses_bounded_batches_and_evicts_state_incrementally(spark, shop, output):
    for minute in range(10):
        shop.add("page_log", page("a", minute * 60_000))
    counts_df = monitors.stream_final_windows(
        spark, shop.dir, output, options=RunOptions(files_per_batch=1)
    )
    assert collect_sorted_rows(counts_df.select("stt", "pv_ct")) == [
        (at(minute * 60), 1) for minute in range(10)
    ]
    batches = progress(Warehouse(spark, output)).collect()
    assert max(batch.timed_rows for batch in batches) == 1
    assert sum(batch.expired_state > 0 for batch in batches) == 10


def test_follow_mode_applies_updated_routing_rule(spark, shop, output):
    follow_options = RunOptions(
        RunMode.FOLLOW, trigger_interval=timedelta(milliseconds=200)
    )
    shop.add("route_rules", make_route_rule("t", "insert", "kafka", "first", "id")).add(
        "db_changes", change("t", "c", {"id": 1})
    )
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            changes.route_db_changes, spark, shop.dir, output, options=follow_options
        )
        try:
            wait_until(lambda: read_topic_records(output, "first"))
            shop.add(
                "route_rules",
                make_route_rule("t", "insert", "kafka", "second", "id", op="u"),
            )
            shop.add("db_changes", change("t", "c", {"id": 2}))
            spark.streams.active[0].processAllAvailable()
        finally:
            for query in spark.streams.active:
                query.stop()
    assert collect_sorted_rows(future.result().select("seq", "sink_table")) == [
        (1, "first"),
        (2, "second"),
    ]


def test_malformed_readings_are_routed_to_rejected_topic(spark, tmp_path, output):
    (tmp_path / "readings").mkdir()
    (tmp_path / "readings" / "a.csv").write_text(
        f"s1,4999,1.5\ns1,0,1\ns1,5000,4\ns1,soon,1\ns1,{2**62},1\n"
    )
    sums_df = monitors.stream_reading_sums(
        spark, str(tmp_path / "readings"), output, options=DRAIN
    )
    assert collect_sorted_rows(sums_df.select("line_ct", "vc_sum")) == [
        (1, 4.0),
        (2, 2.5),
    ]
    assert {
        record["line"]
        for record in read_topic_records(output, topics.REJECTED_READINGS)
    } == {"s1,soon,1", f"s1,{2**62},1"}
