from datetime import date

from comparison import collect_sorted_rows
from shop_builder import DAY_MS, entry, page

from tillflow.plans import traffic
from tillflow.session import TIME_ZONE_SETTING
from tillflow.streaming.runtime import DRAIN


def test_daily_first_visit_is_chosen_by_arrival_order(spark, shop):
    shop.add(
        "page_log",
        entry("a", DAY_MS - 1),
        entry("a", 5),
        entry("a", DAY_MS),
        page("b", 0, ""),
        entry("c", None),
    )
    visits_df = traffic.daily_first_visits(spark, shop.dir).select(
        "dt", "seq", "entry_ct"
    )
    assert collect_sorted_rows(visits_df) == [
        (date(2024, 1, 1), 1, 2),
        (date(2024, 1, 2), 3, 1),
    ]


def test_visit_dates_use_shop_time_zone(spark, shop):
    session = spark.newSession()
    session.conf.set(TIME_ZONE_SETTING, "+08:00")
    local_midnight = DAY_MS * 16 // 24
    shop.add(
        "page_log",
        entry("a", -1),
        entry("a", local_midnight - 1),
        entry("a", local_midnight),
    )
    for job in (traffic.daily_first_visits, traffic.stream_unique_visits):
        assert collect_sorted_rows(job(session, shop.dir).select("dt", "seq")) == [
            (date(2024, 1, 1), 1),
            (date(2024, 1, 2), 3),
        ]


def test_late_entries_are_deduplicated_by_device_and_event_date(spark, shop, output):
    shop.add("page_log", entry("a", 9), entry("a", 2 * DAY_MS - 1))
    traffic.stream_unique_visits(spark, shop.dir, output)
    shop.add("page_log", entry("b", DAY_MS))
    traffic.stream_unique_visits(spark, shop.dir, output)
    shop.add("page_log", entry("a", 1), entry("b", 1))
    visits_df = traffic.stream_unique_visits(spark, shop.dir, output)
    assert collect_sorted_rows(visits_df.select("seq")) == [(1,), (2,), (3,), (5,)]


def test_entries_are_classified_by_next_page_view(spark, shop):
    shop.add(
        "page_log",
        entry("quick", 0),
        page("quick", 9_999),
        entry("slow", 0),
        page("slow", 10_000),
    )
    shop.add("page_log", entry("twice", 0), entry("twice", 5_000), page("twice", 6_000))
    shop.add("page_log", page("tie", 0), entry("tie", 0))
    outcomes_df = traffic.bounce_reasons(spark, shop.dir).select(
        "seq", "gap_ms", "outcome"
    )
    assert collect_sorted_rows(outcomes_df) == [
        (1, 9_999, "stayed"),
        (3, 10_000, "timeout"),
        (5, 5_000, "reentry"),
        (6, 1_000, "stayed"),
        (9, None, "timeout"),
    ]


def test_watermark_emits_bounce_without_further_device_events(spark, shop, output):
    def get_bounced_device_ids(**kwargs) -> list[str]:
        return [
            mid
            for (mid,) in collect_sorted_rows(
                traffic.stream_bounces(spark, shop.dir, output, **kwargs).select("mid")
            )
        ]

    shop.add("page_log", entry("silent", 0), entry("stays", 9_000))
    assert get_bounced_device_ids() == []
    shop.add("page_log", page("stays", 18_000), entry("last", 22_000))
    assert get_bounced_device_ids() == ["silent"]
    assert get_bounced_device_ids(options=DRAIN) == ["last", "silent"]


def test_drops_only_exact_duplicate_page_views(spark, shop, output):
    shop.add(
        "page_log",
        page("a", 0),
        page("a", 0, displays=[]),
        page("a", 0, item=""),
        page("a", 30 * DAY_MS),
    )
    traffic.stream_drop_resent_pages(spark, shop.dir, output)
    shop.add("page_log", page("a", 0), page("a", 0, displays=[None]))
    assert [
        row[0]
        for row in collect_sorted_rows(
            traffic.stream_drop_resent_pages(spark, shop.dir, output)
        )
    ] == [1, 2, 3, 4, 6]


def test_page_view_is_late_after_its_window_closes(spark, shop):
    shop.add(
        "page_log", *(page("a", ms) for ms in (11_999, 0, 12_000, 0, 24_000, 9_999))
    )
    late_df = traffic.late_page_audit(spark, shop.dir).select(
        "seq", "behind_ms", "late_at_14s"
    )
    assert collect_sorted_rows(late_df) == [(4, 12_000, False), (6, 14_001, True)]


def test_search_tokenization_handles_overlapping_words_and_long_phrases(spark, shop):
    shop.with_words("智能", "手机", "智能手机", "手机", "哈哈", "T恤", "灯" * 300)
    phrases = "Red 智能手机 red", "哈哈哈 T恤 ＡcrÈme", "手机" * 20_000 + "灯" * 301
    shop.add("page_log", *(page("a", 0, "search", item=phrase) for phrase in phrases))
    word_counts = collect_sorted_rows(traffic.search_words(spark, shop.dir))
    assert [
        {word: count for seq, word, count, _ in word_counts if seq == target_seq}
        for target_seq in (1, 2, 3)
    ] == [
        {"red": 2, "智能": 1, "手机": 1, "智能手机": 1},
        {"哈哈": 2, "t": 1, "cr": 1, "me": 1},
        {"手机": 20_000, "灯" * 300: 2},
    ]
