from datetime import date

from comparison import read_topic_records, collect_sorted_rows
from shop_builder import BASE_EPOCH_MS, at, log_line

from tillflow.plans import logs
from tillflow.session import overridden
from tillflow.sources import topics
from tillflow.sources.shop import PARSING_TASKS_SETTING, ShopReader
from tillflow.streaming.runtime import RunOptions


def test_quarantine_reason_is_first_failed_validation(spark, shop):
    # These log lines are intentionally malformed.
    expected_reasons = {
        "{bad": "not_json",
        "{}": "no_device",
        '{"Common":{"mid":"a"},"ts":1,"start":{}}': "no_device",
        '{"common":{"mid":"a"},"ts":1.5}': "no_time",
        '{"common":{"mid":"a"},"ts":"1","start":null,"page":[]}': "no_page",
    }
    valid_line = ' {"common":{"mid":"a","uid":"?"},"ts":"1","page":{"during_time":"long"},"displays":7} '
    shop.add(
        "app_log", *({"log_line": text} for text in [*expected_reasons, valid_line])
    )
    assert {
        text: reason
        for _, reason, text in collect_sorted_rows(logs.log_quarantine(spark, shop.dir))
    } == expected_reasons


def test_keeps_only_first_is_new_flag_per_device_including_start_logs(spark, shop):
    shop.add("app_log", *(log_line("a", -n, flag) for n, flag in enumerate("0110")))
    shop.add(
        "app_log",
        log_line("b", 0, "1", start={}),
        log_line("b", 1, "1"),
        log_line("b", 2, "true"),
    )
    flags = [
        row[-1] for row in collect_sorted_rows(logs.repair_new_flag(spark, shop.dir))
    ]
    assert flags == ["0", "1", "0", "0", "1", "0", "true"]


def test_split_persists_device_state_and_preserves_unknown_fields(spark, shop, output):
    displays = [{"item": 5, "item_type": "sku_id"}]
    shop.add(
        "app_log",
        log_line("a", 0, "1", start={"entry": "icon"}, displays=displays) | {"seq": 9},
    )
    logs.split_app_logs(spark, shop.dir, output)
    common = {"mid": "a", "is_new": "1", "os": "x", "gone": None}
    shop.add(
        "app_log",
        log_line("a", 1, common=common, displays=displays, err={"code": 2**62})
        | {"seq": 3},
    )

    assert collect_sorted_rows(logs.split_app_logs(spark, shop.dir, output)) == [
        (3, "display", 1, "a", BASE_EPOCH_MS + 1, "0", "home", "5", "sku_id"),
        (3, "page", 0, "a", BASE_EPOCH_MS + 1, "0", "home", None, None),
        (9, "start", 0, "a", BASE_EPOCH_MS, "1", None, None, None),
    ]
    (start_log,), (page_log,) = read_topic_records(
        output, topics.STARTS
    ), read_topic_records(output, topics.PAGES)
    assert start_log["record"]["start"] == {"entry": "icon"}
    assert (page_log["record"]["common"], page_log["record"]["err"]) == (
        common | {"is_new": "0"},
        {"code": 2**62},
    )


def test_split_resumes_with_more_input_partitions(spark, shop, output):
    shop.add("app_log", log_line("a", 0, "1"))
    logs.split_app_logs(spark, shop.dir, output)
    shop.add("app_log", *(log_line(mid, 1, "1") for mid in "abcd" * 3))
    with overridden(spark, {PARSING_TASKS_SETTING: "5"}):
        assert ShopReader(spark, shop.dir).table("app_log").rdd.getNumPartitions() == 5
        new_devices_df = logs.split_app_logs(spark, shop.dir, output).filter(
            "is_new = '1'"
        )
    assert collect_sorted_rows(new_devices_df.select("mid", "seq")) == [
        ("a", 1),
        ("b", 3),
        ("c", 4),
        ("d", 5),
    ]


def test_quoted_and_unquoted_floats_parse_identically(spark, shop):
    fields = [
        ("1.0", "5"),
        ('"1.0"', '"5"'),
        ("1", "5.0"),
        ("1", '"5.0"'),
        ("1", "5e0"),
        ("1", '"5e0"'),
    ]
    raw_lines = (
        f'{{"common":{{"mid":"a","is_new":{flag}}},"ts":{ts},"start":1}}'
        for flag, ts in fields
    )
    shop.add("app_log", *({"log_line": text} for text in raw_lines))
    assert collect_sorted_rows(
        logs.repair_new_flag(spark, shop.dir).select("seq", "is_new")
    ) == [(1, "1.0"), (2, "1.0")]


def test_is_new_flag_is_recognized_across_json_representations(spark, shop):
    flags = ['"is_new" : 1', '"is_new":"\\u0031"', '"is_new":"1"']
    raw_lines = (
        f'{{"common":{{"mid":{mid},{flag}}},"ts":1,"start":1}}'
        for mid, flag in enumerate(flags)
    )
    shop.add("app_log", *({"log_line": text} for text in raw_lines))
    assert (
        collect_sorted_rows(logs.split_app_logs(spark, shop.dir).select("is_new"))
        == [("1",)] * 3
    )


def test_debug_output_prints_row_count_per_topic(spark, shop, capsys):
    shop.add("app_log", log_line("a", 0), {"log_line": "ping"})
    logs.split_app_logs(spark, shop.dir, options=RunOptions(debug=True))
    stdout = capsys.readouterr().out
    for topic, row_count in {
        topics.PAGES: 1,
        topics.DIRTY_LOGS: 1,
        topics.STARTS: 0,
        topics.DISPLAYS: 0,
    }.items():
        assert f"> {topic}: {row_count} rows" in stdout


def test_archive_writes_one_line_per_log_and_topic_preserves_raw_text(
    spark, shop, output
):
    shop.add("app_log", {"log_line": ""}, {"log_line": " a\r\nb "})
    logs.archive_raw_logs(spark, shop.dir, output)
    shop.add("app_log", {"log_line": "", "received_at": at(-1)})
    archived_rows = collect_sorted_rows(logs.archive_raw_logs(spark, shop.dir, output))
    assert archived_rows == [
        (date(2023, 12, 31), ""),
        (date(2024, 1, 1), ""),
        (date(2024, 1, 1), " a  b "),
    ]
    topic_df = spark.read.parquet(f"{output}/topics/topic={topics.RAW_LOGS}")
    assert collect_sorted_rows(topic_df.select("seq", "value")) == [
        (1, ""),
        (2, " a\r\nb "),
        (3, ""),
    ]


def test_archive_preserves_leading_byte_order_marks(spark, shop):
    lines = [
        (-1, "\ufeff"),
        (0, "plain"),
        (0, "\ufeffa"),
        (0, "\ufeffb"),
        (0, "\ufeff\ufeffc"),
    ]
    shop.add(
        "app_log",
        *(
            {"log_line": text, "received_at": at(second)}
            for second, text in reversed(lines)
        ),
    )
    assert collect_sorted_rows(logs.archive_raw_logs(spark, shop.dir)) == [
        (at(second).date(), text) for second, text in lines
    ]
