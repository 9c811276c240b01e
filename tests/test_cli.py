from datetime import date, timedelta

import pytest
from comparison import collect_sorted_rows
from shop_builder import page

from tillflow import cli
from tillflow.streaming.runtime import UNBOUNDED_RETENTION


def run(spark, command: str) -> list[tuple]:
    return collect_sorted_rows(
        cli.run(spark, cli.build_parser().parse_args(command.split()))
    )


def test_every_job_prints_help(capsys):
    parser = cli.build_parser()
    for job_name in cli.get_jobs():
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([job_name, "--help"])
        assert "--input" in capsys.readouterr().out


def test_parses_date_and_duration_arguments():
    args = cli.build_parser().parse_args(
        "backfill_wide_tables --input x --days 2024-01-01 20240102".split()
    )
    assert args.days == [date(2024, 1, 1), date(2024, 1, 2)]
    expected_durations = {
        "5ms": timedelta(milliseconds=5),
        "5m": timedelta(minutes=5),
        "forever": UNBOUNDED_RETENTION,
    }
    assert {
        text: cli.duration(text) for text in expected_durations
    } == expected_durations
    with pytest.raises(ValueError):
        cli.duration("5")


def test_job_with_output_dir_flushes_open_windows_only_in_drain_mode(
    spark, shop, output
):
    shop.add("page_log", page("a", 0, "search", item="lamp"))
    command = (
        f"stream_keyword_stats --input {shop.dir} --output {output} --tolerance 1s"
    )
    assert run(spark, command) == []
    assert len(run(spark, f"{command} --mode drain")) == 1
    assert run(spark, f"top_keywords --warehouse {output} --day 20240101") == [
        (date(2024, 1, 1), 1, "lamp", 1, 10)
    ]
