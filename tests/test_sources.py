from datetime import date
from pathlib import Path
from unittest.mock import MagicMock

import pytest
from comparison import collect_sorted_rows
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from shop_builder import at, page

from tillflow.folders import Folder, new_scratch_folder
from tillflow.schemas import (
    DB_CHANGES,
    DOUBLE,
    LONG,
    MONEY,
    STRING,
    TIMESTAMP,
    build_schema,
)
from tillflow.session import overridden
from tillflow.sources.delimited import parse_delimited
from tillflow.sources.messages import (
    KAFKA_CHANGES_SETTING,
    KAFKA_LOGS_SETTING,
    KAFKA_OFFSETS_SETTING,
    KAFKA_SERVERS_SETTING,
    parse_debezium_changes,
    read_kafka_feed,
)
from tillflow.sources.replay import StreamReplayer
from tillflow.sources.shop import ShopReader
from tillflow.sources.tables import DayTable, KeyedTable
from tillflow.sources.topics import (
    COMPRESSION_SETTING,
    FileTopicTransport,
    KafkaTopicTransport,
    to_topic_records,
)

ID_VALUE_SCHEMA = build_schema(id=LONG, value=LONG)
DAYS = [date(2024, 1, n) for n in (1, 2, 3)]


@pytest.fixture
def folder(spark, output) -> Folder:
    return Folder(spark, output)


@pytest.fixture
def day_table(folder) -> DayTable:
    return DayTable(
        folder, ID_VALUE_SCHEMA, F.make_date(F.lit(2024), F.lit(1), F.col("id"))
    )


def pairs(spark, *rows: tuple[int, int]):
    return spark.sql(
        f"VALUES {', '.join(f'({key}L, {value}L)' for key, value in rows)} AS rows(id, value)"
    )


def make_failing_df(spark):
    return spark.range(8).selectExpr(
        "id", "if(id = 7, raise_error('lost executor'), id) AS value"
    )


def test_scratch_folder_uses_checkpoint_dir(spark):
    with overridden(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with overridden(spark, {"spark.checkpoint.dir": "hdfs://cluster/shared"}):
            assert new_scratch_folder(spark, "x").path.startswith(
                "hdfs://cluster/shared/"
            )


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = MagicMock()
    cluster_session.conf.get.return_value = (
        cluster_session.sparkContext.getCheckpointDir.return_value
    ) = None
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        new_scratch_folder(cluster_session, "x")


def test_append_is_idempotent_per_batch(spark, day_table):
    for batch_id in ("a", "a", "b"):
        day_table.append(
            pairs(spark, (1, 10)).withColumn("working", F.lit(0)), batch_id
        )
    assert collect_sorted_rows(day_table.read()) == [(1, 10, DAYS[0])] * 2


def test_retry_completes_interrupted_append(spark, day_table, monkeypatch):
    original_move_to = Folder.move_to

    def fail_on_second_partition(source: Folder, target: Folder) -> None:
        if "dt=2024-01-02" in target.path:
            raise OSError("crash")
        original_move_to(source, target)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Folder, "move_to", fail_on_second_partition)
        day_table.append(pairs(spark, (1, 10), (2, 20)), "a")
    day_table.append(pairs(spark, (1, 10), (2, 20)), "a")
    assert collect_sorted_rows(day_table.read().drop("dt")) == [(1, 10), (2, 20)]


def test_replace_overwrites_only_requested_partitions_even_without_new_rows(
    spark, day_table
):
    day_table.append(pairs(spark, (1, 10), (2, 20), (3, 30)), "live")
    day_table.replace(pairs(spark, (1, 11), (3, 33)), DAYS[:2])
    assert collect_sorted_rows(day_table.read().drop("dt")) == [(1, 11), (3, 30)]


def test_crash_between_replace_renames_loses_no_partitions(
    spark, day_table, monkeypatch
):
    day_table.replace(pairs(spark, (1, 10), (2, 20), (3, 30)))
    original_move_to = Folder.move_to

    def fail_on_staged_partition(source: Folder, target: Folder) -> None:
        if "/new/" in source.path:
            raise OSError("crash")
        original_move_to(source, target)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Folder, "move_to", fail_on_staged_partition)
        day_table.replace(pairs(spark, (1, 11), (2, 22)))
    for days in (None, DAYS):
        assert collect_sorted_rows(day_table.read(days).drop("dt")) == [
            (1, 11),
            (2, 22),
            (3, 30),
        ]
    day_table.append(pairs(spark, (1, 12)), "live")
    assert collect_sorted_rows(
        spark.read.parquet(day_table.folder.path).drop("dt")
    ) == [(1, 11), (1, 12), (2, 22), (3, 30)]


def test_compaction_preserves_rows_and_reduces_file_count(spark, day_table):
    for batch_id in "abc":
        day_table.append(pairs(spark, (1, 10), (2, 20)), batch_id)
    rows_before = collect_sorted_rows(day_table.read())
    day_table.compact(DAYS[:1])
    assert collect_sorted_rows(day_table.read()) == rows_before
    assert [len(day_table.read([day]).inputFiles()) for day in DAYS[:2]] == [1, 3]


def test_read_prunes_unrequested_partitions(spark, day_table):
    day_table.replace(pairs(spark, (1, 10), (2, 20)))
    assert [
        Path(path).parent.name for path in day_table.read([DAYS[1]]).inputFiles()
    ] == ["dt=2024-01-02"]
    assert collect_sorted_rows(day_table.read([DAYS[2]])) == []


def test_read_raises_for_missing_table(day_table):
    with pytest.raises(FileNotFoundError):
        day_table.read(DAYS)


def test_upsert_keeps_latest_row_per_key_across_compactions(spark, folder, monkeypatch):
    monkeypatch.setattr(KeyedTable, "FOLD", 2)
    table = KeyedTable(folder, ID_VALUE_SCHEMA, ["id"])
    expected = {}
    for version in range(1, 6):
        expected[version % 3] = version
        table.upsert(pairs(spark, (version % 3, version)))
        assert dict(collect_sorted_rows(table.read())) == expected
    active_dirs = {Path(path).parent.name for path in table.read().inputFiles()}
    assert len(active_dirs) == 2
    assert {Path(path).name for path in table.superseded()} == set(
        folder.names()
    ) - active_dirs


def test_upsert_with_many_versions_avoids_listing_and_limits_existence_checks(
    spark, folder, monkeypatch
):
    last_version, checked_folders = 0, []
    for version_count in [4096] * 4 + [512] * 7 + [8] * 4:
        (
            folder
            / f"version={last_version + 1:010d}-{last_version + version_count:010d}"
        ).create()
        last_version += version_count
    original_exists = Folder.exists
    table = KeyedTable(folder, ID_VALUE_SCHEMA, ["id"])
    monkeypatch.delattr(Folder, "names")
    monkeypatch.setattr(
        Folder,
        "exists",
        lambda self: checked_folders.append(self) or original_exists(self),
    )
    table.upsert(pairs(spark, (1, 10)))
    assert len(checked_folders) < 60 and table.version() == 20_001


def test_ordering_column_takes_precedence_over_write_order(spark, folder):
    table = KeyedTable(folder, ID_VALUE_SCHEMA, ["id"], order="value")
    table.upsert(pairs(spark, (1, 5), (1, 9)))
    table.upsert(pairs(spark, (1, 7)))
    assert collect_sorted_rows(table.read()) == [(1, 9)]


def test_reads_are_isolated_from_failed_and_later_upserts(spark, folder):
    table = KeyedTable(folder, ID_VALUE_SCHEMA, ["id"])
    table.upsert(pairs(spark, (1, 10)))
    with pytest.raises(PySparkException, match="lost executor"):
        table.upsert(make_failing_df(spark))
    snapshot_df = table.read()
    table.upsert(pairs(spark, (1, 11)))
    assert (collect_sorted_rows(snapshot_df), collect_sorted_rows(table.read())) == (
        [(1, 10)],
        [(1, 11)],
    )


def test_concurrent_upsert_raises_on_version_conflict(spark, folder, monkeypatch):
    table = KeyedTable(folder, ID_VALUE_SCHEMA, ["id"])
    monkeypatch.setattr(table, "version", lambda: 0)
    table.upsert(pairs(spark, (1, 10)))
    with pytest.raises(OSError):
        table.upsert(pairs(spark, (2, 20)))


def test_file_topic_publish_is_lossless_and_idempotent(spark, folder):
    schema = build_schema(id=LONG, text=STRING, amount=MONEY, time=TIMESTAMP)
    df = spark.sql(
        r"""VALUES (9223372036854775807, ' "灯"\r\n', 9999999999999999.99, TIMESTAMP '2024-01-01 00:00:00.000001'),
                   (1, '', NULL, TIMESTAMP '0001-01-01 00:00:00') AS rows(id, text, amount, time)"""
    )
    transport = FileTopicTransport(folder)
    for _ in range(2):
        transport.publish(to_topic_records(df, "../a/b*"), "batch")
    assert (
        collect_sorted_rows(transport.read("../a/b*", schema))
        == collect_sorted_rows(transport.read_all(schema))
        == collect_sorted_rows(df)
    )
    assert collect_sorted_rows(transport.read("unused", schema)) == []


def test_compression_can_be_enabled_on_existing_topic(spark, folder):
    transport = FileTopicTransport(folder)
    transport.publish(to_topic_records(pairs(spark, (1, 10)), "pairs"), "plain")
    with overridden(spark, {COMPRESSION_SETTING: "snappy"}):
        transport.publish(to_topic_records(pairs(spark, (2, 20)), "pairs"), "packed")
    topic_df = transport.read("pairs", ID_VALUE_SCHEMA)
    assert {Path(path).suffix for path in topic_df.inputFiles()} == {".txt", ".snappy"}
    assert collect_sorted_rows(topic_df) == [(1, 10), (2, 20)]


def broker(spark, settings: dict[str, str], *values: str | None):
    """Return a mock Spark session whose Kafka source has a single partition containing ``values``."""
    session = MagicMock()
    session.conf = {KAFKA_SERVERS_SETTING: "broker:9092"} | settings
    session.readStream.load.return_value = (
        spark.range(1)
        .select(F.posexplode(F.lit(list(values))).alias("offset", "text"))
        .selectExpr(
            "binary(text) AS value",
            "'s.shop.t' AS topic",
            "3 AS partition",
            "offset",
            "now() AS timestamp",
        )
    )
    return session


def test_kafka_messages_are_decoded_like_file_records(spark):
    session = broker(spark, {KAFKA_OFFSETS_SETTING: "latest"}, '{"id":1,"value":2}')
    assert collect_sorted_rows(
        KafkaTopicTransport(session).stream("pages", ID_VALUE_SCHEMA)
    ) == [(1, 2)]
    assert session.readStream.load.call_args.kwargs == {
        "format": "kafka",
        "subscribe": "pages",
        "startingOffsets": "latest",
        "maxOffsetsPerTrigger": "10000000",
        "kafka.bootstrap.servers": "broker:9092",
    }


def test_kafka_log_feed_preserves_content_and_order(spark):
    session = broker(spark, {KAFKA_LOGS_SETTING: "collected"}, " {cut", None)
    assert [
        log_line
        for _, _, log_line in collect_sorted_rows(read_kafka_feed(session, "app_log"))
    ] == [" {cut", ""]
    assert read_kafka_feed(session, "db_changes") is None


def test_debezium_events_are_parsed_into_raw_cdc_records(spark):
    bare_event = (
        '{"op":"c","before":null,"after":{"id":1,"price":12345678901234567.89}}'
    )
    enveloped_event = (
        '{"schema":{},"payload":{"op":"d","before":{"id":1},"after":null}}'
    )
    changes_df = read_kafka_feed(
        broker(
            spark,
            {KAFKA_CHANGES_SETTING: "s.shop.t"},
            bare_event,
            enveloped_event,
            None,
            "{cut",
        ),
        "db_changes",
    )
    assert changes_df.columns == DB_CHANGES.names
    assert [row[3:] for row in collect_sorted_rows(changes_df)] == [
        ("c", None, '{"id":1,"price":12345678901234567.89}'),
        ("d", '{"id":1}', None),
        ("", None, "{cut"),
    ]


def test_equal_offsets_in_different_topics_get_distinct_seq(spark):
    messages_df = broker(spark, {}, '{"op":"c"}', '{"op":"u"}').readStream.load()
    combined_df = messages_df.union(messages_df.withColumn("topic", F.lit("s.shop.u")))
    change_rows = collect_sorted_rows(
        parse_debezium_changes(combined_df, ["s.shop.t", "s.shop.u"]).select(
            "seq", "op"
        )
    )
    assert len({seq for seq, _ in change_rows}) == 4 and [
        op for _, op in change_rows
    ] == list("ccuu")


def test_raw_log_round_trips_through_kafka_verbatim(spark, monkeypatch):
    logs_df = spark.sql(
        "SELECT 7L AS seq, TIMESTAMP '2024-01-01 00:00:00.000001' AS received_at, ' {cut' AS log_line"
    )
    session = broker(spark, {}, "")

    def fake_publish(_transport, records_df, _batch_id) -> None:
        session.readStream.load.return_value = records_df

    monkeypatch.setattr(KafkaTopicTransport, "publish", fake_publish)
    KafkaTopicTransport(session).publish_raw_logs(logs_df, "batch")
    assert session.readStream.load().first().value == " {cut"
    assert collect_sorted_rows(
        KafkaTopicTransport(session).stream_raw_logs()
    ) == collect_sorted_rows(logs_df)


def test_replay_follows_seq_when_arrival_times_are_out_of_order(spark, shop, folder):
    arrival_seconds_by_seq = {9: 9, 1: 1, 2: 8, 3: 3, 4: 2, 8: 7, 7: 6, 6: 5, 5: 4}
    shop.add(
        "page_log",
        *(
            page("a", 0, seq=seq, received_at=at(second))
            for seq, second in arrival_seconds_by_seq.items()
        ),
    )
    replayer = StreamReplayer(ShopReader(spark, shop.dir), folder, 3)
    seqs_per_step = []
    for _ in range(3):
        replayer.advance()
        replayer.stream("page_log")
        pages_df = ShopReader(spark, (folder / "landed").path).table("page_log")
        seqs_per_step.append(
            [seq for (seq,) in collect_sorted_rows(pages_df.select("seq"))]
        )
    assert seqs_per_step == [list(range(1, last_seq + 1)) for last_seq in (4, 7, 9)]


def test_delimited_line_must_match_schema_exactly(spark):
    expected = {"a,1,2.5": True, '"a,b",1,2': True}
    expected |= dict.fromkeys(
        ["", ",1,2", "a,,2", "a,1", "a,1,2,3", "a,1.5,2", "a,1,x", "a,1,NaN"], False
    )
    lines_df = spark.range(1).select(F.explode(F.lit(list(expected))).alias("value"))
    parsed_df = parse_delimited(lines_df, build_schema(id=STRING, ts=LONG, vc=DOUBLE))
    assert dict(collect_sorted_rows(parsed_df.select("value", "readable"))) == expected
