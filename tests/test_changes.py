import json
from decimal import Decimal
from pathlib import Path

import pytest
from comparison import read_topic_records, collect_sorted_rows
from shop_builder import at, change, make_route_rule, sku

from tillflow.plans import changes, dimensions, raw_layer
from tillflow.sources import topics
from tillflow.sources.shop import ShopReader
from tillflow.sources.warehouse import Warehouse


def test_capture_filters_tables_and_quarantines_malformed_changes(spark, shop, output):
    staging_change = change("a", "c", {}, topic="server.staging.a")
    shop.add(
        "db_changes",
        change("a", "r", {"id": 1}),
        change("b", "c", {}),
        staging_change,
        change("a", "d", {"id": 1}),
    )
    captured_df = changes.capture_changes(spark, shop.dir, output, tables=["a"])
    assert collect_sorted_rows(captured_df) == [
        (1, "shop", "a", "insert", "{}", '{"id": 1}')
    ]
    assert [
        (record["seq"], record["reason"])
        for record in read_topic_records(output, topics.MALFORMED_CHANGES)
    ] == [(4, "no_image")]


def test_overlapping_table_lists_capture_each_change_once(spark, shop, output):
    def add_and_capture_changes(tables: list[str] | None) -> list[int]:
        shop.add(
            "db_changes", *(change(table, "c", {}) for table in "abc"), change("a", "?")
        )
        return [
            row[0]
            for row in collect_sorted_rows(
                changes.capture_changes(spark, shop.dir, output, tables=tables)
            )
        ]

    assert add_and_capture_changes(["a"]) == [1]
    assert add_and_capture_changes(["a", "b"]) == [1, 2, 5, 6]
    assert add_and_capture_changes(None) == [1, 2, 3, 5, 6, 7, 9, 10, 11]
    assert sorted(
        record["seq"] for record in read_topic_records(output, topics.MALFORMED_CHANGES)
    ) == [4, 8, 12]


def test_bootstrap_loads_snapshot_and_changes_take_precedence(spark, shop, output):
    shop.add(
        "route_rules",
        *(
            make_route_rule("sku_info", change_type, "hbase", "skus", "id,price")
            for change_type in ("insert", "update")
        )
    )
    shop.add(
        "route_rules",
        make_route_rule(
            "base_trademark", "insert", "hbase", "brands", "tm_name", sink_pk="tm_name"
        ),
    )
    assert collect_sorted_rows(raw_layer.bootstrap_dimensions(spark, shop.dir, output))[
        -1
    ] == ("skus", "1", "price", "10", None)
    shop.add("db_changes", change("sku_info", "u", {"id": 1, "price": 12}, seq=0))
    assert collect_sorted_rows(
        raw_layer.bootstrap_dimensions(spark, shop.dir, output)
    ) == [
        ("brands", "Acme", "tm_name", "Acme", None),
        ("skus", "1", "id", "1", 0),
        ("skus", "1", "price", "12", 0),
    ]


def test_primary_key_comes_from_oldest_rule_that_includes_its_key_column(spark, shop):
    rule_specs = {
        "lacking": ("code", "id"),
        "oldest": ("code", "code,id"),
        "newer": ("id", "id,code"),
    }
    shop.add(
        "route_rules",
        *(
            make_route_rule(table, "insert", "hbase", "dim", columns, sink_pk=pk)
            for table, (pk, columns) in rule_specs.items()
        )
    )
    shop.add(
        "db_changes",
        change("lacking", "c", {"id": 1, "code": "x"}),
        change("newer", "c", '{"id":2,"code":1e25}'),
    )
    cells_df = dimensions.upsert_dimensions(spark, shop.dir)
    row_key = str(10**25)
    assert collect_sorted_rows(cells_df) == [
        ("dim", row_key, "code", row_key, 2),
        ("dim", row_key, "id", "2", 2),
    ]


def test_batch_without_dimension_rows_skips_new_version_and_merge(
    spark, shop, output, monkeypatch
):
    shop.add(
        "route_rules",
        make_route_rule("user_info", "update", "hbase", "dim_user_info", "id,gender"),
    )
    for table in ("user_info", "other"):
        shop.add("db_changes", change(table, "u", {"id": 1, "gender": "M"}))
        dimensions.upsert_dimensions(spark, shop.dir, output)
    store = Warehouse(spark, output).dimensions
    base_dimensions = ShopReader(spark, shop.dir).dimensions()
    assert store.cells.version() == 1
    store.over(base_dimensions)
    monkeypatch.delattr("tillflow.sources.dimension_store.overlaid")
    assert collect_sorted_rows(store.over(base_dimensions).users) == [
        (1, "2000-01-05", "M")
    ]
    store.release()


def test_snapshot_is_emitted_once_and_skipped_for_latest_startup(spark, shop, output):
    changes.snapshot_then_changes(spark, shop.dir, output)
    shop.add("db_changes", change("sku_info", "d", before={"id": "1", "price": "x"}))
    delete_row = ("change", 1, "delete", 1, None, None)
    snapshot_row = ("snapshot", 0, "insert", 1, "Red lamp", Decimal(10))
    assert collect_sorted_rows(
        changes.snapshot_then_changes(spark, shop.dir, output)
    ) == [delete_row, snapshot_row]
    assert collect_sorted_rows(
        changes.snapshot_then_changes(spark, shop.dir, startup="latest")
    ) == [delete_row]


def test_newly_added_table_receives_earlier_changes(spark, shop, output):
    shop.add("db_changes", change("user_info", "u", {"id": 1, "gender": "M"}))
    changes.snapshot_then_changes(spark, shop.dir, output)
    users_df = changes.snapshot_then_changes(
        spark, shop.dir, output, table="user_info", columns=["gender"]
    )
    assert collect_sorted_rows(users_df) == [
        ("change", 1, "update", 1, "M"),
        ("snapshot", 0, "insert", 1, "F"),
    ]


def test_routing_selects_only_listed_columns_and_preserves_precision(
    spark, shop, output
):
    shop.add(
        "route_rules", make_route_rule("t", "insert", "kafka", "facts", "id,a, b,C,n")
    )
    image = '{"id":1,"a":12345678901234567.89,"b":2,"c":3,"n":null}'
    shop.add("db_changes", change("t", "c", image), change("t", "u", image))
    routed_df = changes.route_db_changes(spark, shop.dir, output)
    assert collect_sorted_rows(routed_df) == [
        (
            1,
            "t",
            "insert",
            "kafka",
            "facts",
            "a,id",
            '{"a":12345678901234567.89,"id":1}',
        )
    ]
    assert [record["seq"] for record in read_topic_records(output, "facts")] == [1]
    assert [
        (record["seq"], record["reason"])
        for record in read_topic_records(output, topics.UNROUTED_CHANGES)
    ] == [(2, "no_rule")]


def test_dimension_upsert_ignores_nulls_and_deletes_and_evolves_schema(
    spark, shop, output
):
    shop.add(
        "route_rules",
        *(
            make_route_rule("t", change_type, "hbase", "dim", "id,a,b")
            for change_type in ("insert", "update", "delete")
        )
    )
    shop.add(
        "route_rules",
        make_route_rule(
            "idle",
            "insert",
            "hbase",
            "unused",
            "code,code",
            sink_extend="; DROP TABLE dim",
        ),
    )
    shop.add("db_changes", change("t", "c", {"id": 1, "a": "x", "b": "it's"}))
    dimensions.upsert_dimensions(spark, shop.dir, output)
    shop.add(
        "route_rules",
        make_route_rule("t", "update", "hbase", "dim", "id,a,b,c", op="u"),
    )
    shop.add(
        "db_changes",
        change("t", "u", '{"id":"1","a":"z","b":null,"c":7.50}'),
        change("t", "d", before={"id": 1}),
    )
    shop.add("db_changes", change("t", "c", {"id": 1, "a": "x", "b": "it's"}, seq=1))
    dimensions.upsert_dimensions(spark, shop.dir, output)

    store = Warehouse(spark, output).dimensions
    assert store.table("dim").first().asDict() == {
        "row_key": "1",
        "id": "1",
        "a": "z",
        "b": "it's",
        "c": "7.5",
    }
    assert (store.table("unused").columns, store.table("unused").count()) == (
        ["row_key", "code"],
        0,
    )
    with pytest.raises(KeyError):
        store.table("unknown")


def test_live_user_table_applies_nulls_and_deletes(spark, shop, output):
    shop.add(
        "db_changes",
        change("user_info", "d", before={"id": 1}),
        change("user_info", "d", before={"id": 5}),
    )
    assert (
        collect_sorted_rows(dimensions.live_user_table(spark, shop.dir, output)) == []
    )
    shop.add("db_changes", change("user_info", "c", {"id": "1", "gender": "M"}))
    assert collect_sorted_rows(dimensions.live_user_table(spark, shop.dir, output)) == [
        (1, None, "M")
    ]


def test_merge_sku_dimension_is_idempotent(spark, shop, output):
    updates = (
        {"id": 1, "price": 12.5, "sku_name": None},
        {"id": 1, "price": "?", "tm_id": 2},
        {"id": 2},
    )
    shop.add("db_changes", *(change("sku_info", "u", image) for image in updates))
    expected = [
        (1, "Red lamp", Decimal("12.5"), 1, 2, 1, 2),
        (2, None, None, None, None, None, 3),
    ]
    for _ in range(2):
        assert (
            collect_sorted_rows(dimensions.merge_sku_dimension(spark, shop.dir, output))
            == expected
        )


def test_sku_history_skips_no_op_changes_and_has_validity_gap_while_deleted(
    spark, shop
):
    image = {"id": 1, "sku_name": "Red lamp", "price": 10, "tm_id": 1}
    shop.add(
        "db_changes",
        *(
            change("sku_info", op, image, image, received_at=at(n))
            for n, op in enumerate("uddc", 1)
        )
    )
    history_df = dimensions.sku_history(spark, shop.dir).select(
        "version_no", "valid_from", "valid_to"
    )
    assert collect_sorted_rows(history_df) == [(1, None, at(2)), (2, at(4), None)]


def test_export_uses_camel_case_fields_and_omits_nulls(spark, shop, output):
    shop.add("sku_info", sku(2**62, sku_name="", tm_id=None))
    dimensions.export_sku_dimension(spark, shop.dir, output, condition="id > 1")
    exported_json = "".join(
        path.read_text()
        for path in Path(output, "exports", "sku_info").glob("version=*/*.json")
    )
    assert json.loads(exported_json) == {
        "id": 2**62,
        "skuName": "",
        "price": 10,
        "spuId": 1,
        "category3Id": 1,
    }
