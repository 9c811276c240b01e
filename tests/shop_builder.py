"""Builders for small shop test datasets. All rows, log lines and change events are synthetic."""

import json
import os
from collections import Counter
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tillflow.schemas import INPUT_TABLES

# Test timestamps are offsets from this base time.
BASE_DATETIME = datetime(2024, 1, 1)
BASE_EPOCH_MS = int(BASE_DATETIME.replace(tzinfo=UTC).timestamp()) * 1000
DAY_MS = 86_400_000


class ShopBuilder:
    """Build an input directory, writing one Parquet file per ``add`` call. Feed rows get ``seq`` in insertion order."""

    def __init__(self, input_dir: Path):
        self.dir = str(input_dir)
        self._files, self._rows = Counter(), Counter()
        for table_name in INPUT_TABLES:
            (input_dir / f"{table_name}.parquet").mkdir(parents=True)
            self.add(table_name)

    def add(self, table_name: str, *rows: dict) -> "ShopBuilder":
        sequenced_rows = [
            {"seq": self._rows[table_name] + n, "received_at": BASE_DATETIME} | row
            for n, row in enumerate(rows, 1)
        ]
        self._rows[table_name] += len(rows)
        self._files[table_name] += 1
        table = pa.Table.from_pylist(
            sequenced_rows,
            to_arrow_schema(INPUT_TABLES[table_name], timestamp_utc=False),
        )
        staging_path = Path(self.dir, f"{table_name}.parquet", "_incoming")
        pq.write_table(table, staging_path)
        # Set increasing mtimes: file streams read in modification time order, and several writes can share a clock tick.
        os.utime(staging_path, (BASE_EPOCH_MS // 1000 + self._files[table_name],) * 2)
        staging_path.rename(
            staging_path.with_name(f"{self._files[table_name]:05d}.parquet")
        )
        return self

    def with_dimensions(self) -> "ShopBuilder":
        self.add("user_info", {"id": 1, "birthday": "2000-01-05", "gender": "F"})
        self.add("sku_info", sku(1))
        self.add("spu_info", {"id": 1, "spu_name": "Lamp"})
        titles = {"province": "North", "trademark": "Acme", "category3": "Lighting"}
        return self.add(
            "base_lookup",
            *(
                {"id": 1, "kind": kind, "title": title}
                for kind, title in titles.items()
            ),
        )

    def with_words(self, *words: str | None) -> "ShopBuilder":
        return self.add(
            "base_lookup",
            *({"id": n, "kind": "word", "title": word} for n, word in enumerate(words)),
        )


def at(seconds: float) -> datetime:
    return BASE_DATETIME + timedelta(seconds=seconds)


def format_timestamp(seconds: int) -> str:
    return at(seconds).isoformat(" ")


def page(
    mid: str, ms: int | None, last_page_id: str | None = "home", **overrides
) -> dict:
    ts = None if ms is None else BASE_EPOCH_MS + ms
    return {
        "mid": mid,
        "ts": ts,
        "last_page_id": last_page_id,
        "page_id": "home",
        "is_new": "0",
    } | overrides


def entry(mid: str, ms: int | None, **overrides) -> dict:
    return page(mid, ms, None, **overrides)


def click(mid: str, ms: int, item: int | str, **overrides) -> dict:
    return (
        page(mid, ms, page_id="good_detail", item=str(item), item_type="sku_id")
        | overrides
    )


def log_line(mid: str, ms: int, is_new: str = "0", **overrides) -> dict:
    event = {
        "common": {"mid": mid, "is_new": is_new},
        "page": {"page_id": "home"},
        "ts": BASE_EPOCH_MS + ms,
    } | overrides
    return {"log_line": json.dumps(event)}


def sku(sku_id: int, **overrides) -> dict:
    foreign_keys = {"spu_id": 1, "tm_id": 1, "category3_id": 1}
    return (
        {"id": sku_id, "sku_name": "Red lamp", "price": Decimal(10)}
        | foreign_keys
        | overrides
    )


def order(order_id: int, seconds: int, **overrides) -> dict:
    return {
        "id": order_id,
        "user_id": 1,
        "province_id": 1,
        "create_time": format_timestamp(seconds),
    } | overrides


def line(
    detail_id: int, order_id: int | None, seconds: int, amount: str = "10", **overrides
) -> dict:
    detail = {
        "id": detail_id,
        "order_id": order_id,
        "create_time": format_timestamp(seconds),
        "split_total_amount": Decimal(amount),
    }
    return {"sku_id": 1, "sku_num": 1} | detail | overrides


def payment(payment_id: int, order_id: int | None, seconds: int, **overrides) -> dict:
    return {
        "id": payment_id,
        "order_id": order_id,
        "create_time": format_timestamp(seconds),
    } | overrides


def action(action_id: int, kind: str, seconds: int, **overrides) -> dict:
    return {
        "id": action_id,
        "kind": kind,
        "user_id": 1,
        "sku_id": 1,
        "create_time": format_timestamp(seconds),
    } | overrides


def change(
    table: str,
    op: str,
    after: dict | str | None = None,
    before: dict | str | None = None,
    **overrides,
) -> dict:
    images = {"before_json": before, "after_json": after}
    serialized_images = {
        name: json.dumps(image) if isinstance(image, dict) else image
        for name, image in images.items()
    }
    return {"topic": f"server.shop.{table}", "op": op} | serialized_images | overrides


def make_route_rule(
    table: str,
    change_type: str,
    sink_type: str,
    sink_table: str | None,
    columns: str | None,
    **overrides,
) -> dict:
    sink = {"sink_type": sink_type, "sink_table": sink_table, "sink_columns": columns}
    return (
        {"op": "c", "source_table": table, "operate_type": change_type}
        | sink
        | overrides
    )
