"""Synthetic shop dataset that covers the edge cases allowed in the input.

Keys are skewed: a third of all rows share one device, SKU, user or order. Timestamps cluster around midnight
and the boundaries of windows and join ranges, or fall in other centuries. Values are often null, quoted or
deliberately malformed, rows are duplicated, and files are not sorted in arrival order.
"""

import json
import random
from decimal import Decimal
from pathlib import Path

from shop_builder import (
    DAY_MS,
    BASE_EPOCH_MS,
    ShopBuilder,
    at,
    change,
    make_route_rule,
    format_timestamp,
)

from tillflow.operators.routing import ACTION_TOPICS
from tillflow.schemas import INPUT_TABLES

_FAR_PAST_SECONDS = -60 * 365 * 86_400
_FAR_FUTURE_SECONDS = 200 * 365 * 86_400


class _RandomDataGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def one_of(self, *values):
        return self.random.choice(values)

    def key(self, num_keys: int) -> int | None:
        return self.one_of(
            *[1] * 6, *(self.random.randint(1, num_keys) for _ in range(11)), None
        )

    def money(self) -> Decimal | None:
        return self.one_of(
            None,
            Decimal(0),
            Decimal("-3.50"),
            *(Decimal(self.random.randint(1, 99_999)) / 100,) * 6,
        )

    def time(self, seconds: int) -> str | None:
        invalid = self.one_of(
            None,
            "",
            "2024-02-30 00:00:00",
            "2024-01-01T00:00:01",
            format_timestamp(seconds) + "\n",
        )
        return invalid if self.random.random() < 0.08 else format_timestamp(seconds)

    def order_seconds(self, order_id: int | None) -> int:
        return {2: _FAR_PAST_SECONDS, 3: _FAR_FUTURE_SECONDS}.get(
            order_id, (order_id or 0) * 7 % 40 - 20
        )

    def page(self) -> dict:
        offset_ms = self.one_of(
            *[0] * 12,
            2 * DAY_MS,
            3 * DAY_MS,
            _FAR_PAST_SECONDS * 1000,
            _FAR_FUTURE_SECONDS * 1000,
        )
        offset_ms += self.random.randint(-6, 6) * 5000 + self.one_of(0, 0, -1, 1)
        phrase = self.one_of(
            "Red 智能手机 red", "哈哈哈USB3.0", "ＡＢ crème", " ", "手机" * 40 + "End"
        )
        items = [
            str(self.key(9)),
            str(self.key(9)),
            "007",
            "-1",
            "9" * 20,
            phrase,
            None,
        ]
        displays = [
            {
                "item": self.one_of(*items),
                "item_type": self.one_of("sku_id", "SKU_ID", None),
            }
            for _ in range(3)
        ]
        return {
            "mid": self.one_of(
                "hot", "hot", "hot", "hot", "Hot", "", "é", *(f"m{self.key(30)}",) * 5
            ),
            "uid": self.one_of(None, self.key(40)),
            "vc": self.one_of("v1", None),
            "ch": self.one_of("web", "web ", None),
            "ar": self.one_of("1", ""),
            "is_new": self.one_of("0", "1", "1", "true", None),
            "page_id": self.one_of(
                "home", "good_detail", "good_detail", "payment", None
            ),
            "last_page_id": self.one_of(None, None, "", "home", "search", "search"),
            "item": self.one_of(*items),
            "item_type": self.one_of("sku_id", "sku_id", "sku_id", "keyword"),
            "during_time": self.one_of(None, -1, 1450, 2899, 10**12),
            "displays": self.one_of(None, [], displays, [*displays, None]),
            "ts": self.one_of(*[BASE_EPOCH_MS + offset_ms] * 20, None, 2**62),
        }

    def order(self, order_id: int) -> dict:
        return {
            "id": order_id,
            "user_id": 1 if order_id <= 3 else self.key(9),
            "province_id": 1 if order_id <= 3 else self.key(4),
            "order_status": self.one_of("1001", "1002", None),
            "total_amount": self.money(),
            "feight_fee": self.money(),
            "create_time": self.time(self.order_seconds(order_id)),
        }

    def line(self, detail_id: int) -> dict:
        order_id = self.key(33)
        return {
            "id": detail_id,
            "order_id": order_id,
            "sku_id": self.key(9),
            "sku_name": self.one_of('a "b",\nc', "", None),
            "sku_num": self.one_of(1, 3, None),
            "order_price": self.money(),
            "split_total_amount": self.money(),
            "create_time": self.time(
                self.order_seconds(order_id)
                + self.one_of(0, 0, 0, 5, -5, 6, -6, 10, -10, 11)
            ),
        }

    def payment(self, payment_id: int) -> dict:
        order_id = self.one_of(None, *range(1, 34))
        return {
            "id": payment_id,
            "order_id": order_id,
            "user_id": self.key(9),
            "total_amount": self.money(),
            "payment_type": self.one_of("1101", "1102", None),
            "create_time": self.time(
                self.order_seconds(order_id) + self.one_of(-6, -5, 1, 30, 900, 901)
            ),
        }

    def action(self, action_id: int) -> dict:
        return {
            "id": action_id,
            "kind": self.one_of(*ACTION_TOPICS, "cart", "share"),
            "user_id": self.key(9),
            "sku_id": self.key(9),
            "order_id": self.key(5),
            "refund_amount": self.money(),
            "appraise": self.one_of("1201", "1203", None),
            "create_time": self.time(
                self.one_of(0, 0, 0, 0, _FAR_PAST_SECONDS)
                + self.random.randint(-6, 6) * 5
            ),
        }

    def user(self, user_id: int) -> dict:
        birthday = self.one_of(
            "1990-01-09", "2014-01-03", "2024-06-01", "2026-01-01", "1990-1-1", "", None
        )
        return {
            "id": user_id,
            "birthday": birthday,
            "gender": self.one_of("F", "f", "", None),
        }

    def sku(self, sku_id: int) -> dict:
        foreign_keys = {
            name: 1 if sku_id == 1 else self.key(4)
            for name in ("spu_id", "tm_id", "category3_id")
        }
        return {
            "id": sku_id,
            "sku_name": self.one_of("灯 🙂", 'x"\r\ny', "", None),
            "price": self.money(),
            **foreign_keys,
        }

    def log_line(self) -> dict:
        row = self.page()
        log = {
            "common": {
                name: row[name] for name in ("mid", "uid", "vc", "ch", "ar", "is_new")
            },
            "page": {
                name: row[name]
                for name in (
                    "page_id",
                    "last_page_id",
                    "item",
                    "item_type",
                    "during_time",
                )
            },
            "displays": row["displays"],
            "ts": self.one_of(row["ts"], row["ts"], str(row["ts"])),
        }
        log |= self.one_of(
            *[{}] * 12,
            {"start": {}},
            {"start": None},
            {"page": 3},
            {"common": None},
            {"TS": "x"},
        )
        text = json.dumps(
            log,
            ensure_ascii=self.one_of(True, False),
            indent=self.one_of(None, None, 1),
        )
        return {
            "log_line": self.one_of(
                *[text] * 25, text[:-1], text + "}", f"[{text}]", "", "null"
            )
        }

    def change(self) -> dict:
        row_factories = {
            "order_info": lambda: self.order(self.random.randint(1, 33)),
            "order_detail": lambda: self.line(self.key(150)),
            "payment_info": lambda: self.payment(self.key(50)),
            "user_info": lambda: self.user(self.key(9)),
            "sku_info": lambda: self.sku(self.key(9)),
            "base_province": lambda: {
                "id": self.key(4),
                "name": self.one_of("East", "West", None),
            },
            self.one_of(*ACTION_TOPICS.values()).removeprefix(
                "dwd_"
            ): lambda: self.action(self.key(50)),
        }
        table = self.one_of(*row_factories, "order_detail", "sku_info")
        before, after = row_factories[table](), row_factories[table]()
        before["id"] = after["id"] = self.one_of(*[after["id"]] * 5, str(after["id"]))
        op = self.one_of(*"ccccccruuuud", "C")
        before, after = (json.dumps(image, default=float) for image in (before, after))
        fault = self.one_of(
            *[{}] * 30,
            {"topic": "a.b"},
            {"topic": f"s.staging.{table}"},
            {"after_json": after[:9]},
        )
        return (
            change(
                table, op, None if op == "d" else after, before if op in "ud" else None
            )
            | fault
        )

    def feed(self, rows: list[dict]) -> list[dict]:
        """Duplicate some of ``rows``, assign arrival times and non-contiguous sequence numbers, then shuffle."""
        with_duplicates = [
            row for row in rows for _ in range(self.one_of(*[1] * 12, 2))
        ]
        sequenced = [
            row | {"seq": 3 * n, "received_at": at(n // 4 - 30)}
            for n, row in enumerate(with_duplicates, 1)
        ]
        return self.random.sample(sequenced, len(sequenced))

    def facts(self, row_factory, count: int) -> list[dict]:
        """Generate ``count`` fact rows and duplicate some to simulate redelivery."""
        rows = [
            row_factory(n) | {"received_at": at(self.random.uniform(-40, 120))}
            for n in range(1, count + 1)
        ]
        return rows + self.random.sample(rows, count // 8)


def build_edge_case_shop(data_dir: Path, seed: int = 7) -> ShopBuilder:
    gen = _RandomDataGenerator(seed)
    shop = ShopBuilder(data_dir).with_words(
        "智能", "手机", "智能手机", "手机", "哈哈", "T恤", "", None
    )
    hot_sku_view = {
        "page_id": "good_detail",
        "item": "1",
        "item_type": "sku_id",
        "uid": 1,
    }
    shop.add(
        "page_log",
        *gen.feed(
            [gen.page() | gen.one_of({}, {}, {}, hot_sku_view) for _ in range(500)]
        ),
    )
    shop.add("app_log", *gen.feed([gen.log_line() for _ in range(400)]))
    shop.add("db_changes", *gen.feed([gen.change() for _ in range(500)]))
    shop.add("order_info", *gen.facts(gen.order, 30))
    shop.add("order_detail", *gen.facts(gen.line, 150))
    shop.add("payment_info", *gen.facts(gen.payment, 50))
    shop.add("sku_actions", *gen.facts(gen.action, 150))
    shop.add("user_info", *map(gen.user, range(1, 9)))
    shop.add("sku_info", *map(gen.sku, range(1, 9)))
    shop.add(
        "spu_info",
        *(
            {"id": n, "spu_name": name}
            for n, name in enumerate(["智能手机 X1 x1", None, "Lamp"], 1)
        ),
    )
    for kind in ("province", "trademark", "category3"):
        shop.add(
            "base_lookup",
            *(
                {"id": n, "kind": kind, "title": name}
                for n, name in enumerate(["A", "A", None], 1)
            ),
        )

    def column_list(table: str) -> str:
        return ",".join(INPUT_TABLES[table].names)

    rules = [
        make_route_rule(name, "insert", "kafka", f"dwd_{name}", column_list(name))
        for name in INPUT_TABLES
        if "order" in name
    ]
    rules += [
        make_route_rule(topic[4:], "insert", "kafka", topic, column_list("sku_actions"))
        for topic in ACTION_TOPICS.values()
    ]
    rules += [
        make_route_rule(
            "sku_info", kind, "hbase", "dim_sku_info", column_list("sku_info")
        )
        for kind in ("insert", "update")
    ]
    rules += [
        make_route_rule(
            "payment_info",
            "insert",
            "kafka",
            "dwd_payment_info",
            column_list("payment_info"),
        ),
        make_route_rule(
            "user_info",
            "insert",
            "hbase",
            "dim_user_info",
            "id, gender,birthday,ID,id",
            sink_pk="",
        ),
        make_route_rule(
            "base_province", "update", "hbase", "dim_base_province", "id,name"
        ),
        make_route_rule("order_info", "update", "kafka", "../odd/topic", "nothing"),
        make_route_rule("order_detail", "update", "KAFKA", "dwd_order_detail", "id"),
        make_route_rule(
            "user_info",
            "update",
            "hbase",
            "dim_user_info",
            "id,gender",
            received_at=at(10),
        ),
        make_route_rule(
            "user_info",
            "update",
            "hbase",
            "dim_user_info",
            "id,gender",
            op="d",
            received_at=at(60),
        ),
        make_route_rule(
            "user_info", "update", "hbase", None, None, op="u", received_at=at(40)
        ),
    ]
    return shop.add("route_rules", *rules)
