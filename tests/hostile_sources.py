"""Generate small source tables in which nearly every row is an edge case.

All names, logins and malformed payloads are synthetic. Keys and timestamps have low cardinality,
so ties, duplicates and updates one millisecond apart are common. Each entity type has one hot key
that accounts for about a third of the rows, and ids are not ordered by arrival time.
"""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tiffin.sources.catalog import SOURCE_COLUMNS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}

# The last timestamp falls in a daylight saving gap in the test session's time zone.
_DAYS = [
    datetime(2022, 11, 6, 1, 30),
    datetime(2022, 12, 1),
    datetime(2022, 12, 31, 23, 59, 59, 999000),
    datetime(2023, 1, 5, 12),
    datetime(2023, 1, 31, 23, 15),
    datetime(2023, 2, 1),
    datetime(2023, 2, 14, 19),
    datetime(2023, 3, 12, 2, 30),
]
_LOAD_TIMESTAMPS = [
    datetime(2022, 12, 5),
    datetime(2023, 1, 9),
    datetime(2023, 1, 31, 23, 59, 59, 999999),
]
_LOAD_TIMESTAMPS += [
    datetime(2023, 2, 1),
    datetime(2023, 2, 20),
    datetime(2023, 3, 12, 2, 15),
]
_NAMES = [
    "Café Un",
    "Café Un",
    " café  un",
    "Deux",
    "deux",
    "",
    "三 🍜",
    'Say "hi"\\\n',
    None,
]
_ABSENT = object()


def write_empty_sources(output_dir: Path) -> str:
    return _write(output_dir, {name: [] for name in SOURCE_COLUMNS})


def write_adversarial_sources(output_dir: Path, seed: int = 7) -> str:
    return _write(output_dir, _SourceDataGenerator(seed).tables())


def _write(output_dir: Path, tables: dict[str, list[tuple]]) -> str:
    for name, rows in tables.items():
        columns = [column.split() for column in SOURCE_COLUMNS[name].split(",")]
        schema = pa.schema(
            [(column, _ARROW_TYPES[data_type]) for column, data_type in columns]
        )
        records = [dict(zip(schema.names, row)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


class _SourceDataGenerator(random.Random):
    def tables(self) -> dict[str, list[tuple]]:
        events = self.numbered([self.event() for _ in range(260)])
        accounts = self.numbered(
            [(self.mostly(self.key("u", 34), None),) for _ in range(30)]
        )
        ranks = [
            (
                self.mostly(f"rank {n}", None),
                n / 2,
                self.choice([0.0, 99.99, 500.0, 5000.0, None]),
            )
            for n in range(24)
        ]
        clean_deliveries = [
            (json.dumps(self.delivery(f"d{n}", clean=True)), load_ts)
            for load_ts in (datetime(2022, 12, 20), datetime(2023, 2, 10))
            for n in self.sample(range(200), 60)
        ]
        deliveries = self.pulls(300, lambda: self.delivery(self.key("d", 200)))
        return {
            "ordersystem_orders": self.feed(520, "o", 150, self.order),
            "ordersystem_restaurants": self.feed(300, "r", 6, self.restaurant),
            "ordersystem_users": self.feed(90, "u", 30, self.user),
            "bonussystem_events": events + self.choices(events, k=40),
            "bonussystem_users": accounts + self.choices(accounts, k=6),
            "bonussystem_ranks": self.numbered(ranks),
            "deliverysystem_deliveries": self.numbered(
                deliveries + clean_deliveries + clean_deliveries[:5]
            ),
            "deliverysystem_couriers": self.numbered(
                self.pulls(50, lambda: self.listed("c"))
            ),
            "deliverysystem_restaurants": self.numbered(
                self.pulls(40, lambda: self.listed("r"))
            ),
            "deliverysystem_pages": self.numbered([self.reply() for _ in range(50)]),
        }

    def mostly(self, typical, *edge_cases):
        return typical if self.random() < 0.9 else self.choice(edge_cases)

    def key(self, prefix: str, num_keys: int) -> str:
        return (
            f"{prefix}0"
            if self.random() < 0.33
            else f"{prefix}{self.randrange(num_keys)}"
        )

    def numbered(self, rows: list[tuple]) -> list[tuple]:
        ids = self.sample(range(-3, len(rows) + 5), len(rows))
        return [(row_id, *row) for row_id, row in zip(ids, rows)]

    def moment(self) -> datetime:
        offset = timedelta(
            minutes=self.choice([0, 0, 60, 125]), milliseconds=self.randrange(3)
        )
        edge_cases = (
            datetime(2021, 6, 1),
            datetime(2022, 1, 1),
            _DAYS[3] + timedelta(microseconds=500),
        )
        return self.mostly(self.choice(_DAYS) + offset, *edge_cases)

    def time_text(self, timestamp: datetime):
        edge_cases = (
            None,
            _ABSENT,
            "",
            "2023-02-30 10:00:00",
            "2023-01-05",
            "2023-01-05 10:00:00Z",
        )
        return self.mostly(
            timestamp.isoformat(self.choice(" T")), "1970-01-01 00:00:00", *edge_cases
        )

    def money(self):
        typical = self.choice([100, 99.99, "99.990", 2.345, 2500, "1250.5", 4000.005])
        return self.mostly(
            typical, None, _ABSENT, -2.345, 0, "1,250", "n/a", " 5", 1e20, [1]
        )

    def count(self):
        return self.mostly(
            self.choice([1, 2, "3"]), 0, -1, None, 2.0, "two", 2**31, _ABSENT
        )

    def array(self, make_element, max_length: int):
        elements = [
            self.mostly(make_element(), None, 7, {})
            for _ in range(self.randint(1, max_length))
        ]
        return self.mostly(elements, [], None, _ABSENT, "none", make_element())

    def text(self, document: dict) -> str:
        payload = json.dumps(document, ensure_ascii=self.random() < 0.5)
        truncated = payload[: self.randrange(len(payload))]
        return self.mostly(
            payload,
            truncated,
            truncated,
            f"[{payload}]",
            "null",
            "{}",
            f"{payload}}}",
            f" {payload}\n",
        )

    def feed(
        self, num_rows: int, key_prefix: str, num_keys: int, make_document
    ) -> list[tuple]:
        return self.numbered(
            [
                (
                    self.key(key_prefix, num_keys),
                    self.text(make_document()),
                    self.moment(),
                    self.choice(_LOAD_TIMESTAMPS),
                )
                for _ in range(num_rows)
            ]
        )

    def pulls(self, num_rows: int, make_document) -> list[tuple]:
        return [
            (
                self.mostly(self.text(make_document()), None),
                self.choice(_LOAD_TIMESTAMPS),
            )
            for _ in range(num_rows)
        ]

    def order(self) -> dict:
        def make_order_item() -> dict:
            product_id = self.mostly(self.key("p", 6), None, 12)
            return _drop_absent_fields(
                id=product_id,
                name=self.choice(_NAMES),
                price=self.money(),
                quantity=self.count(),
            )

        status = self.choice(["CLOSED"] * 5 + ["CANCELLED", "OPEN"])
        return _drop_absent_fields(
            user=self.mostly({"id": self.key("u", 34)}, None, {}, "u1", {"id": ""}),
            restaurant=self.mostly({"id": self.key("r", 8)}, _ABSENT, {"id": None}),
            date=self.time_text(self.moment()),
            final_status=self.mostly(status, "closed", "CLOSED ", None),
            order_items=self.array(make_order_item, 4),
            Extra=self.choice([_ABSENT, True, 1.5]),
        )

    def restaurant(self) -> dict:
        def make_menu_item() -> dict:
            name = self.mostly(self.choice(["Soup", "Soup", "Stew"]), None)
            price = self.choice([100, 100, self.money()])
            return _drop_absent_fields(
                _id=self.mostly(self.key("p", 5), None), name=name, price=price
            )

        name = self.choice(["Deux", self.choice(_NAMES)])
        return _drop_absent_fields(name=name, menu=self.array(make_menu_item, 6))

    def user(self) -> dict:
        login = self.choice(
            [f"login{self.randrange(90)}", f" LOGIN{self.randrange(90)} "]
        )
        return _drop_absent_fields(
            name=self.choice(_NAMES),
            login=self.mostly(login, "guest", "", " ", _ABSENT),
        )

    def listed(self, key_prefix: str) -> dict:
        key = self.mostly(self.key(key_prefix, 8), None, "x" * 25, "é" * 24)
        return _drop_absent_fields(_id=key, name=self.choice(_NAMES))

    def delivery(self, delivery_id: str, clean: bool = False) -> dict:
        order_ts = self.moment()
        delivery_ts = order_ts + timedelta(minutes=self.choice([-5, 0, 20.01, 60, 65]))
        document = {
            "delivery_id": delivery_id,
            "order_id": self.key("o", 170),
            "order_ts": str(order_ts),
            "courier_id": self.key("c", 10),
            "address": self.choice(["1 Main Row", "1 main row", ""]),
            "delivery_ts": str(delivery_ts),
            "rate": self.mostly(self.choice([4, 5, "5", 5]), 0, 55, 3, -1),
            "sum": self.mostly(self.choice([900, "2500.00", 2500, 3333.335]), -40000),
            "tip_sum": self.mostly(self.choice([0, 10.1, "10.10"]), -500),
        }
        if not clean and self.random() < 0.3:
            invalid_values = {
                "order_ts": "soon",
                "rate": 4.5,
                "sum": 1e17,
                "tip_sum": "",
                "order_id": "y" * 25,
            }
            for field in self.sample(list(document), 2):
                document[field] = self.choice(
                    [None, _ABSENT, invalid_values.get(field, "z" * 25)]
                )
        return _drop_absent_fields(**document)

    def event(self) -> tuple:
        def make_product_payment() -> dict:
            product_id = self.mostly(self.key("p", 6), None)
            return _drop_absent_fields(
                product_id=product_id,
                bonus_payment=self.money(),
                bonus_grant=self.money(),
            )

        order_id = self.mostly(self.key("o", 170), None)
        payload = self.text(
            _drop_absent_fields(
                order_id=order_id, product_payments=self.array(make_product_payment, 3)
            )
        )
        event_type = self.mostly(
            "bonus_transaction", "BONUS_TRANSACTION", "user_rank", None
        )
        return self.mostly(self.moment(), None), event_type, self.mostly(payload, None)

    def reply(self) -> tuple:
        endpoint = self.choice(["couriers", "deliveries", "deliveries", "restaurants"])

        def make_document():
            if endpoint == "deliveries":
                return self.mostly(self.delivery(self.key("d", 230)), None, "text", 3)
            return self.listed(endpoint[0])

        offset = self.mostly(self.choice([0, 50, 100]), 25, 300)
        body = json.dumps(
            [make_document() for _ in range(0 if offset == 100 else self.randrange(12))]
        )
        body = self.mostly(body, body[:-1], '{"error": "internal"}', None)
        status = self.mostly(200, 500, None)
        return (
            self.randrange(3),
            endpoint,
            offset,
            status,
            body,
            self.choice(_LOAD_TIMESTAMPS[:4]),
        )


def _drop_absent_fields(**fields) -> dict:
    return {name: value for name, value in fields.items() if value is not _ABSENT}
