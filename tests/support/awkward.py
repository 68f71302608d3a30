"""Small random tables that are far dirtier than real ones: hot keys, ties, nulls, overlaps and malformed messages.

All data here, including the corrupted messages, is synthetic test data.
"""

from __future__ import annotations

import json
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

from starwake import schemas
from starwake.functions.status import STATUS_CODES
from tests.support.frames import write_file
from tests.support.messages import START, Message, days, to_epoch_millis, encode_decimal

_ID_RANGES = {"customers": 7, "products": 7, "orders": 25, "order_items": 70}
_NAMES = ("Ann", "ann", " Ann ", "Åsa", "åsa", "", 'O\'Neil "Jr"', "\U0001f600", "￮")
_PRICES = (
    "2.25",
    "2.2500000001",
    "2.2500004999",
    "2.2500005",
    "0",
    "-3.5",
    "12345678901.0123456789",
)
_DAYS = ("2025-03-09", "2025-03-10", "2025-03-15", "2020-01-01", "2030-12-31") * 4 + (
    "0001-01-01",
    "2031-01-01",
)
_STATUSES = STATUS_CODES * 4 + ("pending", None)
_VALID_DATE_KEYS = (20241228, 20241231, 20240229, 20250101, 20230630, 20301231)
_DATE_KEYS = _VALID_DATE_KEYS * 2 + (None, 0, -5, 20230229, 20191231, 2**31 - 1)
_QUANTITIES = (1, 2, 7, 0, -4, None, 2**31 - 1, -(2**31))


def _random_skewed_id(rng: Random, max_id: int) -> int:
    """Return a random ID from 1 to `max_id`, skewed so that over a third of the draws are 1."""
    return 1 if rng.random() < 0.35 else rng.randint(1, max_id)


def _random_parent_id(rng: Random, entity: str) -> int | None:
    return (
        None if rng.random() < 0.04 else _random_skewed_id(rng, _ID_RANGES[entity] + 1)
    )


def _random_row_image(rng: Random, entity: str, row_id: int, now: datetime) -> dict:
    choice = rng.choice
    if entity == "customers":
        image = {
            "customer_id": row_id,
            "customer_name": choice(_NAMES[:2] * 6 + _NAMES),
            "is_active": rng.random() < 0.9,
        }
        image["customer_address"] = choice((None, None, None, "", "1 Quay"))
    elif entity == "products":
        price = choice(_PRICES[:3] * 3 + _PRICES)
        image = {
            "product_id": row_id,
            "product_name": choice(("Rope",) * 9 + _NAMES[:2]),
            "barcode": f"00{row_id}",
        }
        image |= {
            "unity_price": choice((encode_decimal(price), price)),
            **choice(({"is_active": True}, {}) * 4 + ({"is_active": None},)),
        }
    elif entity == "orders":
        image = {
            "order_id": row_id,
            "customer_id": _random_parent_id(rng, "customers"),
            "status": choice(_STATUSES),
        }
        image |= {
            name: choice((days(choice(_DAYS)),) * 9 + (None,))
            for name in ("order_date", "delivery_date")
        }
    else:
        image = {"order_item_id": row_id, "quanity": choice(_QUANTITIES)}
        image |= {
            "order_id": _random_parent_id(rng, "orders"),
            "product_id": _random_parent_id(rng, "products"),
        }
    return {
        **image,
        "updated_at": choice(
            (
                to_epoch_millis(now),
                to_epoch_millis(now),
                to_epoch_millis(now) - 90_000_000,
                to_epoch_millis(START),
                None,
            )
        ),
    }


def _corrupt_envelope(rng: Random, envelope: dict) -> str | None:
    payload = json.dumps(envelope, ensure_ascii=rng.random() < 0.5)
    if rng.random() > 0.1:
        return payload
    image = envelope["after"] or envelope["before"]
    field_name = rng.choice(list(image))
    without_key = dict(list(image.items())[1:])
    with_extra_fields = {"status": "COMPLETED", "product_id": 5, **image}
    after_images = (
        {},
        {**image, field_name: [1]},
        {**image, field_name: None},
        without_key,
        with_extra_fields,
    )
    overrides = (
        {"op": "t"},
        {"source": 3},
        *({"after": after} for after in after_images),
    )
    return rng.choice(
        (
            None,
            "",
            payload[:-1],
            "[]",
            *(json.dumps(envelope | override) for override in overrides),
        )
    )


def random_feed(seed: int, length: int = 900) -> list[Message]:
    """Generate messages in seq order, with duplicates, resends, dropped messages and out-of-order timestamps."""
    rng = Random(seed)
    feed = []
    seq = -50
    latest_images = {}
    for step in range(length):
        seq += rng.choice((1, 1, 2, 10**9))
        now = START + timedelta(
            minutes=10 * step + rng.choice((0,) * 20 + (-3000,)),
            milliseconds=rng.randrange(1000),
        )
        if feed and rng.random() < 0.05:
            feed.append(rng.choice(feed)._replace(seq=seq, ingest_ts=now))
            continue
        entity = rng.choice(
            ("customers", "products", "orders", "orders", "order_items", "order_items")
        )
        row_id = _random_skewed_id(rng, _ID_RANGES[entity])
        op = rng.choice("cuuuuurd")
        image = _random_row_image(rng, entity, row_id, now)
        envelope = {
            "op": op,
            "before": (
                latest_images.get((entity, row_id), image) if op in "ud" else None
            ),
            "after": None if op == "d" and rng.random() < 0.9 else image,
            "source": {
                "ts_ms": to_epoch_millis(now) - rng.randint(-50, 5000),
                "lsn": rng.choice((step,) * 15 + (None, "7")),
            },
        }
        latest_images[entity, row_id] = image
        topic = rng.choice((schemas.TOPIC_PREFIX,) * 40 + ("archive.",)) + entity
        message = Message(
            seq,
            topic,
            rng.choice((f'{{"id":{row_id}}}',) * 20 + (None,)),
            _corrupt_envelope(rng, envelope),
            now,
        )
        feed += [message] * rng.choice((1,) * 20 + (0, 2, 9))
    return feed


def random_records(seed: int, length: int) -> list[tuple]:
    """Generate randomly partitioned broker records, with duplicates and tied or out-of-order timestamps."""
    rng, records = Random(seed), []
    for offset, (_, topic, key, value, ingest_ts) in enumerate(
        random_feed(seed, length)
    ):
        partition = rng.randrange(1 + len(topic) % 3)
        timestamp = ingest_ts.replace(minute=0, microsecond=0)
        records += [(3 * offset, topic, partition, key, value, timestamp)] * (
            1 + (offset % 9 == 0)
        )
    return records


def write_edge_case_tables(data_dir: Path, seed: int) -> str:
    """Write all input tables to `data_dir` with random edge-case data and return its path."""
    rng = Random(seed)
    choice = rng.choice

    def random_timestamp() -> datetime:
        return datetime(2024, 10, 1) + timedelta(days=rng.randint(-12, 12))

    def random_scd2_fields() -> tuple:
        return (
            random_timestamp(),
            choice((random_timestamp(), random_timestamp(), random_timestamp(), None)),
            rng.random() < 0.4,
        )

    def sample_ids(max_id: int) -> list[int]:
        return [row_id for row_id in range(1, max_id + 1) if rng.random() < 0.75]

    def random_customer() -> tuple:
        return (
            choice(_NAMES[:1] * 6 + _NAMES),
            choice((None, None, "", "x" * 501)),
            rng.random() < 0.9,
        )

    def random_product(row_id: int) -> tuple:
        name = choice(
            (
                f"Rope {row_id}",
                f" rope {row_id + 1}",
                f"Rope {row_id}",
                choice(_NAMES[3:]),
                " ",
            )
        )
        barcode = choice((f"00{row_id}", f"0{row_id + 1}", ""))
        return (
            name,
            barcode,
            Decimal(choice(_PRICES[:2] + _PRICES)),
            choice((True, False, None)),
        )

    def random_date() -> date | None:
        return choice(
            (
                date(2024, 12, 28),
                date(2024, 12, 28),
                date(2024, 12, 31),
                date.fromisoformat(choice(_DAYS)),
                None,
            )
        )

    def random_fact_keys() -> tuple:
        return (
            _random_skewed_id(rng, 50),
            choice(_DATE_KEYS),
            choice((1, 2, 3, 4, 1, 4, 0, 5)),
        )

    def random_order_item() -> tuple:
        order_id = _random_skewed_id(rng, 60) + 9
        product_sk = _random_skewed_id(rng, 125)
        denormalized_keys = choice(
            (orders.get(order_id) or random_fact_keys(),) * 5 + (random_fact_keys(),)
        )
        return (
            order_id,
            product_sk,
            *denormalized_keys,
            choice(_QUANTITIES),
            choice((*map(Decimal, _PRICES), None)),
            random_timestamp(),
        )

    products = {key: _random_skewed_id(rng, 30) for key in sample_ids(120)}
    customers = {row_id: random_customer() for row_id in sample_ids(10)}
    orders = {
        row_id: random_fact_keys() for row_id in range(8, 70) if rng.random() < 0.7
    }
    filters = (
        None,
        "open",
        "CLOSED",
        "Pending",
        "proceßing",
        "reprocessing",
        "completed",
        "",
        " open",
        "open' or ''='",
    )
    tables = {
        "change_feed": (
            schemas.CHANGE_FEED,
            sorted(random_feed(seed), key=lambda _: rng.random()),
        ),
        "broker_records": (schemas.BROKER_RECORDS, random_records(seed, 1200)[700:]),
        "src_customers": (
            schemas.CUSTOMERS,
            [
                (key, name, active, address, choice((random_timestamp(), None)))
                for key, (name, address, active) in customers.items()
            ],
        ),
        "src_products": (
            schemas.PRODUCTS,
            [
                (key, *random_product(key), choice((random_timestamp(), None)))
                for key in sample_ids(30)
            ],
        ),
        "src_orders": (
            schemas.ORDERS,
            [
                (
                    key,
                    random_date(),
                    random_date(),
                    _random_parent_id(rng, "customers"),
                    choice(_STATUSES),
                    choice((random_timestamp(), None)),
                )
                for key in sample_ids(70)
            ],
        ),
        "src_order_items": (
            schemas.ORDER_ITEMS,
            [
                (
                    key,
                    _random_parent_id(rng, "orders"),
                    _random_parent_id(rng, "products"),
                    choice(_QUANTITIES),
                )
                for key in sample_ids(300)
            ],
        ),
        "wh_dim_customer": (
            schemas.DIM_CUSTOMER,
            [
                (
                    key,
                    _random_skewed_id(rng, 14),
                    *random_customer(),
                    *random_scd2_fields(),
                )
                for key in sample_ids(45)
            ],
        ),
        "wh_dim_product": (
            schemas.DIM_PRODUCT,
            [
                (key, id_, *random_product(id_), *random_scd2_fields())
                for key, id_ in products.items()
            ],
        ),
        "wh_fact_orders": (
            schemas.FACT_ORDERS,
            [
                (
                    key,
                    customer_sk,
                    choice(_DATE_KEYS),
                    delivery_date_sk,
                    status_sk,
                    random_timestamp(),
                )
                for key, (customer_sk, delivery_date_sk, status_sk) in orders.items()
            ],
        ),
        "wh_fact_order_items": (
            schemas.FACT_ORDER_ITEMS,
            [(key + 30, *random_order_item()) for key in sample_ids(400)],
        ),
        "report_requests": (
            schemas.REPORT_REQUESTS,
            [
                (
                    key,
                    choice(("orders", "top", "product", "customers", "Top")),
                    choice(filters),
                    choice((None, 1, 2, 100, 0, 101)),
                )
                for key in range(120)
            ],
        ),
    }
    for name, (table, rows) in tables.items():
        write_file(data_dir, table.schema, rows, name)
    return str(data_dir)


def write_empty_tables(data_dir: Path) -> str:
    tables_by_prefix = {
        "": (schemas.CHANGE_FEED, schemas.BROKER_RECORDS, schemas.REPORT_REQUESTS),
        "src_": schemas.ENTITIES,
        "wh_": schemas.LOADED_TABLES,
    }
    for prefix, tables in tables_by_prefix.items():
        for table in tables:
            write_file(data_dir, table.schema, [], prefix + table.name)
    return str(data_dir)
