"""Helpers for building change feed messages. All names and values are synthetic test data."""

from __future__ import annotations

import base64
import json
from datetime import date, datetime, timedelta
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from starwake.schemas import CHANGE_FEED, TOPIC_PREFIX
from tests.support.frames import frame

EPOCH = datetime(1970, 1, 1)
START = datetime(2025, 3, 8)


class Message(NamedTuple):
    seq: int
    topic: str
    msg_key: str | None
    msg_value: str | None
    ingest_ts: datetime


def days(iso_date: str) -> int:
    return (date.fromisoformat(iso_date) - EPOCH.date()).days


def to_epoch_millis(timestamp: datetime) -> int:
    return (timestamp - EPOCH) // timedelta(milliseconds=1)


def encode_decimal(number: str) -> dict:
    """Encode a decimal number in the {"scale", "value"} wire format."""
    is_negative, digits, exponent = Decimal(number).as_tuple()
    unscaled = int("".join(map(str, digits))) * (-1 if is_negative else 1)
    unscaled_bytes = unscaled.to_bytes(
        (unscaled + (unscaled < 0)).bit_length() // 8 + 1, signed=True
    )
    return {"scale": -exponent, "value": base64.b64encode(unscaled_bytes).decode()}


def make_feed_df(spark: SparkSession, messages: list[Message]) -> DataFrame:
    return frame(spark, CHANGE_FEED.schema, messages)


class FeedBuilder(list[Message]):
    """Build messages in arrival order, ten seqs and one minute apart. Each method returns the new message's seq."""

    def raw(self, entity: str, value: str | None, key: str | None = None) -> int:
        seq = 10 * (len(self) + 1)
        self.append(
            Message(
                seq,
                TOPIC_PREFIX + entity,
                key,
                value,
                START + timedelta(minutes=len(self)),
            )
        )
        return seq

    def change(self, entity: str, op: str, image: dict) -> int:
        envelope = {
            "before": image if op == "d" else None,
            "after": None if op == "d" else image,
            "op": op,
        }
        return self.raw(
            entity, json.dumps(envelope), json.dumps(dict(list(image.items())[:1]))
        )

    def customer(self, customer_id: int, op: str = "u", **overrides) -> int:
        return self.change(
            "customers",
            op,
            {
                "customer_id": customer_id,
                "customer_name": "Ann",
                "is_active": True,
                **overrides,
            },
        )

    def product(
        self, product_id: int, price: str = "2.50", op: str = "u", **overrides
    ) -> int:
        image = {
            "product_id": product_id,
            "product_name": "Rope",
            "barcode": "007",
            "unity_price": encode_decimal(price),
        }
        return self.change("products", op, {**image, **overrides})

    def order(
        self,
        order_id: int,
        customer_id: int | None = 1,
        status: str | None = "PENDING",
        op: str = "u",
        **overrides,
    ) -> int:
        image = {
            "order_id": order_id,
            "customer_id": customer_id,
            "status": status,
            "delivery_date": days("2025-03-18"),
        }
        return self.change("orders", op, {**image, **overrides})

    def line(
        self,
        order_item_id: int,
        order_id: int | None = 1,
        product_id: int | None = 1,
        quantity: int | None = 2,
        op: str = "u",
    ) -> int:
        image = {
            "order_item_id": order_item_id,
            "order_id": order_id,
            "product_id": product_id,
            "quanity": quantity,
        }
        return self.change("order_items", op, image)
