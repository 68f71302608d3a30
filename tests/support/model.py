"""A brute-force, in-memory reference model of the warehouse that applies one message at a time in plain Python."""

from __future__ import annotations

import base64
import json
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Context, Decimal

from starwake import schemas
from starwake.functions.status import STATUS_CODES
from starwake.sources.warehouse import Snapshot
from tests.support.frames import assert_same_rows
from tests.support.messages import EPOCH, Message

_DECIMAL_CONTEXT = Context(prec=500, rounding=ROUND_HALF_UP)
_ENTITY_BY_TOPIC = {schemas.topic_of(entity): entity for entity in schemas.ENTITIES}
_REJECT_REASONS = ("bad_json", "missing_field", "bad_value")


@dataclass
class Change:
    seq: int
    entity: schemas.Table
    op: str
    from_after: bool
    values: dict
    time: datetime


def decode(message: Message) -> tuple[str, Change | None]:
    """Decode a message and return its outcome and change event, if any."""
    entity = _ENTITY_BY_TOPIC.get(message.topic)
    if entity is None:
        return "other_topic", None
    if not message.msg_value:
        return "tombstone", None
    try:
        envelope = _require_type(
            json.loads(message.msg_value, parse_float=Decimal, parse_constant=int), dict
        )
    except ValueError:
        return "bad_json", None
    if envelope.get("op") not in ("c", "u", "d", "r"):
        return "other_op", None
    image_keys = [
        key
        for key in ("after", "before")
        if isinstance(envelope.get(key), dict) and envelope[key]
    ]
    if not image_keys:
        return "no_image", None
    image = ({"is_active": True} if entity == schemas.PRODUCTS else {}) | envelope[
        image_keys[0]
    ]
    fields = (*schemas.business_fields(entity), schemas.UPDATED_AT)
    if any(field.required and image.get(field.name) is None for field in fields):
        return "missing_field", None
    try:
        values = {
            field.name: _parse_value(field, image.get(field.name)) for field in fields
        }
    except (ValueError, ArithmeticError):
        return "bad_value", None
    change_time = values.pop("updated_at") or message.ingest_ts
    return "change", Change(
        message.seq,
        entity,
        envelope["op"],
        image_keys[0] == "after",
        values,
        change_time,
    )


def _require_type(value, *types):
    if type(value) not in types:
        raise ValueError(value)
    return value


def _require_in_range(value, low, high):
    if not low <= value < high:
        raise ValueError(value)
    return value


def _parse_value(field: schemas.Field, raw_value):
    if raw_value is None:
        return None
    if field.type == "boolean":
        return _require_type(raw_value, bool)
    if field.type == "string":
        _require_in_range(
            len(_require_type(raw_value, str)), 0, (field.max_length or 10**9) + 1
        )
        return raw_value
    if field.type == schemas.MONEY:
        if isinstance(raw_value, dict):
            unscaled_bytes = base64.b64decode(
                _require_type(raw_value.get("value"), str), validate=True
            )
            raw_value = f"{int.from_bytes(unscaled_bytes, signed=True) if unscaled_bytes else ''}E{-_require_type(raw_value.get('scale'), int)}"
        price = _DECIMAL_CONTEXT.quantize(
            Decimal(_require_type(raw_value, str, int, Decimal)), Decimal("1E-10")
        )
        _require_in_range(abs(price), 0, 10**17)
        return price
    number = _require_type(raw_value, int)
    if field.type == "date":
        return EPOCH.date() + timedelta(days=number)
    if field.type == schemas.TIME:
        return EPOCH + timedelta(milliseconds=number)
    bound = 2**31 if field.type == "int" else 2**63
    return _require_in_range(number, -bound, bound)


def _date_key(day: date | None) -> int | None:
    return day and int(day.isoformat().replace("-", ""))


def _round_decimals(values: dict) -> list:
    return [
        (
            _DECIMAL_CONTEXT.quantize(value, Decimal("1E-6"))
            if isinstance(value, Decimal)
            else value
        )
        for value in values.values()
    ]


class ReferenceModel:
    """The expected tables, with rows as dicts, after applying `messages` to an empty warehouse."""

    def __init__(self, messages: Iterable[Message]):
        self.versions = {dimension: [] for dimension in schemas.DIMENSIONS}
        self.orders, self.lines = {}, {}
        self.rejected = []
        self.skipped = []
        self.waiting = []
        for message in sorted({message.seq: message for message in messages}.values()):
            outcome, change = decode(message)
            if outcome in _REJECT_REASONS:
                self.rejected.append({**message._asdict(), "reason": outcome})
            elif change:
                self._apply(change)
                self.waiting = [
                    line for line in self.waiting if not self._try_line(line)
                ]

    def assert_matches(self, snapshot: Snapshot) -> None:
        expected = {
            **{
                dimension.table: versions
                for dimension, versions in self.versions.items()
            },
            schemas.FACT_ORDERS: self.orders.values(),
            schemas.FACT_ORDER_ITEMS: self.lines.values(),
            schemas.REJECTED_MESSAGES: self.rejected,
            schemas.SKIPPED_ORDERS: self.skipped,
        }
        for table, rows in expected.items():
            actual_df = snapshot.table(table).select(*table.columns)
            assert_same_rows(
                actual_df,
                (tuple(row[column] for column in table.columns) for row in rows),
            )
        assert_same_rows(
            snapshot.table(schemas.WAITING_LINES).select("seq"),
            ((line.seq,) for line in self.waiting),
        )

    def _current(self, dimension: schemas.Dimension, change: Change) -> dict | None:
        key = dimension.natural_key
        return next(
            (
                row
                for row in self.versions[dimension]
                if row["is_current"] and row[key] == change.values[key]
            ),
            None,
        )

    def _apply(self, change: Change) -> None:
        for dimension in schemas.DIMENSIONS:
            if change.entity == dimension.source:
                self._apply_version(dimension, change)
        if change.entity == schemas.ORDERS and change.from_after:
            self._apply_order(change)
        if change.entity == schemas.ORDER_ITEMS and change.from_after:
            self.waiting.append(change)

    def _apply_version(self, dimension: schemas.Dimension, change: Change) -> None:
        current = self._current(dimension, change)
        new_state = None if change.op == "d" else _round_decimals(change.values)
        if new_state == (current and current["state"]):
            return
        if current:
            current.update(valid_to=change.time, is_current=False)
        if new_state:
            scd2_fields = {
                "valid_from": change.time,
                "valid_to": None,
                "is_current": True,
                "state": new_state,
            }
            self.versions[dimension].append(
                {dimension.surrogate_key: change.seq, **change.values, **scd2_fields}
            )

    def _apply_order(self, change: Change) -> None:
        customer = self._current(schemas.CUSTOMER, change)
        values = change.values
        date_keys = {
            f"{name}_sk": _date_key(values[name])
            for name in ("order_date", "delivery_date")
        }
        skip_conditions = {
            "no_customer": customer is None,
            "unknown_status": values["status"] not in STATUS_CODES,
            "date_out_of_range": any(
                key and not 20200101 <= key <= 20301231 for key in date_keys.values()
            ),
        }
        row = {
            **values,
            **date_keys,
            "seq": change.seq,
            "change_time": change.time,
            "updated_at": change.time,
        }
        if any(skip_conditions.values()):
            self.skipped.append(
                {**row, "reason": next(filter(skip_conditions.get, skip_conditions))}
            )
        else:
            status_sk = STATUS_CODES.index(values["status"]) + 1
            self.orders[values["order_id"]] = {
                **row,
                "customer_sk": customer["customer_sk"],
                "status_sk": status_sk,
            }
            for line in self.lines.values():
                if line["order_id"] == values["order_id"]:
                    line["status_sk"] = status_sk

    def _try_line(self, change: Change) -> bool:
        product = self._current(schemas.PRODUCT, change)
        order = self.orders.get(change.values["order_id"])
        if not (product and order):
            return False
        row = {
            **product,
            **order,
            **change.values,
            "seq": change.seq,
            "updated_at": change.time,
        }
        stored = self.lines.setdefault(row["order_item_id"], row)
        if stored["seq"] <= change.seq:
            stored.update(row, quantity=row["quanity"], order_id=stored["order_id"])
        return True
