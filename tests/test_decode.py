"""Test the decoder against a plain-Python reference implementation. The corrupted messages are synthetic."""

from __future__ import annotations

import json
from datetime import datetime
from decimal import Decimal
from random import Random

import pytest

from starwake.plans.feed_audit import profile_fields
from starwake.schemas import ENTITIES, ORDERS, PRODUCTS
from starwake.sources.feed import changes, classify, value_columns
from tests.support.awkward import random_feed
from tests.support.frames import assert_same_rows, collect_rows, settings
from tests.support.messages import FeedBuilder, make_feed_df, encode_decimal
from tests.support.model import decode

VALID_IMAGES = {
    "customers": {
        "customer_id": 1,
        "customer_name": "Ann",
        "is_active": True,
        "customer_address": "1 Quay",
    },
    "products": {
        "product_id": 1,
        "product_name": "Rope",
        "barcode": "007",
        "unity_price": 2,
        "is_active": False,
    },
    "orders": {
        "order_id": 1,
        "order_date": 20000,
        "delivery_date": 20010,
        "customer_id": 1,
        "status": "PENDING",
    },
    "order_items": {"order_item_id": 1, "order_id": 1, "product_id": 1, "quanity": 3},
}

# Raw JSON values tested in every field, covering each type and both sides of each boundary.
EDGE_CASE_VALUES = (
    *("null", "true", "0", "-0", "-1", "1.0", "1e2", '""', '"7"', '"true"', '"NaN"'),
    *("[]", "[1]", "{}", '{"a":1,"a":2}'),
    *(
        str(limit + delta)
        for limit in (2**31, -(2**31), 2**63, -(2**63), 2932897, -719162)
        for delta in (-1, 0)
    ),
    *(
        str(limit + delta)
        for limit in (253402300800000, -62135596800000)
        for delta in (-1, 0)
    ),
    *(
        json.dumps(char * length)
        for char in "x\U0001f600"
        for length in (26, 27, 500, 501)
    ),
    r'" a\tb\n\"c\" \\ å å \u0000 "',
)

PRICES = (
    *(
        "12.5",
        '"12.5"',
        "-0.00000000005",
        "0.00000000004999999999999999999999999999999999999999",
        '"-.5"',
        '"+3."',
    ),
    *(
        "1.25E+3",
        '"1e-11"',
        "1e-400",
        "1e400",
        "1234567890123456.7890123456e0",
        "99999999999999999.9999999999",
    ),
    *(
        "99999999999999999.99999999995",
        "1e17",
        '"n/a"',
        '"1,5"',
        '"0x10"',
        '"Infinity"',
    ),
    *(
        '{"scale":2}',
        '{"value":"BMI="}',
        '{"scale":"2","value":"BMI="}',
        '{"scale":2,"value":"B*I="}',
    ),
    *('{"scale":2,"value":""}', '{"scale":2,"value":1234}'),
    *('{"value":"BMI=","scale":-3}', '{"scale":400,"value":"BMI="}'),
    *(
        '"0e50"',
        "0e50",
        '"-0.00E+99999"',
        '{"scale":-40,"value":"AA=="}',
        '{"scale":2,"value":"AA="}',
    ),
    *(
        '{"scale":0,"value":"AAAAAAAAAAAAAAAB"}',
        '{"scale":0,"value":"////////////////"}',
    ),
)


def make_envelope(entity: str, side: str = "after", **json_overrides: str) -> str:
    fields = {
        name: json.dumps(value) for name, value in VALID_IMAGES[entity].items()
    } | json_overrides
    image = ",".join(
        f'"{name}":{raw_json}' for name, raw_json in fields.items() if raw_json
    )
    return f'{{"op":"u","{side}":{{{image}}}}}'


def assert_decode_matches_reference(spark, feed) -> None:
    columns = ["seq", "op", "from_after", "change_time", *value_columns()]
    decoded = {
        row.seq: row for row in classify(make_feed_df(spark, feed), columns).collect()
    }
    for message in feed:
        (outcome, change), row = decode(message), decoded[message.seq]
        assert row.outcome == outcome, message
        if change:
            assert (row.op, row.from_after, row.change_time) == (
                change.op,
                change.from_after,
                change.time,
            ), message
            assert all(
                row[name] == change.values.get(name) for name in value_columns()
            ), message


@pytest.mark.parametrize(
    ("side", "ansi"), [("after", "true"), ("before", "true"), ("after", "false")]
)
def test_edge_case_and_missing_field_values_match_reference(spark, side, ansi):
    feed = FeedBuilder()
    for entity, image in VALID_IMAGES.items():
        for name in (*image, "updated_at", "created_by", "barcode", "order_id"):
            for raw_json in (*EDGE_CASE_VALUES, ""):
                feed.raw(entity, make_envelope(entity, side, **{name: raw_json}))
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert_decode_matches_reference(spark, feed)


def test_edge_case_envelopes_match_reference(spark):
    valid = make_envelope("orders")
    image = json.dumps(VALID_IMAGES["orders"])
    feed = FeedBuilder()
    payloads = [
        None,
        "",
        " ",
        "null",
        "17",
        '"text"',
        "[]",
        f"[{valid}]",
        "{}",
        f" \n{valid}\t",
        valid + "x",
        valid * 2,
    ]
    payloads += [
        valid + "}",
        valid + ",",
        valid.replace('"', "'"),
        valid.replace("20000", "NaN"),
        valid.replace("20000", "01"),
    ]
    payloads += [
        valid + ',"more":1',
        valid + ',"complete":true}',
        valid.replace("}}", ",}}"),
        valid.replace("PEN", "\n"),
    ]
    payloads += [
        valid + suffix
        for suffix in (
            '],"x":[1',
            '],"complete":true} junk',
            "]}",
            ",{}",
            f'],"values":[{valid}',
        )
    ]
    payloads += [valid[:-1] + ',"x":[1', valid + ',{"x":[1']
    payloads += [valid[:length] for length in range(1, len(valid))]
    payloads += [
        valid.replace('"u"', op)
        for op in ('"U"', '"t"', '""', "null", "1", '["u"]', r'"u"')
    ]
    for after in (
        "null",
        "{}",
        "[]",
        "3",
        '""',
        json.dumps(image),
        '{"note":null}',
        '{"order_id":"x"}',
        image,
    ):
        payloads += [
            f'{{"before":{before},"after":{after},"op":"d"}}'
            for before in ("null", "{}", "[1]", '{"a":1}', image)
        ]
    for payload in payloads:
        feed.raw("orders", payload)
    feed.raw("Orders", valid)
    assert_decode_matches_reference(spark, feed)


@pytest.mark.parametrize("side", ["after", "before"])
def test_prices_are_exact_in_every_wire_format(spark, side):
    rng, feed = Random(3), FeedBuilder()
    numbers = [
        f"{rng.getrandbits(bits) - 2 ** (bits - 1)}E-{rng.randint(0, bits // 3)}"
        for bits in range(1, 260)
    ]
    numbers += [
        f"{sign * 2**bits + delta}E-12"
        for bits in (7, 8, 63, 64, 71, 72)
        for sign in (1, -1)
        for delta in (-1, 0)
    ]
    for raw_json in (
        *PRICES,
        *numbers,
        *(json.dumps(encode_decimal(number)) for number in numbers),
    ):
        feed.raw("products", make_envelope("products", side, unity_price=raw_json))
    assert_decode_matches_reference(spark, feed)


def test_oversized_price_does_not_stall_decoder(spark):
    feed = FeedBuilder()
    for unscaled, scale in (
        ("QUJD" * 50_000, 2),
        ("AAAA" * 50_000 + "BMI=", 2),
        ("////" * 50_000, 0),
    ):
        feed.product(1, unity_price={"scale": scale, "value": unscaled})
    feed.product(1, "-7." + "6" * 4000)
    prices_df = changes(make_feed_df(spark, feed), ["unity_price"], [PRODUCTS]).select(
        "unity_price"
    )
    assert_same_rows(
        prices_df, [(Decimal("12.18"),), (Decimal(-1),), (Decimal("-7.6666666667"),)]
    )


def test_decodes_known_prices(spark):
    feed = FeedBuilder()
    for price in (
        {"scale": 2, "value": "BMI="},
        {"scale": 0, "value": "gA=="},
        "0.00000000005",
    ):
        feed.product(1, unity_price=price)
    prices_df = changes(make_feed_df(spark, feed), ["unity_price"], [PRODUCTS]).select(
        "unity_price"
    )
    assert_same_rows(
        prices_df, [(Decimal("12.18"),), (Decimal(-128),), (Decimal("1E-10"),)]
    )


def test_random_feed_matches_reference(spark):
    assert_decode_matches_reference(spark, random_feed(seed=1, length=3000))


def test_single_character_mutations_match_reference(spark):
    rng = Random(2)
    # Exclude messages with an escaped surrogate pair, because Spark can't represent an unpaired surrogate.
    candidates = [
        message
        for message in random_feed(seed=2)
        if message.msg_value and "\\ud83d" not in message.msg_value
    ]

    def mutate(payload: str) -> str:
        index = rng.randrange(len(payload))
        return (
            payload[:index]
            + rng.choice(["", *'{}[]",:\\-.e07 \nx'])
            + payload[index + rng.randrange(2) :]
        )

    sampled = enumerate(rng.choices(candidates, k=8000))
    assert_decode_matches_reference(
        spark,
        [
            message._replace(seq=seq, msg_value=mutate(message.msg_value))
            for seq, message in sampled
        ],
    )


def test_deduplicates_by_seq_and_keeps_resends(spark):
    feed = FeedBuilder()
    original_seq = feed.customer(1)
    resend_seq = feed.customer(1)
    assert_same_rows(
        changes(make_feed_df(spark, feed * 3), [], ENTITIES),
        [(original_seq,), (resend_seq,)],
    )


def test_malformed_source_block_only_affects_source_fields(spark):
    feed = FeedBuilder()
    for source in (
        '{"ts_ms":1000,"lsn":5}',
        '{"ts_ms":"soon","lsn":5}',
        '{"ts_ms":1000,"lsn":1e3}',
        "null",
        "[]",
    ):
        feed.raw("orders", f'{{"source":{source},"op":"c","after":{{"order_id":1}}}}')
    commit_time = datetime(1970, 1, 1, 0, 0, 1)
    ingest_times = [message.ingest_ts for message in feed]
    decoded_df = (
        changes(make_feed_df(spark, feed), ["commit_time", "lsn"], [ORDERS])
        .orderBy("seq")
        .drop("seq")
    )
    assert collect_rows(decoded_df) == [
        (commit_time, 5),
        (ingest_times[1], 5),
        (commit_time, None),
        (ingest_times[3], None),
        (ingest_times[4], None),
    ]


def test_field_profile_uses_last_value_of_duplicate_json_key(spark):
    feed = FeedBuilder()
    feed.raw(
        "orders",
        '{"after":{"status":1,"Status":null,"status":"x","deep":{"a":1,"a":2},"list":[],"big":1e999}}',
    )
    feed.raw("orders", '{"after":{"status":true}')
    assert_same_rows(
        profile_fields(make_feed_df(spark, feed * 2)).select(
            "field_name", "json_type", "message_count", "is_known"
        ),
        [
            ("status", "string", 1, True),
            ("Status", "null", 1, False),
            ("deep", "object", 1, False),
            ("list", "array", 1, False),
            ("big", "number", 1, False),
        ],
    )
