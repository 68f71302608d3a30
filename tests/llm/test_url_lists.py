"""Tests for URL blocklists and allowlists. All hosts and lists are synthetic."""

from __future__ import annotations

import posixpath
import random
from datetime import UTC, datetime, timedelta
from urllib.parse import quote, unquote

import pytest
from pyspark.sql import functions as F

from starwake.llm.url_lists import (
    ACTIONS,
    VERDICT_COLUMNS,
    normalize_url,
    classify_captures,
    build_validity_intervals,
)
from starwake.runtime.scratch import stage
from tests.llm.corpus import table, with_extra_columns
from tests.support.frames import assert_same_rows, collect_rows

CAPTURES_SCHEMA = "url string, fetched_at timestamp_ntz"
EVENTS_SCHEMA = "list_name string, pattern string, action string, effective_at timestamp_ntz, expires_at timestamp_ntz"


def day(offset: int | None) -> datetime | None:
    return None if offset is None else datetime(2024, 1, 1) + timedelta(days=offset)


def replay_and_match(
    events: list[tuple], host: str, path: str, as_of: datetime
) -> tuple:
    """Replay list events through `as_of` and return the verdict, list name and pattern of the most specific match."""
    state, matches = {}, []
    sorted_events = sorted(
        events,
        key=lambda event: (event[3], ACTIONS.index(event[2]), event[4] or datetime.max),
    )
    for list_name, pattern, action, effective_at, expires_at in sorted_events:
        if effective_at <= as_of:
            state[list_name, pattern] = (
                action if expires_at is None or as_of < expires_at else "remove"
            )
    for (list_name, pattern), action in state.items():
        domain, slash, prefix = pattern.partition("/")
        if (
            action != "remove"
            and f".{host}".endswith(f".{domain}")
            and f"{path}/".startswith(f"{slash}{prefix}/")
        ):
            matches.append(
                (
                    -len(domain),
                    -len(pattern),
                    action != "block",
                    f"{action}ed",
                    list_name,
                    pattern,
                )
            )
    return min(matches)[3:] if matches else ("unlisted", None, None)


def test_verdicts_match_reference_event_replay(spark, any_scale):
    rng = random.Random(9)
    hosts = [
        "a.test",
        "a.test",
        "www.a.test",
        "x.www.a.test",
        "ba.test",
        "test",
        "other.example",
    ]
    paths = ["", "", "/p", "/p/q", "/pq", "/p/q/r/s"]
    events = [
        (
            rng.choice(["spam", "adult"]),
            rng.choice(hosts[:-1]) + rng.choice(paths[:-1]),
            rng.choice(ACTIONS),
            day(rng.randrange(30)),
            day(rng.choice([None, rng.randrange(40)])),
        )
        for _ in range(160)
    ]
    fetches = [
        (rng.choice(hosts), rng.choice(paths), day(rng.randrange(-2, 42)))
        for _ in range(600)
    ]
    captures = [
        (f"https://{host}{path}?q=1", fetched_at) for host, path, fetched_at in fetches
    ]
    classified_df = classify_captures(
        table(spark, CAPTURES_SCHEMA, captures), table(spark, EVENTS_SCHEMA, events * 2)
    )
    expected = [
        (*capture, *replay_and_match(events, *fetch))
        for capture, fetch in zip(captures, fetches)
    ]
    assert_same_rows(classified_df.drop("valid_from", "valid_to"), expected)


def test_builds_validity_intervals_from_events(spark):
    events = [
        ("spam", "*.A.test", "block", day(1), None),
        ("spam", "a.test", "remove", day(3), None),
        ("spam", "a.test/", " Allow", day(5), day(7)),
        ("spam", "a.test", "remove", day(9), None),
        ("spam", "a.test", "block", day(9), day(10)),
        ("spam", "a.test", "block", day(9), None),
        ("spam", "b.test", "block", day(4), day(4)),
        (None, "c.test", "block", day(1), None),
        ("spam", None, "block", day(1), None),
        ("spam", "a.test", "ban", day(2), None),
        ("spam", "a.test", None, day(2), None),
        ("spam", "a.test", "block", None, None),
    ]
    intervals = [
        ("block", day(1), day(3)),
        ("allow", day(5), day(7)),
        ("block", day(9), None),
    ]
    assert_same_rows(
        build_validity_intervals(table(spark, EVENTS_SCHEMA, events)),
        [("a.test", "spam", *interval) for interval in intervals],
    )


@pytest.mark.parametrize("time_type", ["timestamp", "timestamp_ntz"])
def test_intervals_are_half_open_from_microseconds_to_decades(spark, time_type):
    base_time = datetime(1969, 12, 31, tzinfo=UTC if time_type == "timestamp" else None)
    timestamps = [base_time + timedelta(microseconds=3**i) for i in range(34)]
    one_microsecond = timedelta(microseconds=1)
    actions = [("block", "allow")[i % 2] for i in range(34)]
    events = [
        ("spam", "a.test", action, ts, None) for action, ts in zip(actions, timestamps)
    ]
    captures = [
        ("a.test", ts)
        for ts in (*timestamps, *(ts - one_microsecond for ts in timestamps))
    ]
    classified_df = classify_captures(
        table(spark, CAPTURES_SCHEMA.replace("timestamp_ntz", time_type), captures),
        table(spark, EVENTS_SCHEMA.replace("timestamp_ntz", time_type), events),
    )
    expected = ["unlisted", *(f"{action}ed" for action in actions for _ in range(2))][
        :-1
    ]
    assert [
        row.verdict for row in classified_df.orderBy("fetched_at").collect()
    ] == expected


def test_normalizes_urls(spark):
    cases = {
        " HTTPS://Me:pw@WWW.A.test.:8080//x//Y/?q=/z#f": "www.a.test/x/y",
        "a.test": "a.test",
        "//a.test/": "a.test",
        "http://good.test@bad.test/@x": "bad.test/@x",
        "http://[2001:db8::1]:80/x": "[2001:db8::1]/x",
        "http://%41.test/%46or%75m/%7e%2D": "a.test/forum/~-",
        "a.test/a%2Fb/c+d%20%2541/%zz%e9%": "a.test/a%2fb/c+d%20%2541/%zz%e9%",
        "a.test/../x/./y/%2e%2E//../z/..a/...": "a.test/z/..a/...",
        "http://bad.test\\@good.test/x": "bad.test/@good.test/x",
        "\thttp:\\\\b\na\td.test\\x\r\n": "bad.test/x",
        "http://BÜCHER.test/CAF%C3%89/%F0%9F%98%80": "xn--bcher-kva.test/café/😀",
        "http://b%C3%BCcher.test": "xn--bcher-kva.test",
        "http://ｂａｄ。test": "bad.test",
        "http://ü..test": "ü..test",
        "a.test/%c0%af/%ed%a0%80/%e2%82%41/%ff%c3%a9": "a.test/%c0%af/%ed%a0%80/%e2%82a/%ffé",
        "a.test/" + "%c3%a9" * 20_000: "a.test/" + "é" * 20_000,
        **dict.fromkeys(
            [None, "", "http://", "http:///x", "not a url", "/path", "http://..."]
        ),
    }
    urls = table(spark, "url string", [(url,) for url in cases])
    assert dict(collect_rows(urls.select("url", normalize_url(F.col("url"))))) == cases


def test_equivalent_paths_get_same_verdict(spark, any_scale):
    rng = random.Random(4)
    paths = [
        "/".join(rng.choices(["p", "%70", "q", ".", "..", "%2E."], k=rng.randint(1, 6)))
        for _ in range(300)
    ]
    captures = [(f"http://a.test/{path}", day(2)) for path in paths]
    events = table(spark, EVENTS_SCHEMA, [("spam", "a.test/p", "block", day(1), None)])
    is_blocked = [
        f"{posixpath.normpath(unquote(f'/{path}'))}/".startswith("/p/")
        for path in paths
    ]
    assert_same_rows(
        classify_captures(table(spark, CAPTURES_SCHEMA, captures), events).select(
            "url", F.col("verdict") == "blocked"
        ),
        [(url, blocked) for (url, _), blocked in zip(captures, is_blocked)],
    )


def test_internationalized_urls_match_in_unicode_and_encoded_forms(spark, any_scale):
    host_paths = [
        ("bücher.test", "größe"),
        ("пример.test", "путь"),
        ("例え.test", "道"),
    ]
    unicode_urls = [f"{host}/{path}" for host, path in host_paths]
    encoded_urls = [
        f"{host.encode('idna').decode()}/{quote(path)}" for host, path in host_paths
    ]
    captures = [
        (f"https://www.{url}{suffix}", day(2))
        for url in unicode_urls + encoded_urls
        for suffix in ("/x", "x")
    ]
    events = [
        ("spam", pattern, "block", day(1), None)
        for pattern in (unicode_urls[0], *encoded_urls[1:])
    ]
    classified_df = classify_captures(
        table(spark, CAPTURES_SCHEMA, captures), table(spark, EVENTS_SCHEMA, events)
    )
    expected = [
        (url, "blocked" if url.endswith("/x") else "unlisted") for url, _ in captures
    ]
    assert_same_rows(classified_df.select("url", "verdict"), expected)


def test_verdict_query_prunes_html_column_from_scan(spark, capsys):
    pages = stage(
        with_extra_columns(table(spark, CAPTURES_SCHEMA, [("a.test", day(1))]), "html")
    )
    classify_captures(pages, table(spark, EVENTS_SCHEMA, [])).select("verdict").explain(
        "formatted"
    )
    assert (
        "ReadSchema: struct<url:string,fetched_at:timestamp_ntz>"
        in capsys.readouterr().out
    )


def test_edge_case_captures(spark):
    long_url = "http://" + "x." * 5_000 + "a.test" + "/y" * 50_000
    rows = [
        (None, day(1)),
        ("", None),
        ("a.test", None),
        ("a.test", day(1)),
        ("a.test", day(1)),
        (long_url, day(2)),
    ]
    captures = with_extra_columns(
        table(spark, CAPTURES_SCHEMA, rows), "address", "host", "verdict", "pattern"
    )
    classified_df = classify_captures(
        captures,
        table(spark, EVENTS_SCHEMA, [("spam", "a.test", "block", day(1), None)]),
    )
    null_fields = (None,) * 4
    blocked = ("blocked", "spam", "a.test", day(1), None)
    verdicts = [
        ("bad_url", *null_fields),
        ("bad_url", *null_fields),
        ("undated", *null_fields),
        blocked,
        blocked,
        blocked,
    ]
    expected = [(*row, "extra", *verdict) for row, verdict in zip(rows, verdicts)]
    assert_same_rows(
        classified_df.select("url", "fetched_at", "address", *VERDICT_COLUMNS), expected
    )


def test_empty_inputs(spark):
    empty_events_df = table(spark, EVENTS_SCHEMA, [])
    assert (
        classify_captures(
            table(spark, CAPTURES_SCHEMA, [("a.test", day(1))]), empty_events_df
        )
        .first()
        .verdict
        == "unlisted"
    )
    assert classify_captures(
        table(spark, CAPTURES_SCHEMA, []), empty_events_df
    ).isEmpty()
