"""Audit the CDC feed for resends, out-of-order changes, lost messages, schema drift, lag and hot keys."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwake.functions.times import millis_between
from starwake.operators.history import History
from starwake.runtime.scratch import stage_if_expensive
from starwake.schemas import ENTITIES
from starwake.sources.feed import (
    changes,
    with_pushdown_barrier,
    filter_by_topics,
    value_columns,
    with_entity,
    with_envelope,
)

_ROW_KEY = ("entity", "entity_id")
_JSON_STRING = r'"((?:[^"\\]++|\\.)*+)"'

# Approximate quantiles have a relative rank error of at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000
# A frequent-items sketch has a count error of at most 3.5 / size, as a fraction of all rows.
_SKETCH_MAX_ITEMS = 10_000
# The hot key threshold has a margin of share / 4 on either side, which must exceed the sketch error.
_MIN_SHARE = 4 * 3.5 / _SKETCH_MAX_ITEMS


def find_resent_changes(feed: DataFrame) -> DataFrame:
    """Find source changes sent under multiple seqs. `rolled_back` means the last resend followed a newer change."""
    send_stats = (
        _get_changes_with_lsn(feed)
        .groupBy(*_ROW_KEY, "lsn")
        .agg(
            F.count("*").alias("send_count"),
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
        )
    )
    return (
        History.of(stage_if_expensive(send_stats), _ROW_KEY, ["lsn"])
        .least("first_newer", "first_seq", ahead=True)
        .rows.where("send_count > 1")
        .selectExpr(
            *send_stats.columns,
            "coalesce(first_newer < last_seq, false) as rolled_back",
        )
    )


def find_out_of_order_changes(feed: DataFrame) -> DataFrame:
    """Find changes with an earlier change time than one already received for the same row, ignoring deletes."""
    upserts = stage_if_expensive(
        changes(feed, [*_ROW_KEY, "op", "change_time"]).where("op != 'd'")
    )
    behind_ms = millis_between(F.col("change_time"), F.col("latest_before"))
    return (
        History.of(upserts, _ROW_KEY, ["seq"])
        .greatest("latest_before", "change_time")
        .rows.where("change_time < latest_before")
        .select(
            "seq",
            *_ROW_KEY,
            "change_time",
            "latest_before",
            behind_ms.alias("behind_ms"),
        )
    )


def find_continuity_gaps(feed: DataFrame) -> DataFrame:
    """Find changes that are inconsistent with the row's previous change in LSN order, suggesting a lost message."""
    columns = value_columns()
    before_matches = " and ".join(
        f"before.{column} <=> previous.{column}" for column in columns
    )
    problem_expr = f"""case
        when previous is null then null
        when previous.op = 'd' then if(op in ('u', 'd'), 'missing_create', null)
        when op = 'c' then 'missing_delete'
        when op in ('u', 'd') and before is not null and not ({before_matches}) then 'before_mismatch' end"""
    return (
        History.of(
            stage_if_expensive(_get_changes_with_lsn(feed, "op", "before", *columns)),
            _ROW_KEY,
            ["lsn", "seq"],
        )
        .previous("last_sent", "lsn")
        .where("last_sent.lsn is distinct from lsn")
        .previous("previous", "seq", "op", *columns)
        .rows.selectExpr(
            "seq",
            *_ROW_KEY,
            "previous.seq as previous_seq",
            f"{problem_expr} as problem",
        )
        .where("problem is not null")
    )


def profile_fields(feed: DataFrame) -> DataFrame:
    """Profile the field names and JSON types observed in each entity's `after` images.

    Messages are first counted by shape, the list of their fields and types. There are few distinct shapes,
    so those are exploded instead of the individual messages.
    """
    # Parsing into a string map loses which values were quoted, so first prefix every JSON string, keys included, with "s".
    prefixed = with_entity(filter_by_topics(feed)).withColumn(
        "msg_value", F.regexp_replace("msg_value", _JSON_STRING, '"s$1"')
    )
    json_type = """case when field.value is null then 'null' else decode(left(field.value, 1),
        's', 'string', '{', 'object', '[', 'array', 't', 'boolean', 'f', 'boolean', 'number') end"""
    describe_field = (
        f"field -> struct(substr(field.key, 2) as field_name, {json_type} as json_type)"
    )
    shapes = with_envelope(prefixed, "safter: map<string, string>").selectExpr(
        "entity",
        "seq",
        f"if(is_object, transform(map_entries(envelope.safter), {describe_field}), null) as shape",
    )
    # If an object has duplicate keys, keep the last occurrence.
    is_last_occurrence = "(field, index) -> array_position(reverse(shape.field_name), field.field_name) = size(shape) - index"
    known_fields = ", ".join(
        f"'{entity.name}.{column}'" for entity in ENTITIES for column in entity.columns
    )
    return (
        with_pushdown_barrier(shapes)
        .where("size(shape) > 0")
        .groupBy("entity", "shape")
        .agg(
            F.count_distinct("seq").alias("messages"),
            F.min("seq").alias("first"),
            F.max("seq").alias("last"),
        )
        .selectExpr("*", f"inline(filter(shape, {is_last_occurrence}))")
        .groupBy("entity", "field_name", "json_type")
        .agg(
            F.sum("messages").alias("message_count"),
            F.min("first").alias("first_seq"),
            F.max("last").alias("last_seq"),
        )
        .selectExpr(
            "*", f"concat(entity, '.', field_name) in ({known_fields}) as is_known"
        )
    )


def estimate_lag_quantiles(feed: DataFrame) -> DataFrame:
    """Estimate quantiles of commit-to-ingestion lag per entity and day, excluding snapshot reads."""
    lag = millis_between(F.col("commit_time"), F.col("ingest_ts"))
    return (
        changes(feed, ["entity", "op", "commit_time", "ingest_ts"])
        .where("op != 'r'")
        .select(
            "entity",
            F.col("ingest_ts").cast("date").alias("ingest_date"),
            lag.alias("lag"),
        )
        .groupBy("entity", "ingest_date")
        .agg(
            F.count("*").alias("change_count"),
            F.max("lag").alias("max_lag_ms"),
            F.percentile_approx("lag", [0.5, 0.95, 0.99], _QUANTILE_ACCURACY).alias(
                "at"
            ),
        )
        .selectExpr(
            "* except (at)", "at[0] as p50_ms", "at[1] as p95_ms", "at[2] as p99_ms"
        )
    )


def find_hot_keys(feed: DataFrame, share: float = 0.01) -> DataFrame:
    """Find every key with at least `share` of its topic's rows. Keys below half that share are never returned.

    Each task keeps one fixed-size frequent-items sketch per topic, and only the sketches are shuffled.
    """
    if not _MIN_SHARE < share <= 1:
        raise ValueError(f"share must be above {_MIN_SHARE} and at most 1, not {share}")
    return (
        filter_by_topics(feed)
        .where("msg_key is not null")
        .groupBy("topic")
        .agg(
            F.count("*").alias("topic_rows"),
            F.expr(
                f"approx_top_k(msg_key, {math.ceil(2 / share)}, {_SKETCH_MAX_ITEMS}) as busiest"
            ),
        )
        .selectExpr("topic", "topic_rows", "inline(busiest) as (msg_key, approx_rows)")
        .where(F.col("approx_rows") >= 0.75 * share * F.col("topic_rows"))
        .select("topic", "msg_key", "topic_rows", "approx_rows")
    )


def _get_changes_with_lsn(feed: DataFrame, *columns: str) -> DataFrame:
    return changes(feed, [*_ROW_KEY, "lsn", *columns]).where("lsn is not null")
