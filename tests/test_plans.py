"""Test physical plans for scans, shuffles and skew handling."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwake.cli import JOBS
from starwake.operators.facts import cascade_status
from starwake.operators.history import History
from starwake.operators.joins import (
    asof_join,
    lookup_join,
    semi_join,
    find_unmatched_keys,
    anti_join,
)
from starwake.plans import feed_upkeep, listing
from starwake.plans.dashboards import denormalize_order_lines
from starwake.plans.listing import warehouse_listing
from starwake.plans.load import load
from starwake.plans.merge import Merge
from starwake.plans.quality import find_foreign_key_violations
from starwake.plans.reconcile import line_differences, find_source_orphans
from starwake.runtime.scratch import scratch_scope, stage
from starwake.schemas import (
    ENTITIES,
    FACT_ORDER_ITEMS,
    FACT_ORDERS,
    LOADED_TABLES,
    ORDER_ITEMS,
    PARENTS,
    PROCESSED_MESSAGES,
)
from starwake.sources.tables import ExportedStarSchema, read_feed, read_sources
from tests.support.frames import assert_same_rows, frame, settings
from tests.support.messages import FeedBuilder, make_feed_df
from tests.support.model import ReferenceModel

LOW_SKEW_THRESHOLDS = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
}


@pytest.fixture
def explain(capsys):
    def get_physical_plan(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return get_physical_plan


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("report_orders_by_date_status", "delivery_date_sk:int,status_sk:int"),
        ("report_top_delivery_dates", "delivery_date_sk:int,status_sk:int"),
        ("report_items_by_product", "product_sk:bigint,status_sk:int,quantity:int"),
        ("report_top_customers", "customer_sk:bigint,status_sk:int"),
    ],
)
def test_report_pushes_down_filter_and_prunes_columns(
    spark, data_dir, explain, name, columns
):
    plan = explain(JOBS[name](spark, data_dir))
    assert "In(status_sk, [1,2,3])" in plan
    assert f"ReadSchema: struct<{columns}>" in plan
    assert ("TakeOrderedAndProject" in plan) == ("_top_" in name)


def test_decoding_avoids_python_udfs_and_reparsing_in_filters(spark, data_dir, explain):
    plan = explain(JOBS["decode_product_changes"](spark, data_dir))
    assert "EqualTo(topic,finance_db.operations.products)" in plan
    assert "Python" not in plan
    assert not any(
        "from_json" in condition for condition in re.findall(r"Condition : .*", plan)
    )
    assert len(re.findall(r"\(\d+\) Exchange", plan)) == 1


def test_lookup_join_lets_aqe_split_skewed_partition(spark, at_scale, explain):
    skewed_df = spark.range(90_000).selectExpr(
        "if(id % 3 = 0, id, -1) as key", "xxhash64(id) as value"
    )
    with settings(spark, LOW_SKEW_THRESHOLDS):
        joined = lookup_join(
            skewed_df,
            skewed_df.groupBy("key").agg(F.min("value").alias("lowest")),
            "key",
        )
        assert len(joined.collect()) == 90_000
    assert "skew=true" in explain(joined)


@pytest.mark.parametrize(("keys", "is_broadcast"), [(40, True), (41, False)])
def test_semi_join_broadcasts_keys_only_up_to_threshold(
    spark, at_scale, explain, keys, is_broadcast
):
    assert (
        "Broadcast" in explain(semi_join(spark.range(1000), spark.range(keys)))
    ) == is_broadcast


def steps(plan: str, operator_pattern: str) -> list[str]:
    return re.findall(rf"^\(\d+\) {operator_pattern}.*(?:\n.+)*", plan, re.MULTILINE)


def test_routing_parses_before_shuffle_and_shuffles_payload_once(
    spark, at_scale, awkward_dir, explain
):
    feed = read_feed(spark, awkward_dir)
    excluded_df = feed_upkeep.get_excluded_messages(feed)
    assert not steps(explain(excluded_df), "Exchange")
    routing_plan = explain(feed_upkeep.partition_changes(feed, stage(excluded_df)))
    assert len(steps(routing_plan, "Exchange")) == 1 and "from_json" not in routing_plan
    assert "msg_value" not in explain(
        feed_upkeep.count_outcomes(feed, stage(excluded_df))
    )


def test_compaction_scans_and_shuffles_payload_once_without_joins(
    spark, at_scale, awkward_dir, explain
):
    plan = explain(feed_upkeep.compact_feed(read_feed(spark, awkward_dir)))
    assert ["msg_value" in scan for scan in steps(plan, "Scan")] == [True, False]
    assert len(steps(plan, "Exchange")) == 2 and "Join" not in plan


def test_lines_are_filtered_to_overdue_orders_before_aggregation(
    spark, at_scale, awkward_dir, explain
):
    plan = explain(JOBS["overdue_open_orders"](spark, awkward_dir))
    assert plan.index("Join type: LeftSemi") < plan.index("partial_sum")


def test_chained_windows_on_sliced_history_add_no_scan_or_shuffle(
    spark, at_scale, explain
):
    history = History.of(
        spark.range(300).selectExpr("id % 2 as key", "id"), ["key"], ["id"]
    )
    plan = explain(
        history.previous("earlier", "id")
        .where("id % 3 = 0")
        .following("later", "id")
        .rows
    )
    assert (
        history.slicing
        and len(steps(plan, "Range")) == len(steps(plan, "Exchange")) == 1
    )


@pytest.fixture(scope="module")
def hot_dir(spark, tmp_path_factory) -> str:
    """Write skewed, key-only tables in which 75% of each child table's rows reference the same parent."""
    folder = tmp_path_factory.mktemp("hot")
    foreign_keys = {
        FACT_ORDERS: ["customer_sk"],
        FACT_ORDER_ITEMS: ["order_id", "customer_sk", "product_sk"],
        **{
            child: [parent.key for parent in parents]
            for child, parents in PARENTS.items()
        },
    }
    for prefix, tables in (("wh", LOADED_TABLES), ("src", ENTITIES)):
        for table in tables:
            skewed_key_exprs = (
                f"if(pmod(hash(id, '{name}'), 4) = 0, id, 1) as {name}"
                for name in foreign_keys.get(table, ())
            )
            df = spark.range(40_000).selectExpr(f"id as {table.key}", *skewed_key_exprs)
            df.write.parquet(str(folder / f"{prefix}_{table.name}.parquet"))
    return str(folder)


SKEWED_JOINS = {
    "extract": (lambda star, _: denormalize_order_lines(star), 3),
    "foreign keys": (lambda star, _: find_foreign_key_violations(star), 3),
    "listing": (lambda star, _: warehouse_listing(star), 2),
    "cascade": (
        lambda star, _: cascade_status(
            star.table(FACT_ORDER_ITEMS), star.table(FACT_ORDERS)
        ),
        1,
    ),
    "orphans": (lambda _, sources: find_source_orphans(sources), 3),
    "reconciliation": (
        lambda star, sources: line_differences(sources[ORDER_ITEMS], star),
        1,
    ),
}


@pytest.mark.parametrize(("plan", "joins"), SKEWED_JOINS.values(), ids=SKEWED_JOINS)
def test_aqe_splits_every_skewed_join(spark, at_scale, hot_dir, explain, plan, joins):
    with settings(spark, LOW_SKEW_THRESHOLDS):
        result = plan(ExportedStarSchema(spark, hot_dir), read_sources(spark, hot_dir))
        result.collect()
    assert len(steps(explain(result), r"\w+Join\(skew=true\)")) == joins


@pytest.mark.parametrize(("keys", "is_broadcast"), [(40, True), (41, False)])
def test_anti_join_avoids_shuffle_for_small_key_set(
    spark, at_scale, explain, keys, is_broadcast
):
    replaced_keys = frame(
        spark, "id bigint", [(key,) for key in (None, 0, *range(keys - 2))]
    )
    retained_df = anti_join(spark.range(100), replaced_keys)
    assert (not steps(explain(retained_df), "Exchange")) == is_broadcast
    assert_same_rows(retained_df, [(key,) for key in range(keys - 2, 100)])


def test_existing_line_is_fetched_once_when_line_and_order_both_change(
    spark, warehouse, request
):
    feed = FeedBuilder()
    feed.customer(1)
    feed.product(1)
    feed.order(1)
    feed.line(1)
    feed.line(2)
    feed.line(1, quantity=5)
    feed.order(1, status="COMPLETED")
    stored = load(make_feed_df(spark, feed[:5]), warehouse.latest())
    request.getfixturevalue("at_scale")
    *_, line_edit = Merge.of(make_feed_df(spark, feed[5:]), stored=stored).edits()
    assert_same_rows(line_edit.found.select("order_item_id"), [(1,), (2,)])
    assert_same_rows(
        line_edit.rows.select("order_item_id", "quantity", "status_sk"),
        [(1, 5, 4), (2, 2, 4)],
    )


def test_diff_listings_compares_multisets_in_one_shuffle(
    spark, at_scale, explain, monkeypatch
):
    monkeypatch.setattr(
        listing,
        "warehouse_listing",
        lambda ids: frame(spark, "id bigint", [(key,) for key in ids]),
    )
    diff_df = listing.diff_listings([1, 1, 1, 2, None, 4], [1, 3, 3, None, None, 4])
    assert len(steps(explain(diff_df), "Exchange")) == 1
    expected = {"kept": [1, None, 4], "added": [3, 3, None], "removed": [1, 1, 2]}
    assert_same_rows(
        diff_df, [(key, effect) for effect, ids in expected.items() for key in ids]
    )


@pytest.mark.parametrize(("copies", "staged"), [(2, 2), (40, 1)])
def test_large_batch_is_deduplicated_only_when_heavily_duplicated(
    spark, at_scale, warehouse, copies, staged
):
    feed = FeedBuilder()
    feed.customer(1)
    assert (
        Merge.for_load(
            make_feed_df(spark, feed * copies), ENTITIES, warehouse.latest()
        ).messages.count()
        == staged
    )


def test_duplicates_left_in_large_batch_are_not_loaded(spark, at_scale, warehouse):
    feed = FeedBuilder()
    feed.customer(1)
    feed.product(1)
    feed.order(1)
    feed.line(1)
    feed.line(2, order_id=9)
    feed.customer(1, op="d")
    feed.order(2)
    # Synthetic malformed message.
    feed.raw("orders", "{")
    loaded = load(make_feed_df(spark, feed * 3), warehouse.latest())
    ReferenceModel(feed).assert_matches(loaded)
    assert_same_rows(
        loaded.table(PROCESSED_MESSAGES), [(message.seq,) for message in feed]
    )


def test_asof_join_with_probe_id_slices_hot_key_without_reading_values(spark, at_scale):
    probes = spark.range(60).selectExpr(
        "id", "1L as key", "bigint(raise_error('this column was read')) as value"
    )
    timeline = spark.range(0, 60, 10).selectExpr("1L as key", "id as since")
    joined = asof_join(probes, timeline, "key", "id", "since", "entry", probe_id="id")
    assert_same_rows(
        joined.select("id", "entry.since"),
        [(probe_id, probe_id - probe_id % 10) for probe_id in range(60)],
    )


def test_data_staged_by_one_task_is_read_as_multiple_partitions(spark):
    with scratch_scope(spark, compact=True), settings(
        spark, {"spark.sql.files.maxPartitionBytes": "2m"}
    ):
        staged = stage(
            spark.range(600_000, numPartitions=1).selectExpr(
                "sha2(string(id), 256) as text"
            )
        )
        rows_per_partition = [
            row["count"]
            for row in staged.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert sum(rows_per_partition) == 600_000 and max(rows_per_partition) < 300_000


@pytest.mark.parametrize(("count", "is_looked_up"), [(40, True), (41, False)])
def test_find_unmatched_keys_uses_single_join_for_large_key_set(
    spark, at_scale, explain, count, is_looked_up
):
    keys = frame(
        spark, "id bigint", [(key,) for key in (None, 0, 100, 100, *range(count - 4))]
    )
    unmatched_df = find_unmatched_keys(spark.range(100), keys)
    plan = explain(unmatched_df)
    assert ("LeftSemi" in plan) == ("Broadcast" in plan) == is_looked_up
    assert_same_rows(unmatched_df, [(None,), (100,), (100,)])
