"""Test job outputs and how reruns affect them."""

from __future__ import annotations

from datetime import timedelta
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import AnalysisException

from starwake.jobs import loads, reports
from starwake.jobs import feed as feed_jobs
from starwake.operators.facts import cascade_status
from starwake.plans.feed_upkeep import read_partitioned_feed
from starwake.runtime.files import Folder
from starwake.schemas import CHANGE_FEED, FACT_ORDER_ITEMS, FACT_ORDERS
from starwake.sources.tables import FEED_FORMATS, ExportedStarSchema, read_feed
from tests.support.frames import assert_same_rows, collect_rows, write_file
from tests.support.messages import FeedBuilder


def list_subfolders(folder: Path, pattern: str = "*=*") -> set[str]:
    return {str(path.relative_to(folder)) for path in folder.glob(pattern)}


@pytest.mark.parametrize("file_format", FEED_FORMATS)
def test_feed_round_trips_in_every_format(spark, awkward_dir, tmp_path, file_format):
    feed = read_feed(spark, awkward_dir)
    feed.write.save(str(tmp_path / "feed"), file_format)
    assert_same_rows(
        read_feed(spark, str(tmp_path / "feed"), file_format), collect_rows(feed)
    )


def test_routing_rerun_replaces_only_affected_date_partitions(spark, tmp_path):
    feed, output_dir = FeedBuilder(), tmp_path / "out"
    feed.customer(1)
    feed.order(1)
    feed.raw("orders", None)
    feed[1] = feed[1]._replace(ingest_ts=feed[1].ingest_ts + timedelta(days=1))
    for name, messages in (("all", feed * 2), ("second_day", feed[1:2])):
        write_file(tmp_path / name, CHANGE_FEED.schema, messages)
        feed_jobs.feed_route_by_topic(spark, str(tmp_path / name), str(output_dir))
    partitions = list_subfolders(output_dir, "*/*") - list_subfolders(
        output_dir, "_runs/*"
    )
    assert partitions == {
        "entity=customers/ingest_date=2025-03-08",
        "entity=orders/ingest_date=2025-03-09",
    }
    assert_same_rows(
        read_partitioned_feed(spark, str(output_dir)).select(*CHANGE_FEED.columns),
        feed[:2],
    )


def test_routing_replaces_partition_only_on_commit_and_never_deletes_files(
    spark, tmp_path, monkeypatch
):
    feed, output_dir = FeedBuilder(), tmp_path / "out"
    for customer_id in (1, 2, 3):
        feed.customer(customer_id)

    def route(name: str, messages: list) -> None:
        write_file(tmp_path / name, CHANGE_FEED.schema, messages)
        feed_jobs.feed_route_by_topic(spark, str(tmp_path / name), str(output_dir))

    def assert_routed(messages: list) -> None:
        assert_same_rows(
            read_partitioned_feed(spark, str(output_dir)).select(*CHANGE_FEED.columns),
            messages,
        )

    route("nothing", [])
    assert_routed([])
    route("first", feed[:2])
    with monkeypatch.context() as patch, pytest.raises(OSError, match="lost"):
        patch.setattr(Folder, "publish_text", Mock(side_effect=OSError("lost")))
        route("failed", feed[:1])
    assert_routed(feed[:2])
    existing_files = set(output_dir.rglob("*.parquet"))
    route("corrected", feed[2:])
    assert_routed(feed[2:])
    assert existing_files < set(output_dir.rglob("*.parquet"))


def test_quarantine_is_idempotent(spark, awkward_dir, tmp_path):
    first_run_rows = collect_rows(
        feed_jobs.feed_quarantine(spark, awkward_dir, str(tmp_path))
    )
    assert_same_rows(
        feed_jobs.feed_quarantine(spark, awkward_dir, str(tmp_path)), first_run_rows
    )
    assert list_subfolders(tmp_path) == {
        "reason=bad_json",
        "reason=missing_field",
        "reason=bad_value",
    }


def test_feed_compaction_is_idempotent(spark, awkward_dir, tmp_path):
    compacted = feed_jobs.feed_compaction(spark, awkward_dir, str(tmp_path / "out"))
    recompacted = feed_jobs.feed_compaction(spark, str(tmp_path / "out"))
    assert_same_rows(
        recompacted.drop("message_count"), collect_rows(compacted.drop("message_count"))
    )
    assert len(list_subfolders(tmp_path / "out", "topic=*")) == 4


def test_status_cascade_writes_all_lines_with_no_stale_status(
    spark, awkward_dir, tmp_path
):
    star = ExportedStarSchema(spark, awkward_dir)
    other_columns = [name for name in FACT_ORDER_ITEMS.columns if name != "status_sk"]
    loads.status_cascade(spark, awkward_dir, str(tmp_path / "out"))
    written = spark.read.parquet(str(tmp_path / "out"))
    assert_same_rows(
        written.select(*other_columns),
        collect_rows(star.table(FACT_ORDER_ITEMS).select(*other_columns)),
    )
    assert (
        cascade_status(written, star.table(FACT_ORDERS))
        .where("status_sk != old_status_sk")
        .isEmpty()
    )


def test_writes_unreleased_deferred_lines(spark, awkward_dir, tmp_path):
    deferred = loads.deferred_line_changes(spark, awkward_dir, str(tmp_path / "out"))
    written = spark.read.parquet(str(tmp_path / "out"))
    assert_same_rows(
        written.select("seq"),
        collect_rows(deferred.where("released_seq is null").select("seq")),
    )


def test_extract_is_partitioned_by_month_and_fails_if_output_exists(
    spark, awkward_dir, tmp_path
):
    reports.order_lines_extract(spark, awkward_dir, str(tmp_path / "out"))
    assert {
        "delivery_month=2024-12",
        "delivery_month=__HIVE_DEFAULT_PARTITION__",
    } < list_subfolders(tmp_path / "out")
    with pytest.raises(AnalysisException, match="already exists"):
        reports.order_lines_extract(spark, awkward_dir, str(tmp_path / "out"))
