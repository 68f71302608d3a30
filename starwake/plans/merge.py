"""Compute the upserts for each warehouse table from one batch of feed messages."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwake.functions.calendar import DEFAULT_CALENDAR
from starwake.operators import facts, versions
from starwake.operators.joins import prepare_for_skew_join, union_by_name
from starwake.operators.slicing import Slicing
from starwake.runtime.scratch import stage_if_expensive, stage, stage_partitioned
from starwake.runtime.session import run_concurrently
from starwake.runtime.sizing import is_small
from starwake.schemas import (
    BEFORE_FEED,
    CUSTOMER,
    CUSTOMERS,
    ENTITIES,
    FACT_ORDER_ITEMS,
    FACT_ORDERS,
    ORDER_ITEMS,
    ORDERS,
    PARENTS,
    PRODUCT,
    PRODUCTS,
    SKIPPED_ORDERS,
    WAITING_LINES,
    Dimension,
    Table,
)
from starwake.sources.feed import (
    IS_CHANGE,
    IS_REJECTED,
    classify,
    filter_by_topics,
    value_columns,
)
from starwake.sources.warehouse import Upsert, Snapshot

ORDERS_AND_CUSTOMERS = (CUSTOMERS, ORDERS)


class Merge:
    """A merge of `decoded` messages into the `stored` snapshot, or into an empty warehouse.

    Each step is evaluated and staged on first access, and reads only the stored rows that the batch
    affects. The resulting upserts replace the files containing those rows.
    """

    @classmethod
    def of(
        cls,
        feed: DataFrame,
        entities: Sequence[Table] = ENTITIES,
        stored: Snapshot | None = None,
    ) -> Merge:
        """Create a merge from raw feed rows, decoding them once and removing duplicates."""
        return cls(_decode(feed, entities).distinct(), entities, stored)

    @classmethod
    def for_load(
        cls, feed: DataFrame, entities: Sequence[Table], stored: Snapshot
    ) -> Merge:
        """Create a merge like `of`, but guarantee deduplication only for `edits`, `rejected` and `seqs`.

        Reapplying a change at the same seq is idempotent for versions and facts, so a large batch is only shuffled
        for deduplication when one message has too many duplicates for a single task to sort.
        """
        if is_small(feed):
            return cls.of(feed, entities, stored)
        merge = cls(_decode(feed, entities), entities, stored, copies=True)
        is_skewed = Slicing.of(merge.messages, ["seq"], ["seq"]) is not None
        return cls(merge.messages.distinct(), entities, stored) if is_skewed else merge

    def __init__(
        self,
        decoded: DataFrame,
        entities: Sequence[Table],
        stored: Snapshot | None,
        copies: bool = False,
    ):
        missing_parents = {
            parent.name
            for entity in entities
            for parent in PARENTS.get(entity, ())
            if parent not in entities
        }
        if missing_parents:
            raise ValueError(
                f"these entities can't be loaded without {', '.join(sorted(missing_parents))}"
            )
        self.entities = entities
        self.stored = stored
        self.spark = stored.spark if stored else decoded.sparkSession
        self._has_copies = copies
        self._decoded = stage_partitioned(
            decoded, "entity", [entity.name for entity in entities], self.spark
        )
        self.messages = union_by_name(self._decoded.values())

    def changes(self, entity: Table) -> DataFrame:
        """Return one entity's changes. Fact entities exclude deletes because loaded facts are never removed."""
        entity_changes = self._decoded[entity.name].where(IS_CHANGE)
        entity_changes = (
            entity_changes.where("from_after") if entity in PARENTS else entity_changes
        )
        return entity_changes.select(
            "seq", "op", *value_columns([entity]), "change_time", "ingest_ts"
        )

    @property
    def rejected(self) -> DataFrame:
        rejected = self.messages.where(IS_REJECTED)
        return self._once(
            rejected.selectExpr("seq", "message.*", "ingest_ts", "outcome as reason")
        )

    @property
    def seqs(self) -> DataFrame:
        return self._once(self.messages.select("seq"))

    @cached_property
    def customers(self) -> DataFrame:
        """The customer versions that the batch opens, closes or references."""
        return self._versions(
            CUSTOMER, [self.changes(ORDERS)] if ORDERS in self.entities else []
        )

    @cached_property
    def products(self) -> DataFrame:
        """The product versions that the batch opens, closes or references."""
        return self._versions(
            PRODUCT, [self._line_changes] if ORDER_ITEMS in self.entities else []
        )

    @cached_property
    def orders(self) -> DataFrame:
        """All order changes, each with its resolved keys or the `reason` it was skipped."""
        calendar = self.stored.calendar if self.stored else DEFAULT_CALENDAR
        return stage(
            facts.resolve_orders(self.changes(ORDERS), self.customers, calendar)
        )

    @property
    def applied_orders(self) -> DataFrame:
        return self.orders.where("reason is null")

    @cached_property
    def lines(self) -> DataFrame:
        """All new or retried line changes with their `applied_seq`, which is null if they remain deferred."""
        self._stage_parents()
        return stage(
            facts.resolve_lines(self._line_changes, self._order_outlines, self.products)
        )

    @property
    def waiting(self) -> DataFrame:
        """The line changes that are still missing a parent at the end of the batch."""
        return facts.with_missing_parent(
            self._once(self.lines.where("applied_seq is null")),
            F.isnotnull("order_seq"),
        )

    def edits(self) -> Iterator[Upsert]:
        """Yield the upserts for the selected entities as they become ready, parents first."""
        self._stage_parents()
        if CUSTOMERS in self.entities:
            yield _build_version_upsert(CUSTOMER, self.customers)
        if PRODUCTS in self.entities:
            yield _build_version_upsert(PRODUCT, self.products)
        if ORDERS in self.entities:
            yield self._order_edit()
            yield Upsert(
                SKIPPED_ORDERS, self._once(self.orders.where("reason is not null"))
            )
        if ORDER_ITEMS in self.entities:
            yield Upsert(
                WAITING_LINES,
                self.waiting,
                self._woken.select("order_item_id", "seq"),
                self._woken,
            )
            yield self._line_edit()

    def _once(self, df: DataFrame) -> DataFrame:
        return df.distinct() if self._has_copies else df

    def _stage_parents(self) -> None:
        """Stage orders and products concurrently, since neither depends on the other."""
        if ORDERS in self.entities and PRODUCTS in self.entities:
            run_concurrently(self.spark, [lambda: self.orders, lambda: self.products])

    def _stored_rows(
        self, table: Table, *key_dfs: DataFrame, flag: str | None = None
    ) -> DataFrame:
        """Return the stored rows that match any of `key_dfs`, with the `file` containing each row."""
        if self.stored is None or not self.stored.may_have_rows(table):
            return table.empty(self.spark)
        matched_rows = union_by_name(
            self.stored.located(table, key_df, flag) for key_df in key_dfs
        )
        if len(key_dfs) > 1 and not all(map(is_small, key_dfs)):
            # Each lookup may shuffle the table, so select only the key columns and then fetch the full rows once.
            matched_rows = self.stored.located(
                table, stage(matched_rows.select(table.key)), flag
            )
        return stage(matched_rows)

    def _versions(
        self, dimension: Dimension, referencing_dfs: list[DataFrame]
    ) -> DataFrame:
        changes = self.changes(dimension.source)
        natural_keys = union_by_name(
            df.select(dimension.natural_key) for df in (changes, *referencing_dfs)
        )
        current_versions = self._stored_rows(
            dimension.table, natural_keys, flag="is_current"
        ).where(versions.IS_OPEN)
        key_offset = self.stored.progress.key_offset if self.stored else 0
        return stage(
            versions.build_versions(
                changes, current_versions, dimension, key_offset or 0
            )
        )

    @cached_property
    def _woken(self) -> DataFrame:
        """The deferred line changes to retry because their missing parent has a change in this batch."""
        parent_keys = union_by_name(
            self.changes(parent).selectExpr(
                f"{parent.key} as missing_id", f"'{parent.name}' as missing_parent"
            )
            for parent in PARENTS[ORDER_ITEMS]
        )
        return self._stored_rows(WAITING_LINES, parent_keys)

    @cached_property
    def _line_changes(self) -> DataFrame:
        new_changes = self.changes(ORDER_ITEMS).withColumnRenamed("quanity", "quantity")
        return new_changes.select(*facts.LINE_CHANGE_COLUMNS).union(
            self._woken.select(*facts.LINE_CHANGE_COLUMNS)
        )

    @cached_property
    def _stored_orders(self) -> DataFrame:
        """The stored orders referenced by the batch's order or line changes."""
        referencing_dfs = [
            self.changes(ORDERS),
            *([self._line_changes] if ORDER_ITEMS in self.entities else []),
        ]
        return self._stored_rows(
            FACT_ORDERS, union_by_name(df.select("order_id") for df in referencing_dfs)
        )

    @cached_property
    def _order_states(self) -> DataFrame:
        return facts.build_order_states(self.applied_orders, self._stored_orders)

    @cached_property
    def _order_outlines(self) -> DataFrame:
        order_summaries = facts.summarize_orders(self._order_states)
        return (
            prepare_for_skew_join(order_summaries, self._line_changes)
            if ORDER_ITEMS in self.entities
            else order_summaries
        )

    def _order_edit(self) -> Upsert:
        changed_order_ids = self._order_outlines.where(
            F.col("final_seq") > BEFORE_FEED
        ).select("order_id")
        replaced_orders = stage_if_expensive(
            self._stored_orders.join(changed_order_ids, "order_id", "left_semi")
        )
        return Upsert(
            FACT_ORDERS,
            facts.build_order_facts(self.applied_orders),
            replaced_orders.select("order_id"),
            replaced_orders,
        )

    def _line_edit(self) -> Upsert:
        applied_lines = self.lines.where("applied_seq is not null")
        changed_line_ids = applied_lines.select("order_item_id")
        changed_order_ids = self.applied_orders.select("order_id")
        affected_lines = self._stored_rows(
            FACT_ORDER_ITEMS, changed_line_ids, changed_order_ids
        )
        line_facts = facts.build_line_facts(
            applied_lines, affected_lines, self._order_states, self._order_outlines
        )
        return Upsert(
            FACT_ORDER_ITEMS,
            line_facts,
            affected_lines.select("order_item_id"),
            affected_lines,
        )


def _decode(feed: DataFrame, entities: Sequence[Table]) -> DataFrame:
    """Decode each feed row into its outcome and typed values. Only rejected rows retain the raw message."""
    decoded_columns = [
        "seq",
        "ingest_ts",
        "entity",
        "op",
        "from_after",
        "change_time",
        *value_columns(entities),
    ]
    classified = classify(
        filter_by_topics(feed, entities),
        [*decoded_columns, "topic", "msg_key", "msg_value"],
        entities,
    )
    raw_message_expr = (
        f"if({IS_REJECTED}, struct(topic, msg_key, msg_value), null) as message"
    )
    return classified.selectExpr("outcome", *decoded_columns, raw_message_expr)


def _build_version_upsert(
    dimension: Dimension, dimension_versions: DataFrame
) -> Upsert:
    superseded = versions.filter_superseded_versions(dimension_versions)
    return Upsert(
        dimension.table,
        versions.filter_changed_versions(dimension_versions),
        superseded.select(dimension.surrogate_key),
        superseded,
    )
