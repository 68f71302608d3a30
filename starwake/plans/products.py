"""Product pricing, price history and entity resolution across product ids."""

from __future__ import annotations

import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwake.functions import money
from starwake.functions.status import has_status
from starwake.operators.components import connected_components
from starwake.operators.history import History
from starwake.operators.intervals import build_priority_timeline
from starwake.operators.joins import asof_join, lookup_join
from starwake.operators.versions import get_current_versions
from starwake.runtime.scratch import stage_if_expensive
from starwake.schemas import DIM_PRODUCT, FACT_ORDER_ITEMS, PRODUCT, PRODUCTS
from starwake.sources.feed import changes
from starwake.sources.tables import Star


def build_price_list(versions: DataFrame) -> DataFrame:
    """Return each product's current version with its previous price and the time the current price took effect."""
    is_repriced = "previous.unity_price is distinct from unity_price"
    repricing = f"if({is_repriced}, struct(previous.unity_price as previous_price, valid_from as price_since), null)"
    output_columns = ("product_id", "product_sk", *PRODUCT.tracked)
    price_history = (
        History.of(versions, ["product_id"], ["product_sk"])
        .previous("previous", "unity_price")
        .nearest("earlier_repricing", repricing)
        .rows.selectExpr(
            *output_columns,
            "is_current",
            f"coalesce({repricing}, earlier_repricing) as last_repricing",
        )
    )
    return get_current_versions(price_history, PRODUCT).select(
        *output_columns, "last_repricing.*"
    )


def summarize_monthly_prices(feed: DataFrame) -> DataFrame:
    """Return the first, last, minimum and maximum price and the number of price changes per product and month."""
    prices = changes(
        feed, ["op", "product_id", "unity_price", "commit_time"], [PRODUCTS]
    ).where("op != 'd'")
    is_repriced = f"{money.normalize_for_comparison('previous.unity_price')} != {money.normalize_for_comparison('unity_price')}"
    return (
        History.of(stage_if_expensive(prices), ["product_id"], ["seq"])
        .previous("previous", "unity_price")
        .rows.groupBy(
            "product_id",
            F.trunc(F.col("commit_time").cast("date"), "month").alias("month_start"),
        )
        .agg(
            F.min_by("unity_price", "seq").alias("first_price"),
            F.max_by("unity_price", "seq").alias("last_price"),
            F.min("unity_price").alias("min_price"),
            F.max("unity_price").alias("max_price"),
            F.count("*").alias("change_count"),
            F.expr(f"count_if({is_repriced}) as reprice_count"),
        )
    )


def reprice_backlog(star: Star) -> DataFrame:
    """Value each product's open order lines at both their booked prices and the current price."""
    versions = star.table(DIM_PRODUCT)
    measures = ("line_count", "open_quantity", "booked_value")
    backlog = (
        star.table(FACT_ORDER_ITEMS)
        .where(
            has_status("open") & F.isnotnull("quantity") & F.isnotnull("unity_price")
        )
        .groupBy("product_sk")
        .agg(
            F.count("*").alias("line_count"),
            F.sum("quantity").alias("open_quantity"),
            F.sum("line_value").alias("booked_value"),
        )
        .join(versions.select("product_sk", "product_id"), "product_sk")
        .groupBy("product_id")
        .agg(*(F.sum(measure).alias(measure) for measure in measures))
    )
    prices = versions.select(
        "product_id", "product_sk", "is_current", "unity_price", "is_active"
    )
    availability = """case when product_sk is null then 'deleted' when is_active then 'active'
        when not is_active then 'inactive' else 'unknown' end as availability"""
    current_value = money.multiply_by_price(
        F.col("open_quantity"), F.col("unity_price")
    )
    return backlog.join(
        get_current_versions(prices, PRODUCT), "product_id", "left"
    ).select(
        "product_id",
        F.expr(availability),
        *measures,
        F.col("unity_price").alias("current_price"),
        current_value.alias("current_value"),
        money.subtract_decimals(current_value, F.col("booked_value")).alias(
            "value_change"
        ),
    )


def find_product_version_mismatches(star: Star) -> DataFrame:
    """Find order lines that reference a product version other than the one valid at their `updated_at`."""
    versions = star.table(DIM_PRODUCT)
    prices = versions.selectExpr("product_sk as winner", "unity_price")
    timeline = stage_if_expensive(
        build_priority_timeline(versions, "product_id", "product_sk").join(
            prices, "winner", "left"
        )
    )
    lines = stage_if_expensive(
        star.table(FACT_ORDER_ITEMS)
        .select("order_item_id", "product_sk", "quantity", "unity_price", "updated_at")
        .join(versions.select("product_sk", "product_id"), "product_sk")
    )
    value_change = money.subtract_decimals(
        F.expr("quantity * valid.unity_price"), F.expr("quantity * unity_price")
    )
    return (
        asof_join(lines, timeline, "product_id", "updated_at", "since", "valid")
        .where("valid.winner is distinct from product_sk")
        .withColumn("value_change", value_change)
        .selectExpr(
            "order_item_id",
            "product_id",
            "product_sk as booked_sk",
            "valid.winner as valid_sk",
            "unity_price as booked_price",
            "valid.unity_price as valid_price",
            "value_change",
        )
    )


def resolve_product_identities(versions: DataFrame) -> DataFrame:
    """Group product ids that are transitively linked by a shared barcode or name in any version.

    Each id is linked only to the lowest id with the same value rather than pairwise, so the edge count
    stays linear in the number of ids even for a very common name.
    """
    match_keys = stage_if_expensive(
        versions.selectExpr(
            "product_id as node",
            "posexplode(array(barcode, product_name)) as (kind, mark)",
        )
        .withColumn(
            "mark",
            F.translate(F.trim("mark"), string.ascii_uppercase, string.ascii_lowercase),
        )
        .where("mark != ''")
        .distinct()
    )
    key_stats = match_keys.groupBy("kind", "mark").agg(
        F.min("node").alias("neighbour"), F.count("*").alias("ids")
    )
    components = connected_components(
        lookup_join(match_keys, key_stats.where("ids > 1"), ["kind", "mark"], "inner")
    )
    sizes = components.groupBy(F.col("root").alias("group_id")).agg(
        F.count("*").alias("others")
    )
    product_groups = (
        versions.select("product_id")
        .distinct()
        .join(components.withColumnRenamed("node", "product_id"), "product_id", "left")
        .selectExpr("product_id", "coalesce(root, product_id) as group_id")
    )
    return lookup_join(product_groups, sizes, "group_id").selectExpr(
        "product_id", "group_id", "1 + coalesce(others, 0) as group_size"
    )
