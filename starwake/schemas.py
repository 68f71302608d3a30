"""Schema definitions for the change feed, its source tables and the warehouse."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

MONEY = "decimal(27,10)"
AMOUNT = "decimal(38,10)"
TIME = "timestamp_ntz"

# Sentinel seq values that sort before and after every message, for existing rows and open-ended ranges respectively.
BEFORE_FEED = -(2**63)
AFTER_FEED = 2**63 - 1


@dataclass(frozen=True)
class Field:
    name: str
    type: str
    required: bool = False
    max_length: int | None = None
    unique: bool = False
    generated_as: str | None = None


def primary_key(name: str, data_type: str = "bigint") -> Field:
    return Field(name, data_type, required=True, unique=True)


@dataclass(frozen=True)
class Table:
    """A table's schema and file layout. The first field is the key.

    `derived` columns are added by the load and are absent from exports of other warehouses.
    `cluster_by` is the sort order of the data files, chosen so that each load touches few of them.
    `split_by` is a boolean partition column: rows with different values never share a file.
    """

    name: str
    fields: tuple[Field, ...]
    derived: tuple[Field, ...] = ()
    cluster_by: tuple[str, ...] = ()
    split_by: str | None = None

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def schema(self) -> str:
        return _ddl(self.fields)

    @property
    def stored_schema(self) -> str:
        return _ddl(self.fields + self.derived)

    def conform(self, df: DataFrame) -> DataFrame:
        """Cast `df` to the stored schema. Generated columns are computed; other derived columns default to null."""
        missing_columns = {field.name for field in self.derived} - set(df.columns)

        def value_expr(field: Field) -> str:
            return field.generated_as or (
                "null" if field.name in missing_columns else field.name
            )

        return df.selectExpr(
            *(
                f"cast({value_expr(field)} as {field.type}) as {field.name}"
                for field in self.fields + self.derived
            )
        )

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame that the optimizer recognises as empty, so joins against it are eliminated."""
        null_columns = ", ".join(
            f"cast(null as {field.type}) as {field.name}"
            for field in self.fields + self.derived
        )
        return spark.sql(f"select {null_columns} limit 0")


def _ddl(fields: tuple[Field, ...]) -> str:
    return ", ".join(f"{field.name} {field.type}" for field in fields)


CHANGE_FEED = Table(
    "change_feed",
    (
        Field("seq", "bigint", required=True),
        Field("topic", "string", required=True),
        Field("msg_key", "string"),
        Field("msg_value", "string"),
        Field("ingest_ts", TIME, required=True),
    ),
)

# Rows with the same topic, msg_partition and msg_offset are duplicates.
BROKER_RECORDS = Table(
    "broker_records",
    (
        Field("msg_offset", "bigint", required=True),
        Field("topic", "string", required=True),
        Field("msg_partition", "bigint", required=True),
        Field("msg_key", "string"),
        Field("msg_value", "string"),
        Field("record_ts", TIME, required=True),
    ),
)

REPORT_REQUESTS = Table(
    "report_requests",
    (
        primary_key("request_id"),
        Field("report_name", "string", required=True),
        Field("status_filter", "string"),
        Field("row_limit", "int"),
    ),
)

# Source database tables, with their original column names and declared lengths.

UPDATED_AT = Field("updated_at", TIME)
AUDIT_FIELDS = (
    UPDATED_AT,
    Field("updated_by", "bigint"),
    Field("created_at", TIME),
    Field("created_by", "bigint"),
)

CUSTOMERS = Table(
    "customers",
    (
        primary_key("customer_id"),
        Field("customer_name", "string", required=True, max_length=500),
        Field("is_active", "boolean", required=True),
        Field("customer_address", "string", max_length=500),
        *AUDIT_FIELDS,
    ),
)

PRODUCTS = Table(
    "products",
    (
        primary_key("product_id"),
        Field("product_name", "string", required=True, max_length=500),
        Field("barcode", "string", required=True, max_length=26),
        Field("unity_price", MONEY, required=True),
        Field("is_active", "boolean"),
        *AUDIT_FIELDS,
    ),
)

ORDERS = Table(
    "orders",
    (
        primary_key("order_id"),
        Field("order_date", "date"),
        Field("delivery_date", "date"),
        Field("customer_id", "bigint"),
        Field("status", "string"),
        *AUDIT_FIELDS,
    ),
)

ORDER_ITEMS = Table(
    "order_items",
    (
        primary_key("order_item_id"),
        Field("order_id", "bigint"),
        Field("product_id", "bigint"),
        Field("quanity", "int"),
        *AUDIT_FIELDS,
    ),
)

# Parent tables come first. Each table is published to the topic TOPIC_PREFIX + its name.
ENTITIES = (CUSTOMERS, PRODUCTS, ORDERS, ORDER_ITEMS)
TOPIC_PREFIX = "finance_db.operations."

# The parent tables that each table references. The source database doesn't enforce these foreign keys.
PARENTS = {ORDERS: (CUSTOMERS,), ORDER_ITEMS: (ORDERS, PRODUCTS)}


def topic_of(entity: Table) -> str:
    return TOPIC_PREFIX + entity.name


def business_fields(entity: Table) -> tuple[Field, ...]:
    return tuple(field for field in entity.fields if field not in AUDIT_FIELDS)


# The six tables of the star schema, with their column names and declared constraints.

DIM_DATE = Table(
    "dim_date",
    (
        primary_key("date_sk", "int"),
        Field("full_date", "date", required=True, unique=True),
        Field("year", "int", required=True),
        Field("quarter", "int", required=True),
        Field("month", "int", required=True),
        Field("month_name", "string", required=True, max_length=12),
        Field("week", "int", required=True),
        Field("day_of_month", "int", required=True),
        Field("day_of_week", "int", required=True),
        Field("day_name", "string", required=True, max_length=12),
        Field("is_weekend", "boolean", required=True),
    ),
)

DIM_ORDER_STATUS = Table(
    "dim_order_status",
    (
        primary_key("status_sk", "int"),
        Field("status_code", "string", required=True, max_length=20, unique=True),
        Field("is_open", "boolean", required=True),
    ),
)

_VALIDITY = (
    Field("valid_from", TIME, required=True),
    Field("valid_to", TIME),
    Field("is_current", "boolean", required=True),
)
_VERSION_LINEAGE = (Field("opened_seq", "bigint"), Field("closed_seq", "bigint"))

DIM_CUSTOMER = Table(
    "dim_customer",
    (
        primary_key("customer_sk"),
        Field("customer_id", "bigint", required=True),
        Field("customer_name", "string", required=True, max_length=500),
        Field("customer_address", "string", max_length=500),
        Field("is_active", "boolean", required=True),
        *_VALIDITY,
    ),
    derived=_VERSION_LINEAGE,
    cluster_by=("is_current", "customer_id", "customer_sk"),
    split_by="is_current",
)

DIM_PRODUCT = Table(
    "dim_product",
    (
        primary_key("product_sk"),
        Field("product_id", "bigint", required=True),
        Field("product_name", "string", required=True, max_length=500),
        Field("barcode", "string", required=True, max_length=26),
        Field("unity_price", MONEY, required=True),
        Field("is_active", "boolean"),
        *_VALIDITY,
    ),
    derived=_VERSION_LINEAGE,
    cluster_by=("is_current", "product_id", "product_sk"),
    split_by="is_current",
)

FACT_ORDERS = Table(
    "fact_orders",
    (
        primary_key("order_id"),
        Field("customer_sk", "bigint", required=True),
        Field("order_date_sk", "int"),
        Field("delivery_date_sk", "int"),
        Field("status_sk", "int", required=True),
        Field("updated_at", TIME, required=True),
    ),
    derived=(Field("source_seq", "bigint"),),
    cluster_by=("order_id",),
)

FACT_ORDER_ITEMS = Table(
    "fact_order_items",
    (
        primary_key("order_item_id"),
        Field("order_id", "bigint", required=True),
        Field("product_sk", "bigint", required=True),
        Field("customer_sk", "bigint", required=True),
        Field("delivery_date_sk", "int"),
        Field("status_sk", "int", required=True),
        Field("quantity", "int"),
        Field("unity_price", MONEY),
        Field("updated_at", TIME, required=True),
    ),
    derived=(
        Field("line_value", AMOUNT, generated_as="quantity * unity_price"),
        Field("source_seq", "bigint"),
    ),
    cluster_by=("order_id", "order_item_id"),
)

LOADED_TABLES = (DIM_CUSTOMER, DIM_PRODUCT, FACT_ORDERS, FACT_ORDER_ITEMS)
STAR_TABLES = (DIM_DATE, DIM_ORDER_STATUS, *LOADED_TABLES)


@dataclass(frozen=True)
class Dimension:
    """An SCD Type 2 dimension: a change to any `tracked` column of its `source` opens a new version."""

    name: str
    table: Table
    source: Table
    tracked: tuple[str, ...]

    @property
    def surrogate_key(self) -> str:
        return self.table.key

    @property
    def natural_key(self) -> str:
        return self.source.key


CUSTOMER = Dimension(
    "customer",
    DIM_CUSTOMER,
    CUSTOMERS,
    ("customer_name", "customer_address", "is_active"),
)
PRODUCT = Dimension(
    "product",
    DIM_PRODUCT,
    PRODUCTS,
    ("product_name", "barcode", "unity_price", "is_active"),
)
DIMENSIONS = (CUSTOMER, PRODUCT)

# Control tables, stored alongside the star schema, that track what a load processed and what it could not apply.

PROCESSED_MESSAGES = Table("taken_messages", (primary_key("seq"),), cluster_by=("seq",))

REJECTED_MESSAGES = Table(
    "rejected_messages",
    (*CHANGE_FEED.fields, Field("reason", "string", required=True)),
    cluster_by=("reason", "seq"),
)

SKIPPED_ORDERS = Table(
    "skipped_orders",
    (
        Field("seq", "bigint", required=True),
        Field("order_id", "bigint", required=True),
        Field("order_date", "date"),
        Field("delivery_date", "date"),
        Field("customer_id", "bigint"),
        Field("status", "string"),
        Field("change_time", TIME, required=True),
        Field("reason", "string", required=True),
    ),
    cluster_by=("reason", "seq", "order_id"),
)

WAITING_LINES = Table(
    "waiting_lines",
    (
        Field("seq", "bigint", required=True),
        Field("order_item_id", "bigint", required=True),
        Field("order_id", "bigint"),
        Field("product_id", "bigint"),
        Field("quantity", "int"),
        Field("change_time", TIME, required=True),
        Field("missing_parent", "string", required=True),
        Field("missing_id", "bigint"),
    ),
    cluster_by=("missing_parent", "missing_id", "order_item_id"),
)

WAREHOUSE_TABLES = (
    *STAR_TABLES,
    PROCESSED_MESSAGES,
    REJECTED_MESSAGES,
    SKIPPED_ORDERS,
    WAITING_LINES,
)

# Hourly metrics per topic, maintained by the feed monitor.
FEED_HEALTH = Table(
    "feed_health",
    (
        Field("entity", "string", required=True),
        Field("hour_start", TIME, required=True),
        Field("message_count", "bigint", required=True),
        Field("change_count", "bigint", required=True),
        Field("delete_count", "bigint", required=True),
        Field("tombstone_count", "bigint", required=True),
        Field("rejected_count", "bigint", required=True),
        Field("max_lag_ms", "bigint"),
    ),
    cluster_by=("hour_start", "entity"),
)
