"""The order-warehouse model: one contract per table.

A contract names the raw table it reads, each typed column with its raw
source column and cast, the key, the required columns and the state columns
with a declared width.  Casts, contract enforcement, quality checks and
lineage are all driven from these declarations, so they cannot drift apart.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

LOAD_COLUMNS = ["_snapshot_id", "_run_id", "_inserted_at", "_source_file"]

# Business columns of each landed file, in the file's column order (the
# misspelt "lenght" columns are the source's own names).
RAW_COLUMNS: dict[str, list[str]] = {
    "orders": [
        "order_id",
        "customer_id",
        "order_status",
        "order_purchase_timestamp",
        "order_approved_at",
        "order_delivered_carrier_date",
        "order_delivered_customer_date",
        "order_estimated_delivery_date",
    ],
    "order_items": [
        "order_id",
        "order_item_id",
        "product_id",
        "seller_id",
        "shipping_limit_date",
        "price",
        "freight_value",
    ],
    "customers": [
        "customer_id",
        "customer_unique_id",
        "customer_zip_code_prefix",
        "customer_city",
        "customer_state",
    ],
    "products": [
        "product_id",
        "product_category_name",
        "product_name_lenght",
        "product_description_lenght",
        "product_photos_qty",
        "product_weight_g",
        "product_length_cm",
        "product_height_cm",
        "product_width_cm",
    ],
    "sellers": ["seller_id", "seller_zip_code_prefix", "seller_city", "seller_state"],
    "order_reviews": [
        "review_id",
        "order_id",
        "review_score",
        "review_comment_title",
        "review_comment_message",
        "review_creation_date",
        "review_answer_timestamp",
    ],
    "order_payments": [
        "order_id",
        "payment_sequential",
        "payment_type",
        "payment_installments",
        "payment_value",
    ],
    "geolocation": [
        "geolocation_zip_code_prefix",
        "geolocation_lat",
        "geolocation_lng",
        "geolocation_city",
        "geolocation_state",
    ],
    "category_translation": ["product_category_name", "product_category_name_english"],
}

RAW_TABLES = list(RAW_COLUMNS)

# Key of each raw table as checked on landing (reviews, payments and the
# translation are keyed more loosely than their typed tables).
RAW_KEYS: dict[str, list[str]] = {
    "orders": ["order_id"],
    "order_items": ["order_id", "order_item_id"],
    "customers": ["customer_id"],
    "products": ["product_id"],
    "sellers": ["seller_id"],
    "order_reviews": ["review_id"],
    "order_payments": ["order_id"],
    "geolocation": ["geolocation_zip_code_prefix"],
    "category_translation": ["product_category_name"],
}


def raw_table_name(table: str) -> str:
    """Storage name of a raw table (``orders`` -> ``raw_orders``)."""
    return f"raw_{table}"


def file_prefix(table: str) -> str:
    """Landed files of ``table`` are named ``<table>_dataset_*.csv``."""
    return f"{table}_dataset_"


def raw_schema(table: str) -> T.StructType:
    """Stored raw schema: all business columns text, plus the load columns."""
    fields = [T.StructField(c, T.StringType(), True) for c in RAW_COLUMNS[table]]
    fields += [
        T.StructField("_snapshot_id", T.StringType(), True),
        T.StructField("_run_id", T.StringType(), True),
        T.StructField("_inserted_at", T.TimestampType(), True),
        T.StructField("_source_file", T.StringType(), True),
    ]
    return T.StructType(fields)


def csv_schema(table: str) -> T.StructType:
    """Schema for reading a landed file: its business columns as text."""
    return T.StructType([T.StructField(c, T.StringType(), True) for c in RAW_COLUMNS[table]])


@dataclass(frozen=True)
class Column:
    """A typed column: its name, the raw column it comes from and the cast."""

    name: str
    source: str
    cast: str = "text"  # one of strata.functions.casts.CASTS


@dataclass(frozen=True)
class TypedTable:
    name: str
    columns: tuple[Column, ...]
    key: tuple[str, ...]
    required: tuple[str, ...]
    widths: dict[str, int] = field(default_factory=dict)
    retention: float = 1.0

    @property
    def raw(self) -> str:
        return self.name

    @property
    def source_label(self) -> str:
        return f"bronze.{self.name}"

    @property
    def cast_columns(self) -> list[Column]:
        """Columns whose raw text is converted to another type."""
        return [c for c in self.columns if c.cast not in ("text", "code")]

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]


def _c(name: str, source: str | None = None, cast: str = "text") -> Column:
    return Column(name, source or name, cast)


TYPED: dict[str, TypedTable] = {
    t.name: t
    for t in [
        TypedTable(
            "orders",
            (
                _c("order_id"),
                _c("customer_id"),
                _c("order_status"),
                _c("order_purchase_ts", "order_purchase_timestamp", "timestamp"),
                _c("order_approved_at", "order_approved_at", "timestamp"),
                _c("delivered_carrier_at", "order_delivered_carrier_date", "timestamp"),
                _c("delivered_customer_at", "order_delivered_customer_date", "timestamp"),
                _c("estimated_delivery_at", "order_estimated_delivery_date", "timestamp"),
            ),
            key=("order_id",),
            required=("order_id", "customer_id", "order_status", "order_purchase_ts"),
        ),
        TypedTable(
            "order_items",
            (
                _c("order_id"),
                _c("order_item_id", cast="int"),
                _c("product_id"),
                _c("seller_id"),
                _c("shipping_limit_date", cast="timestamp"),
                _c("price", cast="money"),
                _c("freight_value", cast="money"),
            ),
            key=("order_id", "order_item_id"),
            required=("order_id", "order_item_id", "product_id", "seller_id", "price", "freight_value"),
        ),
        TypedTable(
            "customers",
            (
                _c("customer_id"),
                _c("customer_unique_id"),
                _c("customer_zip_code_prefix"),
                _c("customer_city"),
                _c("customer_state", cast="code"),
            ),
            key=("customer_id",),
            required=(
                "customer_id",
                "customer_unique_id",
                "customer_zip_code_prefix",
                "customer_city",
                "customer_state",
            ),
            widths={"customer_state": 2},
        ),
        TypedTable(
            "products",
            (
                _c("product_id"),
                _c("product_category_name"),
                _c("product_category_name_en", "product_category_name_english"),
                _c("product_name_length", "product_name_lenght", "int"),
                _c("product_description_length", "product_description_lenght", "int"),
                _c("product_photos_qty", cast="int"),
                _c("product_weight_g", cast="int"),
                _c("product_length_cm", cast="int"),
                _c("product_height_cm", cast="int"),
                _c("product_width_cm", cast="int"),
            ),
            key=("product_id",),
            required=("product_id",),
        ),
        TypedTable(
            "sellers",
            (
                _c("seller_id"),
                _c("seller_zip_code_prefix"),
                _c("seller_city"),
                _c("seller_state", cast="code"),
            ),
            key=("seller_id",),
            required=("seller_id", "seller_zip_code_prefix", "seller_city", "seller_state"),
            widths={"seller_state": 2},
        ),
        TypedTable(
            "order_reviews",
            (
                _c("review_id"),
                _c("order_id"),
                _c("review_score", cast="smallint"),
                _c("review_comment_title"),
                _c("review_comment_message"),
                _c("review_creation_date", cast="timestamp"),
                _c("review_answer_ts", "review_answer_timestamp", "timestamp"),
            ),
            key=("review_id", "order_id"),
            required=("review_id", "order_id", "review_score", "review_creation_date", "review_answer_ts"),
        ),
        TypedTable(
            "order_payments",
            (
                _c("order_id"),
                _c("payment_sequential", cast="int"),
                _c("payment_type"),
                _c("payment_installments", cast="int"),
                _c("payment_value", cast="money"),
            ),
            key=("order_id", "payment_sequential"),
            required=(
                "order_id",
                "payment_sequential",
                "payment_type",
                "payment_installments",
                "payment_value",
            ),
        ),
        TypedTable(
            "geolocation",
            (
                _c("geolocation_zip_code_prefix"),
                _c("geolocation_lat", cast="double"),
                _c("geolocation_lng", cast="double"),
                _c("geolocation_city"),
                _c("geolocation_state", cast="code"),
            ),
            key=("geolocation_zip_code_prefix",),
            required=(
                "geolocation_zip_code_prefix",
                "geolocation_lat",
                "geolocation_lng",
                "geolocation_city",
                "geolocation_state",
            ),
            widths={"geolocation_state": 2},
            retention=0.5,
        ),
    ]
}

TYPED_TABLES = list(TYPED)

# Raw tables each typed table reads (products also reads the translation).
TYPED_SOURCES: dict[str, list[str]] = {t: [t] for t in TYPED_TABLES}
TYPED_SOURCES["products"] = ["products", "category_translation"]

STAR_TABLES = ["dim_dates", "dim_customers", "dim_products", "dim_sellers", "fact_order_items"]

# Typed tables each star table reads.
STAR_SOURCES: dict[str, list[str]] = {
    "dim_dates": ["orders"],
    "dim_customers": ["customers", "orders"],
    "dim_products": ["products"],
    "dim_sellers": ["sellers"],
    "fact_order_items": ["order_items", "orders", "customers", "order_payments", "order_reviews"],
}

STAR_KEYS: dict[str, list[str]] = {
    "dim_customers": ["customer_unique_id"],
    "dim_products": ["product_id"],
    "dim_sellers": ["seller_id"],
    "fact_order_items": ["order_id", "order_item_id"],
}

# Minimum star-to-typed row ratios (warnings).
STAR_RETENTION: list[tuple[str, str, float]] = [
    ("dim_customers", "customers", 0.40),
    ("dim_products", "products", 1.0),
    ("dim_sellers", "sellers", 1.0),
    ("fact_order_items", "order_items", 0.95),
]

# Typed foreign keys: (child, column, parent, parent column, severity).
TYPED_REFERENCES: list[tuple[str, str, str, str, str]] = [
    ("order_items", "order_id", "orders", "order_id", "error"),
    ("order_items", "product_id", "products", "product_id", "error"),
    ("order_items", "seller_id", "sellers", "seller_id", "error"),
    ("order_reviews", "order_id", "orders", "order_id", "warning"),
    ("order_payments", "order_id", "orders", "order_id", "warning"),
    ("orders", "customer_id", "customers", "customer_id", "warning"),
]

# Star foreign keys of the fact: (column, dimension, dimension column).
STAR_REFERENCES: list[tuple[str, str, str]] = [
    ("customer_unique_id", "dim_customers", "customer_unique_id"),
    ("product_id", "dim_products", "product_id"),
    ("seller_id", "dim_sellers", "seller_id"),
    ("order_purchase_date", "dim_dates", "date_key"),
]

# Value-range rules: (table, column, SQL condition, severity).
TYPED_RANGES: list[tuple[str, str, str, str]] = [
    ("order_items", "price", "price >= 0", "error"),
    ("order_items", "freight_value", "freight_value >= 0", "error"),
    ("order_payments", "payment_value", "payment_value >= 0", "error"),
    ("order_payments", "payment_installments", "payment_installments >= 0", "warning"),
    ("order_reviews", "review_score", "review_score BETWEEN 1 AND 5", "error"),
]

STAR_RANGES: list[tuple[str, str, str, str]] = [
    ("fact_order_items", "total_value", "total_value >= 0", "error"),
    ("fact_order_items", "price", "price >= 0", "error"),
    ("fact_order_items", "freight_value", "freight_value >= 0", "error"),
    ("fact_order_items", "days_to_deliver", "days_to_deliver >= 0", "warning"),
    ("fact_order_items", "payment_installments", "payment_installments >= 0", "warning"),
    ("fact_order_items", "review_score", "review_score BETWEEN 1 AND 5", "error"),
]
