"""Typed tables: raw text cast, renamed and normalised for one target snapshot.

Each typed table reads its raw table at the *effective* snapshot of the
target (the newest landing of that file at or before the target) and stamps
the target's id.  Every raw row yields one typed row, except geolocation
(one row per zip prefix) and products (one row per matching translation).
The casts are built-in expressions, so each table is a single scan and
projection inside whole-stage codegen; only products (a lookup join against
the small category translation) and geolocation (a map-side-combined
aggregate) add a stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.casts import apply_cast
from strata.operators.joins import lookup_enrich
from strata.operators.ordering import asc, first_row_per_key
from strata.plans.model import TYPED, TYPED_SOURCES, TypedTable
from strata.plans.reference_sql import TARGET_CTES, at_effective, double_sql, int_sql, money_sql, ts_sql
from strata.plans.warehouse import Warehouse

RAW_PREFIX = "_raw_"


def _project(raw: DataFrame, spec: TypedTable, target: str, keep_raw: bool) -> DataFrame:
    cols = [apply_cast(c.cast, F.col(c.source)).alias(c.name) for c in spec.columns]
    cols += [F.lit(target).alias("_snapshot_id"), F.lit(spec.source_label).alias("_source_table")]
    if keep_raw:
        cols += [F.col(c.source).alias(RAW_PREFIX + c.name) for c in spec.cast_columns]
    return raw.select(*cols)


def typed_table(wh: Warehouse, name: str, target: str, keep_raw: bool = False) -> DataFrame:
    """Typed rows of table ``name`` for target snapshot ``target``.

    With ``keep_raw`` the raw text of every cast column is kept beside it as
    ``_raw_<column>`` so that cast losses can be counted on the same row.
    """
    spec = TYPED[name]
    eff = wh.effective(target, TYPED_SOURCES[name])
    raw = wh.raw_at(name, eff[name])
    if name == "products":
        translation = wh.raw_at("category_translation", eff["category_translation"])
        raw = lookup_enrich(
            raw,
            translation,
            "product_category_name",
            {"product_category_name_english": "product_category_name_english"},
        )
    elif name == "geolocation":
        payload = [c for c in spec.names if c != "geolocation_zip_code_prefix"]
        raw = first_row_per_key(
            raw.select(*[c.source for c in spec.columns]),
            ["geolocation_zip_code_prefix"],
            [asc("geolocation_lat"), asc("geolocation_lng"), asc("geolocation_city"), asc("geolocation_state")],
            payload,
        )
    return _project(raw, spec, target, keep_raw)


def typed_columns(name: str) -> list[str]:
    """Output columns of a typed table, as published."""
    return TYPED[name].names + ["_snapshot_id", "_source_table"]


class TypedLayer:
    """The eight typed tables for one target snapshot, built lazily.

    The same DataFrame object is returned for repeated requests, so a plan
    that uses a table twice shares its scan and exchanges.
    """

    def __init__(self, wh: Warehouse, target: str, keep_raw: bool = False):
        self.wh = wh
        self.target = target
        self.keep_raw = keep_raw
        self._tables: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = typed_table(self.wh, name, self.target, self.keep_raw)
        return self._tables[name]

    def effective(self, name: str) -> str:
        return self.wh.effective(self.target, TYPED_SOURCES[name])[name]


class PublishedTyped(TypedLayer):
    """The typed rows that were published for a snapshot, read where they are stored.

    A table that was never published has no rows."""

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._tables:
            if self.wh.store.exists(f"silver/{name}"):
                stored = self.wh.store.read(f"silver/{name}")
            else:
                stored = typed_table(self.wh, name, self.target).where(F.lit(False))
            self._tables[name] = stored.where(F.col("_snapshot_id") == F.lit(self.target)).select(*typed_columns(name))
        return self._tables[name]


# ----------------------------------------------------------------- reference SQL
# DuckDB statements stating each typed table for the newest snapshot.

TYPED_ORDERS_SQL = f"""
SELECT order_id, customer_id, order_status,
  {ts_sql('order_purchase_timestamp')} AS order_purchase_ts,
  {ts_sql('order_approved_at')} AS order_approved_at,
  {ts_sql('order_delivered_carrier_date')} AS delivered_carrier_at,
  {ts_sql('order_delivered_customer_date')} AS delivered_customer_at,
  {ts_sql('order_estimated_delivery_date')} AS estimated_delivery_at,
  (SELECT t FROM target) AS _snapshot_id, 'bronze.orders' AS _source_table
FROM raw_orders WHERE {at_effective('orders')}"""

TYPED_ORDER_ITEMS_SQL = f"""
SELECT order_id, {int_sql('order_item_id')} AS order_item_id, product_id, seller_id,
  {ts_sql('shipping_limit_date')} AS shipping_limit_date,
  {money_sql('price')} AS price, {money_sql('freight_value')} AS freight_value,
  (SELECT t FROM target) AS _snapshot_id, 'bronze.order_items' AS _source_table
FROM raw_order_items WHERE {at_effective('order_items')}"""

TYPED_CUSTOMERS_SQL = f"""
SELECT customer_id, customer_unique_id, customer_zip_code_prefix, customer_city,
  upper(trim(customer_state)) AS customer_state,
  (SELECT t FROM target) AS _snapshot_id, 'bronze.customers' AS _source_table
FROM raw_customers WHERE {at_effective('customers')}"""

TYPED_SELLERS_SQL = f"""
SELECT seller_id, seller_zip_code_prefix, seller_city, upper(trim(seller_state)) AS seller_state,
  (SELECT t FROM target) AS _snapshot_id, 'bronze.sellers' AS _source_table
FROM raw_sellers WHERE {at_effective('sellers')}"""

TYPED_ORDER_REVIEWS_SQL = f"""
SELECT review_id, order_id, {int_sql('review_score', 'SMALLINT')} AS review_score,
  review_comment_title, review_comment_message,
  {ts_sql('review_creation_date')} AS review_creation_date,
  {ts_sql('review_answer_timestamp')} AS review_answer_ts,
  (SELECT t FROM target) AS _snapshot_id, 'bronze.order_reviews' AS _source_table
FROM raw_order_reviews WHERE {at_effective('order_reviews')}"""

TYPED_ORDER_PAYMENTS_SQL = f"""
SELECT order_id, {int_sql('payment_sequential')} AS payment_sequential, payment_type,
  {int_sql('payment_installments')} AS payment_installments, {money_sql('payment_value')} AS payment_value,
  (SELECT t FROM target) AS _snapshot_id, 'bronze.order_payments' AS _source_table
FROM raw_order_payments WHERE {at_effective('order_payments')}"""

TYPED_PRODUCTS_SQL = f"""
SELECT p.product_id, p.product_category_name, tr.product_category_name_english AS product_category_name_en,
  {int_sql('p.product_name_lenght')} AS product_name_length,
  {int_sql('p.product_description_lenght')} AS product_description_length,
  {int_sql('p.product_photos_qty')} AS product_photos_qty,
  {int_sql('p.product_weight_g')} AS product_weight_g,
  {int_sql('p.product_length_cm')} AS product_length_cm,
  {int_sql('p.product_height_cm')} AS product_height_cm,
  {int_sql('p.product_width_cm')} AS product_width_cm,
  (SELECT t FROM target) AS _snapshot_id, 'bronze.products' AS _source_table
FROM (SELECT * FROM raw_products WHERE {at_effective('products')}) p
LEFT JOIN (SELECT * FROM raw_category_translation WHERE {at_effective('category_translation')}) tr
  ON p.product_category_name = tr.product_category_name"""

TYPED_GEOLOCATION_SQL = f"""
SELECT geolocation_zip_code_prefix, {double_sql('geolocation_lat')} AS geolocation_lat,
  {double_sql('geolocation_lng')} AS geolocation_lng, geolocation_city,
  upper(trim(geolocation_state)) AS geolocation_state,
  (SELECT t FROM target) AS _snapshot_id, 'bronze.geolocation' AS _source_table
FROM (
  SELECT *, row_number() OVER (PARTITION BY geolocation_zip_code_prefix
    ORDER BY geolocation_lat ASC NULLS LAST, geolocation_lng ASC NULLS LAST,
             geolocation_city ASC NULLS LAST, geolocation_state ASC NULLS LAST) AS rn
  FROM raw_geolocation WHERE {at_effective('geolocation')}
) WHERE rn = 1"""

# Typed tables as CTEs, for statements over the typed or star layer.
TYPED_CTES = f"""{TARGET_CTES},
s_orders AS ({TYPED_ORDERS_SQL}),
s_order_items AS ({TYPED_ORDER_ITEMS_SQL}),
s_customers AS ({TYPED_CUSTOMERS_SQL}),
s_sellers AS ({TYPED_SELLERS_SQL}),
s_order_reviews AS ({TYPED_ORDER_REVIEWS_SQL}),
s_order_payments AS ({TYPED_ORDER_PAYMENTS_SQL}),
s_products AS ({TYPED_PRODUCTS_SQL})"""




def with_typed(select: str) -> str:
    """Prefix a statement with the typed tables as CTEs ``s_<table>``."""
    return f"WITH {TYPED_CTES}\n{select}"


def _typed_sql(table: str) -> str:
    return f"WITH {TARGET_CTES}\n" + globals()[f"TYPED_{table.upper()}_SQL"]


SILVER_SQL = {f"silver_{t}": _typed_sql(t) for t in TYPED}
