"""Star tables: calendar, customer, product and seller dimensions and the
item-grain order fact, built from typed tables.

Per-order reductions (dominant payment, latest review) are aggregates that
combine map-side, so they shrink payments and reviews to one row per order
before any join.  The fact joins items, orders, payments and reviews on
``order_id`` -- four inputs hash-partitioned the same way, so the joins add no
exchange beyond each input's own -- and joins customers on ``customer_id``
last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.calendar import calendar, date_spine
from strata.functions.measures import delivery_metrics, item_total_value, product_volume
from strata.operators.ordering import asc, desc, first_row_per_key

FACT_COLUMNS = [
    "order_id",
    "order_item_id",
    "customer_unique_id",
    "product_id",
    "seller_id",
    "order_purchase_date",
    "order_status",
    "price",
    "freight_value",
    "total_value",
    "payment_type",
    "payment_installments",
    "review_score",
    "order_approved_at",
    "delivered_carrier_at",
    "delivered_customer_at",
    "estimated_delivery_at",
    "days_to_deliver",
    "days_delivery_vs_estimate",
    "delivered_on_time",
]

PRODUCT_COLUMNS = [
    "product_id",
    "product_category_name",
    "product_category_name_en",
    "product_name_length",
    "product_description_length",
    "product_photos_qty",
    "product_weight_g",
    "product_length_cm",
    "product_height_cm",
    "product_width_cm",
]


def order_payment_summary(payments: DataFrame) -> DataFrame:
    """Per order: the type of the single largest payment (a NULL value ranks
    above all; ties to the lowest sequence, then type) and the highest
    installment count over all of the order's payments.

    One aggregate: the pick is a ``min`` over an ordering struct and the
    installments a ``max``, both combined map-side."""
    order = [desc("payment_value", nulls_first=True), asc("payment_sequential"), asc("payment_type")]
    terms = []
    for i, o in enumerate(order):
        c = F.col(o.column)
        flag = c.isNotNull() if o.nulls_first else c.isNull()
        value = -c if o.descending else c
        terms += [flag.alias(f"f{i}"), value.alias(f"v{i}")]
    pick = F.min(F.struct(*terms, F.col("payment_type").alias("t")))
    return payments.groupBy("order_id").agg(
        pick["t"].alias("payment_type"),
        F.max("payment_installments").alias("payment_installments"),
    )


def order_latest_review(reviews: DataFrame) -> DataFrame:
    """Per order: the review answered last (a NULL answer time ranks latest;
    ties to the lowest review id, then the lowest score)."""
    return first_row_per_key(
        reviews.select("order_id", "review_id", "review_score", "review_answer_ts"),
        ["order_id"],
        [desc("review_answer_ts", nulls_first=True), asc("review_id"), asc("review_score")],
        ["review_id", "review_score"],
    )


def _orders_of_people(orders: DataFrame, customers: DataFrame) -> DataFrame:
    return orders.select("order_id", "customer_id", "order_purchase_ts").join(
        customers.select("customer_id", "customer_unique_id", "customer_city", "customer_state"),
        "customer_id",
    )


def person_activity(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """First and last order date and distinct order count per person."""
    joined = _orders_of_people(orders, customers)
    return joined.groupBy("customer_unique_id").agg(
        F.to_date(F.min("order_purchase_ts")).alias("first_order_date"),
        F.to_date(F.max("order_purchase_ts")).alias("last_order_date"),
        F.count_distinct("order_id").alias("total_orders"),
    )


def dim_customers(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """One row per person: the address of the latest order (ties to the
    greatest order id, then city and state), first and last order date and
    order count -- all in one aggregate."""
    joined = _orders_of_people(orders, customers)
    latest = F.max(F.struct("order_purchase_ts", "order_id", "customer_city", "customer_state"))
    agg = joined.groupBy("customer_unique_id").agg(
        latest.alias("_a"),
        F.to_date(F.min("order_purchase_ts")).alias("first_order_date"),
        F.to_date(F.max("order_purchase_ts")).alias("last_order_date"),
        F.count_distinct("order_id").cast("int").alias("total_orders"),
    )
    return agg.select(
        "customer_unique_id",
        F.col("_a.customer_city").alias("customer_city"),
        F.col("_a.customer_state").alias("customer_state"),
        "first_order_date",
        "last_order_date",
        "total_orders",
    )


def dim_products(products: DataFrame) -> DataFrame:
    return products.select(
        *PRODUCT_COLUMNS,
        product_volume(
            F.col("product_length_cm"), F.col("product_height_cm"), F.col("product_width_cm")
        ).alias("product_volume_cm3"),
    )


def dim_sellers(sellers: DataFrame) -> DataFrame:
    return sellers.select("seller_id", "seller_city", "seller_state")


def dim_dates(orders: DataFrame) -> DataFrame:
    """Every date from the earliest to the latest purchase, with its calendar."""
    return calendar(date_spine(orders, "order_purchase_ts"))


def fact_order_items(
    items: DataFrame,
    orders: DataFrame,
    customers: DataFrame,
    payments: DataFrame,
    reviews: DataFrame,
) -> DataFrame:
    """One row per item joined to its order and person, with the order's
    dominant payment, latest review score and delivery metrics."""
    i = items.select("order_id", "order_item_id", "product_id", "seller_id", "price", "freight_value")
    o = orders.select(
        "order_id",
        "customer_id",
        "order_status",
        "order_purchase_ts",
        "order_approved_at",
        "delivered_carrier_at",
        "delivered_customer_at",
        "estimated_delivery_at",
    )
    pay = order_payment_summary(payments)
    rev = order_latest_review(reviews).select("order_id", "review_score")
    c = customers.select("customer_id", "customer_unique_id")
    # People join the orders, not the more numerous items; the rest share order_id.
    joined = i.join(o.join(c, "customer_id"), "order_id").join(pay, "order_id", "left").join(rev, "order_id", "left")
    purchase_date = F.to_date("order_purchase_ts")
    return joined.select(
        "order_id",
        "order_item_id",
        "customer_unique_id",
        "product_id",
        "seller_id",
        purchase_date.alias("order_purchase_date"),
        "order_status",
        "price",
        "freight_value",
        item_total_value(F.col("price"), F.col("freight_value")).alias("total_value"),
        "payment_type",
        "payment_installments",
        "review_score",
        "order_approved_at",
        "delivered_carrier_at",
        "delivered_customer_at",
        "estimated_delivery_at",
        *delivery_metrics(purchase_date, F.col("delivered_customer_at"), F.col("estimated_delivery_at")),
    )


class StarLayer:
    """Star tables over a :class:`~strata.plans.typed.TypedLayer`, built lazily."""

    def __init__(self, typed):
        self.typed = typed
        self._tables: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._tables:
            t = self.typed
            build = {
                "dim_dates": lambda: dim_dates(t["orders"]),
                "dim_customers": lambda: dim_customers(t["orders"], t["customers"]),
                "dim_products": lambda: dim_products(t["products"]),
                "dim_sellers": lambda: dim_sellers(t["sellers"]),
                "fact_order_items": lambda: fact_order_items(
                    t["order_items"], t["orders"], t["customers"], t["order_payments"], t["order_reviews"]
                ),
            }[name]
            self._tables[name] = build()
        return self._tables[name]


# ----------------------------------------------------------------- reference SQL
# DuckDB statements stating each star table for the newest snapshot, over
# the typed tables as CTEs (see strata.plans.typed.with_typed).

ORDER_PAYMENT_SUMMARY_SELECT = """
SELECT order_id, payment_type, payment_installments FROM (
  SELECT order_id, payment_type,
    max(payment_installments) OVER (PARTITION BY order_id) AS payment_installments,
    row_number() OVER (PARTITION BY order_id ORDER BY payment_value DESC NULLS FIRST,
                       payment_sequential ASC NULLS LAST, payment_type ASC NULLS LAST) AS rn
  FROM s_order_payments
) WHERE rn = 1"""

ORDER_LATEST_REVIEW_SELECT = """
SELECT order_id, review_id, review_score FROM (
  SELECT order_id, review_id, review_score,
    row_number() OVER (PARTITION BY order_id ORDER BY review_answer_ts DESC NULLS FIRST,
                       review_id ASC NULLS LAST, review_score ASC NULLS LAST) AS rn
  FROM s_order_reviews
) WHERE rn = 1"""

FACT_ORDER_ITEMS_SELECT = f"""
SELECT i.order_id, i.order_item_id, c.customer_unique_id, i.product_id, i.seller_id,
  CAST(o.order_purchase_ts AS DATE) AS order_purchase_date, o.order_status, i.price, i.freight_value,
  TRY_CAST(i.price + i.freight_value AS DECIMAL(12,2)) AS total_value,
  p.payment_type, p.payment_installments, r.review_score,
  o.order_approved_at, o.delivered_carrier_at, o.delivered_customer_at, o.estimated_delivery_at,
  CAST(CAST(o.delivered_customer_at AS DATE) - CAST(o.order_purchase_ts AS DATE) AS INTEGER) AS days_to_deliver,
  CAST(CAST(o.delivered_customer_at AS DATE) - CAST(o.estimated_delivery_at AS DATE) AS INTEGER) AS days_delivery_vs_estimate,
  o.delivered_customer_at <= o.estimated_delivery_at AS delivered_on_time
FROM s_order_items i
JOIN s_orders o ON i.order_id = o.order_id
LEFT JOIN ({ORDER_PAYMENT_SUMMARY_SELECT}) p ON p.order_id = i.order_id
LEFT JOIN ({ORDER_LATEST_REVIEW_SELECT}) r ON r.order_id = i.order_id
JOIN s_customers c ON c.customer_id = o.customer_id"""

DIM_CUSTOMERS_SELECT = """
SELECT customer_unique_id,
  max(customer_city) FILTER (WHERE rn = 1) AS customer_city,
  max(customer_state) FILTER (WHERE rn = 1) AS customer_state,
  CAST(min(order_purchase_ts) AS DATE) AS first_order_date,
  CAST(max(order_purchase_ts) AS DATE) AS last_order_date,
  CAST(count(DISTINCT order_id) AS INTEGER) AS total_orders
FROM (
  SELECT o.order_id, o.order_purchase_ts, c.customer_unique_id, c.customer_city, c.customer_state,
    row_number() OVER (PARTITION BY c.customer_unique_id ORDER BY o.order_purchase_ts DESC NULLS LAST,
      o.order_id DESC NULLS LAST, c.customer_city DESC NULLS LAST, c.customer_state DESC NULLS LAST) AS rn
  FROM s_orders o JOIN s_customers c ON o.customer_id = c.customer_id
) GROUP BY customer_unique_id"""

PERSON_ACTIVITY_SELECT = """
SELECT c.customer_unique_id,
  CAST(min(o.order_purchase_ts) AS DATE) AS first_order_date,
  CAST(max(o.order_purchase_ts) AS DATE) AS last_order_date,
  count(DISTINCT o.order_id) AS total_orders
FROM s_orders o JOIN s_customers c ON o.customer_id = c.customer_id
GROUP BY c.customer_unique_id"""

DIM_PRODUCTS_SELECT = """
SELECT product_id, product_category_name, product_category_name_en, product_name_length,
  product_description_length, product_photos_qty, product_weight_g, product_length_cm,
  product_height_cm, product_width_cm,
  TRY_CAST(CAST(product_length_cm AS BIGINT) * product_height_cm * product_width_cm AS INTEGER) AS product_volume_cm3
FROM s_products"""

DIM_SELLERS_SELECT = "SELECT seller_id, seller_city, seller_state FROM s_sellers"

DIM_DATES_SELECT = """
SELECT CAST(d AS DATE) AS date_key, CAST(year(d) AS SMALLINT) AS year, CAST(quarter(d) AS SMALLINT) AS quarter,
  CAST(month(d) AS SMALLINT) AS month, monthname(d) AS month_name, CAST(week(d) AS SMALLINT) AS week_of_year,
  CAST(dayofweek(d) AS SMALLINT) AS day_of_week, dayname(d) AS day_name, dayofweek(d) IN (0, 6) AS is_weekend,
  strftime(d, '%Y-%m') AS year_month
FROM (
  SELECT unnest(generate_series(CAST(min(order_purchase_ts) AS DATE), CAST(max(order_purchase_ts) AS DATE), INTERVAL 1 DAY)) AS d
  FROM s_orders HAVING min(order_purchase_ts) IS NOT NULL
)"""


def _star_sql(select: str) -> str:
    from strata.plans.typed import with_typed

    return with_typed(select)


STAR_SQL = {
    "order_payment_summary": _star_sql(ORDER_PAYMENT_SUMMARY_SELECT),
    "order_latest_review": _star_sql(ORDER_LATEST_REVIEW_SELECT),
    "fact_order_items": _star_sql(FACT_ORDER_ITEMS_SELECT),
    "dim_customers": _star_sql(DIM_CUSTOMERS_SELECT),
    "person_activity": _star_sql(PERSON_ACTIVITY_SELECT),
    "dim_products": _star_sql(DIM_PRODUCTS_SELECT),
    "dim_sellers": _star_sql(DIM_SELLERS_SELECT),
    "dim_dates": _star_sql(DIM_DATES_SELECT),
}
