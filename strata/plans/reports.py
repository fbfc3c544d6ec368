"""Business reports over the star tables.

Where a report joins the item fact to a dimension, the fact is first reduced
to the join key's grain (items per product, orders per person and month), so
the shuffle and the join carry aggregates rather than items, and a hot
product or seller is combined map-side instead of landing whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative accuracy parameter of the quantile sketch (error about 1/accuracy).
QUANTILE_ACCURACY = 10_000

EARTH_RADIUS_KM = 6371.0


def _year_month(c: str) -> F.Column:
    return F.date_format(F.col(c), "yyyy-MM")


def monthly_order_summary(fact: DataFrame) -> DataFrame:
    """Orders, items, buyers and sales value per purchase month."""
    return fact.groupBy(_year_month("order_purchase_date").alias("year_month")).agg(
        F.count_distinct("order_id").alias("orders"),
        F.count(F.lit(1)).alias("items"),
        F.count_distinct("customer_unique_id").alias("buyers"),
        F.sum("price").alias("item_value"),
        F.sum("freight_value").alias("freight"),
        F.sum("total_value").alias("total"),
    )


def seller_delivery_scorecard(fact: DataFrame) -> DataFrame:
    """Per seller: items, sales value, delivered items, on-time share and mean
    days to deliver.  No distinct aggregate, so a dominant seller is combined
    map-side."""
    agg = fact.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("items"),
        F.sum("total_value").alias("total"),
        F.count("days_to_deliver").alias("delivered"),
        F.count_if(F.col("delivered_on_time")).alias("on_time"),
        F.count("delivered_on_time").alias("_judged"),
        F.avg("days_to_deliver").alias("mean_days_to_deliver"),
    )
    return agg.select(
        "seller_id",
        "items",
        "total",
        "delivered",
        "on_time",
        F.when(F.col("_judged") > 0, F.col("on_time") / F.col("_judged")).alias("on_time_share"),
        "mean_days_to_deliver",
    )


def category_sales(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Items, distinct products and sales value per English category.

    Items are summed per product first; the per-product totals then meet the
    product dimension (a repeated product row multiplies them, as a join of
    the items would)."""
    per_product = fact.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("_items"), F.sum("total_value").alias("_total")
    )
    joined = per_product.join(
        products.select("product_id", "product_category_name_en"), "product_id", "left"
    )
    return joined.groupBy("product_category_name_en").agg(
        F.sum("_items").alias("items"),
        F.count_distinct("product_id").alias("products"),
        F.sum("_total").cast("decimal(22,2)").alias("total"),
    )


def state_monthly_sales(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Distinct orders and sales value per buyer state and purchase month."""
    per_order = fact.groupBy(
        "customer_unique_id", _year_month("order_purchase_date").alias("year_month"), "order_id"
    ).agg(F.sum("total_value").alias("_total"))
    joined = per_order.join(customers.select("customer_unique_id", "customer_state"), "customer_unique_id")
    return joined.groupBy("customer_state", "year_month").agg(
        F.count_distinct("order_id").alias("orders"),
        F.sum("_total").cast("decimal(22,2)").alias("total"),
    )


def payment_type_mix(fact: DataFrame) -> DataFrame:
    """Distinct orders and sales value per dominant payment type and installments."""
    return fact.groupBy("payment_type", "payment_installments").agg(
        F.count_distinct("order_id").alias("orders"), F.sum("total_value").alias("total")
    )


def review_score_by_delay(fact: DataFrame) -> DataFrame:
    """Review scores against days early (negative) or late, one vote per order."""
    per_order = (
        fact.where(F.col("days_delivery_vs_estimate").isNotNull() & F.col("review_score").isNotNull())
        .select("order_id", "days_delivery_vs_estimate", "review_score")
        .distinct()
    )
    return per_order.groupBy("days_delivery_vs_estimate").agg(
        F.count(F.lit(1)).alias("orders"),
        F.avg("review_score").alias("mean_score"),
        F.count_if(F.col("review_score").isin(1, 2)).alias("low_scores"),
    )


def repeat_buyer_share(customers: DataFrame) -> DataFrame:
    """Share of persons with more than one order, per first-order month."""
    agg = customers.groupBy(_year_month("first_order_date").alias("first_month")).agg(
        F.count(F.lit(1)).alias("buyers"), F.count_if(F.col("total_orders") > 1).alias("repeat_buyers")
    )
    return agg.select("first_month", "buyers", "repeat_buyers", (F.col("repeat_buyers") / F.col("buyers")).alias("repeat_share"))


def delivery_days_quantiles(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Exact delivered count and approximate median and 90th percentile of
    days to deliver per buyer state (a mergeable quantile sketch per state)."""
    delivered = fact.where(F.col("days_to_deliver").isNotNull()).select("customer_unique_id", "days_to_deliver")
    joined = delivered.join(customers.select("customer_unique_id", "customer_state"), "customer_unique_id")
    return joined.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("delivered"),
        F.percentile_approx("days_to_deliver", 0.5, QUANTILE_ACCURACY).cast("int").alias("p50"),
        F.percentile_approx("days_to_deliver", 0.9, QUANTILE_ACCURACY).cast("int").alias("p90"),
    )


def _km_between(lat_a: F.Column, lng_a: F.Column, lat_b: F.Column, lng_b: F.Column) -> F.Column:
    """Great-circle distance by the haversine formula; the same both ways."""
    half = lambda a, b: F.pow(F.sin(F.radians(a - b) / 2), 2)
    h = half(lat_a, lat_b) + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * half(lng_a, lng_b)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.when(h > 1, 1.0).otherwise(h)))


def delivery_lanes(
    items: DataFrame, orders: DataFrame, customers: DataFrame, sellers: DataFrame, geolocation: DataFrame
) -> DataFrame:
    """Per seller state and buyer state: items, freight, mean distance and mean
    days from purchase to delivery, over typed tables.

    Sellers and customers are placed by zip prefix before they meet the items,
    so the items are shuffled without looking up a place for each."""

    def placed(people: DataFrame, who: str) -> DataFrame:
        place = geolocation.select(
            F.col("geolocation_zip_code_prefix").alias(f"{who}_zip_code_prefix"),
            F.col("geolocation_lat").alias(f"{who}_lat"),
            F.col("geolocation_lng").alias(f"{who}_lng"),
        )
        found = people.select(f"{who}_id", f"{who}_state", f"{who}_zip_code_prefix").join(place, f"{who}_zip_code_prefix", "left")
        return found.drop(f"{who}_zip_code_prefix")

    bought = orders.select("order_id", "customer_id", "order_purchase_ts", "delivered_customer_at").join(placed(customers, "customer"), "customer_id")
    lanes = items.select("order_id", "seller_id", "freight_value").join(bought, "order_id").join(placed(sellers, "seller"), "seller_id")
    km = _km_between(F.col("seller_lat"), F.col("seller_lng"), F.col("customer_lat"), F.col("customer_lng"))
    days = F.datediff(F.to_date("delivered_customer_at"), F.to_date("order_purchase_ts"))
    return lanes.groupBy("seller_state", "customer_state").agg(
        F.count(F.lit(1)).alias("items"),
        F.sum("freight_value").cast("decimal(22,2)").alias("freight"),
        F.count(km).alias("located"),
        F.avg(km).alias("mean_km"),
        F.avg(days).alias("mean_days"),
    )


# ----------------------------------------------------------------- reference SQL
# DuckDB statements over the fact (CTE ``fact``) and dimensions for the
# newest snapshot.


def _over_star(select: str) -> str:
    from strata.plans.star import DIM_CUSTOMERS_SELECT, DIM_PRODUCTS_SELECT, FACT_ORDER_ITEMS_SELECT
    from strata.plans.typed import TYPED_CTES

    return (
        f"WITH {TYPED_CTES},\nfact AS ({FACT_ORDER_ITEMS_SELECT}),\n"
        f"dim_c AS ({DIM_CUSTOMERS_SELECT}),\ndim_p AS ({DIM_PRODUCTS_SELECT})\n{select}"
    )


MONTHLY_ORDER_SUMMARY_SQL = _over_star("""
SELECT strftime(order_purchase_date, '%Y-%m') AS year_month, count(DISTINCT order_id) AS orders,
  count(*) AS items, count(DISTINCT customer_unique_id) AS buyers, sum(price) AS item_value,
  sum(freight_value) AS freight, sum(total_value) AS total
FROM fact GROUP BY 1""")

SELLER_DELIVERY_SCORECARD_SQL = _over_star("""
SELECT seller_id, count(*) AS items, sum(total_value) AS total, count(days_to_deliver) AS delivered,
  count(*) FILTER (WHERE delivered_on_time) AS on_time,
  CASE WHEN count(delivered_on_time) > 0
       THEN (count(*) FILTER (WHERE delivered_on_time)) / count(delivered_on_time) END AS on_time_share,
  avg(days_to_deliver) AS mean_days_to_deliver
FROM fact GROUP BY seller_id""")

CATEGORY_SALES_SQL = _over_star("""
SELECT p.product_category_name_en, count(*) AS items, count(DISTINCT f.product_id) AS products,
  sum(f.total_value) AS total
FROM fact f LEFT JOIN dim_p p ON f.product_id = p.product_id
GROUP BY p.product_category_name_en""")

STATE_MONTHLY_SALES_SQL = _over_star("""
SELECT c.customer_state, strftime(f.order_purchase_date, '%Y-%m') AS year_month,
  count(DISTINCT f.order_id) AS orders, sum(f.total_value) AS total
FROM fact f JOIN dim_c c ON f.customer_unique_id = c.customer_unique_id
GROUP BY 1, 2""")

PAYMENT_TYPE_MIX_SQL = _over_star("""
SELECT payment_type, payment_installments, count(DISTINCT order_id) AS orders, sum(total_value) AS total
FROM fact GROUP BY 1, 2""")

REVIEW_SCORE_BY_DELAY_SQL = _over_star("""
SELECT days_delivery_vs_estimate, count(*) AS orders, avg(review_score) AS mean_score,
  count(*) FILTER (WHERE review_score IN (1, 2)) AS low_scores
FROM (SELECT DISTINCT order_id, days_delivery_vs_estimate, review_score FROM fact
      WHERE days_delivery_vs_estimate IS NOT NULL AND review_score IS NOT NULL)
GROUP BY 1""")

REPEAT_BUYER_SHARE_SQL = _over_star("""
SELECT strftime(first_order_date, '%Y-%m') AS first_month, count(*) AS buyers,
  count(*) FILTER (WHERE total_orders > 1) AS repeat_buyers,
  (count(*) FILTER (WHERE total_orders > 1)) / count(*) AS repeat_share
FROM dim_c GROUP BY 1""")

REPORTS_SQL = {
    "monthly_order_summary": MONTHLY_ORDER_SUMMARY_SQL,
    "seller_delivery_scorecard": SELLER_DELIVERY_SCORECARD_SQL,
    "category_sales": CATEGORY_SALES_SQL,
    "state_monthly_sales": STATE_MONTHLY_SALES_SQL,
    "payment_type_mix": PAYMENT_TYPE_MIX_SQL,
    "review_score_by_delay": REVIEW_SCORE_BY_DELAY_SQL,
    "repeat_buyer_share": REPEAT_BUYER_SHARE_SQL,
}
