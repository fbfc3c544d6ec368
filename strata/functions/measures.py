"""Derived measures of the order fact and the product dimension."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from strata.functions.casts import MONEY_TYPE


def product_volume(length: Column, height: Column, width: Column) -> Column:
    """Length x height x width as an integer; NULL when any factor is NULL
    or the product overflows 32 bits."""
    return F.try_multiply(F.try_multiply(length, height), width).try_cast("int")


def item_total_value(price: Column, freight: Column) -> Column:
    """Price plus freight at money precision; NULL if it does not fit."""
    return (price + freight).try_cast(MONEY_TYPE)


def delivery_metrics(
    purchase_date: Column, delivered_at: Column, estimated_at: Column
) -> list[Column]:
    """Days to deliver and days against the estimate subtract *dates*;
    on-time compares the *times*.  Any NULL input gives NULL."""
    delivered_date = F.to_date(delivered_at)
    return [
        F.datediff(delivered_date, purchase_date).alias("days_to_deliver"),
        F.datediff(delivered_date, F.to_date(estimated_at)).alias("days_delivery_vs_estimate"),
        (delivered_at <= estimated_at).alias("delivered_on_time"),
    ]
