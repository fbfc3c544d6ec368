"""Change data across raw snapshots.

Both snapshots are read in one scan and folded per order in one aggregate,
so comparing two versions costs one shuffle and no join.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.casts import safe_cast_timestamp
from strata.plans.model import RAW_COLUMNS
from strata.plans.snapshots import snapshot_cutoffs


def snapshot_order_changes(raw_orders: DataFrame, a: str, b: str) -> DataFrame:
    """Orders added, removed or changed between snapshots ``a`` and ``b``.

    Each side is the order's greatest row in that snapshot (columns compared
    in order); NULL order ids are ignored."""
    cols = RAW_COLUMNS["orders"]
    both = raw_orders.where(F.col("_snapshot_id").isin(a, b) & F.col("order_id").isNotNull())
    row = F.struct(*[F.col(c) for c in cols])
    per_order = both.groupBy("order_id").agg(
        F.max(F.when(F.col("_snapshot_id") == a, row)).alias("_a"),
        F.max(F.when(F.col("_snapshot_id") == b, row)).alias("_b"),
    )
    change = (
        F.when(F.col("_a").isNull(), "added").when(F.col("_b").isNull(), "removed").otherwise("changed")
    )
    return per_order.where(~F.col("_a").eqNullSafe(F.col("_b"))).select(
        "order_id",
        change.alias("change"),
        F.col("_a.order_status").alias("status_a"),
        F.col("_b.order_status").alias("status_b"),
    )


def late_arriving_orders(raw_orders: DataFrame, snapshots: list[tuple[str, object]]) -> DataFrame:
    """Orders first seen in a later snapshot although purchased before the
    cut-off of an earlier one.

    ``snapshots`` is the ordered ``(id, cutoff)`` list of dataset versions; it
    is small (one entry per version) and is inlined into the plan as
    literals, so each order is judged in a projection after one aggregate."""
    rank = F.lit(None).cast("int")
    for i, (sid, _) in enumerate(snapshots):
        rank = F.when(F.col("_snapshot_id") == F.lit(sid), F.lit(i)).otherwise(rank)
    ts = safe_cast_timestamp(F.col("order_purchase_timestamp"))
    firsts = (
        raw_orders.where(F.col("order_id").isNotNull())
        .select("order_id", rank.alias("_rank"), "_snapshot_id", ts.alias("_ts"))
        .where(F.col("_rank").isNotNull())
        .groupBy("order_id")
        .agg(F.min(F.struct("_rank", F.col("_ts").isNull().alias("_null"), "_ts", "_snapshot_id")).alias("_f"))
    )
    cutoffs = F.array(*[F.lit(c).cast("timestamp") for _, c in snapshots])
    missed = F.size(
        F.filter(cutoffs, lambda c, i: (i < F.col("_f._rank")) & (F.col("_f._ts") < c))
    )
    return (
        firsts.select(
            "order_id",
            F.col("_f._snapshot_id").alias("first_snapshot_id"),
            F.col("_f._ts").alias("order_purchase_ts"),
            missed.cast("int").alias("missed_snapshots"),
        ).where(F.col("missed_snapshots") > 0)
    )


def fold_text(c: F.Column) -> F.Column:
    """Lower-case and strip accents (canonical decomposition without
    combining marks): an Arrow-batched pandas UDF, applied to distinct
    spellings only.  The function is built here so that it is shipped to the
    executors by value and needs nothing but the standard library there."""

    def fold_series(values: pd.Series) -> pd.Series:
        import unicodedata

        def fold(s: str) -> str:
            decomposed = unicodedata.normalize("NFD", s.lower())
            return "".join(ch for ch in decomposed if not unicodedata.combining(ch))

        return values.map(fold, na_action="ignore")

    return F.pandas_udf(fold_series, "string")(c)


def geolocation_prefix_conflicts(raw_geo: DataFrame) -> DataFrame:
    """Zip prefixes whose rows disagree on city or state once trimmed, case
    folded and stripped of accents.

    Rows are first counted per distinct (prefix, city, state) spelling -- a
    map-side-combined aggregate, so a prefix with a tenth of all rows becomes
    a handful of spellings -- and only those spellings are normalised."""
    spellings = (
        raw_geo.where(F.col("geolocation_zip_code_prefix").isNotNull())
        .groupBy("geolocation_zip_code_prefix", "geolocation_city", "geolocation_state")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    folded = spellings.select(
        "geolocation_zip_code_prefix",
        "_n",
        fold_text(F.trim("geolocation_city")).alias("_city"),
        fold_text(F.trim("geolocation_state")).alias("_state"),
    )
    per_prefix = folded.groupBy("geolocation_zip_code_prefix").agg(
        F.sum("_n").alias("rows"),
        F.count_distinct("_city").alias("cities"),
        F.count_distinct("_state").alias("states"),
    )
    return per_prefix.where((F.col("cities") > 1) | (F.col("states") > 1))


def product_history(raw_products: DataFrame, manifest: DataFrame) -> DataFrame:
    """Validity periods of every product's attributes across snapshots.

    Snapshots that hold products follow each other by recorded time.  A period
    is a run of neighbouring snapshots in which the product has equal
    attributes, as stored text; it ends when the next snapshot was recorded
    (NULL: still valid).  Of several rows of a product in one snapshot the
    greatest counts.  Products without an id are left out."""
    by_time = Window.orderBy("cutoff", "_snapshot_id")
    held = raw_products.select("_snapshot_id").distinct()
    timeline = (
        snapshot_cutoffs(manifest)
        .where(F.col("cutoff").isNotNull())
        .withColumnRenamed("snapshot_id", "_snapshot_id")
        .join(held, "_snapshot_id")
        .select("_snapshot_id", "cutoff", F.row_number().over(by_time).alias("turn"), F.lead("cutoff").over(by_time).alias("next_cutoff"))
    )
    attributes = [c for c in RAW_COLUMNS["products"] if c != "product_id"]
    versions = (
        raw_products.where(F.col("product_id").isNotNull())
        .groupBy("product_id", "_snapshot_id")
        .agg(F.max(F.struct(*attributes)).alias("row"))
        .join(timeline, "_snapshot_id")
    )
    past = Window.partitionBy("product_id").orderBy("turn")
    goes_on = (F.lag("turn").over(past) == F.col("turn") - 1) & F.lag("row").over(past).eqNullSafe(F.col("row"))
    return (
        versions.withColumn("starts", F.when(F.coalesce(goes_on, F.lit(False)), 0).otherwise(1))
        .withColumn("period", F.sum("starts").over(past))
        .groupBy("product_id", "period", "row")
        .agg(F.min(F.struct("turn", "cutoff")).alias("first"), F.max(F.struct("turn", "next_cutoff")).alias("last"))
        .select("product_id", "row.*", F.col("first.cutoff").alias("valid_from"), F.col("last.next_cutoff").alias("valid_to"))
    )


def items_with_product_history(items: DataFrame, orders: DataFrame, history: DataFrame) -> DataFrame:
    """Sold items with the product attributes that were valid at purchase.

    ``history`` holds validity periods as :func:`product_history` gives them.  A
    product has at most one period a snapshot, so its periods travel as one
    short array: each item meets one row, not every period.  A purchase before
    the first period takes that one and is marked ``assumed``; one without a
    time, in a gap or after the last period has no attributes."""
    attributes = [c for c in history.columns if c not in ("product_id", "valid_from", "valid_to")]
    periods = history.groupBy("product_id").agg(F.sort_array(F.collect_list(F.struct("valid_from", "valid_to", *attributes))).alias("periods"))
    sold = items.select("order_id", "order_item_id", "product_id", "price").join(orders.select("order_id", "order_purchase_ts"), "order_id")
    at, first = F.col("order_purchase_ts"), F.get("periods", F.lit(0))
    holding = F.filter("periods", lambda p: (p["valid_from"] <= at) & (p["valid_to"].isNull() | (at < p["valid_to"])))
    assumed = F.coalesce(at < first["valid_from"], F.lit(False))
    found = sold.join(periods, "product_id", "left").withColumns({"assumed": assumed, "period": F.when(assumed, first).otherwise(F.get(holding, F.lit(0)))})
    return found.select(
        "order_id", "order_item_id", "product_id", "order_purchase_ts", "price",
        *[F.col(f"period.{c}").alias(c) for c in attributes], F.col("period.valid_from").alias("valid_from"), "assumed",
    )
