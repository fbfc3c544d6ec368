"""Ready-to-run jobs: each takes a Spark session and the folder holding the
warehouse's landed tables, and returns the job's result as a DataFrame.

Parameters that a job needs but is not given default as follows:

* target snapshot ``T`` -- the newest snapshot (that of the newest manifest
  row), the default of the raw and typed layers;
* star-layer snapshot -- that of the latest successful typed-layer run;
* a single raw snapshot ``S`` -- the newest snapshot (for checks), or the
  newest one holding the table being read (for reads);
* two snapshots to compare -- the two newest holding raw orders;
* a run to resume -- the latest-started run of the layer that still has
  tables to load.

Jobs that publish write into a fresh folder under the session's shared
checkpoint folder and leave the landed inputs untouched.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import fingerprint
from strata.plans import audit, backfill, changes, distincts, publish, quality, quarantine, redelivery, reports, snapshots, star
from strata.plans.model import RAW_COLUMNS, RAW_TABLES, file_prefix
from strata.plans.star import StarLayer
from strata.plans.typed import TypedLayer, typed_columns
from strata.plans.warehouse import EVENTS_SCHEMA, Warehouse
from strata.session import fresh_dir
from strata.streaming import stalls


def warehouse(spark: SparkSession, sf_dir: str, writable: bool = False) -> Warehouse:
    return Warehouse(spark, sf_dir, fresh_dir(spark, "warehouse") if writable else None)


def _typed(spark: SparkSession, sf_dir: str, keep_raw: bool = False) -> TypedLayer:
    wh = warehouse(spark, sf_dir)
    return TypedLayer(wh, wh.newest_snapshot(), keep_raw)


def _star(spark: SparkSession, sf_dir: str) -> StarLayer:
    return StarLayer(_typed(spark, sf_dir))


def snapshots_holding(wh: Warehouse, table: str) -> list[str]:
    """Snapshots with manifest rows for ``table``'s files, oldest first."""
    files = wh.manifest().where(F.col("filename").startswith(file_prefix(table)))
    return [sid for sid, _ in snapshots.snapshot_order(files)]


# --------------------------------------------------------------------------- typed tables


def _typed_job(name: str):
    def job(spark: SparkSession, sf_dir: str) -> DataFrame:
        return _typed(spark, sf_dir)[name].select(*typed_columns(name))

    job.__name__ = f"silver_{name}"
    job.__doc__ = f"Typed {name.replace('_', ' ')} for the newest snapshot."
    return job


silver_orders = _typed_job("orders")
silver_order_items = _typed_job("order_items")
silver_customers = _typed_job("customers")
silver_products = _typed_job("products")
silver_sellers = _typed_job("sellers")
silver_order_reviews = _typed_job("order_reviews")
silver_order_payments = _typed_job("order_payments")
silver_geolocation = _typed_job("geolocation")


# --------------------------------------------------------------------------- star tables


def dim_dates(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _star(spark, sf_dir)["dim_dates"]


def dim_customers(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _star(spark, sf_dir)["dim_customers"]


def dim_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _star(spark, sf_dir)["dim_products"]


def dim_sellers(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _star(spark, sf_dir)["dim_sellers"]


def fact_order_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _star(spark, sf_dir)["fact_order_items"]


def order_payment_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    return star.order_payment_summary(_typed(spark, sf_dir)["order_payments"])


def order_latest_review(spark: SparkSession, sf_dir: str) -> DataFrame:
    return star.order_latest_review(_typed(spark, sf_dir)["order_reviews"])


def person_activity(spark: SparkSession, sf_dir: str) -> DataFrame:
    t = _typed(spark, sf_dir)
    return star.person_activity(t["orders"], t["customers"])


def dim_dates_append(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Calendar kept across all snapshots holding orders, appended snapshot by
    snapshot in recorded order into a fresh stored calendar."""
    wh = warehouse(spark, sf_dir, writable=True)
    path = wh.store.path("dim_dates")
    from strata.sources.writes import insert_if_absent

    for sid in snapshots_holding(wh, "orders"):
        typed = TypedLayer(wh, sid)
        cal = star.dim_dates(typed["orders"])
        stored = wh.store.read("dim_dates") if wh.store.exists("dim_dates") else None
        insert_if_absent(cal, stored, ["date_key"]).write.mode("append").parquet(path)
    return spark.read.parquet(path)


# --------------------------------------------------------------------------- reports


def monthly_order_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    return reports.monthly_order_summary(_star(spark, sf_dir)["fact_order_items"])


def seller_delivery_scorecard(spark: SparkSession, sf_dir: str) -> DataFrame:
    return reports.seller_delivery_scorecard(_star(spark, sf_dir)["fact_order_items"])


def category_sales(spark: SparkSession, sf_dir: str) -> DataFrame:
    s = _star(spark, sf_dir)
    return reports.category_sales(s["fact_order_items"], s["dim_products"])


def state_monthly_sales(spark: SparkSession, sf_dir: str) -> DataFrame:
    s = _star(spark, sf_dir)
    return reports.state_monthly_sales(s["fact_order_items"], s["dim_customers"])


def payment_type_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    return reports.payment_type_mix(_star(spark, sf_dir)["fact_order_items"])


def review_score_by_delay(spark: SparkSession, sf_dir: str) -> DataFrame:
    return reports.review_score_by_delay(_star(spark, sf_dir)["fact_order_items"])


def repeat_buyer_share(spark: SparkSession, sf_dir: str) -> DataFrame:
    return reports.repeat_buyer_share(_star(spark, sf_dir)["dim_customers"])


def delivery_days_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    s = _star(spark, sf_dir)
    return reports.delivery_days_quantiles(s["fact_order_items"], s["dim_customers"])


def delivery_lanes(spark: SparkSession, sf_dir: str) -> DataFrame:
    t = _typed(spark, sf_dir)
    return reports.delivery_lanes(t["order_items"], t["orders"], t["customers"], t["sellers"], t["geolocation"])


# --------------------------------------------------------------------------- snapshots


def effective_snapshots(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Effective snapshot per raw table as of the newest snapshot; raises when
    a raw table has no manifest row by then."""
    wh = warehouse(spark, sf_dir)
    target = wh.newest_snapshot()
    snapshots.resolve_effective(wh.manifest(), target)
    return snapshots.effective_snapshots(wh.manifest(), target)


def newest_snapshot(spark: SparkSession, sf_dir: str) -> DataFrame:
    return snapshots.newest_snapshot(warehouse(spark, sf_dir).manifest())


def latest_good_snapshot(spark: SparkSession, sf_dir: str) -> DataFrame:
    return snapshots.latest_good_snapshot(warehouse(spark, sf_dir).events())


def snapshot_fingerprint(spark: SparkSession, sf_dir: str) -> DataFrame:
    from strata.sources.landing import snapshot_fingerprint as fingerprint

    m = warehouse(spark, sf_dir).manifest().select("snapshot_id", "filename", "file_hash")
    return fingerprint(m, "snapshot_id")


def raw_snapshot_read(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Raw orders of the newest snapshot that holds them."""
    from strata.sources.tables import snapshot_scan

    wh = warehouse(spark, sf_dir)
    return snapshot_scan(wh.raw("orders"), snapshots_holding(wh, "orders")[-1])


def snapshot_order_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Order changes between the two newest snapshots holding raw orders."""
    wh = warehouse(spark, sf_dir)
    held = snapshots_holding(wh, "orders")
    a, b = (held[-2], held[-1]) if len(held) > 1 else (held[-1], held[-1])
    return changes.snapshot_order_changes(wh.raw("orders"), a, b)


def late_arriving_orders(spark: SparkSession, sf_dir: str) -> DataFrame:
    wh = warehouse(spark, sf_dir)
    return changes.late_arriving_orders(wh.raw("orders"), snapshots.snapshot_order(wh.manifest()))


def geolocation_prefix_conflicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return changes.geolocation_prefix_conflicts(warehouse(spark, sf_dir).raw("geolocation"))


def product_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    wh = warehouse(spark, sf_dir)
    return changes.product_history(wh.raw("products"), wh.manifest())


# --------------------------------------------------------------------------- audit


def load_ledger_state(spark: SparkSession, sf_dir: str) -> DataFrame:
    return audit.load_ledger_state(warehouse(spark, sf_dir).events())


def quality_history_latest(spark: SparkSession, sf_dir: str) -> DataFrame:
    return audit.quality_history_latest(warehouse(spark, sf_dir).checks())


def lineage_edges(spark: SparkSession, sf_dir: str) -> DataFrame:
    wh = warehouse(spark, sf_dir)
    return audit.lineage_edges(wh.events(), wh.manifest())


def pending_tables(spark: SparkSession, sf_dir: str) -> DataFrame:
    return audit.pending_tables(warehouse(spark, sf_dir).events())


def run_outcome(spark: SparkSession, sf_dir: str) -> DataFrame:
    wh = warehouse(spark, sf_dir)
    return audit.run_outcome(wh.events(), wh.checks())


def typed_layer_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    return audit.typed_layer_history(warehouse(spark, sf_dir).events())


def fact_freshness(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Freshness of the star tables by the ledger of the refresh runs."""
    return audit.fact_freshness(warehouse(spark, sf_dir).store.read("refresh_events", EVENTS_SCHEMA, given=True))


# --------------------------------------------------------------------------- quality


def contract_violations(spark: SparkSession, sf_dir: str) -> DataFrame:
    return quality.contract_violations(_typed(spark, sf_dir))


def warehouse_contract_violations(spark: SparkSession, sf_dir: str) -> DataFrame:
    t = _typed(spark, sf_dir, keep_raw=True)
    return quality.warehouse_contract_violations(t, StarLayer(t), t.wh.events())


def cast_loss_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    return quality.cast_loss_report(_typed(spark, sf_dir, keep_raw=True))


def retention_ratios(spark: SparkSession, sf_dir: str) -> DataFrame:
    t = _typed(spark, sf_dir)
    return quality.retention_ratios(t.wh, t, StarLayer(t)).drop("_min")


def referential_orphans(spark: SparkSession, sf_dir: str) -> DataFrame:
    return quality.referential_orphans(_typed(spark, sf_dir))


def range_violations(spark: SparkSession, sf_dir: str) -> DataFrame:
    t = _typed(spark, sf_dir)
    return quality.range_violations(t, StarLayer(t))


def timestamp_order_violations(spark: SparkSession, sf_dir: str) -> DataFrame:
    return quality.timestamp_order_violations(_typed(spark, sf_dir)["orders"])


def transform_null_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    t = _typed(spark, sf_dir)
    return quality.transform_null_check(t, StarLayer(t))


def manifest_row_count_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    wh = warehouse(spark, sf_dir)
    return quality.manifest_row_count_check(wh, wh.newest_snapshot())


def raw_layer_checks(spark: SparkSession, sf_dir: str) -> DataFrame:
    wh = warehouse(spark, sf_dir)
    return quality.raw_layer_checks(wh, wh.newest_snapshot())


def typed_layer_checks(spark: SparkSession, sf_dir: str) -> DataFrame:
    t = _typed(spark, sf_dir, keep_raw=True)
    return quality.typed_layer_checks(t.wh, t)


def star_layer_checks(spark: SparkSession, sf_dir: str) -> DataFrame:
    t = _typed(spark, sf_dir)
    return quality.star_layer_checks(t, StarLayer(t))


def table_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    return quality.raw_table_profile(warehouse(spark, sf_dir))


# Relative standard deviation of the distinct-count sketch: 1.5% (2^13
# registers, about 1.2% in practice) keeps the estimate within 5% of the
# exact count with a wide margin.
APPROX_RSD = 0.015


def approx_table_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    return quality.raw_table_profile(warehouse(spark, sf_dir), approx_rsd=APPROX_RSD)


# --------------------------------------------------------------------------- publishing


def typed_layer_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish the typed layer of the newest snapshot into a fresh warehouse."""
    return publish.typed_layer_load(warehouse(spark, sf_dir, writable=True))


def typed_layer_resume(spark: SparkSession, sf_dir: str) -> DataFrame:
    wh = warehouse(spark, sf_dir, writable=True)
    return publish.typed_layer_resume(wh, publish.default_resume_run(wh, "silver"))


def star_layer_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    return publish.star_layer_load(warehouse(spark, sf_dir, writable=True))


def star_layer_resume(spark: SparkSession, sf_dir: str) -> DataFrame:
    wh = warehouse(spark, sf_dir, writable=True)
    return publish.star_layer_resume(wh, publish.default_resume_run(wh, "gold"))


def typed_layer_quarantine(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish the newest snapshot's typed tables without their dirty rows."""
    return quarantine.typed_layer_quarantine(warehouse(spark, sf_dir, writable=True))


def warehouse_backfill(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Typed and star tables of every snapshot, published in order."""
    return backfill.warehouse_backfill(warehouse(spark, sf_dir, writable=True))


def landing_redelivery(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What became of each delivery of a landed file, starting from an empty warehouse."""
    wh = Warehouse(spark, [], fresh_dir(spark, "warehouse"))
    return redelivery.land_deliveries(wh, spark.read.parquet(f"{sf_dir}/landed_files.parquet"))


def stalled_run_alerts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every time that an unfinished run fell silent for over six hours."""
    wh, work = warehouse(spark, sf_dir), fresh_dir(spark, "stalls")
    events = f"{sf_dir}/load_events.parquet*"  # as a pattern it may name a single file too
    return stalls.watch_stalled_runs(wh.spark, events, f"{work}/alerts", f"{work}/checkpoint")


def distinct_over_snapshots(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimated distinct values of every raw column over every range of snapshots."""
    wh = warehouse(spark, sf_dir, writable=True)
    return distincts.distinct_over_snapshots(distincts.summarise_new_snapshots(wh), wh.manifest())


def items_with_product_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every sold item with its product's attributes as of the purchase."""
    wh, typed = warehouse(spark, sf_dir), _typed(spark, sf_dir)
    history = changes.product_history(wh.raw("products"), wh.manifest())
    return changes.items_with_product_history(typed["order_items"], typed["orders"], history)


def table_fingerprint(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint of every raw table's rows in each snapshot."""
    wh = warehouse(spark, sf_dir)
    found = [
        fingerprint.table_fingerprint(wh.raw(t), RAW_COLUMNS[t], "_snapshot_id").select(
            F.lit(t).alias("table_name"), F.col("_snapshot_id").alias("snapshot_id"), "rows", "fingerprint"
        )
        for t in RAW_TABLES
    ]
    return reduce(DataFrame.unionByName, found)
