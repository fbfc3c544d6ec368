"""Dirty rows are set aside with their rules; all others are published."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest

from strata.plans import quality
from strata.plans.backfill import warehouse_backfill
from strata.plans.model import RAW_COLUMNS, RAW_TABLES, raw_schema
from strata.plans.quarantine import typed_layer_quarantine
from strata.plans.reports import delivery_lanes
from strata.plans.star import StarLayer
from strata.plans.typed import TypedLayer
from strata.plans.warehouse import MANIFEST_SCHEMA, Warehouse

SNAPSHOT, NOW = "00000000000000aa", dt.datetime(2024, 1, 1)
DAY = "2024-01-01 10:00:00"

# Made-up landing with known faults.
ROWS = {
    "orders": [("o1", "c1", "delivered", DAY, DAY, DAY, "2024-01-04 01:00:00", DAY), ("o2", "c2", "created", DAY, None, None, None, None)],
    "order_items": [
        ("o1", "1", "p1", "s1", DAY, "10.00", "1.50"),
        ("o1", "1", "p1", "s1", DAY, "10.00", "1.50"),
        ("o1", "1", "p1", "s1", DAY, "10.00", "1.50"),
        ("o1", "2", "p1", "s1", DAY, "10.00", "2.00"),
        ("o2", "1", "p1", "s2", DAY, "10.00", "3.00"),
        ("o2", "1", "p1", "s2", DAY, "11.00", None),
        ("o2", "3", "p1", "s2", DAY, "9999999999.995", "n/a"),
        ("o2", "4", "p1", "s2", DAY, "9999999999.99", "4"),
        (None, "5", "p1", "s2", DAY, "1", "1"),
    ],
    "customers": [("c1", "u1", "100", "x", "sp"), ("c2", "u2", "200", "x", "rj"), ("c3", "u3", "1", "x", "sp"), ("c3", "u3", "1", "y", "sp")],
    "sellers": [("s1", "100", "x", "SP"), ("s2", "999", "x", "Rio")],
    "geolocation": [("100", "-23.5", "-46.6", "x", "SP"), ("200", "-22.9", "-43.2", "x", "RJ")],
}


@pytest.fixture(scope="module")
def landed(spark, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("landed"))
    for t in RAW_TABLES:
        rows = [(*r, SNAPSHOT, "run", NOW, "file") for r in ROWS.get(t, [])]
        assert all(len(r) == len(RAW_COLUMNS[t]) + 4 for r in rows)
        spark.createDataFrame(rows, raw_schema(t)).coalesce(1).write.parquet(f"{folder}/raw_{t}.parquet")
    files = [(SNAPSHOT, f"{t}_dataset_0.csv", "h", 1, len(ROWS.get(t, [])), None, NOW) for t in RAW_TABLES]
    spark.createDataFrame(files, MANIFEST_SCHEMA).write.parquet(f"{folder}/file_manifest.parquet")
    return folder


def test_every_row_is_published_or_set_aside(spark, landed, tmp_path):
    wh = Warehouse(spark, landed, str(tmp_path))
    found = {tuple(r)[:4]: r.rows for r in typed_layer_quarantine(wh).collect()}
    assert found == {
        ("order_items", "duplicate", "o1", "1"): 2,
        ("order_items", "not_null_freight_value", "o2", "1"): 1,
        ("order_items", "not_null_freight_value", "o2", "3"): 1,
        ("order_items", "not_null_price", "o2", "3"): 1,
        ("order_items", "not_null_order_id", None, "5"): 1,
        ("customers", "key_conflict", "c3", None): 2,
        ("sellers", "width_seller_state", "s2", None): 1,
    }
    items = wh.store.read("silver/order_items")
    assert Counter((r.order_id, r.order_item_id) for r in items.collect()) == {("o1", 1): 1, ("o1", 2): 1, ("o2", 1): 1, ("o2", 4): 1}
    aside = wh.store.read("quarantine/order_items").where("order_item_id = 3").collect()
    assert [sorted(r._rules) for r in aside] == [["not_null_freight_value", "not_null_price"]]
    again = {tuple(r)[:4]: r.rows for r in typed_layer_quarantine(wh).collect()}
    assert again == found and wh.store.read("silver/order_items").count() == 4


def test_backfill_builds_star_tables_from_published_rows(spark, landed, tmp_path):
    wh = Warehouse(spark, landed, str(tmp_path))
    # An earlier snapshot, as of which only orders were ever loaded.
    early = [("00000000000000bb", "orders_dataset_0.csv", "h", 1, 2, None, NOW - dt.timedelta(days=9))]
    spark.createDataFrame(early, MANIFEST_SCHEMA).write.parquet(wh.store.path("file_manifest"))
    want = {
        "orders": 2, "order_items": 4, "customers": 2, "products": 0, "sellers": 1, "order_reviews": 0, "order_payments": 0, "geolocation": 2,
        "dim_dates": 1, "dim_customers": 2, "dim_products": 0, "dim_sellers": 1, "fact_order_items": 4,
    }
    for new_dates in (1, 0):
        found = {r.table_name: r for r in warehouse_backfill(wh).collect()}
        assert {t: r.rows_inserted for t, r in found.items()} == {**want, "dim_dates": new_dates}
        assert {r.snapshot_id for r in found.values()} == {SNAPSHOT}
        assert all(r.status == ("loaded" if want[t] else "dq_rejected") for t, r in found.items())
    fact = wh.store.read("gold/fact_order_items").collect()
    assert Counter((r.order_id, r.order_item_id) for r in fact) == {("o1", 1): 1, ("o1", 2): 1, ("o2", 1): 1, ("o2", 4): 1}
    missing = wh.events().where("snapshot_id = '00000000000000bb' AND status = 'failed'").collect()
    assert len(missing) == 2 and "customers" in missing[0].message


def test_star_amount_and_ledger_rules_are_counted(spark, landed, tmp_path):
    wh = Warehouse(spark, landed, str(tmp_path))
    typed = TypedLayer(wh, SNAPSHOT, keep_raw=True)
    cases = [("bronze", "f", "dq_rejected"), ("gold", "t", "dq_rejected"), ("silver", None, "loaded"), ("Gold", None, "success"), ("silver", "t", "loaded")]
    events = [(i, "r", layer, SNAPSHOT, target, status, None, None, NOW) for i, (layer, target, status) in enumerate(cases)]
    ledger = spark.createDataFrame([*events, events[0]], wh.events().schema)
    found = {(r.table_name, r.rule): r.violations for r in quality.warehouse_contract_violations(typed, StarLayer(typed), ledger).collect()}
    assert {k: n for k, n in found.items() if n} == {
        ("dim_sellers", "width_seller_state"): 1,
        ("fact_order_items", "key_unique"): 3,
        ("fact_order_items", "not_null_price"): 1,
        ("fact_order_items", "not_null_freight_value"): 2,
        ("fact_order_items", "not_null_total_value"): 3,  # one sum has too many digits
        ("order_items", "precision_price"): 1,
        ("load_events", "allowed_layer"): 1,
        ("load_events", "allowed_status"): 2,
    }
    assert len(found) == 29


def test_lanes_measure_distance_only_between_known_places(spark, landed):
    t = TypedLayer(Warehouse(spark, landed), SNAPSHOT)
    lanes = delivery_lanes(t["order_items"], t["orders"], t["customers"], t["sellers"], t["geolocation"]).collect()
    found = {(r.seller_state, r.customer_state): (r["items"], float(r.freight), r.located, r.mean_km, r.mean_days) for r in lanes}
    assert found == {("SP", "SP"): (4, 6.5, 4, 0.0, 3.0), ("RIO", "RJ"): (4, 7.0, 0, None, None)}
    swapped = t["sellers"].replace({"999": "200"}, subset=["seller_zip_code_prefix"]).replace({"s2": "s1", "s1": "s2"}, subset=["seller_id"])
    far = delivery_lanes(t["order_items"], t["orders"], t["customers"], swapped, t["geolocation"]).collect()
    assert len({r.mean_km for r in far}) == 1 and abs(far[0].mean_km - 355) < 5


def test_star_tables_are_built_once_for_all_checks(spark, landed, tmp_path, monkeypatch):
    seen = {}
    cross_checks = quality.star_cross_checks

    def watched(typed, star):
        seen.update({name: star[name].inputFiles() for name in ("dim_customers", "dim_sellers", "fact_order_items")})
        return cross_checks(typed, star)

    monkeypatch.setattr(quality, "star_cross_checks", watched)
    wh = Warehouse(spark, landed, str(tmp_path))
    warehouse_backfill(wh)
    for name, files in seen.items():
        assert files and all(f"/gold/{name}/" in file for file in files)
