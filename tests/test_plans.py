"""The warehouse model on small built rows: snapshots, per-order picks,
change data, ledger folds and name folding."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from strata.plans import audit, changes, snapshots, star
from strata.plans.warehouse import EVENTS_SCHEMA, MANIFEST_SCHEMA

T0 = dt.datetime(2024, 1, 1)


def _manifest(spark, rows):
    return spark.createDataFrame(
        [(s, f, h, 1, 1, None, T0 + dt.timedelta(days=d)) for s, f, h, d in rows], MANIFEST_SCHEMA
    )


def test_effective_snapshot_uses_times_not_ids(spark):
    # Made-up snapshots: 'ff..' is full and recorded first, '00..' is a later
    # partial one; text order of the ids would pick the wrong one.
    m = _manifest(
        spark,
        [
            ("ff00000000000000", "orders_dataset_00_000.csv", "h1", 0),
            ("ff00000000000000", "sellers_dataset_00_000.csv", "h2", 0),
            ("0000000000000000", "orders_dataset_00_000.csv", "h3", 5),
        ],
    )
    got = {r.table_name: r.effective_snapshot_id for r in snapshots.effective_snapshots(m, "ff00000000000000").collect()}
    assert got == {"orders": "ff00000000000000", "sellers": "ff00000000000000"}
    got = {r.table_name: r.effective_snapshot_id for r in snapshots.effective_snapshots(m, "0000000000000000").collect()}
    assert got == {"orders": "0000000000000000", "sellers": "ff00000000000000"}
    assert snapshots.newest_snapshot(m).collect()[0].snapshot_id == "0000000000000000"


def test_dominant_payment_is_largest_single_payment(spark):
    # Made-up payments: two vouchers of 30 in 4 installments beat by a card of 50.
    pays = spark.createDataFrame(
        [("o1", 1, "voucher", 4, Decimal("30")), ("o1", 2, "voucher", 4, Decimal("30")), ("o1", 3, "credit_card", 1, Decimal("50")),
         ("o2", 1, "boleto", None, None), ("o2", 2, "voucher", 2, Decimal("99"))],
        "order_id string, payment_sequential int, payment_type string, payment_installments int, payment_value decimal(12,2)",
    )
    got = {r.order_id: (r.payment_type, r.payment_installments) for r in star.order_payment_summary(pays).collect()}
    assert got == {"o1": ("credit_card", 4), "o2": ("boleto", 2)}


def test_latest_review_prefers_null_answer_then_lowest_id(spark):
    revs = spark.createDataFrame(
        [("r2", "o1", 3, T0), ("r1", "o1", 5, T0), ("r3", "o2", 1, T0), ("r4", "o2", 2, None)],
        "review_id string, order_id string, review_score smallint, review_answer_ts timestamp",
    )
    got = {r.order_id: (r.review_id, r.review_score) for r in star.order_latest_review(revs).collect()}
    assert got == {"o1": ("r1", 5), "o2": ("r4", 2)}


def test_dim_customers_takes_latest_address(spark):
    orders = spark.createDataFrame(
        [("o1", "c1", T0), ("o2", "c2", T0 + dt.timedelta(days=3))], "order_id string, customer_id string, order_purchase_ts timestamp"
    )
    people = spark.createDataFrame(
        [("c1", "p1", "recife", "PE"), ("c2", "p1", "natal", "RN")],
        "customer_id string, customer_unique_id string, customer_city string, customer_state string",
    )
    row = star.dim_customers(orders, people).collect()[0]
    assert tuple(row) == ("p1", "natal", "RN", dt.date(2024, 1, 1), dt.date(2024, 1, 4), 2)


def _orders(spark, rows):
    cols = ["order_id", "customer_id", "order_status", "order_purchase_timestamp", "order_approved_at",
            "order_delivered_carrier_date", "order_delivered_customer_date", "order_estimated_delivery_date", "_snapshot_id"]
    full = [(o, "c", st, ts, None, None, None, None, s) for o, st, ts, s in rows]
    return spark.createDataFrame(full, ", ".join(f"{c} string" for c in cols))


def test_snapshot_order_changes(spark):
    raw = _orders(
        spark,
        [("o1", "shipped", "2023-01-01", "A"), ("o1", "delivered", "2023-01-01", "B"),
         ("o2", "shipped", "2023-01-01", "A"), ("o3", "created", "2023-01-01", "B"),
         ("o4", "x", "2023-01-01", "A"), ("o4", "x", "2023-01-01", "B"), (None, "x", "2023-01-01", "B")],
    )
    got = sorted(tuple(r) for r in changes.snapshot_order_changes(raw, "A", "B").collect())
    assert got == [("o1", "changed", "shipped", "delivered"), ("o2", "removed", "shipped", None), ("o3", "added", None, "created")]


def test_late_arriving_orders_against_brute_force(spark):
    snaps = [("A", dt.datetime(2023, 4, 1)), ("B", dt.datetime(2023, 10, 1)), ("C", dt.datetime(2024, 1, 1))]
    raw = _orders(
        spark,
        [("o1", "s", "2023-03-01 00:00:00", "B"), ("o1", "s", "2023-03-01 00:00:00", "C"),
         ("o2", "s", "2023-05-01 00:00:00", "C"), ("o3", "s", "2023-01-01 00:00:00", "A"),
         ("o4", "s", "2023-11-01 00:00:00", "C"), ("o5", "s", "bad", "C")],
    )
    got = sorted(tuple(r) for r in changes.late_arriving_orders(raw, snaps).collect())
    assert got == [("o1", "B", dt.datetime(2023, 3, 1), 1), ("o2", "C", dt.datetime(2023, 5, 1), 1)]


def test_geolocation_conflicts_fold_case_blanks_and_accents(spark):
    geo = spark.createDataFrame(
        [("01046", "são paulo", "SP"), ("01046", "SAO PAULO ", "sp"), ("02000", "santos", "SP"), ("02000", "santo", "SP"), (None, "a", "b"), (None, "c", "d")],
        "geolocation_zip_code_prefix string, geolocation_city string, geolocation_state string",
    )
    got = sorted(tuple(r) for r in changes.geolocation_prefix_conflicts(geo).collect())
    assert got == [("02000", 2, 2, 1)]


def test_ledger_state_folds_copies_and_picks_newest(spark):
    rid = "run-1"
    ev = spark.createDataFrame(
        [(1, rid, "silver", "S", None, "started", None, None, T0),
         (2, rid, "silver", "S", "orders", "pending", None, None, T0),
         (3, rid, "silver", "S", "orders", "loaded", 10, None, T0),
         (3, rid, "silver", "S", "orders", "loaded", 10, None, T0),
         (4, rid, "silver", "S", None, "success", None, None, T0 + dt.timedelta(seconds=1))],
        EVENTS_SCHEMA,
    )
    state = {r.target: (r.status, r.rows_inserted) for r in audit.load_ledger_state(ev).collect()}
    assert state == {None: ("success", None), "orders": ("loaded", 10)}
    pending = {r.table_name for r in audit.pending_tables(ev).collect()}
    assert "orders" not in pending and len(pending) == 7
