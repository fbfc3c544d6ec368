"""Load history, freshness and product periods on small built ledgers."""

from __future__ import annotations

import datetime as dt

from strata.plans.audit import fact_freshness, typed_layer_history
from strata.plans.changes import product_history
from strata.plans.model import raw_schema
from strata.plans.warehouse import EVENTS_SCHEMA, MANIFEST_SCHEMA


def at(hour: int) -> dt.datetime:
    return dt.datetime(2024, 1, 1, hour)


def ledger(spark, *events):
    """Events ``(run, layer, snapshot, target, status, rows, hour)``, numbered in order."""
    rows = [(i, *e[:6], None, at(e[6])) for i, e in enumerate(events)]
    return spark.createDataFrame([*rows, rows[0]], EVENTS_SCHEMA)  # one event is stored twice


def test_history_marks_loads_that_a_later_run_replaced(spark):
    events = ledger(
        spark,
        ("r1", "silver", "a", "orders", "loaded", 5, 1),
        ("r2", "silver", "a", "orders", "loaded", 0, 2),
        ("r3", "silver", "a", "orders", "failed", 0, 3),
        ("r1", "silver", "a", "sellers", "loaded", 7, 4),
        ("r4", "silver", "b", "orders", "loaded", 9, 4),
        ("r5", "silver", "b", "orders", "loaded", 9, 4),  # same time: the later event wins
        ("r1", "silver", "a", None, "success", None, 5),
        ("r6", "gold", "a", "dim_dates", "loaded", 1, 5),
    )
    found = {(r.table_name, r.run_id): (r.snapshot_id, r.rows_inserted, r.replaced) for r in typed_layer_history(events).collect()}
    assert found == {
        ("orders", "r1"): ("a", 5, True),
        ("orders", "r2"): ("a", 0, False),
        ("sellers", "r1"): ("a", 7, False),
        ("orders", "r4"): ("b", 9, True),
        ("orders", "r5"): ("b", 9, False),
    }


def test_freshness_counts_newer_snapshots_with_a_good_typed_layer(spark):
    runs = [(f"s-{s}", "silver", s, None, status, None, 9) for s, status in [("a", "success"), ("b", "success_with_warnings"), ("c", "failed"), ("d", "success")]]
    events = ledger(
        spark,
        *[("land", "bronze", s, f"orders_{s}.csv", "loaded", 1, h) for h, s in enumerate("abcd", 1)],
        *runs,
        ("s-e", "silver", "e", None, "success", None, 9),  # never landed: has no age
        ("g1", "gold", "b", "dim_dates", "loaded", 1, 10),
        ("g2", "gold", "a", "dim_dates", "loaded", 1, 11),  # an older snapshot published again
        ("g3", "gold", "d", "dim_dates", "failed", 0, 12),
        ("g2", "gold", "b", "dim_sellers", "loaded", 1, 11),
        ("g4", "gold", "e", "dim_products", "loaded", 1, 12),
    )
    found = {r.table_name: (r.snapshot_id, r.published_at, r.snapshots_ahead) for r in fact_freshness(events).collect()}
    assert found == {
        "dim_dates": ("a", at(11), 2),
        "dim_sellers": ("b", at(11), 1),
        "dim_products": ("e", at(12), None),
        "dim_customers": (None, None, 3),
        "fact_order_items": (None, None, 3),
    }


def test_product_periods_split_at_changes_and_gaps(spark):
    def row(snapshot, product, category, weight=None):
        return (product, category, None, None, None, weight, None, None, None, snapshot, "run", at(0), "file")

    products = spark.createDataFrame(
        [
            *[row(s, "same", "toys") for s in "zyxw"],
            row("z", "edited", "toys"), row("y", "edited", "Toys"), row("x", "edited", "Toys"), row("w", "edited", "toys"),
            row("z", "gone", None), row("x", "gone", None),
            row("z", "twice", "a", "9"), row("z", "twice", "b", None), row("y", "twice", "b", None), row("y", "twice", "b", None),
            row("z", None, "toys"), row("unrecorded", "same", "other"),
        ],
        raw_schema("products"),
    )
    files = [(s, f"products_{s}.csv", "h", 1, 1, None, at(h)) for h, s in enumerate("zyxw", 1)] + [("empty", "orders.csv", "h", 1, 1, None, at(2))]
    found = product_history(products, spark.createDataFrame(files, MANIFEST_SCHEMA)).collect()
    periods = sorted((r.product_id, r.valid_from.hour, r.valid_to and r.valid_to.hour, r.product_category_name) for r in found)
    assert periods == [
        ("edited", 1, 2, "toys"), ("edited", 2, 4, "Toys"), ("edited", 4, None, "toys"),
        ("gone", 1, 2, None), ("gone", 3, 4, None),
        ("same", 1, None, "toys"),
        ("twice", 1, 3, "b"),
    ]
