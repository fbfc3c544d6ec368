"""Table fingerprints, and item attributes as of the purchase against a plain search."""

from __future__ import annotations

import datetime as dt
import random

from strata.operators.fingerprint import table_fingerprint
from strata.plans.changes import items_with_product_history


def test_fingerprints_follow_rows_not_their_order(spark):
    def prints(rows, parts=1):
        frame = spark.createDataFrame([("s", *r) for r in rows], "s string, a string, b string").repartition(parts)
        return tuple(table_fingerprint(frame, ["a", "b"], "s").first())[1:]

    rows = [("x", "y"), ("é", None), ("x", "y"), (None, ""), ("", None)]
    shuffled = random.Random(1).sample(rows, len(rows))
    assert prints(rows) == prints(shuffled, 4)
    changed = [rows[:-1], [*rows, ("x", "y")], [*rows[1:], ("xy", "")], [*rows[1:], ("X", "y")], [*rows[1:], (" x", "y")], [*rows[:-1], (None, "")]]
    assert len({prints(r)[1] for r in [rows, *changed]}) == 1 + len(changed)


def test_items_take_the_period_of_their_purchase(spark):
    day = lambda n: dt.datetime(2024, 1, 1) + dt.timedelta(days=n)
    periods = [("p", "old", day(10), day(20)), ("p", "new", day(20), None), ("q", "a", day(0), day(5)), ("q", "b", day(8), day(9))]
    history = spark.createDataFrame(periods, "product_id string, weight string, valid_from timestamp, valid_to timestamp")
    times = [None, *map(day, (-1, 0, 4, 5, 7, 8, 9, 10, 19, 20, 99))]
    orders = spark.createDataFrame([(str(i), t) for i, t in enumerate(times)], "order_id string, order_purchase_ts timestamp")
    sold = [(str(i), 1, p, i) for i in range(len(times)) for p in ("p", "q", "unknown", None)] + [("no such order", 1, "p", 1)]
    items = spark.createDataFrame(sold, "order_id string, order_item_id int, product_id string, price int")
    found = {(r.order_id, r.product_id): (r.weight, r.assumed) for r in items_with_product_history(items, orders, history).collect()}
    want = {}
    for i, t in enumerate(times):
        for p in ("p", "q", "unknown", None):
            own = [r for r in periods if r[0] == p]
            early = bool(own and t and t < own[0][2])
            fits = own[:1] if early else [r for r in own if t and r[2] <= t and (r[3] is None or t < r[3])]
            want[str(i), p] = (fits[0][1] if fits else None, early)
    assert found == want
