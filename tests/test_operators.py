"""Reusable operators against brute-force answers on small built rows."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from strata.operators import asc, desc, first_row_per_key, orphan_rows, table_profile
from strata.sources.writes import insert_if_absent, upsert_by_key


def _brute_first(rows, order):
    """First row per key by sorting in Python (None placed per term)."""
    groups = {}
    for r in rows:
        groups.setdefault(r[0], []).append(r)
    out = {}
    for k, rs in groups.items():
        def key(r):
            parts = []
            for idx, descending, nulls_first in order:
                v = r[idx]
                null_rank = 0 if (v is None) == nulls_first else 1
                if v is None:
                    parts.append((null_rank, 0))
                else:
                    parts.append((null_rank, -v if descending else v))
            return parts + [tuple((x is None, x if x is not None else 0) for x in r[1:])]
        out[k] = sorted(rs, key=key)[0]
    return out


def test_first_row_per_key_matches_brute_force(spark):
    rnd = random.Random(7)
    # Made-up rows for the test: small keys, many ties and NULLs.
    rows = [
        (
            rnd.choice(["a", "b", "c", None]),
            rnd.choice([None, 1, 2, 3]),
            rnd.choice([None, 10, 20]),
            rnd.choice([None, 5, 6]),
        )
        for _ in range(400)
    ]
    df = spark.createDataFrame(rows, "k string, x int, y int, z int").repartition(5)
    order = [desc("x", nulls_first=True), asc("y"), asc("z", nulls_first=True)]
    got = {r["k"]: tuple(r) for r in first_row_per_key(df, ["k"], order, ["x", "y", "z"]).collect()}
    want = _brute_first(rows, [(1, True, True), (2, False, False), (3, False, True)])
    assert got == want


def test_first_row_per_key_with_descending_text_uses_window(spark):
    # Made-up rows for the test.
    rows = [("k", "b", 1), ("k", "c", 2), ("k", "c", 1), ("j", None, 3)]
    df = spark.createDataFrame(rows, "k string, s string, n int")
    got = {r["k"]: tuple(r) for r in first_row_per_key(df, ["k"], [desc("s"), asc("n")]).collect()}
    assert got == {"k": ("k", "c", 1), "j": ("j", None, 3)}


def test_orphan_rows_counts_null_keys(spark):
    child = spark.createDataFrame([("o1",), ("o9",), (None,), ("o9",)], "order_id string")
    parent = spark.createDataFrame([("o1",), (None,)], "order_id string")
    got = sorted((r[0] or "") for r in orphan_rows(child, parent, "order_id", "order_id").collect())
    assert got == ["", "o9", "o9"]


def test_table_profile_counts_null_keys_as_values(spark):
    # Made-up rows: a composite key with a NULL part, repeated once.
    rows = [("s1", "a", None), ("s1", "a", None), ("s1", "b", "1"), ("s2", None, "")]
    df = spark.createDataFrame(rows, "snap string, k1 string, k2 string")
    prof = {(r.snap, r.column_name): (r.rows, r.nulls, r.surplus) for r in table_profile(df, ["snap"], ["k1", "k2"], ["k1", "k2"]).collect()}
    assert prof[("s1", "k1")] == (3, 0, 1)
    assert prof[("s1", "k2")] == (3, 2, 1)
    assert prof[("s2", "k2")] == (1, 0, 0)  # empty text is not NULL


def test_upsert_keeps_unlisted_columns_and_honours_null_updates(spark):
    old = spark.createDataFrame(
        [("s", "a.csv", "h1", 10, "t0"), ("s", "b.csv", "h2", 20, "t1")], "sid string, f string, h string, n long, c string"
    )
    new = spark.createDataFrame(
        [("s", "a.csv", "h9", None, "ignored"), ("s", "c.csv", "h3", 3, None)], "sid string, f string, h string, n long, c string"
    )
    got = sorted(tuple(r) for r in upsert_by_key(old, new, ["sid", "f"], ["h", "n"]).collect())
    assert got == [("s", "a.csv", "h9", None, "t0"), ("s", "b.csv", "h2", 20, "t1"), ("s", "c.csv", "h3", 3, None)]


def test_insert_if_absent_never_rewrites(spark):
    stored = spark.createDataFrame([(1, "old")], "k int, v string")
    new = spark.createDataFrame([(1, "new"), (2, "x"), (2, "x")], "k int, v string")
    assert sorted(tuple(r) for r in insert_if_absent(new, stored, ["k"]).collect()) == [(2, "x")]


def test_approx_profile_within_five_percent(spark):
    rnd = random.Random(3)
    # Made-up values for the test: one high-cardinality and one low one.
    rows = [("s", f"id{rnd.randrange(20000)}", rnd.choice(["x", "y", None])) for _ in range(30000)]
    df = spark.createDataFrame(rows, "snap string, a string, b string")
    prof = {r.column_name: r for r in table_profile(df, ["snap"], ["a", "b"], ["a"], approx_rsd=0.015).collect()}
    exact_a = len({r[1] for r in rows})
    assert abs(prof["a"].distinct_estimate - exact_a) <= 0.05 * exact_a
    assert prof["b"].distinct_estimate == 2
    assert prof["b"].nulls == sum(1 for r in rows if r[2] is None)
    assert prof["a"].rows == 30000
