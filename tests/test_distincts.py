"""Distinct counts over ranges of snapshots, against exact sets of made-up rows."""

from __future__ import annotations

from datetime import datetime

from strata.plans.distincts import distinct_over_snapshots, summarise_new_snapshots
from strata.plans.model import raw_schema
from strata.plans.warehouse import MANIFEST_SCHEMA, Warehouse


def test_ranges_merge_stored_summaries(spark, tmp_path):
    wh = Warehouse(spark, [], str(tmp_path / "warehouse"))
    ids = {"b": ["", None, "x", "X"], "a": [f"s{i}" for i in range(3000)] + ["x"], "c": [f"s{i}" for i in range(2000, 6000)]}
    order = list(ids)  # by manifest time, not by name
    for day, (snapshot, values) in enumerate(ids.items(), 1):
        rows = [(v, None, "town", "SP", snapshot, "r", None, "f") for v in values]
        spark.createDataFrame(rows, raw_schema("sellers")).write.mode("append").parquet(wh.store.path("raw_sellers"))
        entry = [(snapshot, "f", "h", 1, len(rows), None, datetime(2024, 1, day))]
        spark.createDataFrame(entry, MANIFEST_SCHEMA).write.mode("append").parquet(wh.store.path("file_manifest"))
        if day > 1:
            summaries = summarise_new_snapshots(wh)
    assert summaries.count() == 3 * 4  # each snapshot and column once
    found = {(r.column_name, r.first_snapshot_id, r.last_snapshot_id): r for r in distinct_over_snapshots(summaries, wh.manifest()).collect()}
    assert len(found) == 4 * 6
    for i, first in enumerate(order):
        for j in range(i, 3):
            held = [v for s in order[i : j + 1] for v in ids[s]]
            row, exact = found["seller_id", first, order[j]], len(set(held) - {None})
            assert row.rows == len(held) and abs(row.distinct_estimate - exact) <= 0.05 * exact
            assert found["seller_zip_code_prefix", first, order[j]].distinct_estimate == 0
