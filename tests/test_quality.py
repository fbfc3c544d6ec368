"""Quality checks on small built tables with known counts."""

from __future__ import annotations

import datetime as dt
import json

from strata.plans import quality
from strata.plans.model import LOAD_COLUMNS, RAW_COLUMNS, RAW_TABLES
from strata.plans.warehouse import MANIFEST_SCHEMA, Warehouse

SNAPSHOT = "00000000000000aa"


def test_raw_report_counts_rows_and_null_keys_and_names_missing_columns(spark, tmp_path):
    # Made-up landing: an order without an id and one row fewer than expected;
    # sellers whose files have no count and whose run id was never stored.
    keys = {"orders": ["o1", None, "o2"], "sellers": ["s1"]}
    for t in RAW_TABLES:
        columns = [*RAW_COLUMNS[t], *(c for c in LOAD_COLUMNS if (t, c) != ("sellers", "_run_id"))]
        rows = [tuple(SNAPSHOT if c == "_snapshot_id" else k if i == 0 else None for i, c in enumerate(columns)) for k in keys.get(t, [])]
        types = ", ".join(f"{c} {'timestamp' if c == '_inserted_at' else 'string'}" for c in columns)
        spark.createDataFrame(rows, types).coalesce(1).write.parquet(f"{tmp_path}/raw_{t}.parquet")
    now = dt.datetime(2024, 1, 1)
    files = [(SNAPSHOT, "orders_dataset_00_000.csv", "h", 1, 4, None, now), (SNAPSHOT, "sellers_dataset_00_000.csv", "h", 1, None, None, now)]
    spark.createDataFrame(files, MANIFEST_SCHEMA).write.parquet(f"{tmp_path}/file_manifest.parquet")

    found = quality.raw_layer_checks(Warehouse(spark, str(tmp_path)), SNAPSHOT).collect()
    report = {(r.table_name, r.check_name): (r.passed, r.severity, json.loads(r.details)) for r in found}
    assert len(found) == len(report) == 8
    assert report["orders", "not_empty"] == (True, "error", {"row_count": 3})
    assert report["orders", "row_count"] == (False, "error", {"skipped": False, "expected": 4, "actual": 3})
    nulls = {"column": "order_id", "total": 3, "null_count": 1, "null_rate": 0.3333}
    assert report["orders", "pk_null_order_id"] == (False, "error", nulls)
    assert report["orders", "schema"][0] and report["sellers", "pk_null_seller_id"][0]
    passed, severity, details = report["sellers", "row_count"]
    assert (passed, severity, details["skipped"]) == (True, "warning", True)
    assert report["sellers", "schema"][0] is False and report["sellers", "schema"][2]["missing_columns"] == ["_run_id"]
