"""Building the warehouse again for every snapshot that was ever landed."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from strata.plans.model import RAW_TABLES
from strata.plans.publish import Ledger, star_layer_load
from strata.plans.quarantine import load_clean_tables
from strata.plans.snapshots import effective_snapshots_for, snapshot_order
from strata.plans.typed import PublishedTyped, TypedLayer
from strata.plans.warehouse import Warehouse


def warehouse_backfill(wh: Warehouse) -> DataFrame:
    """Publish typed and star tables for all snapshots, oldest first.

    Typed tables are published without the rows that break their contract, and
    star tables are built from what was published, so their keys are complete
    and unique.  A snapshot as of which some source table was never loaded is
    left out; its run is recorded as failed with the missing tables.  Running
    the job again replaces each snapshot with equal rows.

    Returns ``snapshot_id, layer, table_name, status, rows_inserted``.  Only
    snapshot ids and row counts reach the driver."""
    manifest, found, rows = wh.manifest(), {}, []
    for r in effective_snapshots_for(manifest, manifest).collect():
        if r.effective_snapshot_id is not None:
            found.setdefault(r.snapshot_id, set()).add(r.table_name)
    for target, _ in snapshot_order(manifest):
        ledger = Ledger(wh, str(uuid.uuid4()), "silver", target)
        missing = sorted(set(RAW_TABLES) - found.get(target, set()))
        if missing:
            ledger.event(None, "started").event(None, "failed", message=f"never loaded: {', '.join(missing)}").flush()
            continue
        rows += [(target, "silver", *out) for out in load_clean_tables(wh, TypedLayer(wh, target), ledger)]
        stars = star_layer_load(wh, target, typed=PublishedTyped(wh, target)).collect()
        rows += [(target, "gold", r.table_name, r.status, r.rows_inserted) for r in stars]
    return wh.spark.createDataFrame(rows, "snapshot_id string, layer string, table_name string, status string, rows_inserted bigint")
