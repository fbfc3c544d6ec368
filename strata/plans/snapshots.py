"""Snapshot resolution over the landing manifest and the run ledger.

The manifest has one row per snapshot and landed file that was loaded; an
unchanged file gets no row, so a snapshot may hold only some tables.  The
snapshot that really holds a table's data as of a target is found with an
as-of lookup on the manifest's recorded times (never by comparing hash ids
as text).  All of these run on the manifest and ledger, which grow with the
number of files and loads, not with the number of data rows; only resolved
snapshot ids come back to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.operators.asof import asof_latest
from strata.plans.model import RAW_TABLES


def table_of_file(filename: Column) -> Column:
    """The table a landed file belongs to: its name before ``_dataset_``."""
    return F.when(F.instr(filename, "_dataset_") > 0, F.substring_index(filename, "_dataset_", 1))


def with_table(manifest: DataFrame) -> DataFrame:
    return manifest.withColumn("table_name", table_of_file(F.col("filename")))


def snapshot_cutoffs(manifest: DataFrame) -> DataFrame:
    """``snapshot_id, cutoff``: the newest recorded time of each snapshot."""
    return manifest.groupBy("snapshot_id").agg(F.max("created_at").alias("cutoff"))


def newest_snapshot(manifest: DataFrame) -> DataFrame:
    """One row ``snapshot_id``: that of the newest manifest row (ties to the
    greatest id); no row for an empty manifest."""
    pick = manifest.agg(F.max(F.struct("created_at", "snapshot_id")).alias("_n"))
    return pick.select(F.col("_n.snapshot_id").alias("snapshot_id")).where(
        F.col("snapshot_id").isNotNull()
    )


def newest_snapshot_id(manifest: DataFrame) -> str:
    rows = newest_snapshot(manifest).collect()
    if not rows:
        raise LookupError("the manifest is empty: no snapshot to default to")
    return rows[0]["snapshot_id"]


def snapshot_order(manifest: DataFrame) -> list[tuple[str, object]]:
    """Snapshots as ``(id, cutoff)`` sorted by cutoff (ties by id).  One entry
    per dataset version, so this list is small enough for the driver."""
    rows = snapshot_cutoffs(manifest).collect()
    return sorted(
        ((r["snapshot_id"], r["cutoff"]) for r in rows if r["cutoff"] is not None),
        key=lambda x: (x[1], x[0]),
    )


def effective_snapshots_for(manifest: DataFrame, targets: DataFrame) -> DataFrame:
    """``snapshot_id, table_name, effective_snapshot_id`` for every target
    snapshot in ``targets`` (a DataFrame with ``snapshot_id``)."""
    cutoffs = snapshot_cutoffs(manifest).join(targets.select("snapshot_id").distinct(), "snapshot_id")
    files = with_table(manifest).select(
        "table_name", "created_at", F.col("snapshot_id").alias("effective_snapshot_id")
    )
    return asof_latest(
        files, "table_name", "created_at", "effective_snapshot_id", cutoffs, "snapshot_id", "cutoff", RAW_TABLES
    )


def effective_snapshots(manifest: DataFrame, target: str) -> DataFrame:
    """``table_name, effective_snapshot_id`` as of snapshot ``target``."""
    targets = manifest.where(F.col("snapshot_id") == F.lit(target)).select("snapshot_id").limit(1)
    return effective_snapshots_for(manifest, targets).select("table_name", "effective_snapshot_id")


def resolve_effective(
    manifest: DataFrame, target: str, required: list[str] | None = None
) -> dict[str, str]:
    """Effective snapshot per raw table as a dict; raises when the target has
    no manifest rows or a required table was never loaded by then."""
    found = {r["table_name"]: r["effective_snapshot_id"] for r in effective_snapshots(manifest, target).collect()}
    if not found:
        # A snapshot with manifest rows always holds at least its own files.
        raise LookupError(f"snapshot {target!r} has no manifest rows")
    missing = sorted(set(required if required is not None else RAW_TABLES) - set(found))
    if missing:
        raise LookupError(
            f"no manifest row at or before snapshot {target!r} for tables: {', '.join(missing)}"
        )
    return found


def run_states(events: DataFrame) -> DataFrame:
    """Per run: ``layer, run_id, snapshot_id, started_at, final_status``.

    The start is the earliest ``started`` event; the final status is that of
    the newest run event (by time, then event id)."""
    runs = events.where(F.col("target").isNull())
    return runs.groupBy("run_id").agg(
        F.min(F.when(F.col("status") == "started", F.col("event_time"))).alias("started_at"),
        F.max(F.struct("event_time", "event_id", "status", "layer", "snapshot_id")).alias("_n"),
    ).select(
        F.col("_n.layer").alias("layer"),
        "run_id",
        F.col("_n.snapshot_id").alias("snapshot_id"),
        "started_at",
        F.col("_n.status").alias("final_status"),
    )


def latest_good_snapshot(events: DataFrame, layer: str = "silver") -> DataFrame:
    """One row ``snapshot_id, run_id``: the latest-started ``layer`` run whose
    final status is success or success with warnings; no row if none."""
    good = run_states(events).where(
        (F.col("layer") == layer) & F.col("final_status").isin("success", "success_with_warnings")
    )
    pick = good.agg(F.max(F.struct("started_at", "run_id", "snapshot_id")).alias("_n"))
    return pick.select(
        F.col("_n.snapshot_id").alias("snapshot_id"), F.col("_n.run_id").alias("run_id")
    ).where(F.col("run_id").isNotNull())
