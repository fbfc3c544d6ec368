"""Write-audit-publish of the typed and star layers on the smallest tables:
round trip, rejection keeping earlier rows, idempotent reloads and resume."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from strata.plans import audit, publish
from strata.plans.model import RAW_TABLES
from strata.plans.warehouse import Warehouse


@pytest.fixture(scope="module")
def inputs(spark, small_dir):
    """A copy of the smallest landed tables in which the sellers of the
    newest snapshot holding them are missing (an empty landing)."""
    given = Warehouse(spark, small_dir)
    folder = tempfile.mkdtemp(prefix="inputs-")
    sellers_snap = (
        given.manifest()
        .where(F.col("filename").startswith("sellers_dataset_"))
        .agg(F.max(F.struct("created_at", "snapshot_id")).alias("n"))
        .collect()[0]["n"]["snapshot_id"]
    )
    for t in RAW_TABLES:
        rows = given.raw(t)
        if t == "sellers":
            rows = rows.where(F.col("_snapshot_id") != sellers_snap)
        rows.write.parquet(f"{folder}/raw_{t}.parquet")
    given.manifest().write.parquet(f"{folder}/file_manifest.parquet")
    given.events().write.parquet(f"{folder}/load_events.parquet")
    given.checks().write.parquet(f"{folder}/check_results.parquet")
    return folder


def test_typed_load_rejects_empty_table_and_is_idempotent(spark, small_dir, inputs):
    root = tempfile.mkdtemp(prefix="warehouse-")
    good = Warehouse(spark, small_dir, root)
    target = good.newest_snapshot()
    first = {r.table_name: (r.status, r.rows_inserted) for r in publish.typed_layer_load(good, target).collect()}
    assert first["sellers"][0] == "loaded" and first["sellers"][1] > 0
    loaded = sorted(t for t, (status, _) in first.items() if status == "loaded" and t != "sellers")
    def stored(wh, t):
        return wh.store.read(f"silver/{t}").where(F.col("_snapshot_id") == target).count()

    before = {t: stored(good, t) for t in ["sellers", *loaded]}

    # Same snapshot again, now with no seller rows landed: sellers are
    # rejected and keep their published rows; the rest reload to the same counts.
    bad = Warehouse(spark, inputs, root)
    second = {r.table_name: (r.status, r.rows_inserted) for r in publish.typed_layer_load(bad, target).collect()}
    assert second["sellers"] == ("dq_rejected", 0)
    assert {t: second[t] for t in first if t != "sellers"} == {t: first[t] for t in first if t != "sellers"}
    assert {t: stored(bad, t) for t in ["sellers", *loaded]} == before

    checks = bad.checks().where((F.col("table_name") == "sellers") & (F.col("check_name") == "not_empty"))
    assert checks.where(~F.col("passed")).count() >= 1
    runs = {r.run_id: r.status for r in audit.run_outcome(bad.events(), bad.checks()).collect()}
    assert "success_with_warnings" in runs.values() or "failed" in runs.values()


def test_resume_loads_only_unfinished_tables_under_the_same_run(spark, small_dir):
    wh = Warehouse(spark, small_dir, tempfile.mkdtemp(prefix="warehouse-"))
    run_id = publish.default_resume_run(wh, "silver")
    todo = {r.table_name for r in audit.pending_tables(wh.events()).where(F.col("run_id") == run_id).collect()}
    out = publish.typed_layer_resume(wh, run_id)
    assert {r.table_name for r in out.collect()} == todo
    after = audit.pending_tables(wh.events()).where(F.col("run_id") == run_id)
    statuses = {r.status for r in audit.load_ledger_state(wh.events()).where(F.col("run_id") == run_id).collect()}
    assert after.where(F.col("current_status").isNull()).count() == 0
    assert statuses & {"success", "success_with_warnings", "failed"}
