"""Replacing a snapshot at once: failed and stopped writes leave earlier rows in use."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from strata.plans import audit, publish
from strata.plans.warehouse import Warehouse
from strata.sources import versions, writes
from strata.sources.tables import TableStore


def rows_of(spark, *values):
    return spark.createDataFrame([(v, "s") for v in values], "v int, _snapshot_id string")


def test_a_failed_or_stopped_write_leaves_the_earlier_rows(spark, tmp_path, monkeypatch):
    table, store = str(tmp_path / "t"), TableStore(spark, [], str(tmp_path))
    read = lambda s: sorted(r.v for r in store.read("t").where(F.col("_snapshot_id") == s).collect())
    first = rows_of(spark, 1, 2)
    writes.replace_snapshot(spark, first, table, "a.b/c", first.schema)
    writes.replace_snapshot(spark, rows_of(spark, 7), table, "other", first.schema)
    breaks = spark.range(1, 2000).selectExpr("cast(if(id < 1900, id, raise_error('made up')) AS int) AS v", "'s' AS _snapshot_id")
    with pytest.raises(Exception, match="made up"):
        writes.replace_snapshot(spark, breaks, table, "a.b/c", first.schema)
    assert read("a.b/c") == [1, 2]
    with monkeypatch.context() as patch:  # stopped between the last row and the switch
        patch.setattr(writes, "switch_version", lambda *_: (_ for _ in ()).throw(KeyboardInterrupt))
        with pytest.raises(KeyboardInterrupt):
            writes.replace_snapshot(spark, rows_of(spark, 3), table, "a.b/c", first.schema)
    assert read("a.b/c") == [1, 2]
    # New rows may be computed from those they replace.
    again = store.read("t").where("_snapshot_id = 'a.b/c'").withColumn("v", F.col("v") + 10)
    assert writes.replace_snapshot(spark, again, table, "a.b/c", first.schema) == {"inserted": 2, "deleted": 2, "net": 0}
    assert (read("a.b/c"), read("other")) == ([11, 12], [7])
    versions.switch_version(spark, table, "a.b/c", versions.version_history(spark, table)["a.b/c"][0])
    assert read("a.b/c") == [1, 2]
    versions.switch_version(spark, table, "a.b/c", versions.NO_ROWS)
    assert (read("a.b/c"), read("other")) == ([], [7])


def test_one_failing_table_stops_no_other(spark, small_dir, tmp_path, monkeypatch):
    wh = Warehouse(spark, small_dir, str(tmp_path))
    tables = ["orders", "sellers", "customers"]
    publish.typed_layer_load(wh, only=tables, run_id="first")
    count = lambda t: wh.store.read(f"silver/{t}").groupBy("_run_id").count().collect()
    write = publish.replace_snapshot

    def failing(spark, rows, path, *rest):
        if path.endswith("/sellers"):
            rows = rows.withColumn("seller_id", F.expr("cast(raise_error('disk full, made up') AS string)"))
        return write(spark, rows, path, *rest)

    with monkeypatch.context() as patch:
        patch.setattr(publish, "replace_snapshot", failing)
        out = {r.table_name: r.status for r in publish.typed_layer_load(wh, only=tables, run_id="second").collect()}
    assert out["sellers"] == "failed"
    others = {t for t in tables if out[t] == "loaded"}
    assert others and all([r._run_id for r in count(t)] == ["second"] for t in others)
    assert [r._run_id for r in count("sellers")] == ["first"]
    state = {r.target: r for r in audit.load_ledger_state(wh.events().where("run_id = 'second'")).collect()}
    assert state[None].status == "failed" and "disk full" in wh.events().where("run_id = 'second' AND status = 'failed' AND target = 'sellers'").first().message
    publish.typed_layer_resume(wh, "second")
    assert [r._run_id for r in count("sellers")] == ["second"]
