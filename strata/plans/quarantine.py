"""Publishing typed tables whose rows are partly dirty.

Instead of refusing a whole table, rows that break its contract are set aside,
whole and with the rules they break, and the rest is published.  Counting the
keys finds those that repeat; only their rows are compared, by one aggregate per
key that keeps the smallest and the greatest row: if these are equal, all are,
and one stays; otherwise no row of the key can be trusted.  A key with very many
copies is combined before the shuffle and never gathered.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.plans.model import TYPED, TYPED_TABLES
from strata.plans.publish import Ledger, append_lineage, stamped
from strata.plans.typed import TypedLayer, typed_columns
from strata.plans.warehouse import Warehouse
from strata.sources.writes import replace_snapshot, written


def split_by_contract(rows: DataFrame, name: str) -> tuple[DataFrame, DataFrame]:
    """``(kept, set aside)`` rows of typed table ``name``.

    Rows set aside have one more column, ``_rules``: the ``not_null_`` and
    ``width_`` rules they break, or ``duplicate`` (surplus copies of a row that
    is kept) or ``key_conflict`` (rows that differ under one key).  Every given
    row is in exactly one of the two."""
    spec = TYPED[name]
    broken = F.array_compact(
        F.array(
            *[F.when(F.col(c).isNull(), f"not_null_{c}") for c in spec.required],
            *[F.when(F.length(c) > n, f"width_{c}") for c, n in spec.widths.items()],
        )
    )
    judged, key = rows.withColumn("_rules", broken), list(spec.key)
    clean = judged.where(F.size("_rules") == 0).drop("_rules")
    # Stored results tell Spark their size, so it can send a few keys to where the rows are.
    repeated = written(clean.groupBy(*key).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select(*key), "repeated-keys")
    row = F.struct(*rows.columns)
    keys = clean.join(repeated, key, "left_semi").groupBy(*key).agg(F.min(row).alias("_low"), F.max(row).alias("_high"), F.count(F.lit(1)).alias("_n"))
    settled = written(keys.select("_low.*", "_n", (F.col("_low") == F.col("_high")).alias("_agreed")), "settled-keys")
    agreed = settled.where("_agreed").drop("_agreed")
    copies = agreed.withColumn("_copy", F.explode(F.sequence(F.lit(2), F.col("_n")))).drop("_copy", "_n")
    conflicts = clean.join(settled.where("NOT _agreed").select(*key), key, "left_semi").select(*rows.columns)
    aside = [
        judged.where(F.size("_rules") > 0),
        copies.withColumn("_rules", F.array(F.lit("duplicate"))),
        conflicts.withColumn("_rules", F.array(F.lit("key_conflict"))),
    ]
    kept = clean.join(repeated, key, "left_anti").select(*rows.columns).unionByName(agreed.drop("_n"))
    return kept, reduce(DataFrame.unionByName, aside)


def publish_clean_rows(wh: Warehouse, typed: TypedLayer, name: str, ledger: Ledger) -> tuple[str, int, int]:
    """Publish the rows of one typed table that keep its contract and store the others.

    Returns its status and how many rows were published and set aside.  A table
    without a clean row is rejected; a failure is recorded and goes no further."""
    ledger.event(name, "pending").flush()
    try:
        rows = typed[name].select(*typed_columns(name)).persist(StorageLevel.MEMORY_AND_DISK)
        kept, aside = (stamped(part, ledger.run_id) for part in split_by_contract(rows, name))
        # Dirty rows first: a run stopped in between has lost none of them.
        n_aside = replace_snapshot(wh.spark, aside, wh.store.path(f"quarantine/{name}"), typed.target, aside.schema)["inserted"]
        found = not kept.isEmpty()
        n = replace_snapshot(wh.spark, kept, wh.store.path(f"silver/{name}"), typed.target, kept.schema)["inserted"] if found else 0
        rows.unpersist()
    except Exception as error:
        ledger.failure(name, error)
        return "failed", 0, 0
    status = "loaded" if found else "dq_rejected"
    ledger.event(name, status, n, None if found else "table is empty").flush()
    return status, n, n_aside


def typed_layer_quarantine(wh: Warehouse, target: str | None = None, run_id: str | None = None) -> DataFrame:
    """Publish a snapshot's typed tables without the rows that break their contract.

    The rows set aside are stored under ``quarantine/<table>``, replacing those
    of an earlier run for the snapshot.  Returns ``table_name, rule, key_1,
    key_2, rows``: how many rows each rule has set aside under each key."""
    target = target or wh.newest_snapshot()
    ledger = Ledger(wh, run_id or str(uuid.uuid4()), "silver", target)
    load_clean_tables(wh, TypedLayer(wh, target), ledger)
    reports = []
    for name in TYPED_TABLES:
        keys = [F.col(k).cast("string") for k in TYPED[name].key] + [F.lit(None).cast("string")]
        stored = wh.store.read(f"quarantine/{name}").where(F.col("_snapshot_id") == target)
        reports.append(
            stored.select(F.lit(name).alias("table_name"), F.explode("_rules").alias("rule"), keys[0].alias("key_1"), keys[1].alias("key_2"))
        )
    return reduce(DataFrame.unionByName, reports).groupBy("table_name", "rule", "key_1", "key_2").agg(F.count(F.lit(1)).alias("rows"))


def load_clean_tables(wh: Warehouse, typed: TypedLayer, ledger: Ledger) -> list[tuple[str, str, int]]:
    """One whole run: publish every typed table's clean rows, one table's failure
    not stopping the others.  Returns each table's status and published rows."""
    ledger.event(None, "started").flush()
    outcomes = {name: publish_clean_rows(wh, typed, name, ledger) for name in TYPED_TABLES}
    append_lineage(wh, ledger.run_id, [name for name, out in outcomes.items() if out[0] == "loaded"])
    states = {status for status, *_ in outcomes.values()}
    warned = "dq_rejected" in states or any(aside for *_, aside in outcomes.values())
    ledger.event(None, "failed" if "failed" in states else "success_with_warnings" if warned else "success").flush()
    return [(name, status, n) for name, (status, n, _) in outcomes.items()]
