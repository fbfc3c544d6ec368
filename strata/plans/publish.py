"""Write-audit-publish of the raw, typed and star layers.

Each table load builds its candidate rows, checks them, and switches the
target snapshot to them only when no blocking check fails; a rejected or
failed load leaves the snapshot's earlier rows in use and the other tables of
the run go on.  Every step appends
events to the ledger (``pending`` before, a final status after), check
verdicts to the check history and, for published tables, lineage edges.
A run that stops leaves its load ``pending`` in the ledger and the earlier
rows in use until a resumed run completes it, which is what :func:`typed_layer_resume` and :func:`star_layer_resume` are for.
One writer per table is assumed.

The driver only sees verdict rows, counts and snapshot ids; all table data
moves between executors and storage.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field
from datetime import datetime, timezone

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from strata.plans import quality
from strata.plans.audit import lineage_edges, load_ledger_state, quality_history_latest
from strata.plans.model import (
    RAW_COLUMNS,
    RAW_TABLES,
    STAR_KEYS,
    STAR_TABLES,
    TYPED_SOURCES,
    TYPED_TABLES,
    csv_schema,
    raw_schema,
    raw_table_name,
)
from strata.plans.snapshots import latest_good_snapshot
from strata.plans.star import StarLayer
from strata.plans.typed import PublishedTyped, TypedLayer, typed_columns
from strata.plans.warehouse import CHECKS_SCHEMA, EVENTS_SCHEMA, MANIFEST_SCHEMA, Warehouse
from strata.sources.landing import file_fingerprint, read_records
from strata.sources.versions import read_versions
from strata.sources.writes import insert_if_absent, replace_files, replace_snapshot, upsert_by_key

OUTCOME_SCHEMA = "table_name string, status string, rows_inserted bigint"


def _now() -> datetime:
    """The current time with its zone, so that no session or machine zone shifts it."""
    return datetime.now(timezone.utc)


@dataclass
class Ledger:
    """Appends run and load events of one run to the warehouse ledger."""

    wh: Warehouse
    run_id: str
    layer: str
    snapshot_id: str
    _next: int | None = None
    _buffer: list[tuple] = field(default_factory=list)

    def _event_id(self) -> int:
        if self._next is None:
            top = self.wh.events().agg(F.max("event_id")).collect()[0][0]
            self._next = (top or 0) + 1
        self._next += 1
        return self._next - 1

    def event(self, target: str | None, status: str, rows: int | None = None, message: str | None = None):
        self._buffer.append(
            (self._event_id(), self.run_id, self.layer, self.snapshot_id, target, status, rows, message, _now())
        )
        return self

    def failure(self, target: str, error: Exception) -> None:
        """Record why a load failed."""
        self.event(target, "failed", 0, f"{type(error).__name__}: {error}"[:2000]).flush()

    def flush(self) -> None:
        if not self._buffer:
            return
        spark = self.wh.spark
        spark.createDataFrame(spark.sparkContext.parallelize(self._buffer, 1), EVENTS_SCHEMA).write.mode("append").parquet(
            self.wh.store.path("load_events")
        )
        self._buffer = []


def store_checks(wh: Warehouse, run_id: str, results: DataFrame) -> list:
    """Append check verdicts of a run; returns them (a handful of rows)."""
    rows = results.collect()
    if rows:
        stamped = [(run_id, r.table_name, r.check_name, r.passed, r.severity, r.details, _now()) for r in rows]
        wh.spark.createDataFrame(stamped, CHECKS_SCHEMA).write.mode("append").parquet(wh.store.path("check_results"))
    return rows


def append_lineage(wh: Warehouse, run_id: str, tables: list[str]) -> None:
    """Append the lineage of the tables that a run has just published."""
    edges = lineage_edges(wh.events().where(F.col("run_id") == run_id), wh.manifest())
    edges.where(F.col("target_table").isin(*tables)).write.mode("append").parquet(wh.store.path("lineage"))


def stamped(rows: DataFrame, run_id: str) -> DataFrame:
    """Rows with the run that publishes them and the time of publishing."""
    return rows.withColumns({"_run_id": F.lit(run_id), "_loaded_at": F.lit(_now()).cast("timestamp")})


def _run_status(wh: Warehouse, run_id: str) -> str:
    """Status of a run from its whole history: failed loads, rejected loads
    and failed checks of every attempt count."""
    state = load_ledger_state(wh.events().where(F.col("run_id") == run_id)).where(F.col("target").isNotNull())
    loads = state.groupBy().agg(
        F.count_if(F.col("status") == "failed").alias("failed"),
        F.count_if(F.col("status") == "dq_rejected").alias("rejected"),
    ).collect()[0]
    checks = quality_history_latest(wh.checks().where(F.col("run_id") == run_id))
    failed_checks = checks.where(~F.col("passed")).count()
    if loads["failed"]:
        return "failed"
    if loads["rejected"] or failed_checks:
        return "success_with_warnings"
    return "success"


def _outcomes(wh: Warehouse, rows: list[tuple], schema: str = OUTCOME_SCHEMA) -> DataFrame:
    return wh.spark.createDataFrame(rows, schema)


# --------------------------------------------------------------------------- typed layer


def _load_typed_table(wh: Warehouse, typed: TypedLayer, name: str, ledger: Ledger) -> tuple[str, int]:
    """Check one typed table and publish it on a pass."""
    ledger.event(name, "pending").flush()
    candidate = None
    try:
        candidate = typed[name].persist(StorageLevel.MEMORY_AND_DISK)
        violations = [r for r in quality.contract_failures(typed, name).collect() if r.violations]
        if violations:
            message = "; ".join(f"{r.rule}: {r.violations}" for r in violations)
            ledger.event(name, "failed", 0, f"contract violated: {message}").flush()
            return "failed", 0
        results = store_checks(wh, ledger.run_id, quality.typed_table_checks(wh, typed, name))
        blocking = [r.check_name for r in results if not r.passed and r.severity == "error"]
        if blocking:
            ledger.event(name, "dq_rejected", 0, f"failed checks: {', '.join(blocking)}").flush()
            return "dq_rejected", 0
        rows = stamped(candidate.select(*typed_columns(name)), ledger.run_id)
        out = replace_snapshot(wh.spark, rows, wh.store.path(f"silver/{name}"), typed.target, rows.schema)
        ledger.event(name, "loaded", out["inserted"]).flush()
        return "loaded", out["inserted"]
    except Exception as error:  # other tables don't wait for this one
        ledger.failure(name, error)
        return "failed", 0
    finally:
        if candidate is not None:
            candidate.unpersist()


def typed_layer_load(
    wh: Warehouse,
    target: str | None = None,
    run_id: str | None = None,
    only: list[str] | None = None,
    resume: bool = False,
) -> DataFrame:
    """Build, check and publish the typed tables for a target snapshot.

    Returns one row per table: ``table_name, status, rows_inserted,
    effective_snapshot_id``.  Raises before any write if a source table was
    never loaded as of the target."""
    target = target or wh.newest_snapshot()
    eff = wh.effective(target)
    run_id = run_id or str(uuid.uuid4())
    ledger = Ledger(wh, run_id, "silver", target)
    if not resume:
        ledger.event(None, "started").flush()
    typed = TypedLayer(wh, target, keep_raw=True)
    rows = []
    for name in only if only is not None else TYPED_TABLES:
        status, inserted = _load_typed_table(wh, typed, name, ledger)
        rows.append((name, status, inserted, eff[TYPED_SOURCES[name][0]]))
    if any(r[1] == "loaded" for r in rows):
        store_checks(wh, run_id, quality.typed_cross_checks(TypedLayer(wh, target)))
        append_lineage(wh, run_id, [r[0] for r in rows if r[1] == "loaded"])
    ledger.event(None, _run_status(wh, run_id)).flush()
    return _outcomes(wh, rows, OUTCOME_SCHEMA + ", effective_snapshot_id string")


def _run_snapshot(wh: Warehouse, run_id: str, layer: str) -> str:
    rows = (
        wh.events()
        .where((F.col("run_id") == run_id) & (F.col("layer") == layer))
        .agg(F.max(F.struct("event_time", "event_id", "snapshot_id")).alias("_n"))
        .collect()
    )
    if not rows or rows[0]["_n"] is None:
        raise LookupError(f"no {layer} run {run_id!r} in the ledger")
    return rows[0]["_n"]["snapshot_id"]


def _unfinished(wh: Warehouse, run_id: str, expected: list[str]) -> list[str]:
    state = load_ledger_state(wh.events().where(F.col("run_id") == run_id))
    done = {r.target for r in state.where(F.col("status") == "loaded").select("target").collect()}
    return [t for t in expected if t not in done]


def typed_layer_resume(wh: Warehouse, run_id: str) -> DataFrame:
    """Restart a stopped typed-layer run under the same run id and snapshot,
    loading only the tables not yet loaded in it (rejected and failed ones
    included); the run status is recomputed from the whole run history."""
    target = _run_snapshot(wh, run_id, "silver")
    todo = _unfinished(wh, run_id, TYPED_TABLES)
    out = typed_layer_load(wh, target, run_id=run_id, only=todo, resume=True)
    return out.select("table_name", "status", "rows_inserted")


def default_resume_run(wh: Warehouse, layer: str) -> str:
    """The latest-started ``layer`` run that still has tables to load."""
    from strata.plans.audit import pending_tables
    from strata.plans.snapshots import run_states

    pending = pending_tables(wh.events()).select("run_id").distinct()
    runs = run_states(wh.events()).where(F.col("layer") == layer)
    pick = runs.join(pending, "run_id", "left_semi").agg(F.max(F.struct("started_at", "run_id")).alias("_n")).collect()
    if pick and pick[0]["_n"] is not None:
        return pick[0]["_n"]["run_id"]
    pick = runs.agg(F.max(F.struct("started_at", "run_id")).alias("_n")).collect()
    if not pick or pick[0]["_n"] is None:
        raise LookupError(f"no {layer} run in the ledger")
    return pick[0]["_n"]["run_id"]


# --------------------------------------------------------------------------- star layer


def _load_star_table(wh: Warehouse, star: StarLayer, name: str, target: str, ledger: Ledger) -> tuple[str, int]:
    ledger.event(name, "pending").flush()
    candidate = None
    try:
        candidate = star[name].persist(StorageLevel.MEMORY_AND_DISK)
        if name == "dim_dates":
            path = wh.store.path("dim_dates")
            stored = wh.store.read("dim_dates") if wh.store.exists("dim_dates") else None
            fresh = insert_if_absent(candidate, stored, ["date_key"])
            obs = Observation("new_dates")
            fresh.observe(obs, F.count(F.lit(1)).alias("n")).write.mode("append").parquet(path)
            n = int(obs.get.get("n", 0) or 0)
            ledger.event(name, "loaded", n).flush()
            return "loaded", n
        counts = quality.star_key_counts(candidate, name)
        found = counts.collect()
        nulls, repeated = found[0]["_null_keys"], found[0]["_rows"] - found[0]["_keys"]
        if nulls or repeated:
            ledger.event(name, "failed", 0, f"key violated: {nulls} null, {repeated} repeated").flush()
            return "failed", 0
        store_checks(wh, ledger.run_id, quality.star_table_checks(wh.spark.createDataFrame(found, counts.schema), name))
        if found[0]["_rows"] == 0:
            ledger.event(name, "dq_rejected", 0, "table is empty").flush()
            return "dq_rejected", 0
        rows = stamped(candidate.withColumn("_snapshot_id", F.lit(target)), ledger.run_id)
        out = replace_snapshot(wh.spark, rows, wh.store.path(f"gold/{name}"), target, rows.schema)
        ledger.event(name, "loaded", out["inserted"]).flush()
        return "loaded", out["inserted"]
    except Exception as error:  # other tables don't wait for this one
        ledger.failure(name, error)
        return "failed", 0
    finally:
        if candidate is not None:
            candidate.unpersist()


def _published_star(wh: Warehouse, name: str, target: str) -> DataFrame:
    """A star table's rows as stored for a snapshot, so that checks needn't build them again."""
    return read_versions(wh.spark, wh.store.path(f"gold/{name}")).where(F.col("_snapshot_id") == target)


def default_star_target(wh: Warehouse) -> str:
    rows = latest_good_snapshot(wh.events()).collect()
    if not rows:
        raise LookupError("no typed-layer run succeeded: no snapshot for the star layer")
    return rows[0]["snapshot_id"]


def star_layer_load(
    wh: Warehouse,
    target: str | None = None,
    run_id: str | None = None,
    only: list[str] | None = None,
    resume: bool = False,
    typed: TypedLayer | PublishedTyped | None = None,
) -> DataFrame:
    """Build, check and publish the star tables for a snapshot (default: that
    of the latest successful typed-layer run) from its typed rows, or from
    those given."""
    target = target or default_star_target(wh)
    run_id = run_id or str(uuid.uuid4())
    ledger = Ledger(wh, run_id, "gold", target)
    if not resume:
        ledger.event(None, "started").flush()
    typed = typed or TypedLayer(wh, target)
    star = StarLayer(typed)
    rows = []
    for name in only if only is not None else STAR_TABLES:
        status, inserted = _load_star_table(wh, star, name, target, ledger)
        rows.append((name, status, inserted))
    if any(r[0] == "fact_order_items" and r[1] == "loaded" for r in rows):
        loaded = [name for name, status, _ in rows if status == "loaded" and name in STAR_KEYS]
        built = {name: star[name] for name in STAR_TABLES} | {name: _published_star(wh, name, target) for name in loaded}
        store_checks(wh, run_id, quality.star_cross_checks(typed, built))
    if any(r[1] == "loaded" for r in rows):
        append_lineage(wh, run_id, [r[0] for r in rows if r[1] == "loaded"])
    ledger.event(None, _run_status(wh, run_id)).flush()
    return _outcomes(wh, rows)


def star_layer_resume(wh: Warehouse, run_id: str) -> DataFrame:
    """Restart a stopped star-layer run, loading only tables not yet loaded."""
    target = _run_snapshot(wh, run_id, "gold")
    todo = _unfinished(wh, run_id, STAR_TABLES)
    return star_layer_load(wh, target, run_id=run_id, only=todo, resume=True)


# --------------------------------------------------------------------------- raw layer


def changed_files(incoming: DataFrame, history: DataFrame) -> DataFrame:
    """``filename, load``: load a file that was never recorded, or whose hash
    differs from its newest recorded hash (a NULL on either side differs)."""
    latest = history.groupBy("filename").agg(F.max(F.struct("created_at", "file_hash")).alias("_n"))
    joined = incoming.select("filename", "file_hash").join(latest, "filename", "left")
    same = F.col("_n").isNotNull() & (F.col("file_hash") == F.col("_n.file_hash"))
    return joined.select("filename", (~F.coalesce(same, F.lit(False))).alias("load"))


def raw_landing_ingest(
    wh: Warehouse, landing_dir: str, snapshot_id: str, run_id: str | None = None
) -> DataFrame:
    """Load one snapshot's landed CSV files into the raw tables.

    A file whose hash equals its newest recorded hash is ``skipped``; a file
    with a record of the wrong field count is ``failed`` (only that file);
    the rest are ``loaded``: their records are stamped with the snapshot,
    run, load time and file name and replace the snapshot's earlier rows of
    the same file; rows of other files stay.  Manifest rows are recorded for loaded files, raw-layer
    checks are stored, and file and run events are appended.

    Returns ``filename, table_name, status, rows_inserted`` per landed file.
    """
    prints = file_fingerprint(wh.spark, landing_dir, "*.csv").withColumn(
        "path", F.concat(F.lit(landing_dir.rstrip("/") + "/"), F.col("filename"))
    )
    rows = ingest_files(wh, prints.collect(), snapshot_id, run_id)
    return _outcomes(wh, rows, "filename string, table_name string, status string, rows_inserted bigint")


def ingest_files(wh: Warehouse, files: list, snapshot_id: str, run_id: str | None = None) -> list[tuple]:
    """Ingest landed files described by rows with ``path, filename,
    file_hash, file_size_bytes`` (one row per file, computed by executors).

    A run id that already has outcomes in the ledger continues that run: files
    it loaded are reported again, not loaded again or taken for unchanged.

    Returns ``(filename, table_name, status, rows_inserted)`` per file of a
    contracted table."""
    spark = wh.spark
    run_id = run_id or str(uuid.uuid4())
    ledger = Ledger(wh, run_id, "bronze", snapshot_id)
    ledger.event(None, "started").flush()
    listing = {}
    for r in files:
        table = r.filename.split("_dataset_")[0] if "_dataset_" in r.filename else None
        if table in RAW_COLUMNS:
            listing[r.filename] = (r, table)
    incoming = spark.createDataFrame(
        [(f, r.file_hash) for f, (r, _) in listing.items()], "filename string, file_hash string"
    )
    plan = {r.filename: r.load for r in changed_files(incoming, wh.manifest()).collect()}
    earlier = load_ledger_state(wh.events().where(F.col("run_id") == run_id)).where("status = 'loaded'")
    results = {r.target: (r.target, listing[r.target][1], "loaded", r.rows_inserted) for r in earlier.collect() if r.target in listing}
    loaded_at = _now()
    for table in RAW_TABLES:
        names = sorted(f for f, (_, t) in listing.items() if t == table and f not in results)
        to_load = [f for f in names if plan.get(f, True)]
        for f in names:
            if f not in to_load:
                results[f] = (f, table, "skipped", 0)
        if not to_load:
            continue
        for f in to_load:
            ledger.event(f, "pending")
        ledger.flush()
        records = read_records(spark, [listing[f][0].path for f in to_load], csv_schema(table)).withColumn(
            "_source_file", F.regexp_extract("_path", r"([^/]+)$", 1)
        )
        records = records.persist(StorageLevel.MEMORY_AND_DISK)
        per_file = {
            r._source_file: (r.n, r.bad)
            for r in records.groupBy("_source_file")
            .agg(F.count(F.lit(1)).alias("n"), F.count_if("_malformed").alias("bad"))
            .collect()
        }
        good = [f for f in to_load if per_file.get(f, (0, 0))[1] == 0]
        if good:
            stamped = records.where(F.col("_source_file").isin(*good)).select(
                *RAW_COLUMNS[table],
                F.lit(snapshot_id).alias("_snapshot_id"),
                F.lit(run_id).alias("_run_id"),
                F.lit(loaded_at).cast("timestamp").alias("_inserted_at"),
                "_source_file",
            )
            replace_files(stamped, wh.store.path(raw_table_name(table)), snapshot_id, good)
        records.unpersist()
        for f in to_load:
            n, bad = per_file.get(f, (0, 0))
            if bad:
                results[f] = (f, table, "failed", 0)
                ledger.event(f, "failed", 0, f"{bad} malformed records")
            else:
                results[f] = (f, table, "loaded", n)
                ledger.event(f, "loaded", n)
        ledger.flush()
    loaded = [f for f, r in results.items() if r[2] == "loaded"]
    if loaded:
        new_rows = [
            (snapshot_id, f, listing[f][0].file_hash, listing[f][0].file_size_bytes, results[f][3], None, _now())
            for f in loaded
        ]
        spark.createDataFrame(new_rows, MANIFEST_SCHEMA).write.mode("append").parquet(wh.store.path("file_manifest"))
        wh.forget()
        store_checks(wh, run_id, quality.raw_layer_checks(wh, snapshot_id))
    ledger.event(None, _run_status(wh, run_id)).flush()
    return sorted(results.values())


def manifest_upsert(old: DataFrame, new: DataFrame) -> DataFrame:
    """Insert new manifest keys; update hash, size and count of existing ones,
    keeping their recorded time and header definition."""
    return upsert_by_key(old, new, ["snapshot_id", "filename"], ["file_hash", "file_size_bytes", "row_count"])


def warehouse_refresh(wh: Warehouse, landing_dir: str, snapshot_id: str) -> DataFrame:
    """Land a snapshot, then build its typed and star layers, with checks and audit.

    Returns the outcome of the three runs (as :func:`run_outcome` folds them)
    with their layer."""
    from strata.plans.audit import run_outcome

    runs = {"bronze": str(uuid.uuid4()), "silver": str(uuid.uuid4()), "gold": str(uuid.uuid4())}
    raw_landing_ingest(wh, landing_dir, snapshot_id, run_id=runs["bronze"]).collect()
    wh.forget()
    typed_layer_load(wh, snapshot_id, run_id=runs["silver"]).collect()
    star_layer_load(wh, snapshot_id, run_id=runs["gold"]).collect()
    layers = wh.spark.createDataFrame(list(runs.items()), "layer string, run_id string")
    return F.broadcast(layers).join(run_outcome(wh.events(), wh.checks()), "run_id")
