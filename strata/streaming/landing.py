"""Continuous ingestion of landed CSV files.

A ``binaryFile`` stream watches the landing root, where each snapshot's
files arrive in a folder named by the snapshot id.  Executors hash each new
file as part of the stream; each micro-batch then ingests its files snapshot
by snapshot, in arrival order, with the same change detection, parsing,
stamping and audit as a batch load.  The per-file outcomes of a batch are
written under the batch id with overwrite, and a batch whose run already
finished is not ingested again, so a restart neither skips nor repeats a
file.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.plans.audit import load_ledger_state
from strata.plans.model import RAW_COLUMNS
from strata.plans.publish import ingest_files
from strata.plans.warehouse import Warehouse

BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"
OUTCOME_SCHEMA = "snapshot_id string, filename string, status string, rows_inserted bigint, _batch long"


def _batch_run_id(checkpoint_dir: str, batch_id: int, snapshot_id: str) -> str:
    return str(uuid.uuid5(uuid.NAMESPACE_URL, f"{checkpoint_dir}#{batch_id}#{snapshot_id}"))


def start_landing_stream(
    wh: Warehouse, landing_root: str, outcome_dir: str, checkpoint_dir: str, files_per_batch: int | None = None
):
    """Start ingesting files that land under ``landing_root/<snapshot_id>/``."""
    spark = wh.spark
    reader = (
        spark.readStream.format("binaryFile")
        .schema(BINARY_FILE_SCHEMA)
        .option("pathGlobFilter", "*.csv")
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    files = reader.load(f"{landing_root.rstrip('/')}/*").select(
        "path",
        F.regexp_extract("path", r"([^/]+)$", 1).alias("filename"),
        F.regexp_extract("path", r"([^/]+)/[^/]+$", 1).alias("snapshot_id"),
        F.sha2("content", 256).alias("file_hash"),
        F.col("length").alias("file_size_bytes"),
        "modificationTime",
    )

    def ingest_batch(batch: DataFrame, batch_id: int) -> None:
        rows = batch.drop("content").collect()
        order: dict[str, object] = {}
        for r in rows:
            order[r.snapshot_id] = min(order.get(r.snapshot_id, r.modificationTime), r.modificationTime)
        outcomes = []
        for sid in sorted(order, key=lambda s: (order[s], s)):
            run_id = _batch_run_id(checkpoint_dir, batch_id, sid)
            mine = [r for r in rows if r.snapshot_id == sid]
            state = load_ledger_state(wh.events().where(F.col("run_id") == run_id)).collect()
            if any(r.target is None and r.status != "started" for r in state):
                # Replayed batch whose run finished: report what it did.  The ledger
                # has no load of a file whose content was known already.
                done = {r.target: (r.status, r.rows_inserted or 0) for r in state}
                names = [r.filename for r in mine if r.filename.split("_dataset_")[0] in RAW_COLUMNS and "_dataset_" in r.filename]
                outcomes += [(sid, name, *done.get(name, ("skipped", 0)), batch_id) for name in names]
                continue
            for filename, _, status, n in ingest_files(wh, mine, sid, run_id):
                outcomes.append((sid, filename, status, n, batch_id))
            wh.forget()
        spark.createDataFrame(outcomes, OUTCOME_SCHEMA).write.mode("overwrite").parquet(
            f"{outcome_dir}/batch={batch_id}"
        )

    return (
        files.writeStream.option("checkpointLocation", checkpoint_dir)
        .foreachBatch(ingest_batch)
        .trigger(availableNow=True)
        .start()
    )


def read_landing_outcomes(spark: SparkSession, outcome_dir: str) -> DataFrame:
    """Per snapshot and file, its outcome (the latest batch's, if a file
    appeared in more than one)."""
    out = spark.read.parquet(outcome_dir)
    newest = out.groupBy("snapshot_id", "filename").agg(F.max(F.struct("_batch", "status", "rows_inserted")).alias("_n"))
    return newest.select("snapshot_id", "filename", F.col("_n.status").alias("status"), F.col("_n.rows_inserted").alias("rows_inserted"))
