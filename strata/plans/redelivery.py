"""Files that are delivered again and again: load what is new, keep the rest.

A delivery is skipped if its text equals the newest manifest entry of its file
name, whatever the snapshot, and fails alone if a record is malformed.  So each
verdict depends on those before it.  Deliveries are sorted by file name and time
and read as a stream of light rows (hashes and counts, no text); a task keeps one
small entry per snapshot of the file name at hand.  Only the last text loaded for
a snapshot and file is parsed into rows.
"""

from __future__ import annotations

import uuid
from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions import csv_text
from strata.plans import quality
from strata.plans.model import RAW_COLUMNS, file_prefix, raw_table_name
from strata.plans.publish import Ledger, _now, _run_status, store_checks
from strata.plans.snapshots import table_of_file
from strata.plans.warehouse import Warehouse
from strata.session import fresh_dir
from strata.sources.writes import replace_files

VERDICT_SCHEMA = (
    "landing_id long, snapshot_id string, filename string, table_name string, status string, "
    "rows_inserted long, rows_stored long, turn long, file_hash string, file_size_bytes long"
)


def _per_table(of) -> Column:
    """``of(width)`` for the width of the row's table."""
    return F.coalesce(*[F.when(F.col("table_name") == t, of(len(columns))) for t, columns in RAW_COLUMNS.items()])


def _verdicts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Decide on deliveries sorted by file name, recorded entries first."""
    name, held, newest, turn = None, {}, None, 0
    for batch in batches:
        out = []
        for row in batch.itertuples(index=False):
            if row.filename != name:
                name, held, newest, turn = row.filename, {}, None, 0
            entry = (row.file_hash, row.records)
            if row.recorded:
                held[row.snapshot_id], newest = entry, row.snapshot_id
                continue
            if held and held[newest][0] == row.file_hash:
                status = "skipped"
            elif not row.good:
                status = "failed"
            else:
                status = "loaded"
                if row.snapshot_id not in held:
                    newest = row.snapshot_id
                held[row.snapshot_id] = entry
            turn += 1
            inserted = row.records if status == "loaded" else 0
            stored = held.get(row.snapshot_id, (None, 0))[1]
            out.append((row.landing_id, row.snapshot_id, name, row.table_name, status, inserted, stored, turn, row.file_hash, row.file_size_bytes))
        yield pd.DataFrame(out, columns=[c.split()[0] for c in VERDICT_SCHEMA.split(", ")])


def judge_deliveries(deliveries: DataFrame, manifest: DataFrame) -> DataFrame:
    """What becomes of each delivery, given the manifest before the first one.

    ``deliveries`` has ``landing_id, landed_at, snapshot_id, filename, content``
    (NULL content: an empty file); those of no raw table are left out."""
    named = deliveries.where(F.col("filename").rlike(rf"(?s)\A(?:{'|'.join(map(file_prefix, RAW_COLUMNS))}).*\.csv\z"))
    text = F.coalesce("content", F.lit(""))
    files = named.withColumn("table_name", table_of_file(F.col("filename"))).select(
        "landing_id", "snapshot_id", "filename", "table_name",
        F.lit(False).alias("recorded"),
        F.col("landed_at").alias("at"),
        F.sha2(text, 256).alias("file_hash"),
        F.octet_length(text).cast("long").alias("file_size_bytes"),
        _per_table(lambda width: csv_text.well_formed(text, width)).alias("good"),
        _per_table(lambda width: F.size(csv_text.records(text, width))).cast("long").alias("records"),
    )
    entries = manifest.select(
        F.lit(0).cast("long").alias("landing_id"), "snapshot_id", "filename", F.lit("").alias("table_name"),
        F.lit(True).alias("recorded"),
        F.col("created_at").alias("at"),
        "file_hash",
        F.lit(0).cast("long").alias("file_size_bytes"),
        F.lit(True).alias("good"),
        F.coalesce("row_count", F.lit(0)).cast("long").alias("records"),
    )
    ordered = files.unionByName(entries).repartition("filename")
    ordered = ordered.sortWithinPartitions("filename", F.desc("recorded"), "at", "landing_id")
    return ordered.mapInPandas(_verdicts, VERDICT_SCHEMA)


def _store_rows(wh: Warehouse, deliveries: DataFrame, loads: DataFrame, run_id: str, now) -> list[str]:
    """Replace the raw rows of every file loaded, by its last load; returns the snapshots."""
    last = loads.groupBy("snapshot_id", "filename", "table_name").agg(F.max_by("landing_id", "turn").alias("landing_id"))
    targets = defaultdict(list)
    for row in last.collect():  # names only
        targets[row.table_name, row.snapshot_id].append(row.filename)
    texts = deliveries.select("landing_id", F.coalesce("content", F.lit("")).alias("_text")).join(last, "landing_id")
    for (table, snapshot_id), names in targets.items():
        columns = RAW_COLUMNS[table]
        chosen = texts.where((F.col("table_name") == table) & (F.col("snapshot_id") == snapshot_id))
        lines = chosen.select("filename", F.explode(csv_text.records(F.col("_text"), len(columns))).alias("_record"))
        values = lines.select("filename", csv_text.fields(F.col("_record"), len(columns)).alias("_v"))
        rows = values.select(
            *[F.col("_v")[i].alias(c) for i, c in enumerate(columns)],
            F.lit(snapshot_id).alias("_snapshot_id"),
            F.lit(run_id).alias("_run_id"),
            F.lit(now).cast("timestamp").alias("_inserted_at"),
            F.col("filename").alias("_source_file"),
        )
        replace_files(rows, wh.store.path(raw_table_name(table)), snapshot_id, names)
    return sorted({snapshot_id for _, snapshot_id in targets})


def land_deliveries(wh: Warehouse, deliveries: DataFrame, run_id: str | None = None) -> DataFrame:
    """Load deliveries into the raw tables in the order of ``landed_at, landing_id``.

    Rows are stored before the manifest records them, so a run that stopped can
    be repeated.  Returns one row per delivery: ``landing_id, snapshot_id,
    filename, table_name, status, rows_inserted`` and ``rows_stored``, the rows
    then held for its snapshot and file."""
    spark, run_id, now = wh.spark, run_id or str(uuid.uuid4()), _now()
    path = fresh_dir(spark, "deliveries")
    judge_deliveries(deliveries, wh.manifest()).write.parquet(path)
    judged = spark.read.parquet(path)
    newest = judged.agg(F.max_by("snapshot_id", "landing_id")).first()[0]
    result = judged.select("landing_id", "snapshot_id", "filename", "table_name", "status", "rows_inserted", "rows_stored")
    if newest is None:
        return result
    ledger = Ledger(wh, run_id, "bronze", newest)
    ledger.event(None, "started").flush()
    loads = judged.where(F.col("status") == "loaded")
    snapshots = _store_rows(wh, deliveries, loads, run_id, now)

    # Deliveries of a file follow each other by a microsecond, so the newest wins in every fold.
    at = F.timestamp_micros(F.unix_micros(F.lit(now).cast("timestamp")) + F.col("turn"))
    loads.select(
        "snapshot_id", "filename", "file_hash", "file_size_bytes", F.col("rows_inserted").alias("row_count"),
        F.lit(None).cast("string").alias("header_def"), at.alias("created_at"),
    ).write.mode("append").parquet(wh.store.path("file_manifest"))
    wh.forget()
    first_id = ledger._event_id()
    judged.where(F.col("status") != "skipped").select(
        (F.lit(first_id) + F.monotonically_increasing_id()).alias("event_id"),
        F.lit(run_id).alias("run_id"), F.lit("bronze").alias("layer"), "snapshot_id", F.col("filename").alias("target"), "status", "rows_inserted",
        F.when(F.col("status") == "failed", F.lit("a record is malformed or has the wrong number of fields")).alias("message"),
        at.alias("event_time"),
    ).write.mode("append").parquet(wh.store.path("load_events"))
    for snapshot_id in snapshots:
        store_checks(wh, run_id, quality.raw_layer_checks(wh, snapshot_id))
    Ledger(wh, run_id, "bronze", newest).event(None, _run_status(wh, run_id)).flush()
    return result
