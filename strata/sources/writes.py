"""Writes to snapshot-partitioned Parquet tables.

Plain Parquet has no transactions, so each write is shaped to be safe to
repeat: replacing a snapshot writes a new version and switches to it, appends only add rows whose key is not yet present, and upserts
rewrite the (small) keyed table whole.
"""

from __future__ import annotations

from urllib.parse import quote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.session import fresh_dir
from strata.sources.tables import _read
from strata.sources.versions import SNAPSHOT, switch_version, write_version


def written(df: DataFrame, label: str) -> DataFrame:
    """Rows that are computed once, stored in the shared folder and read from there."""
    path = fresh_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def partition_path(table_path: str, column: str, value: str) -> str:
    return f"{table_path.rstrip('/')}/{column}={value}"


def replace_snapshot(
    spark: SparkSession, rows: DataFrame, table_path: str, snapshot_id: str, schema: T.StructType
) -> dict[str, int]:
    """Replace one snapshot's rows of a table and leave other snapshots alone.

    Readers see the earlier rows until all new ones are stored; if the write
    fails they keep them.  Writing the same rows again changes nothing; writing
    no rows leaves the snapshot empty.  Returns ``inserted``, ``deleted`` and
    ``net`` row counts; the inserted ones are counted during the write."""
    old = _read(spark, table_path, schema)
    deleted = old.where(F.col(SNAPSHOT) == F.lit(snapshot_id)).count() if old is not None else 0
    obs = Observation("replace_snapshot")
    typed = rows.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields if f.name != SNAPSHOT])
    version = write_version(typed.observe(obs, F.count(F.lit(1)).alias("n")), table_path, snapshot_id)
    switch_version(spark, table_path, snapshot_id, version)
    inserted = int(obs.get.get("n", 0) or 0)
    return {"inserted": inserted, "deleted": deleted, "net": inserted - deleted}


def replace_files(rows: DataFrame, table_path: str, snapshot_id: str, files: list[str]) -> None:
    """Replace what a table holds of some files of one snapshot.

    The table is partitioned by ``_snapshot_id`` and ``_source_file``; ``rows``
    carry both columns.  Only the partitions of ``files`` change: those with
    rows are overwritten together, those of files without a row are emptied."""
    filled = {r[0] for r in rows.select("_source_file").distinct().collect()}
    keys = ["_snapshot_id", "_source_file"]
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*keys).parquet(table_path)
    for name in files:
        if name not in filled:
            folder = quote(name, safe=" !$&()+,;<>@`|~")
            target = f"{partition_path(table_path, '_snapshot_id', snapshot_id)}/_source_file={folder}"
            rows.where(F.lit(False)).drop(*keys).write.mode("overwrite").parquet(target)


def insert_if_absent(new: DataFrame, stored: DataFrame | None, key: list[str]) -> DataFrame:
    """Rows of ``new`` (one per key) whose key is not in ``stored``: existing
    rows win and are never rewritten."""
    fresh = new.dropDuplicates(key)
    if stored is None:
        return fresh
    return fresh.join(stored.select(*key), key, "left_anti")


def upsert_by_key(old: DataFrame, new: DataFrame, key: list[str], update: list[str]) -> DataFrame:
    """Insert new keys and update the ``update`` columns of existing ones;
    other columns of existing keys keep their old values, and new keys are
    taken as given.  An update to NULL is honoured, because the choice
    follows the presence of a row, not its value."""
    o = old.withColumn("_old", F.lit(True))
    n = new.select(*key, *[F.col(c).alias(f"_n_{c}") for c in new.columns if c not in key]).withColumn(
        "_new", F.lit(True)
    )
    joined = o.join(n, key, "full")
    cols = []
    for c in old.columns:
        if c in key:
            cols.append(F.col(c))
        elif c in update:
            cols.append(F.when(F.col("_new"), F.col(f"_n_{c}")).otherwise(F.col(c)).alias(c))
        elif c in new.columns:
            cols.append(F.when(F.col("_old"), F.col(c)).otherwise(F.col(f"_n_{c}")).alias(c))
        else:
            cols.append(F.col(c))
    return joined.select(*cols)
