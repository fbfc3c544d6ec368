"""Tables whose snapshots are replaced at once or not at all.

New rows of a snapshot go to a folder of their own, ``_versions/<version>``.
Only when it is complete does an empty marker file appear in ``_switches``,
whose name tells the snapshot and its version.  Creating a file is atomic, so a
reader sees the old rows or the new ones, never a part, and a write stopped
halfway leaves the old rows in use.  Older versions stay on disk, so a snapshot
can be switched back to one.  One writer per table is assumed.
"""

from __future__ import annotations

import uuid
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SNAPSHOT = "_snapshot_id"
#: Stands for a version without rows.
NO_ROWS = "none"


def _file_system(spark: SparkSession, path: str):
    new_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    return new_path, new_path(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _children(spark: SparkSession, path: str) -> list[str]:
    new_path, fs = _file_system(spark, path)
    return [s.getPath().getName() for s in fs.listStatus(new_path(path))] if fs.exists(new_path(path)) else []


def version_history(spark: SparkSession, table_path: str) -> dict[str, list[str]]:
    """Per snapshot, the versions that readers have been given, oldest first."""
    history: dict[str, list[str]] = {}
    for name in sorted(_children(spark, f"{table_path}/_switches")):
        _, version, snapshot_id = name.split(".", 2)
        history.setdefault(unquote(snapshot_id), []).append(version)
    return history


def switch_version(spark: SparkSession, table_path: str, snapshot_id: str, version: str) -> None:
    """Let readers see ``version`` of a snapshot from now on."""
    turn = 1 + max([int(name.split(".", 1)[0]) for name in _children(spark, f"{table_path}/_switches")], default=0)
    new_path, fs = _file_system(spark, table_path)
    marker = f"{table_path}/_switches/{turn:012d}.{version}.{quote(snapshot_id, safe='')}"
    if not fs.createNewFile(new_path(marker)):
        raise RuntimeError(f"another writer has just switched {table_path}")


def write_version(rows: DataFrame, table_path: str, snapshot_id: str) -> str:
    """Store rows as a version that no reader sees yet; returns its name."""
    version = uuid.uuid4().hex
    rows.withColumn(SNAPSHOT, F.lit(snapshot_id)).write.parquet(f"{table_path}/_versions/{version}")
    return version


def read_versions(spark: SparkSession, table_path: str, schema: T.StructType | None = None) -> DataFrame | None:
    """Current rows of all snapshots; None if the table has never been switched.

    Snapshots in partition folders that were never replaced are read as they are."""
    history = version_history(spark, table_path)
    if not history:
        return None
    reader = spark.read if schema is None else spark.read.schema(schema)
    current = [v[-1] for v in history.values() if v[-1] != NO_ROWS]
    last = next((v for versions in history.values() for v in versions if v != NO_ROWS), None)
    frames = []
    if current:
        frames.append(reader.parquet(*[f"{table_path}/_versions/{v}" for v in current]))
    elif last:
        frames.append(reader.parquet(f"{table_path}/_versions/{last}").where(F.lit(False)))
    partitions = [n for n in _children(spark, table_path) if n.startswith(f"{SNAPSHOT}=")]
    plain = [n for n in partitions if unquote(n.split("=", 1)[1]) not in history]
    if plain:
        frames.append(reader.option("basePath", table_path).parquet(*[f"{table_path}/{n}" for n in plain]))
    if not frames:
        return None if schema is None else spark.createDataFrame([], schema)
    return frames[0] if len(frames) == 1 else frames[0].unionByName(frames[1], allowMissingColumns=True)
