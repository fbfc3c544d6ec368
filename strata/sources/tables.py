"""Reading and writing the warehouse's Parquet tables.

A table is either a Parquet file ``<dir>/<name>.parquet`` or a folder
``<dir>/<name>`` with one version or partition per ``_snapshot_id``.  A :class:`TableStore`
reads a table from every folder it knows (landed inputs first, then its own
writable root) and unions what it finds, so appended history and published
versions are read together with the inputs they extend.  Snapshot ids are
always read as text through an explicit schema, so ``03f4...`` keeps its
leading zero.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.sources.versions import read_versions


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, asked of the cluster's file system.

    A storage error is raised, never read as an absent file."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def _read(spark: SparkSession, path: str, schema: T.StructType | None) -> DataFrame | None:
    if not path_exists(spark, path):
        return None
    if (versions := read_versions(spark, path, schema)) is not None:
        return versions
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path)


class TableStore:
    """Tables under one or more folders; only ``root`` is written to."""

    def __init__(self, spark: SparkSession, inputs: list[str], root: str | None = None):
        self.spark = spark
        self.inputs = [p.rstrip("/") for p in inputs]
        self.root = root.rstrip("/") if root else None

    def path(self, name: str) -> str:
        if self.root is None:
            raise ValueError("this store has no writable root")
        return f"{self.root}/{name}"

    def candidates(self, name: str) -> list[str]:
        paths = []
        for d in self.inputs:
            paths += [f"{d}/{name}.parquet", f"{d}/{name}"]
        if self.root:
            paths.append(f"{self.root}/{name}")
        return paths

    def read(self, name: str, schema: T.StructType | None = None, given: bool = False) -> DataFrame:
        """Union of every copy of ``name`` found, by column name.

        A table that this store writes starts empty; any other must exist.
        ``given`` says that the table belongs to the inputs, if there are any."""
        frames = [df for p in self.candidates(name) if (df := _read(self.spark, p, schema)) is not None]
        if not frames:
            if schema is None or self.root is None or (given and self.inputs):
                raise FileNotFoundError(f"table {name!r} not found in {self.candidates(name)}")
            return self.spark.createDataFrame([], schema)
        out = frames[0]
        for f in frames[1:]:
            out = out.unionByName(f, allowMissingColumns=True)
        if schema is not None:
            out = out.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
        return out

    def exists(self, name: str) -> bool:
        return any(_read(self.spark, p, None) is not None for p in self.candidates(name))


def snapshot_scan(df: DataFrame, snapshot_id: str, column: str = "_snapshot_id") -> DataFrame:
    """One version of a snapshot-partitioned table: an equality filter on the
    text id, which Parquet prunes by partition or row-group statistics."""
    return df.where(F.col(column) == F.lit(snapshot_id))
