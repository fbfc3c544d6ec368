"""Access to the warehouse's tables: raw landings, manifest and audit history.

A :class:`Warehouse` reads every table from its input folders (what has been
landed and recorded so far) plus its own writable root (what this library
has written since); appended audit rows and published table versions are
therefore visible to the next step without copying the inputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.plans.model import RAW_TABLES, raw_schema, raw_table_name
from strata.plans.snapshots import newest_snapshot_id, resolve_effective
from strata.session import ensure_session
from strata.sources.tables import TableStore

MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("snapshot_id", T.StringType()),
        T.StructField("filename", T.StringType()),
        T.StructField("file_hash", T.StringType()),
        T.StructField("file_size_bytes", T.LongType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("header_def", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)

EVENTS_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("layer", T.StringType()),
        T.StructField("snapshot_id", T.StringType()),
        T.StructField("target", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("rows_inserted", T.LongType()),
        T.StructField("message", T.StringType()),
        T.StructField("event_time", T.TimestampType()),
    ]
)

CHECKS_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("check_name", T.StringType()),
        T.StructField("passed", T.BooleanType()),
        T.StructField("severity", T.StringType()),
        T.StructField("details", T.StringType()),
        T.StructField("checked_at", T.TimestampType()),
    ]
)


class Warehouse:
    """The warehouse's tables, read from ``inputs`` and a writable ``root``."""

    def __init__(self, spark: SparkSession, inputs: list[str] | str, root: str | None = None):
        self.spark = ensure_session(spark)
        self.store = TableStore(spark, [inputs] if isinstance(inputs, str) else inputs, root)
        self._effective: dict[str, dict[str, str]] = {}

    @property
    def root(self) -> str | None:
        return self.store.root

    def raw(self, table: str) -> DataFrame:
        """All versions of raw ``table`` (business columns text)."""
        return self.store.read(raw_table_name(table), raw_schema(table), given=True)

    def raw_at(self, table: str, snapshot_id: str) -> DataFrame:
        return self.raw(table).where(F.col("_snapshot_id") == F.lit(snapshot_id))

    def manifest(self) -> DataFrame:
        """One entry per snapshot and file.

        Loads only append; a file loaded again keeps the time of its first
        entry and has the hash, size and count of its last."""
        rows = self.store.read("file_manifest", MANIFEST_SCHEMA)
        if self.root is None:
            return rows
        newest = F.max(F.struct("created_at", "file_hash", "file_size_bytes", "row_count", "header_def")).alias("n")
        folded = rows.groupBy("snapshot_id", "filename").agg(newest, F.min("created_at").alias("created_at"))
        return folded.select("snapshot_id", "filename", "n.file_hash", "n.file_size_bytes", "n.row_count", "n.header_def", "created_at")

    def events(self) -> DataFrame:
        return self.store.read("load_events", EVENTS_SCHEMA)

    def checks(self) -> DataFrame:
        return self.store.read("check_results", CHECKS_SCHEMA)

    def newest_snapshot(self) -> str:
        return newest_snapshot_id(self.manifest())

    def effective(self, target: str, required: list[str] | None = None) -> dict[str, str]:
        """Effective snapshot of each raw table as of ``target`` (cached)."""
        if target not in self._effective:
            self._effective[target] = resolve_effective(self.manifest(), target, required=[])
        found = self._effective[target]
        missing = sorted(set(required if required is not None else RAW_TABLES) - set(found))
        if missing:
            raise LookupError(
                f"no manifest row at or before snapshot {target!r} for tables: {', '.join(missing)}"
            )
        return found

    def forget(self) -> None:
        """Drop cached snapshot resolutions after the manifest changed."""
        self._effective.clear()
