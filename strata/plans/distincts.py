"""Distinct counts over any range of snapshots, from stored summaries.

Each raw table, snapshot and column has one stored HyperLogLog sketch.  Sketches
merge, so a range of snapshots is answered without reading its rows, and a new
snapshot costs one scan of itself.  A snapshot is summarised once; rows that
replace it later are not seen.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.plans.model import RAW_COLUMNS
from strata.plans.snapshots import snapshot_cutoffs
from strata.plans.warehouse import Warehouse

SUMMARIES = "distinct_summaries"
SUMMARY_SCHEMA = "table_name string, snapshot_id string, column_name string, rows long, sketch binary"
#: Log2 of a sketch's registers; 14 gives a standard error below 1 %.
PRECISION = 14


def _summaries(wh: Warehouse, table: str, known: DataFrame) -> DataFrame:
    """One sketch per column of each snapshot of a table that has none yet."""
    done = [r.snapshot_id for r in known.where(F.col("table_name") == table).select("snapshot_id").distinct().collect()]
    rows = wh.raw(table).where(F.col("_snapshot_id").isNotNull() & ~F.col("_snapshot_id").isin(done))
    # Sketches pass over empty texts, so each value gets a letter in front.
    values = [F.struct(F.lit(c).alias("column_name"), F.concat(F.lit("v"), F.col(c)).alias("_v")) for c in RAW_COLUMNS[table]]
    long = rows.select(F.col("_snapshot_id").alias("snapshot_id"), F.inline(F.array(*values)))
    sketched = long.groupBy("snapshot_id", "column_name").agg(F.count(F.lit(1)).alias("rows"), F.hll_sketch_agg("_v", PRECISION).alias("sketch"))
    return sketched.select(F.lit(table).alias("table_name"), "snapshot_id", "column_name", "rows", "sketch")


def summarise_new_snapshots(wh: Warehouse) -> DataFrame:
    """Store the summaries of snapshots that have none; returns all of them."""
    path = wh.store.path(SUMMARIES)
    known = wh.spark.createDataFrame([], SUMMARY_SCHEMA)
    if wh.store.exists(SUMMARIES):
        known = wh.spark.read.schema(SUMMARY_SCHEMA).parquet(path)
    reduce(DataFrame.unionByName, [_summaries(wh, t, known) for t in RAW_COLUMNS]).write.mode("append").parquet(path)
    return wh.spark.read.schema(SUMMARY_SCHEMA).parquet(path)


def distinct_over_snapshots(summaries: DataFrame, manifest: DataFrame) -> DataFrame:
    """Rows and estimated distinct non-NULL values of each column, for every range
    of its table's snapshots in the order of their newest manifest times."""
    recorded = summaries.join(snapshot_cutoffs(manifest).where(F.col("cutoff").isNotNull()), "snapshot_id")
    column = ["table_name", "column_name"]
    placed = recorded.withColumn("_at", F.row_number().over(Window.partitionBy(*column).orderBy("cutoff", "snapshot_id")))
    # A range grows from its first snapshot, one merge for each further one.
    starts = placed.withColumn("_from", F.explode(F.sequence(F.lit(1), F.col("_at"))))
    growing = Window.partitionBy(*column, "_from").orderBy("_at").rowsBetween(Window.unboundedPreceding, 0)
    return starts.select(
        *column,
        F.first("snapshot_id").over(growing).alias("first_snapshot_id"),
        F.col("snapshot_id").alias("last_snapshot_id"),
        F.sum("rows").over(growing).alias("rows"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(growing)).alias("distinct_estimate"),
    )
