"""Places of rows in a global order, without gathering any group in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.common import stored

#: Rows that one task sorts.
RANGE_ROWS = 250_000


def numbered(rows: DataFrame, order: list[str | Column], groups: tuple[str, ...] = ()) -> DataFrame:
    """``rows`` with ``place``, counted from 0 in ``order``, and ``total``, both per group.

    Rows are dealt to sorted ranges; a range's own numbers plus the rows before
    it give the places, so a group may span any number of tasks.  Group columns
    must not hold NULL.
    """
    rows = stored(rows, "rows-to-number")
    ranges = 1 + rows.count() // RANGE_ROWS
    keys = [*groups, *order]
    ordered = rows.repartitionByRange(ranges, *keys).sortWithinPartitions(*keys)
    # The number's upper bits are the range's, its lower 33 bits count the range's rows.
    ordered = stored(ordered.withColumn("_at", F.monotonically_increasing_id()), "sorted-ranges")
    ordered = ordered.withColumn("_range", F.shiftright("_at", 33))
    counts = ordered.groupBy("_range", *groups).agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    group = Window.partitionBy(*groups)
    before = F.sum("_rows").over(group.orderBy("_range")) - F.col("_rows")
    counts = counts.select("_range", *groups, (before - F.col("_first")).alias("_shift"), F.sum("_rows").over(group).alias("total"))
    placed = ordered.join(counts, ["_range", *groups]).withColumn("place", F.col("_at") + F.col("_shift"))
    return placed.select(*rows.columns, "place", "total")
