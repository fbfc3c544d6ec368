"""As-of lookup: for each target time, the newest event at or before it.

Used to find the snapshot that really holds a table's data as of a target
snapshot, when a partial snapshot skipped unchanged files.  Events and targets
are put in one order of time per group, and a running maximum carries the
newest event to each target, so the work grows with their sum.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def asof_latest(
    events: DataFrame,
    group_col: str,
    time_col: str,
    value_col: str,
    targets: DataFrame,
    target_key: str,
    target_time: str,
    groups: list[str],
) -> DataFrame:
    """Per target row and event group, the ``value_col`` of the newest event with
    ``time_col <= target_time``; ties go to the greatest value.

    Returns ``target_key, group_col, value_col`` for the given ``groups``;
    groups with no event at or before a target's time produce no row for it.
    """
    event = F.struct(F.col(time_col).alias("t"), F.col(value_col).alias("v"))
    seen = events.where(F.col(group_col).isin(*groups) & F.col(time_col).isNotNull()).select(
        F.col(group_col).alias("_g"), F.col(time_col).alias("_t"), event.alias("_e")
    )
    asked = targets.where(F.col(target_time).isNotNull()).select(
        F.explode(F.array(*[F.lit(g) for g in groups])).alias("_g"), F.col(target_time).alias("_t"), F.col(target_key).alias("_k")
    )
    upto = Window.partitionBy("_g").orderBy("_t").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    both = seen.unionByName(asked, allowMissingColumns=True).withColumn("_n", F.max("_e").over(upto))
    return both.where(F.col("_k").isNotNull() & F.col("_n").isNotNull()).select(
        F.col("_k").alias(target_key), F.col("_g").alias(group_col), F.col("_n.v").alias(value_col)
    )
