"""Join operators: lookup enrichment and orphan detection."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup_enrich(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    value_cols: dict[str, str],
) -> DataFrame:
    """Left-join a lookup on ``key`` and add its columns renamed by ``value_cols``
    (lookup name -> output name).  Unmatched rows keep NULLs; a repeated lookup
    key multiplies the row, as an equi-join does."""
    side = lookup.select(
        F.col(key).alias("_lk"), *[F.col(src).alias(dst) for src, dst in value_cols.items()]
    )
    return df.join(side, df[key] == side["_lk"], "left").drop("_lk")


def orphan_rows(child: DataFrame, parent: DataFrame, child_col: str, parent_col: str) -> DataFrame:
    """Child rows whose ``child_col`` has no parent with an equal ``parent_col``.

    A NULL foreign key finds no parent and is therefore an orphan.
    """
    keys = parent.select(F.col(parent_col).alias("_pk")).where(F.col("_pk").isNotNull()).distinct()
    return child.join(keys, child[child_col] == keys["_pk"], "left_anti")
