"""Table profiles and fused rule counts.

Every per-table statistic is computed in one aggregate over one scan; the
wide result row is turned into one row per column or rule with ``inline``,
which is a projection and costs no further job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def key_struct(key_cols: list[str]) -> Column:
    """The key as one value: a struct, so NULL parts still count as values."""
    return F.struct(*[F.col(c) for c in key_cols])


def surplus_rows(key_cols: list[str]) -> Column:
    """Rows minus distinct keys (a composite key is a tuple; NULL is a value)."""
    return F.count(F.lit(1)) - F.count_distinct(key_struct(key_cols))


def table_profile(
    df: DataFrame,
    group_cols: list[str],
    columns: list[str],
    key_cols: list[str],
    approx_rsd: float | None = None,
) -> DataFrame:
    """Per group and column: ``rows``, ``nulls`` and the group's ``surplus`` rows
    per key.  With ``approx_rsd`` the surplus is replaced by a
    ``distinct_estimate`` of each column's non-NULL values (HyperLogLog++),
    which needs no exact distinct and so no shuffle of the values.
    """
    if approx_rsd is not None:
        return _approx_profile(df, group_cols, columns, approx_rsd)
    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(columns)]
    aggs.append(F.count_distinct(key_struct(key_cols)).alias("_keys"))
    wide = df.groupBy(*group_cols).agg(*aggs)
    entries = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"_n{i}").alias("nulls"),
            (F.col("_rows") - F.col("_keys")).alias("surplus"),
        )
        for i, c in enumerate(columns)
    ]
    return wide.select(*group_cols, F.col("_rows").alias("rows"), F.inline(F.array(*entries))).select(
        *group_cols, "column_name", "rows", "nulls", "surplus"
    )


def _approx_profile(df: DataFrame, group_cols: list[str], columns: list[str], rsd: float) -> DataFrame:
    """Unpivot the columns in place (one row per value, no shuffle), then one
    sketch per group and column: every aggregate buffer holds a single
    HyperLogLog++ sketch, combined map-side."""
    long = df.select(
        *group_cols,
        F.inline(
            F.array(
                *[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("_v")) for c in columns]
            )
        ),
    )
    return long.groupBy(*group_cols, "column_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("_v").isNull()).alias("nulls"),
        F.approx_count_distinct("_v", rsd).alias("distinct_estimate"),
    ).select(*group_cols, "column_name", "rows", "nulls", "distinct_estimate")


def rule_counts(df: DataFrame, rules: list[tuple[str, Column]]) -> DataFrame:
    """Evaluate named count expressions in one aggregate; one row per rule
    with ``rule`` and ``violations``."""
    wide = df.agg(*[expr.alias(f"_r{i}") for i, (_, expr) in enumerate(rules)])
    return wide.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(name).alias("rule"), F.col(f"_r{i}").cast("bigint").alias("violations"))
                    for i, (name, _) in enumerate(rules)
                ]
            )
        )
    )


def contract_rules(
    required: list[str], key: list[str], width_cols: dict[str, int]
) -> list[tuple[str, Column]]:
    """Count expressions for a table contract: NULLs in required columns,
    surplus rows per key, and texts wider than a declared width."""
    rules = [(f"not_null_{c}", F.count_if(F.col(c).isNull())) for c in required]
    if key:
        rules.append(("key_unique", surplus_rows(key)))
    rules += [
        (f"width_{c}", F.count_if(F.length(F.col(c)) > F.lit(n))) for c, n in width_cols.items()
    ]
    return rules
