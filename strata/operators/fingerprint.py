"""Fingerprints of whole tables that don't depend on order or files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def table_fingerprint(rows: DataFrame, columns: list[str], by: str) -> DataFrame:
    """``by, rows, fingerprint`` for each value of column ``by``.

    Each row is written as text, every value with its length, so NULL, '' and
    text moved between columns differ.  Two 64-bit hashes of that text are
    summed exactly: sums don't depend on order, can be combined from any parts,
    and, unlike exclusive or, tell a repeated row from a missing one.  A task
    sends two numbers for each value of ``by``, whatever the table's size."""
    values = [F.coalesce(F.concat(F.octet_length(c), F.lit(":"), c), F.lit("-")) for c in (F.col(c).cast("string") for c in columns)]
    text = F.concat(*values)
    sums = [F.sum(F.xxhash64(F.lit(seed), text).cast("decimal(38,0)")).alias(f"sum_{seed}") for seed in (1, 2)]
    found = rows.groupBy(by).agg(F.count(F.lit(1)).alias("rows"), *sums)
    written = F.concat_ws(",", F.lit(len(columns)), "rows", "sum_1", "sum_2")
    return found.select(by, "rows", F.substring(F.sha2(written, 256), 1, 32).alias("fingerprint"))
