"""Bounded, repeatable samples of labelled rows to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def per_label_sample(rows: DataFrame, label: str, key: str, most: int) -> DataFrame:
    """About ``most`` rows of each label, or all of them, chosen by a hash of ``key``."""
    counts = rows.groupBy(label).count().collect()
    keep = F.lit(False)
    for value, count in counts:
        odds = F.pmod(F.xxhash64(F.lit("sample"), F.col(key)), F.lit(1 << 30)) < int((1 << 30) * min(1.0, most / count))
        keep = keep | ((F.col(label) == F.lit(value)) & odds)
    return rows.where(keep)
