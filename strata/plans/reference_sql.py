"""Building blocks of the reference SQL (DuckDB dialect) that states what the
jobs return, over the landed tables registered as views under their names.

Each job module keeps its own statements beside its code; this module holds
the pieces they share: the default target snapshot, the as-of resolution of
effective snapshots, and the guarded text casts.
"""

from __future__ import annotations

from strata.functions.casts import DECIMAL_PATTERN, INTEGER_PATTERN, TIMESTAMP_PATTERN


def _full(pattern: str) -> str:
    return pattern.removeprefix("^").removesuffix("$")


def ts_sql(col: str) -> str:
    return (
        f"CASE WHEN regexp_full_match(trim({col}), '{_full(TIMESTAMP_PATTERN)}') "
        f"THEN TRY_CAST(trim({col}) AS TIMESTAMP) END"
    )


def int_sql(col: str, target: str = "INTEGER") -> str:
    return f"CASE WHEN regexp_full_match(trim({col}), '{_full(INTEGER_PATTERN)}') THEN TRY_CAST(trim({col}) AS {target}) END"


def money_sql(col: str) -> str:
    return (
        f"CASE WHEN regexp_full_match(trim({col}), '{_full(DECIMAL_PATTERN)}') "
        f"THEN TRY_CAST(trim({col}) AS DECIMAL(12,2)) END"
    )


def double_sql(col: str) -> str:
    return f"CASE WHEN regexp_full_match(trim({col}), '{_full(DECIMAL_PATTERN)}') THEN TRY_CAST(trim({col}) AS DOUBLE) END"


# Default target (newest manifest row), its cutoff and each raw table's
# effective snapshot as of that cutoff.
TARGET_CTES = """
target AS (
  SELECT snapshot_id AS t FROM file_manifest ORDER BY created_at DESC, snapshot_id DESC LIMIT 1
),
cutoff AS (
  SELECT max(created_at) AS c FROM file_manifest WHERE snapshot_id = (SELECT t FROM target)
),
eff AS (
  SELECT tbl, snapshot_id AS e FROM (
    SELECT split_part(filename, '_dataset_', 1) AS tbl, snapshot_id,
           row_number() OVER (PARTITION BY split_part(filename, '_dataset_', 1)
                              ORDER BY created_at DESC, snapshot_id DESC) AS rn
    FROM file_manifest
    WHERE created_at <= (SELECT c FROM cutoff) AND position('_dataset_' IN filename) > 0
  ) WHERE rn = 1
)"""


def at_effective(table: str) -> str:
    """Predicate selecting a raw table's rows at its effective snapshot."""
    return f"_snapshot_id = (SELECT e FROM eff WHERE tbl = '{table}')"


def with_target(select: str) -> str:
    return f"WITH {TARGET_CTES}\n{select}"
