"""Pick one whole row per key by an ordering ("DISTINCT ON").

The preferred plan is a hash aggregate of ``min``/``max`` over a struct whose
leading fields encode the ordering: it combines map-side, so a key holding a
third of all rows is reduced to one candidate per input partition before the
shuffle, and it needs no sort.  Orderings that cannot be encoded that way
(a descending text column mixed with ascending ones) fall back to
``row_number() == 1`` over a window, which Spark plans with a partial
``WindowGroupLimit`` before the exchange.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

_NUMERIC = (
    T.ByteType,
    T.ShortType,
    T.IntegerType,
    T.LongType,
    T.FloatType,
    T.DoubleType,
    T.DecimalType,
)


@dataclass(frozen=True)
class Order:
    """One ordering term: a column name, its direction and where NULLs go."""

    column: str
    descending: bool = False
    nulls_first: bool = False


def asc(column: str, nulls_first: bool = False) -> Order:
    return Order(column, False, nulls_first)


def desc(column: str, nulls_first: bool = False) -> Order:
    return Order(column, True, nulls_first)


def _flip(c: Column, dtype: T.DataType) -> Column | None:
    """An expression whose ascending order is the descending order of ``c``."""
    if isinstance(dtype, _NUMERIC):
        return -c
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return -F.unix_micros(c.cast("timestamp"))
    if isinstance(dtype, T.DateType):
        return -F.unix_date(c)
    if isinstance(dtype, T.BooleanType):
        return ~c
    return None


def _encode(df: DataFrame, order: list[Order], mode: str) -> list[Column] | None:
    """Struct fields whose ``mode`` ('min' or 'max') winner is the first row."""
    types = {f.name: f.dataType for f in df.schema.fields}
    fields: list[Column] = []
    for i, o in enumerate(order):
        c = F.col(o.column)
        # 'min' picks the smallest struct, so descending terms are flipped there;
        # 'max' picks the largest, so ascending terms are flipped.
        value = c
        if (mode == "min") == o.descending:
            value = _flip(c, types[o.column])
            if value is None:
                return None
        null_wins = o.nulls_first
        flag = (c.isNotNull() if null_wins else c.isNull()) if mode == "min" else (
            c.isNull() if null_wins else c.isNotNull()
        )
        fields += [flag.alias(f"_f{i}"), value.alias(f"_v{i}")]
    return fields


def first_row_per_key(
    df: DataFrame, keys: list[str], order: list[Order], payload: list[str] | None = None
) -> DataFrame:
    """One row per distinct ``keys`` (NULL is one key): the first by ``order``.

    Returns ``keys`` followed by ``payload`` (default: all other columns).
    Ties that ``order`` leaves open are broken by the payload columns, so the
    result does not depend on partitioning.
    """
    if payload is None:
        payload = [c for c in df.columns if c not in keys]
    for mode in ("min", "max"):
        fields = _encode(df, order, mode)
        if fields is None:
            continue
        agg = F.min if mode == "min" else F.max
        row = F.struct(*fields, F.struct(*[F.col(c) for c in payload]).alias("_row"))
        picked = df.groupBy(*keys).agg(agg(row).alias("_pick"))
        return picked.select(*keys, *[F.col("_pick._row")[c].alias(c) for c in payload])
    sort = []
    for o in order:
        c = F.col(o.column)
        if o.descending:
            sort.append(c.desc_nulls_first() if o.nulls_first else c.desc_nulls_last())
        else:
            sort.append(c.asc_nulls_first() if o.nulls_first else c.asc_nulls_last())
    sort += [F.col(c).asc_nulls_last() for c in payload]
    w = Window.partitionBy(*keys).orderBy(*sort)
    return (
        df.withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") == 1)
        .select(*keys, *payload)
    )


def newest_row_per_key(df: DataFrame, keys: list[str], order_cols: list[str]) -> DataFrame:
    """Shortcut: the row with the greatest ``order_cols`` (NULL lowest) per key."""
    return first_row_per_key(df, keys, [desc(c) for c in order_cols])
