"""Calendar attributes of a date and the gap-free date spine."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CALENDAR_COLUMNS = [
    "date_key",
    "year",
    "quarter",
    "month",
    "month_name",
    "week_of_year",
    "day_of_week",
    "day_name",
    "is_weekend",
    "year_month",
]


def calendar_attributes(d: Column) -> list[Column]:
    """Columns of the calendar dimension for date ``d``.

    ``week_of_year`` is the ISO week (2023-01-01 is week 52 of calendar year
    2023); ``day_of_week`` runs from 0 for Sunday to 6 for Saturday; names are
    full English names.
    """
    dow = (F.dayofweek(d) - 1).cast("smallint")
    return [
        d.alias("date_key"),
        F.year(d).cast("smallint").alias("year"),
        F.quarter(d).cast("smallint").alias("quarter"),
        F.month(d).cast("smallint").alias("month"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.weekofyear(d).cast("smallint").alias("week_of_year"),
        dow.alias("day_of_week"),
        F.date_format(d, "EEEE").alias("day_name"),
        dow.isin(0, 6).alias("is_weekend"),
        F.date_format(d, "yyyy-MM").alias("year_month"),
    ]


def date_spine(df: DataFrame, ts_col: str) -> DataFrame:
    """One row ``date_key`` per date from the earliest to the latest non-NULL
    value of ``ts_col``, inclusive; no rows when there is none.

    The bounds come from one global aggregate (a single row), so the spine is
    generated without any join.
    """
    bounds = df.agg(
        F.to_date(F.min(ts_col)).alias("lo"), F.to_date(F.max(ts_col)).alias("hi")
    ).where(F.col("lo").isNotNull())
    return bounds.select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("date_key")
    )


def calendar(dates: DataFrame) -> DataFrame:
    """Calendar rows for a DataFrame with a ``date_key`` column."""
    return dates.select(*calendar_attributes(F.col("date_key")))
