"""Safe casts, calendar parts and derived measures on hand-built values."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from strata.functions import (
    calendar,
    date_spine,
    delivery_metrics,
    normalize_code,
    product_volume,
    safe_cast_decimal,
    safe_cast_double,
    safe_cast_integer,
    safe_cast_smallint,
    safe_cast_timestamp,
)


def _cast(spark, fn, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_integer_cast(spark):
    got = _cast(spark, safe_cast_integer, ["1", " 7 ", "+3", "-2", "12.0", "n/a", "", None, "2147483648", "1_000"])
    assert got == [1, 7, 3, -2, None, None, None, None, None, None]


def test_smallint_cast(spark):
    assert _cast(spark, safe_cast_smallint, ["0", "5", "", "40000"]) == [0, 5, None, None]


def test_money_cast_rounds_half_away_from_zero(spark):
    got = _cast(spark, safe_cast_decimal, ["99.90", "1.005", "-1.005", "R$ 10.00", "1,50", "1e2", "NaN", ".5", "7"])
    assert got == [
        Decimal("99.90"),
        Decimal("1.01"),
        Decimal("-1.01"),
        None,
        None,
        None,
        None,
        Decimal("0.50"),
        Decimal("7.00"),
    ]


def test_double_cast(spark):
    assert _cast(spark, safe_cast_double, ["-23.5505", "1d", "1e999", None]) == [-23.5505, None, None, None]


def test_timestamp_cast(spark):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    got = _cast(
        spark,
        safe_cast_timestamp,
        [
            "2023-01-01 10:00:00",
            "2023-01-01T10:00",
            "2023-01-01",
            " 2023-01-01 10:00:00.5 ",
            "not_a_date",
            "01/02/2023 10:00",
            "2023-02-30 00:00:00",
            "2023",
            "10:00:00",
            "",
        ],
    )
    assert got == [
        dt.datetime(2023, 1, 1, 10, 0),
        dt.datetime(2023, 1, 1, 10, 0),
        dt.datetime(2023, 1, 1),
        dt.datetime(2023, 1, 1, 10, 0, 0, 500000),
        None,
        None,
        None,
        None,
        None,
        None,
    ]


def test_normalize_code(spark):
    assert _cast(spark, normalize_code, [" sp ", "Rj", None]) == ["SP", "RJ", None]


def test_calendar_of_new_year_2023(spark):
    df = spark.createDataFrame([(dt.date(2023, 1, 1),)], "date_key date")
    row = calendar(df).collect()[0]
    assert tuple(row) == (dt.date(2023, 1, 1), 2023, 1, 1, "January", 52, 0, "Sunday", True, "2023-01")


def test_date_spine_is_gap_free_and_empty_without_times(spark):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    df = spark.createDataFrame(
        [(dt.datetime(2023, 1, 30, 23, 0),), (dt.datetime(2023, 2, 2, 1, 0),), (None,)], "ts timestamp"
    )
    assert [r[0] for r in date_spine(df, "ts").orderBy("date_key").collect()] == [
        dt.date(2023, 1, 30),
        dt.date(2023, 1, 31),
        dt.date(2023, 2, 1),
        dt.date(2023, 2, 2),
    ]
    empty = spark.createDataFrame([(None,)], "ts timestamp")
    assert date_spine(empty, "ts").count() == 0


def test_delivery_metrics_subtract_dates_but_compare_times(spark):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    df = spark.createDataFrame(
        [
            (dt.date(2023, 1, 1), dt.datetime(2023, 1, 5, 14, 0), dt.datetime(2023, 1, 5, 0, 0)),
            (dt.date(2023, 1, 1), dt.datetime(2023, 1, 3, 14, 0), dt.datetime(2023, 1, 5, 0, 0)),
            (dt.date(2023, 1, 1), None, dt.datetime(2023, 1, 5, 0, 0)),
        ],
        "p date, d timestamp, e timestamp",
    )
    got = [tuple(r) for r in df.select(*delivery_metrics(F.col("p"), F.col("d"), F.col("e"))).collect()]
    assert got == [(4, 0, False), (2, -2, True), (None, None, None)]


def test_product_volume_is_null_on_missing_factor_or_overflow(spark):
    df = spark.createDataFrame([(30, 10, 20), (None, 1, 1), (99999, 99999, 99999)], "l int, h int, w int")
    got = [r[0] for r in df.select(product_volume(F.col("l"), F.col("h"), F.col("w"))).collect()]
    assert got == [6000, None, None]
