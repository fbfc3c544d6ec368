"""Repeated deliveries of landed files.  All files are made up for these tests."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import functions as F

from strata.functions import csv_text
from strata.plans.audit import load_ledger_state
from strata.plans.redelivery import land_deliveries
from strata.plans.warehouse import Warehouse

HEADER = "seller_id,seller_zip_code_prefix,seller_city,seller_state\n"
ONE, TWO = HEADER + "a,1,x,SP\n", HEADER + "a,1,x,SP\nb,2,y,RJ\n"
SCHEMA = "landing_id long, landed_at timestamp, snapshot_id string, filename string, content string"


def deliver(spark, *files, first: int = 0):
    start = datetime(2024, 1, 1)
    rows = [(first + i, start + timedelta(hours=first + i), s, f, text) for i, (s, f, text) in enumerate(files)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def outcomes(df) -> list[tuple]:
    return [(r.status, r.rows_inserted, r.rows_stored) for r in df.orderBy("landing_id").collect()]


def test_each_delivery_is_judged_by_those_before_it(spark, tmp_path):
    wh = Warehouse(spark, [], str(tmp_path / "warehouse"))
    name, other = "sellers_dataset_00_000.csv", "sellers_dataset_00_001.csv"
    found = land_deliveries(
        wh,
        deliver(
            spark,
            ("s1", name, ONE),
            ("s1", name, ONE),  # unchanged
            ("s1", name, TWO),  # corrected
            ("s1", name, HEADER + "a,1,x\n"),  # malformed: the corrected rows stay
            ("s1", other, HEADER + 'a,1,"x,SP\n'),  # a quote left open
            ("s2", name, TWO),  # unchanged since the last snapshot
            ("s2", name, ONE),
            ("s1", name, ONE),  # equals the youngest entry, which is that of s2
            ("s1", name, HEADER),  # an older entry changes and does not become the youngest
            ("s2", name, ONE),
            ("s1", other, None),  # repaired, without rows
            ("s1", name + ".part", ONE),
        ),
        "r1",
    )
    assert outcomes(found) == [
        ("loaded", 1, 1), ("skipped", 0, 1), ("loaded", 2, 2), ("failed", 0, 2), ("failed", 0, 0), ("skipped", 0, 0),
        ("loaded", 1, 1), ("skipped", 0, 2), ("loaded", 0, 0), ("skipped", 0, 1), ("loaded", 0, 0),
    ]
    assert [(r._snapshot_id, r.seller_id) for r in wh.raw("sellers").collect()] == [("s2", "a")]
    entries = {(r.snapshot_id, r.filename): r.row_count for r in wh.manifest().collect()}
    assert entries == {("s1", name): 0, ("s2", name): 1, ("s1", other): 0}
    state = {r.target: r.status for r in load_ledger_state(wh.events()).collect()}
    assert state[name] == state[other] == "loaded"

    again = land_deliveries(wh, deliver(spark, ("s2", name, ONE), ("s1", name, TWO), first=20), "r2")
    assert outcomes(again) == [("skipped", 0, 1), ("loaded", 2, 2)]
    assert wh.raw("sellers").count() == 3


def test_no_deliveries_change_nothing(spark, tmp_path):
    wh = Warehouse(spark, [], str(tmp_path / "warehouse"))
    assert land_deliveries(wh, spark.createDataFrame([], SCHEMA)).count() == 0


def test_csv_text_keeps_values_and_sees_broken_records(spark):
    text = 'h1,h2\r\n"a ""b""\nc",\r\n"",\\ d \n' + ('"' + '""' * 50_000 + '",z\n') * 3
    broken = ["h\n\na,b", "h\na,b\n\n", "h\na", "h\na,b,c", 'h\n"a,b', 'h\na"b,c', 'h\n"a"b,c']
    fine = ["", "h", "h\n", "h\na,b", "h\n,\n", text]
    df = spark.createDataFrame([(t, t in fine) for t in broken + fine], "t string, fine boolean")
    assert df.where(csv_text.well_formed(F.col("t"), 2) != F.col("fine")).count() == 0
    rows = df.where(F.col("t") == text).select(F.explode(csv_text.records(F.col("t"), 2)).alias("r"))
    values = [tuple(r.v) for r in rows.select(csv_text.fields(F.col("r"), 2).alias("v")).collect()]
    assert values[:2] == [('a "b"\nc', None), ("", "\\ d ")]
    assert values[2][0] == '"' * 50_000 and len(values) == 5
