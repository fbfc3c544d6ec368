"""Landed files and snapshot writes, on files and rows built by the test."""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.sources.landing import csv_record_count, file_fingerprint, read_records, snapshot_fingerprint
from strata.sources.tables import TableStore, snapshot_scan
from strata.sources.writes import replace_snapshot

SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in ["id", "title", "message"]])


def _write(folder, name, text):
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text)
    return path


def test_csv_records_keep_quoted_breaks_quotes_and_empty_vs_null(spark):
    folder = tempfile.mkdtemp(prefix="landing-")
    # Made-up review rows for the test: a CRLF inside quotes, doubled quotes,
    # a trailing backslash, a quoted empty field and an unquoted empty one.
    text = 'id,title,message\nr1,"Ok","line one\r\nline two"\nr2,"say ""hi""",ends with \\\nr3,"",\n'
    path = _write(folder, "order_reviews_dataset_00_000.csv", text)
    rows = sorted(tuple(r)[:3] for r in read_records(spark, [path], SCHEMA).collect())
    assert rows == [
        ("r1", "Ok", "line one\r\nline two"),
        ("r2", 'say "hi"', "ends with \\"),
        ("r3", "", None),
    ]
    counts = {r.filename: r.records for r in csv_record_count(spark, folder).collect()}
    assert counts == {"order_reviews_dataset_00_000.csv": 3}


def test_short_or_long_record_marks_only_its_file(spark):
    folder = tempfile.mkdtemp(prefix="landing-")
    good = _write(folder, "a_dataset_00_000.csv", "id,title,message\nr1,a,b\n")
    bad = _write(folder, "b_dataset_00_000.csv", "id,title,message\nr1,a\nr2,a,b,c\n")
    flags = read_records(spark, [good, bad], SCHEMA).groupBy(
        F.regexp_extract("_path", r"([^/]+)$", 1).alias("f")
    ).agg(F.count_if("_malformed").alias("bad"), F.count("id").alias("ids"))
    assert {r.f: r.bad for r in flags.collect()} == {"a_dataset_00_000.csv": 0, "b_dataset_00_000.csv": 2}


def test_header_only_file_has_zero_records(spark):
    folder = tempfile.mkdtemp(prefix="landing-")
    _write(folder, "x_dataset_00_000.csv", "id,title,message\n")
    assert {r.filename: r.records for r in csv_record_count(spark, folder).collect()} == {"x_dataset_00_000.csv": 0}


def test_file_fingerprint_hashes_exact_bytes(spark):
    folder = tempfile.mkdtemp(prefix="landing-")
    body = "id\n1\n"
    _write(folder, "one.csv", body)
    _write(folder, "two.csv", body)
    got = {r.filename: (r.file_hash, r.file_size_bytes) for r in file_fingerprint(spark, folder).collect()}
    want = hashlib.sha256(body.encode()).hexdigest()
    assert got == {"one.csv": (want, 5), "two.csv": (want, 5)}


def test_snapshot_fingerprint_is_sorted_and_ignores_repeats(spark):
    files = spark.createDataFrame(
        [("b.csv", "h2"), ("a.csv", None), ("b.csv", "h2")], "filename string, file_hash string"
    )
    got = snapshot_fingerprint(files).collect()[0].fingerprint
    assert got == hashlib.sha256(b"a.csv:,b.csv:h2").hexdigest()[:16]


def test_replace_snapshot_is_idempotent_and_keeps_text_ids(spark):
    root = tempfile.mkdtemp(prefix="table-")
    schema = T.StructType([T.StructField("v", T.StringType()), T.StructField("_snapshot_id", T.StringType())])
    table = f"{root}/t"
    first = spark.createDataFrame([("a", "0012345678901234"), ("b", "ff00000000000000")], schema)
    first.write.partitionBy("_snapshot_id").parquet(table)
    new = spark.createDataFrame([("x", "0012345678901234"), ("y", "0012345678901234")], schema)
    out1 = replace_snapshot(spark, new, table, "0012345678901234", schema)
    out2 = replace_snapshot(spark, new, table, "0012345678901234", schema)
    assert out1 == {"inserted": 2, "deleted": 1, "net": 1}
    assert out2 == {"inserted": 2, "deleted": 2, "net": 0}
    store = TableStore(spark, [], root)
    rows = sorted(tuple(r) for r in store.read("t", schema).collect())
    assert rows == [("b", "ff00000000000000"), ("x", "0012345678901234"), ("y", "0012345678901234")]
    assert snapshot_scan(store.read("t", schema), "0012345678901234").count() == 2
    empty = spark.createDataFrame([], schema)
    assert replace_snapshot(spark, empty, table, "0012345678901234", schema)["deleted"] == 2
    assert snapshot_scan(store.read("t", schema), "0012345678901234").count() == 0
    assert snapshot_scan(store.read("t", schema), "ff00000000000000").count() == 1
