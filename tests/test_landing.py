"""Landing files into raw tables: repairs, repeated batches and restarts keep
every file's rows.  All files are made up for these tests."""

from __future__ import annotations

import os
import time
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from strata.plans import publish
from strata.plans.snapshots import effective_snapshots_for
from strata.plans.warehouse import Warehouse
from strata.sources.landing import csv_record_count
from strata.streaming.landing import read_landing_outcomes, start_landing_stream

HEADER = "seller_id,seller_zip_code_prefix,seller_city,seller_state\n"


def sellers(*ids: str) -> str:
    return HEADER + "".join(f"{i},01001,town,SP\n" for i in ids)


def land(folder, **files: str) -> str:
    os.makedirs(folder, exist_ok=True)
    for name, text in files.items():
        (folder / f"sellers_dataset_{name}.csv").write_text(text)
    return str(folder)


def stored(wh: Warehouse) -> list[str]:
    return sorted(r.seller_id for r in wh.raw("sellers").collect())


def test_repairing_one_file_keeps_the_rows_of_the_others(spark, tmp_path):
    wh = Warehouse(spark, [], str(tmp_path / "warehouse"))
    folder = land(tmp_path / "landing", a=sellers("a1", "a2"), b=HEADER + "b1,01001,town\n")
    first = publish.raw_landing_ingest(wh, folder, "s1").collect()
    assert [(r.status, r.rows_inserted) for r in first] == [("loaded", 2), ("failed", 0)]
    land(tmp_path / "landing", b=sellers("b1"))
    second = publish.raw_landing_ingest(wh, folder, "s1").collect()
    assert [(r.status, r.rows_inserted) for r in second] == [("skipped", 0), ("loaded", 1)]
    assert stored(wh) == ["a1", "a2", "b1"]


def test_a_corrected_file_replaces_its_rows_and_its_manifest_entry(spark, tmp_path):
    wh = Warehouse(spark, [], str(tmp_path / "warehouse"))
    folder = land(tmp_path / "landing", a=sellers("a1", "a2"), b=sellers("b1"))
    publish.raw_landing_ingest(wh, folder, "s1").collect()
    began = wh.manifest().where("filename LIKE '%_a.csv'").first().created_at
    for text, want in ((sellers("a3"), ["a3", "b1"]), (HEADER, ["b1"])):
        land(tmp_path / "landing", a=text)
        publish.raw_landing_ingest(wh, folder, "s1").collect()
        assert stored(wh) == want
        entry = wh.manifest().where("filename LIKE '%_a.csv'").collect()
        assert [(e.row_count, e.created_at) for e in entry] == [(len(want) - 1, began)]


@pytest.mark.parametrize("files_per_batch", [1, None])
def test_files_of_one_table_may_arrive_over_several_batches(spark, tmp_path, files_per_batch):
    wh = Warehouse(spark, [], str(tmp_path / "warehouse"))
    land(tmp_path / "landing" / "s1", a=sellers("a1", "a2"), b=sellers("b1", "b2"))
    places = str(tmp_path / "landing"), str(tmp_path / "outcomes"), str(tmp_path / "checkpoint")
    start_landing_stream(wh, *places, files_per_batch).awaitTermination()
    assert stored(wh) == ["a1", "a2", "b1", "b2"]
    assert {(r.status, r.rows_inserted) for r in read_landing_outcomes(spark, places[1]).collect()} == {("loaded", 2)}


def test_a_run_that_stops_after_the_manifest_reports_its_loads_when_repeated(spark, tmp_path, monkeypatch):
    wh = Warehouse(spark, [], str(tmp_path / "warehouse"))
    folder = land(tmp_path / "landing", a=sellers("a1", "a2"))

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(publish, "store_checks", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            publish.raw_landing_ingest(wh, folder, "s1", run_id="r1")
    again = publish.raw_landing_ingest(wh, folder, "s1", run_id="r1").collect()
    assert [(r.status, r.rows_inserted) for r in again] == [("loaded", 2)]
    assert stored(wh) == ["a1", "a2"] and wh.manifest().count() == 1


def test_event_times_are_utc_wherever_the_job_starts(spark, tmp_path, monkeypatch):
    monkeypatch.setenv("TZ", "America/Sao_Paulo")
    time.tzset()
    try:
        wh = Warehouse(spark, [], str(tmp_path / "warehouse"))
        publish.Ledger(wh, "r1", "bronze", "s1").event(None, "started").flush()
        written = wh.events().select(F.unix_timestamp("event_time").alias("t")).first().t
    finally:
        monkeypatch.undo()
        time.tzset()
    assert abs(datetime.fromtimestamp(written, timezone.utc) - datetime.now(timezone.utc)) < timedelta(minutes=5)


def test_an_absent_raw_table_is_an_error(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="raw_orders"):
        Warehouse(spark, str(tmp_path)).raw("orders")
    with pytest.raises(FileNotFoundError, match="raw_orders"):
        Warehouse(spark, str(tmp_path), str(tmp_path / "warehouse")).raw("orders")


def test_records_are_counted_per_file_where_names_repeat(spark, tmp_path):
    land(tmp_path / "s1", a=HEADER + '1,01001,"two\nlines",SP\n2,01001,town,SP\n')
    land(tmp_path / "s2", a=HEADER)
    found = csv_record_count(spark, f"{tmp_path}/s*").collect()
    assert {(r.path.split("/")[-2], r.records) for r in found} == {("s1", 2), ("s2", 0)}


def test_effective_snapshot_is_the_newest_one_recorded_by_then(spark):
    day = lambda n: datetime(2024, 1, n, tzinfo=timezone.utc)
    rows = [("s1", "orders_dataset_0.csv", day(1)), ("s1", "sellers_dataset_0.csv", day(1)), ("s2", "orders_dataset_0.csv", day(2)), ("s2", "notes.csv", day(2)), ("s3", "sellers_dataset_0.csv", day(3))]
    manifest = spark.createDataFrame(rows, "snapshot_id string, filename string, created_at timestamp")
    found = effective_snapshots_for(manifest, manifest.select("snapshot_id").distinct())
    assert {tuple(r) for r in found.collect()} == {
        ("s1", "orders", "s1"), ("s1", "sellers", "s1"), ("s2", "orders", "s2"),
        ("s2", "sellers", "s1"), ("s3", "orders", "s2"), ("s3", "sellers", "s3"),
    }
