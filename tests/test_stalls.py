"""Alerts for silent runs, over made-up ledgers read in one go and in parts."""

from __future__ import annotations

from datetime import datetime, timedelta

from strata.plans.warehouse import EVENTS_SCHEMA
from strata.streaming.stalls import watch_stalled_runs

START = datetime(2024, 1, 1)

# Hour, run, target and status of each event, in order.
EVENTS = [
    (0, "silent", None, "started"),
    (0, "busy", None, "started"),
    (1, "silent", "orders", "pending"),
    (1, "silent", "sellers", "pending"),
    (2, "silent", "sellers", "loaded"),
    (6, "busy", "orders", "pending"),  # exactly six hours later: in time
    (7, "busy", None, "success"),
    (9, "silent", "orders", "loaded"),  # resumes after seven hours, then stalls again
    (10, "silent", "orders", "loaded"),
    (16, "late", None, "started"),
    (17, "late", "orders", "pending"),
    (23, "other", None, "success"),  # six hours after the last event of "late": no stall yet
]
EXPECTED = [("silent", 2, 1), ("silent", 10, 0)]


def append(spark, path: str, events: list[tuple], first: int) -> None:
    rows = [
        (first + i, run, "silver", "s1", target, status, None, None, START + timedelta(hours=hour))
        for i, (hour, run, target, status) in enumerate(events)
    ]
    rows += rows[:1]  # an event that was written twice
    spark.createDataFrame(rows, EVENTS_SCHEMA).coalesce(1).write.mode("append").parquet(path)


def stalls(alerts) -> list[tuple]:
    rows = alerts.collect()
    assert all(r.alert_at - r.last_event_at == timedelta(hours=6) for r in rows)
    return sorted((r.run_id, (r.last_event_at - START) // timedelta(hours=1), r.pending) for r in rows)


def test_one_alert_per_stall_however_the_ledger_is_read(spark, tmp_path):
    whole, parts = str(tmp_path / "whole"), str(tmp_path / "parts")
    append(spark, f"{whole}/events", EVENTS, 0)
    assert stalls(watch_stalled_runs(spark, f"{whole}/events", f"{whole}/alerts", f"{whole}/state")) == EXPECTED
    for at in range(0, len(EVENTS), 4):  # each call restarts the stream
        append(spark, f"{parts}/events", EVENTS[at : at + 4], at)
        found = watch_stalled_runs(spark, f"{parts}/events", f"{parts}/alerts", f"{parts}/state")
    assert stalls(found) == EXPECTED
    append(spark, f"{parts}/events", [(24, "other", None, "success")], 50)
    found = watch_stalled_runs(spark, f"{parts}/events", f"{parts}/alerts", f"{parts}/state")
    assert stalls(found) == [("late", 17, 1), *EXPECTED]
