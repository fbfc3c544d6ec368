"""Alerts for unfinished runs that fall silent, from the load ledger as it grows.

A Structured Streaming job keeps a small state per run: its last event, whether
it is finished, and its targets still pending.  An event-time timer runs out when
the ledger has moved on by more than the allowed silence.  State and timers
live in the checkpoint, and each micro-batch's alerts are written under its id, so
a restart neither loses nor repeats one.  Events are expected in order of
``event_time, event_id``; an event that comes again is passed over.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import timedelta

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from strata.plans.warehouse import EVENTS_SCHEMA
from strata.sources.tables import path_exists

FINISHED = ("success", "success_with_warnings", "failed")
SILENCE = timedelta(hours=6)

_ALERTS = "run_id string, layer string, snapshot_id string, last_us long, pending long"
_STATE = "last_us long, last_id long, layer string, snapshot_id string, finished boolean, alerted boolean, pending array<string>"


def _watcher(silence: timedelta):
    silent_us = silence // timedelta(microseconds=1)

    def watch(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        last, last_id, layer, snapshot_id, finished, alerted, waiting = state.get if state.exists else (None, None, None, None, False, False, [])
        pending, alerts = set(waiting), []

        def alert() -> None:
            alerts.append((key[0], layer, snapshot_id, last, len(pending)))

        if state.hasTimedOut:
            alert()
            alerted = True
        else:
            events = pd.concat(list(batches)).sort_values(["us", "event_id"])
            for event in events.itertuples(index=False):
                if last is not None and (event.us, event.event_id) <= (last, last_id):
                    continue
                if last is not None and event.us - last > silent_us and not (finished or alerted):
                    alert()
                last, last_id, layer, snapshot_id, alerted = event.us, event.event_id, event.layer, event.snapshot_id, False
                if event.target is None:
                    finished = event.status in FINISHED
                elif event.status == "pending":
                    pending.add(event.target)
                else:
                    pending.discard(event.target)
            if not (finished or alerted):
                # The watermark is a millisecond behind the newest event.
                state.setTimeoutTimestamp((last + silent_us) // 1000 - 1)
        state.update((last, last_id, layer, snapshot_id, finished, alerted, sorted(pending)))
        yield pd.DataFrame(alerts, columns=[c.split()[0] for c in _ALERTS.split(", ")])

    return watch


def watch_stalled_runs(
    spark: SparkSession, events_path: str, sink_dir: str, checkpoint_dir: str, silence: timedelta = SILENCE, files_per_batch: int = 1000
) -> DataFrame:
    """Read what the ledger has gained since the last call; return all alerts so far.

    One row per stall of a run: ``run_id, layer, snapshot_id, last_event_at,
    alert_at, pending`` (its targets whose newest event is ``pending``).  Times
    count to the millisecond."""
    events = spark.readStream.schema(EVENTS_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(events_path)
    # Without a delay, an event as old as the newest one of the last batch would count as late.
    timed = events.where("run_id IS NOT NULL AND event_time IS NOT NULL").withWatermark("event_time", "1 millisecond")
    alerts = (
        timed.withColumn("us", F.unix_micros("event_time"))
        .groupBy("run_id")
        .applyInPandasWithState(_watcher(silence), _ALERTS, _STATE, "append", GroupStateTimeout.EventTimeTimeout)
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{sink_dir}/batch={batch_id}")

    query = alerts.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(write_batch).trigger(availableNow=True).start()
    query.awaitTermination()
    found = spark.read.schema(_ALERTS).parquet(sink_dir) if path_exists(spark, sink_dir) else spark.createDataFrame([], _ALERTS)
    at = F.timestamp_micros("last_us")
    return found.select("run_id", "layer", "snapshot_id", at.alias("last_event_at"), (at + F.lit(silence)).alias("alert_at"), "pending")
