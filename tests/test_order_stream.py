"""The stream of landed orders keeps each order's newest row, however it is batched."""

from __future__ import annotations

import datetime as dt

from strata.plans.model import raw_schema
from strata.streaming import orders as order_stream

START = dt.datetime(2024, 1, 1)


def test_many_small_files_share_a_batch(spark, tmp_path):
    schema, landed = raw_schema("orders"), str(tmp_path / "landed")
    rows = []  # made-up orders: every load has o0 again and one more
    for i in range(6):
        load = [(f"o{k}", "c", f"status {i}", *[None] * 5, "s", "r", START + dt.timedelta(days=i), f"f{i}") for k in (0, i + 1)]
        spark.createDataFrame(load, schema).coalesce(1).write.mode("append").parquet(landed)
        rows += load
    want = {tuple(r) for r in order_stream.current_order_state(spark.createDataFrame(rows, schema)).collect()}
    for files_per_batch, batches in ((None, 1), (2, 3)):
        sink, checkpoint = str(tmp_path / f"sink-{files_per_batch}"), str(tmp_path / f"checkpoint-{files_per_batch}")
        query = order_stream.start_order_state_stream(spark, landed, schema, sink, checkpoint, files_per_batch)
        query.awaitTermination()
        assert {tuple(r) for r in order_stream.read_order_state(spark, sink).collect()} == want
        assert spark.read.parquet(sink).select("batch").distinct().count() == batches
