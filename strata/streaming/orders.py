"""Current raw state of every order, kept up to date as landed files stream in.

The stream is a Structured Streaming aggregation: per order, the ``max`` of
an ordering struct (newest load time, then file name, status and approval
text), whose state lives in the checkpoint's state store.  The aggregate is
associative and commutative, so any batching of the files gives the same
state.  Each micro-batch's changed orders are written to the sink under its
batch id with overwrite, so a batch replayed after a restart rewrites the
same files instead of adding copies; reading the sink folds the batches with
the same ``max``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

STATE_COLUMNS = [
    "order_id",
    "customer_id",
    "order_status",
    "order_approved_at",
    "order_delivered_customer_date",
    "_snapshot_id",
    "_inserted_at",
]

# Ordering of an order's rows: newest load first, then the tie-breakers.
_ORDER = ["_inserted_at", "_source_file", "order_status", "order_approved_at"]
_REST = ["customer_id", "order_delivered_customer_date", "_snapshot_id"]

#: Size of the landed files that one batch of the stream takes together.
BATCH_BYTES = 1 << 30


def _newest(df: DataFrame) -> DataFrame:
    row = F.struct(*[F.col(c) for c in _ORDER + _REST])
    return df.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(F.max(row).alias("_s"))


def _flatten(df: DataFrame) -> DataFrame:
    return df.select(*[F.col(c) if c == "order_id" else F.col(f"_s.{c}").alias(c) for c in STATE_COLUMNS])


def current_order_state(orders: DataFrame) -> DataFrame:
    """Batch form: the newest row of every order."""
    return _flatten(_newest(orders))


def start_order_state_stream(
    spark: SparkSession,
    source_dir: str,
    schema: T.StructType,
    sink_dir: str,
    checkpoint_dir: str,
    files_per_batch: int | None = None,
):
    """Start the stream over Parquet files landing in ``source_dir``; returns
    the running query (stop it, or use ``availableNow`` semantics).

    Every batch opens and commits the whole state, so batches are bounded by
    their size, not by the number of files, unless ``files_per_batch`` is given."""
    limit = ("maxBytesPerTrigger", BATCH_BYTES) if files_per_batch is None else ("maxFilesPerTrigger", files_per_batch)
    stream = spark.readStream.schema(schema).option(*limit).parquet(source_dir)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("_batch", F.lit(batch_id)).write.mode("overwrite").parquet(
            f"{sink_dir}/batch={batch_id}"
        )

    return (
        _newest(stream)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(write_batch)
        .trigger(availableNow=True)
        .start()
    )


def read_order_state(spark: SparkSession, sink_dir: str) -> DataFrame:
    """Fold the stream's sink: the newest state of every order."""
    emitted = spark.read.parquet(sink_dir)
    return _flatten(emitted.groupBy("order_id").agg(F.max("_s").alias("_s")))


def order_status_stream(
    spark: SparkSession, source_dir: str, schema: T.StructType, sink_dir: str, checkpoint_dir: str
) -> DataFrame:
    """Run the stream over everything landed so far, then read its state."""
    q = start_order_state_stream(spark, source_dir, schema, sink_dir, checkpoint_dir)
    q.awaitTermination()
    return read_order_state(spark, sink_dir)
