"""Audit and lineage, folded from append-only histories.

Runs and loads are recorded as appended events, never updated in place; the
current state of a run or load is the newest of its events.  Each fold is a
single map-side-combined aggregate keyed by run (and target), so a run with
many events, or a repeated event, costs no more than its share of the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.plans.model import STAR_SOURCES, STAR_TABLES, TYPED_SOURCES, TYPED_TABLES
from strata.plans.snapshots import effective_snapshots_for, run_states

EXPECTED_TABLES: dict[str, list[str]] = {"silver": TYPED_TABLES, "gold": STAR_TABLES}


def load_ledger_state(events: DataFrame) -> DataFrame:
    """Current state per run and target (NULL target: the run itself).

    A repeated event (same ``event_id``) is a copy and folds away, since the
    newest, earliest and latest are unchanged by copies."""
    return _newest_events(events).select(
        "run_id",
        "target",
        F.col("_n.layer").alias("layer"),
        F.col("_n.snapshot_id").alias("snapshot_id"),
        F.col("_n.status").alias("status"),
        F.col("_n.rows_inserted").alias("rows_inserted"),
        F.col("_n.message").alias("message"),
        "first_event_at",
        "last_event_at",
    )


def _newest_events(events: DataFrame) -> DataFrame:
    """Per run and target: its newest event as ``_n``, first and last event time."""
    newest = F.max(
        F.struct("event_time", "event_id", "status", "rows_inserted", "message", "layer", "snapshot_id")
    )
    return events.groupBy("run_id", "target").agg(
        newest.alias("_n"),
        F.min("event_time").alias("first_event_at"),
        F.max("event_time").alias("last_event_at"),
    )


def _published(events: DataFrame, layer: str, tables: list[str]) -> DataFrame:
    """The loads of ``tables`` that ``layer`` runs have published, newest event as ``_n``."""
    return _newest_events(events).where(
        F.col("target").isin(*tables) & (F.col("_n.layer") == layer) & (F.col("_n.status") == "loaded")
    )


def typed_layer_history(events: DataFrame) -> DataFrame:
    """Per typed table and run that published it: the snapshot, the rows, the
    time, and whether a later run has published that snapshot's table again."""
    order = F.struct("_n.event_time", "_n.event_id")
    same = Window.partitionBy("target", "_n.snapshot_id")
    return _published(events, "silver", TYPED_TABLES).select(
        F.col("target").alias("table_name"),
        F.col("_n.snapshot_id").alias("snapshot_id"),
        "run_id",
        F.col("_n.rows_inserted").alias("rows_inserted"),
        F.col("_n.event_time").alias("published_at"),
        (order < F.max(order).over(same)).alias("replaced"),
    )


def fact_freshness(events: DataFrame) -> DataFrame:
    """Per star table: the snapshot last published, when, and how many newer
    snapshots have a good typed layer.

    A snapshot is as old as the newest load of its raw files.  A table never
    published is behind every snapshot; one whose snapshot has no raw load on
    record has an unknown lag (NULL)."""
    landed = events.where((F.col("layer") == "bronze") & (F.col("status") == "loaded"))
    ages = landed.groupBy("snapshot_id").agg(F.max("event_time").alias("landed_at"))
    good = run_states(events).where(
        (F.col("layer") == "silver") & F.col("final_status").isin("success", "success_with_warnings")
    )
    last = _published(events, "gold", STAR_TABLES).groupBy("target").agg(
        F.max(F.struct("_n.event_time", "_n.event_id", "_n.snapshot_id")).alias("_l")
    )
    tables = events.sparkSession.createDataFrame([(t,) for t in STAR_TABLES], "table_name string")
    state = (
        tables.join(last.withColumnRenamed("target", "table_name"), "table_name", "left")
        .select("table_name", F.col("_l.snapshot_id").alias("snapshot_id"), F.col("_l.event_time").alias("published_at"))
        .join(ages, "snapshot_id", "left")
    )
    # Every good snapshot meets each of the five tables once, by table name.
    rivals = ages.join(good.select("snapshot_id"), "snapshot_id", "left_semi").select(
        F.col("landed_at").alias("rival_at"), F.explode(F.array(*[F.lit(t) for t in STAR_TABLES])).alias("table_name")
    )
    newer = F.col("snapshot_id").isNull() | (F.col("rival_at") > F.col("landed_at"))
    known = F.col("snapshot_id").isNull() | F.col("landed_at").isNotNull()
    return (
        state.join(rivals, "table_name", "left")
        .groupBy("table_name", "snapshot_id", "published_at", "landed_at")
        .agg(F.count_if(F.col("rival_at").isNotNull() & newer).alias("ahead"))
        .select("table_name", "snapshot_id", "published_at", F.when(known, F.col("ahead")).alias("snapshots_ahead"))
    )


def quality_history_latest(checks: DataFrame) -> DataFrame:
    """Latest verdict per run, table and check (greatest time, NULL lowest;
    ties to the greatest details, then passed over failed)."""
    agg = checks.groupBy("run_id", "table_name", "check_name").agg(
        F.max(F.struct("checked_at", "details", "passed", "severity")).alias("_n")
    )
    return agg.select(
        "run_id",
        "table_name",
        "check_name",
        F.col("_n.passed").alias("passed"),
        F.col("_n.severity").alias("severity"),
        F.col("_n.details").alias("details"),
        F.col("_n.checked_at").alias("checked_at"),
    )


def _source_map(spark: SparkSession) -> DataFrame:
    """Static map of each typed and star table to the tables it reads."""
    rows = [("silver", t, s) for t in TYPED_TABLES for s in TYPED_SOURCES[t]]
    rows += [("gold", t, s) for t in STAR_TABLES for s in STAR_SOURCES[t]]
    schema = T.StructType(
        [
            T.StructField("layer", T.StringType()),
            T.StructField("target_table", T.StringType()),
            T.StructField("source_table", T.StringType()),
        ]
    )
    return F.broadcast(spark.createDataFrame(rows, schema))


def lineage_edges(events: DataFrame, manifest: DataFrame) -> DataFrame:
    """For every table a typed or star run published, its sources and the
    snapshot read from each: typed tables read raw tables at their effective
    snapshot as of the run's snapshot; star tables read typed tables at the
    run's own snapshot."""
    spark = events.sparkSession
    loaded = (
        load_ledger_state(events)
        .where(F.col("layer").isin("silver", "gold") & F.col("target").isNotNull() & (F.col("status") == "loaded"))
        .select("run_id", "layer", "snapshot_id", F.col("target").alias("target_table"))
    )
    edges = loaded.join(_source_map(spark), ["layer", "target_table"])
    targets = edges.where(F.col("layer") == "silver").select("snapshot_id").distinct()
    eff = effective_snapshots_for(manifest, targets).select(
        "snapshot_id", F.col("table_name").alias("source_table"), "effective_snapshot_id"
    )
    typed = edges.where(F.col("layer") == "silver").join(eff, ["snapshot_id", "source_table"], "left")
    star = edges.where(F.col("layer") == "gold").withColumn("effective_snapshot_id", F.col("snapshot_id"))
    cols = ["run_id", "layer", "target_table", "source_table", "effective_snapshot_id"]
    return typed.select(*cols).unionByName(star.select(*cols))


def _expected(spark: SparkSession) -> DataFrame:
    rows = [(layer, t) for layer, tables in EXPECTED_TABLES.items() for t in tables]
    return F.broadcast(spark.createDataFrame(rows, "layer string, table_name string"))


def pending_tables(events: DataFrame) -> DataFrame:
    """Per typed or star run: expected tables whose newest event in the run is
    not ``loaded`` (``current_status`` NULL when the table has no event)."""
    spark = events.sparkSession
    state = load_ledger_state(events)
    runs = (
        state.where(F.col("target").isNull() & F.col("layer").isin("silver", "gold")).select("run_id", "layer")
    )
    loads = state.where(F.col("target").isNotNull()).select(
        "run_id", F.col("target").alias("table_name"), F.col("status").alias("current_status")
    )
    expected = runs.join(_expected(spark), "layer")
    return (
        expected.join(loads, ["run_id", "table_name"], "left")
        .where(F.col("current_status").isNull() | (F.col("current_status") != "loaded"))
        .select("run_id", "table_name", "current_status")
    )


def run_outcome(events: DataFrame, checks: DataFrame) -> DataFrame:
    """Per run: load counts by state, rows loaded, failed checks and derived
    status ('failed', 'success_with_warnings' or 'success'); anything but
    success is an alert."""
    state = load_ledger_state(events)
    loads = state.where(F.col("target").isNotNull()).groupBy("run_id").agg(
        F.count_if(F.col("status") == "loaded").alias("loaded"),
        F.count_if(F.col("status") == "failed").alias("failed"),
        F.count_if(F.col("status") == "dq_rejected").alias("rejected"),
        F.sum(F.when(F.col("status") == "loaded", F.col("rows_inserted"))).alias("total_rows"),
    )
    runs = state.select("run_id").distinct()
    verdicts = quality_history_latest(checks).groupBy("run_id").agg(
        F.count_if(~F.col("passed")).alias("failed_checks")
    )
    joined = runs.join(loads, "run_id", "left").join(verdicts, "run_id", "full")
    def z(c: str):
        return F.coalesce(F.col(c), F.lit(0)).cast("bigint")

    out = joined.select(
        "run_id",
        z("loaded").alias("loaded"),
        z("failed").alias("failed"),
        z("rejected").alias("rejected"),
        z("total_rows").alias("total_rows"),
        z("failed_checks").alias("failed_checks"),
    )
    status = (
        F.when(F.col("failed") > 0, "failed")
        .when((F.col("rejected") > 0) | (F.col("failed_checks") > 0), "success_with_warnings")
        .otherwise("success")
    )
    return out.withColumn("status", status).withColumn("alert", F.col("status") != "success")
