"""Session settings and shared storage locations.

All times in the warehouse are UTC, so every job pins the session time zone
before it builds a plan.  Work that must outlive a task (lineage cuts, staged
tables, stream checkpoints) goes under the cluster's shared checkpoint folder,
read from the session; a folder is only created when none is configured, as
in tests on a single machine.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def ensure_session(spark: SparkSession) -> SparkSession:
    """Pin the settings every job relies on: UTC times, ANSI arithmetic, AQE."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.ansi.enabled", "true")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster.

    Uses ``spark.checkpoint.dir`` (or a directory already set on the context);
    only when neither is set does it create one, which is the case for local
    tests.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not configured:
        if not sc.master.split("[")[0] == "local":
            raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        configured = tempfile.mkdtemp(prefix="strata-shared-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder name under the shared folder for one run's output."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex}"
