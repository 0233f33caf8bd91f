"""Spark session settings and the shared folder for job output.

:func:`build_session` is for local runs and tests; on a cluster, use the
cluster's session. Jobs that write intermediate tables or checkpoints put them
under the folder the cluster names in ``spark.checkpoint.dir``; only when it is
unset (local runs, tests) do we create a private one.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Records are JSON documents of some kilobytes, a few of some hundred:
    # batches capped by rows and by bytes keep a Python worker's memory bounded.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "2048",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(32 * 1024 * 1024),
    # An object that repeats a key is valid JSON; the last value counts.
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, **conf: str) -> SparkSession:
    """A session for local runs: UTC, adaptive execution, no web UI."""
    builder = SparkSession.builder.master(master).appName("tessera")
    settings = dict(SESSION_DEFAULTS)
    settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    It is ``spark.checkpoint.dir`` when the cluster sets it. Otherwise a local
    run gets a new private folder, registered as checkpoint dir; a cluster
    without the setting is refused.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return str(current.get()).rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder all executors share; "
            "a machine-local folder cannot hold job output on a cluster"
        )
    local = tempfile.mkdtemp(prefix="tessera-")
    spark.sparkContext.setCheckpointDir(local)
    return str(spark.sparkContext._jsc.sc().getCheckpointDir().get()).rstrip("/")


def output_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared folder for one run of job ``name``."""
    base = shared_dir(spark)
    return f"{base}/{name}/{uuid.uuid4().hex}"
