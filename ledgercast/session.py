"""Spark session settings and the shared work folder.

The engine keeps every stage a DataFrame; the session only fixes the settings
the plans rely on: adaptive execution (runtime re-planning, skew splitting),
ANSI semantics, a UTC clock, and Arrow for the grouped-map fit jobs.
"""

from __future__ import annotations

import gc
import hashlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Checkpoint files go once no plan refers to them any more.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", app_name: str = "ledgercast",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Return a session with the settings the plans expect."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    if master.startswith("local"):
        # In local mode the driver JVM is the only executor, so it needs the memory.
        conf["spark.driver.memory"] = "16g"
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


_LOCAL_WORK: dict = {}


def work_dir(spark: SparkSession) -> str:
    """Shared folder for written tables and checkpoints.

    This is the folder named by ``spark.checkpoint.dir``, else the one set on
    the context with ``setCheckpointDir``; every executor must reach it. A
    local run that has neither gets a fresh local folder; on a cluster that
    would scatter the tables over machines, so there it is an error.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    key = sc.applicationId
    if key in _LOCAL_WORK:
        return _LOCAL_WORK[key]
    if sc.getCheckpointDir():
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    _LOCAL_WORK[key] = tempfile.mkdtemp(prefix="ledgercast-")
    sc.setCheckpointDir(os.path.join(_LOCAL_WORK[key], "checkpoints"))
    return _LOCAL_WORK[key]


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint()`` has a reliable folder to write to."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(os.path.join(work_dir(spark), "checkpoints"))


def output_path(spark: SparkSession, *parts: str) -> str:
    """Path of a named table under the shared work folder."""
    return "/".join([work_dir(spark), *parts])


def input_key(data_dir: str) -> str:
    """A short name of the input tables in ``data_dir``."""
    return hashlib.sha256(data_dir.rstrip("/").encode()).hexdigest()[:16]


def input_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Where jobs over the tables of ``data_dir`` keep results that later runs on them look up."""
    return output_path(spark, "inputs", input_key(data_dir), name)


def run_path(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job (never reused, so never cleared)."""
    return output_path(spark, "runs", f"{name}-{uuid.uuid4().hex[:12]}")


def cut_lineage(df):
    """Materialise a DataFrame reliably so later stages do not recompute it.

    Uses a reliable checkpoint in the shared folder, which survives the loss of
    executors, rather than a local one.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def free_shuffles(spark: SparkSession) -> None:
    """Have Spark delete the shuffle files of finished queries now.

    Its cleaner does so on all executors once nothing on the driver refers to a
    query any more, which only a garbage collection there brings to light. The
    latest query stays referred to until another one runs, so a tiny one follows.
    """
    spark.range(1).collect()
    gc.collect()
    spark.sparkContext._jvm.System.gc()


_SHIPPED: set = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the Python workers of the fit jobs.

    The package is zipped once per Spark context and added with
    ``addPyFile``, as ``--py-files`` would; Spark copies it to every executor.
    """
    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED:
        return
    import zipfile
    root = os.path.dirname(os.path.abspath(__file__))
    folder = tempfile.mkdtemp(prefix="ledgercast-code-")
    archive = os.path.join(folder, "ledgercast.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for base, _dirs, files in os.walk(root):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    path = os.path.join(base, name)
                    zf.write(path, os.path.join("ledgercast", os.path.relpath(path, root)))
    sc.addPyFile(archive)
    _SHIPPED.add(key)
