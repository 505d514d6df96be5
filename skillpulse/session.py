"""Session helpers: building a session and locating shared output folders."""

from __future__ import annotations

import os
import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "skillpulse.output.dir"


def build_session(
    master: str | None = None,
    app_name: str = "skillpulse",
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with adaptive execution switched on.

    On a cluster leave ``master`` as ``None`` so the launcher decides.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _checkpoint_dir(spark: SparkSession) -> str | None:
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    return spark.conf.get("spark.checkpoint.dir", None)


def _warehouse_dir(spark: SparkSession) -> str:
    """The SQL warehouse folder, for local sessions only: executors of a cluster may not share it."""
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError(f"set spark.checkpoint.dir or {OUTPUT_DIR_CONF} to a folder that all executors share")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def output_root(spark: SparkSession) -> str:
    """Shared folder for written tables.

    Order of preference: ``skillpulse.output.dir``, the cluster's
    ``spark.checkpoint.dir``, then, in local mode, the SQL warehouse folder.
    """
    explicit = spark.conf.get(OUTPUT_DIR_CONF, None)
    if explicit:
        return explicit.rstrip("/")
    checkpoint = _checkpoint_dir(spark)
    if checkpoint:
        return checkpoint.rstrip("/") + "/skillpulse-output"
    return _warehouse_dir(spark) + "/skillpulse-output"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the reliable checkpoint folder, setting one only when none is set."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    target = configured or (_warehouse_dir(spark) + "/skillpulse-checkpoints")
    spark.sparkContext.setCheckpointDir(target)
    return spark.sparkContext.getCheckpointDir() or target


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, never reused folder for one run of a job."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{output_root(spark)}/{job}/{stamp}-{uuid.uuid4().hex[:10]}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so a path can be handed to local file APIs."""
    if path.startswith("file:"):
        path = path[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
    return os.path.normpath(path)


def ship_package(spark: SparkSession) -> None:
    """Let Python workers import this package when it is not installed on them.

    Adds the package's parent folder to the worker ``PYTHONPATH`` of
    functions created from now on.  On a cluster, install the package on the
    executors or ship it with ``--py-files``; this only helps where driver
    and workers share a file system, as in local mode.
    """
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = spark.sparkContext.environment
    paths = [p for p in env.get("PYTHONPATH", "").split(os.pathsep) if p]
    if root not in paths:
        env["PYTHONPATH"] = os.pathsep.join(paths + [root])
