"""Session settings and shared storage locations.

Jobs that cut lineage or write intermediate tables use the shared folder
named by ``spark.checkpoint.dir``. On a cluster that setting must point at
storage every executor can reach; only a local-mode session without it gets a
private folder of its own, for tests and trials.
"""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark.sql import SparkSession

WORKSPACE_CONF = "depradar.workspace.dir"


def build_session(app_name: str = "depradar", master: str | None = None, **conf: str) -> SparkSession:
    """A session with the settings the jobs assume: UTC, AQE and skew-join handling on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        # Target post-shuffle partition size; AQE coalesces small partitions up to it.
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
        # Scan split size: one task per 256 MB of Parquet keeps task count sane at 100 TB.
        "spark.sql.files.maxPartitionBytes": "256m",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session, setting a private one only in local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return sc.getCheckpointDir() or current
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at storage shared by all executors"
        )
    local = tempfile.mkdtemp(prefix="depradar-checkpoint-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def new_run_id(prefix: str = "run") -> str:
    """Sortable unique id: UTC time to the microsecond from one clock read, then random hex."""
    now_ns = time.time_ns()
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime(now_ns // 1_000_000_000))
    return f"{prefix}-{stamp}{(now_ns // 1000) % 1_000_000:06d}-{uuid.uuid4().hex[:8]}"


def workspace(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job``, under ``depradar.workspace.dir`` or the checkpoint folder."""
    root = spark.conf.get(WORKSPACE_CONF, None)
    if not root:
        root = checkpoint_dir(spark).rstrip("/") + "/depradar"
    return f"{root.rstrip('/')}/{job}/{new_run_id()}"
