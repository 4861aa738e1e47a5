"""Session conventions shared by every job.

All indicator periods are UTC, so jobs pin the session time zone before they
build plans (Spark resolves time-zone-aware expressions when a plan is
analysed). Intermediate tables and streaming checkpoints live under the shared
folder the cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> SparkSession:
    """Make UTC the session time zone so days, months and labels are UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def _configured(spark: SparkSession) -> str | None:
    return spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get("spark.checkpoint.dir", None)


def shared_folder(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names, for small tables that outlive a session."""
    return (_configured(spark) or checkpoint_root(spark)).rstrip("/")


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, creating a private one only when none is set.

    On a cluster ``spark.checkpoint.dir`` names a shared file system, which
    survives the loss of any executor, and a cluster session without it is an
    error. Only an unconfigured local-mode session (a test or a notebook) falls
    back to a fresh local folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = _configured(spark)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; on a cluster it must name a shared file system"
            )
        configured = tempfile.mkdtemp(prefix="calora-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run's tables, under the shared checkpoint folder."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/calora-{name}-{uuid.uuid4().hex}"
