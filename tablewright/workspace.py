"""Where jobs keep the tables, staging copies and checkpoints they write.

Every job writes under the shared folder the cluster names in ``spark.checkpoint.dir``
(also what ``DataFrame.checkpoint`` uses), so that written tables and stream checkpoints
survive the loss of any executor.  The library never picks a machine-local folder itself:
callers that run without a configured folder (tests, local runs) must set one first.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of this session.

    When none is configured, a single-machine session (``local`` master) gets a fresh
    folder of its own; on a cluster an unset folder is an error, since a machine-local
    folder would not survive the loss of that machine.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder that every executor can reach"
            )
        root = tempfile.mkdtemp(prefix="tablewright-")
        spark.conf.set("spark.checkpoint.dir", root)
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint`` writes to the configured shared folder."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint folder."""
    ensure_checkpoint_dir(spark)
    return f"{checkpoint_root(spark)}/tablewright/{job}/{uuid.uuid4().hex}"


def run_database(spark: SparkSession, job: str) -> tuple[str, str]:
    """Create a fresh database (catalog namespace) for one run of ``job``.

    Returns ``(database_name, folder)``; tables created in it live under ``folder``.
    """
    folder = run_folder(spark, job)
    name = f"tw_{job}_{uuid.uuid4().hex[:12]}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION '{folder}'")
    return name, folder
