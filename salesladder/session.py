"""Session helpers: a local session for development and the scratch folder rule.

Jobs that stage intermediate tables or keep streaming checkpoints write them
under the folder the session names in ``spark.checkpoint.dir``. On a cluster
that setting must point at shared storage; only a local session may fall back
to a private folder under the system temporary directory.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def local_session(cores: int = 8, app_name: str = "salesladder", shuffle_partitions: int | None = None,
                  checkpoint_dir: str | None = None) -> SparkSession:
    """Build (or reuse) a local session tuned for small data: few shuffle partitions, AQE on, no UI.

    ``checkpoint_dir`` sets ``spark.checkpoint.dir`` for a new session (it cannot change later).
    """
    parts = shuffle_partitions or cores
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(parts))
        .config("spark.default.parallelism", str(parts))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
    )
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.conf.get("spark.master", "").startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for staged tables and checkpoints.

    Read from ``spark.checkpoint.dir``. When it is unset and the session is
    local, a private folder is created under the temporary directory and
    registered as the session's checkpoint folder; on a cluster an unset value
    is an error, because a machine-local folder would not survive the loss of
    an executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if root:
        return root.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder for staged tables and checkpoints")
    root = tempfile.mkdtemp(prefix="salesladder-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir() or root


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, never reused folder name under the checkpoint root for one run of one job."""
    return os.path.join(checkpoint_root(spark), f"{purpose}-{uuid.uuid4().hex[:12]}")
