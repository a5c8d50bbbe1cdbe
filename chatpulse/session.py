"""Session settings and the shared work folder.

Jobs that keep state (stream checkpoints, board and pane tables, quarantine
tables) write under the folder named by `spark.checkpoint.dir`, which a
cluster points at shared storage. It is a launch setting; only a local
session without it gets a fresh folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def local_session(
    cores: int | str = "*", shuffle_partitions: int = 8, app: str = "chatpulse", checkpoint_dir: str | None = None
) -> SparkSession:
    """A local session with the settings the jobs assume (UTC, AQE, no UI)."""
    builder = SparkSession.builder
    if checkpoint_dir:
        builder = builder.config(CHECKPOINT_KEY, checkpoint_dir)
    return (
        builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        # Tables written per tick have many small folders; listing them with
        # a few tasks per core beats the default of 10,000 tiny tasks.
        .config("spark.sql.sources.parallelPartitionDiscovery.parallelism", "64")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", os.environ.get("CHATPULSE_DRIVER_MEMORY", "8g"))
        .getOrCreate()
    )


def work_root(spark: SparkSession) -> str:
    """The shared folder for job state: `spark.checkpoint.dir`.

    When it is unset, a local session gets a new temporary folder and the
    setting is filled in; a cluster session must set it to shared storage.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_KEY, None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_KEY} to a shared folder for job state")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="chatpulse-"))
        root = sc.getCheckpointDir()
    elif sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new folder under the work root for one run of the job `name`."""
    return f"{work_root(spark)}/{name}/run-{uuid.uuid4().hex[:12]}"
