"""Session helpers: a local session for tests and tools, and the shared scratch folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "barforge") -> SparkSession:
    """A local session with adaptive execution on, UTC session time and no web UI."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", os.environ.get("BARFORGE_DRIVER_MEMORY", "8g"))
        .getOrCreate()
    )


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    Jobs that write intermediate tables put them here, so that every executor
    sees them and a lost executor does not lose them.  The folder is read from
    the session (``spark.checkpoint.dir`` or the context's checkpoint dir); only
    when neither is set, as in a bare local session, a private folder is made.
    On a cluster such a folder would be one machine's own, so that is an error.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="barforge-checkpoints-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder name under the shared root for one run of one job."""
    return f"{shared_root(spark)}/barforge/{purpose}/{uuid.uuid4().hex}"
