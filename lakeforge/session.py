"""Session helpers: building a session and locating shared work storage.

Jobs that persist intermediate tables, streaming checkpoints or model files put
them under the folder the cluster names in ``spark.checkpoint.dir``; that folder
is shared storage visible to every executor, so a lost executor never takes a
job's state with it.  Only when the setting is absent (a local test session)
is a private folder created and registered as the checkpoint directory.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "lakeforge") -> SparkSession:
    """A session with the settings every job in this library assumes.

    UTC session time, adaptive execution with skew-join splitting, and ANSI
    mode left on (rules use ``try_*`` functions so bad values reach them).
    """
    return (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def work_root(spark: SparkSession) -> str:
    """The shared folder for persisted intermediate data.

    Read from ``spark.checkpoint.dir``.  If the session has none, a local
    session gets a fresh private folder (registered so later calls agree);
    a cluster session without it is a configuration error.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_CONF} must name a shared folder on a cluster session")
    root = tempfile.mkdtemp(prefix="lakeforge-")
    spark.conf.set(CHECKPOINT_CONF, root)
    spark.sparkContext.setCheckpointDir(os.path.join(root, "rdd-checkpoints"))
    return root


def fresh_path(spark: SparkSession, name: str) -> str:
    """A path under the work root that no earlier run has used."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def fresh_name(prefix: str) -> str:
    """A catalog identifier that no earlier run has used."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"
