"""Session helpers: building a session and finding the cluster's shared folder.

Jobs that store tables or streaming state need a folder every executor can
reach. The cluster names it in ``spark.checkpoint.dir``; it is read from the
session. Only a local-mode session without that setting (a laptop or a test)
gets a fresh folder of its own, because there the driver is the only machine.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", app_name: str = "timbertrace",
                  shuffle_partitions: int | None = None, **conf: str) -> SparkSession:
    """A session configured the way the jobs expect (UTC, AQE on, no UI).

    Without ``shuffle_partitions`` a local session has 8 and a cluster keeps its own setting."""
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false"))
    if shuffle_partitions or master.startswith("local"):
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions or 8))
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for stored tables, checkpoints and streaming state."""
    configured = spark.conf.get(CHECKPOINT_DIR_CONF, None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_DIR_CONF} is not set; a cluster job needs a shared folder for its state")
    folder = tempfile.mkdtemp(prefix="timbertrace-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/{purpose}/run-{uuid.uuid4().hex}"
