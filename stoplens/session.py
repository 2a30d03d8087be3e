"""Session settings and the shared work folder.

Jobs that must write (tables, checkpoints, models) take explicit paths. The
``work_dir`` helper gives them a fresh folder under the folder the cluster
names in ``spark.checkpoint.dir``, which on a cluster is shared storage that
survives the loss of any executor.
"""

from __future__ import annotations

import gc
import tempfile
import time
import uuid

from pyspark.sql import SparkSession

from stoplens.sources import fs

# Settings for a batch session; a cluster's own values take precedence.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "stoplens", **conf: str) -> SparkSession:
    """Get or create a session with the library's defaults plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session.

    On a local session with none set, a fresh temporary folder is named (as
    tests do); on a cluster an unset folder is an error, because a folder on
    one machine's disk would not survive the loss of that machine.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir():
        return sc.getCheckpointDir()
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        # Named after the context started: apply it so checkpoint() works.
        sc.setCheckpointDir(configured)
        return configured
    if sc.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="stoplens-ckpt-")
        sc.setCheckpointDir(folder)
        return folder
    raise RuntimeError("set spark.checkpoint.dir to a shared folder before running write jobs")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path for one run of job ``name``."""
    return fs.join(checkpoint_root(spark), "stoplens", f"{name}-{uuid.uuid4().hex[:12]}")


def release_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of results that nothing refers to any more.

    It does so when the JVM collects its garbage, which a long job of many
    steps may not come to before the disks are full.
    """
    for _ in range(2):  # the first pass frees the plans, the second what they held
        gc.collect()
        spark.sparkContext._jvm.System.gc()
        time.sleep(0.5)
