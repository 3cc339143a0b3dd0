"""Session set-up and the shared work folder.

Jobs that write intermediate tables (stage outputs, stream checkpoints,
exports) place them under the folder the cluster names in
``spark.checkpoint.dir``.  That folder must be on shared storage (HDFS, S3,
a network file system) so that every executor sees it and so that a job
survives the loss of an executor.  Only a local-mode session may fall back to
a fresh local folder when the setting is absent.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings a session gets from ``build_session`` unless the caller overrides them.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "airgrid", **conf: str) -> SparkSession:
    """Return a session with adaptive execution and dynamic partition overwrite on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder for intermediate tables, from ``spark.checkpoint.dir``.

    When the setting is absent a local-mode session gets a fresh local folder;
    a cluster session raises, since a machine-local folder would not survive
    the loss of the machine.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder on shared storage")
    root = tempfile.mkdtemp(prefix="airgrid-")
    spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder for one run of ``job`` under the shared work root."""
    return f"{work_root(spark)}/airgrid/{job}/{uuid.uuid4().hex}"

