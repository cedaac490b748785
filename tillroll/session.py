"""Session settings and the shared work area that jobs write into.

Jobs that persist tables (new table versions, quarantines, ledgers, stored
views, streaming checkpoints) write below the folder that the cluster names
in ``spark.checkpoint.dir``.  That folder must be shared storage visible to
every executor; on a local session without the setting a fresh temporary
folder is used instead.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are written for: adaptive execution re-plans shuffles at
# run time (partition coalescing, skew-join splitting, broadcast conversion).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "tillroll", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are written for."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Reads ``spark.checkpoint.dir`` from the session.  Only a local session may
    fall back to a fresh temporary folder; a cluster without the setting is
    an error, because a machine-local folder is not visible to executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not _is_local(spark):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at shared storage "
                "(for example an object-store or HDFS folder)")
        root = tempfile.mkdtemp(prefix="tillroll-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder below the checkpoint root for one run of one job."""
    root = checkpoint_root(spark)
    path = f"{root.rstrip('/')}/tillroll-{label}-{uuid.uuid4().hex[:12]}"
    if path.startswith("/") or path.startswith("file:"):
        os.makedirs(path.replace("file:", "", 1), exist_ok=True)
    return path


def reliable_checkpoint(df):
    """Materialise ``df`` in the checkpoint folder and cut its lineage.

    Used where later stages must see exactly the same rows and partition
    assignment that an earlier stage saw (for example range buckets), and
    where a lost executor must not force a recompute from the sources.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
