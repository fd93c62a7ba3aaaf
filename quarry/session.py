"""Session settings and the shared working folder.

Every job calls :func:`prepare` first.  It pins the session time zone to UTC so
that wall-clock timestamps print and truncate the same everywhere, and turns on
adaptive query execution so that Spark re-plans joins and shuffle partition
counts from runtime statistics (skewed join keys are split, tiny shuffles are
coalesced, small join sides become broadcasts only once their real size is
known).

Jobs that store tables, stream checkpoints or staged files write below
:func:`work_dir`, which lives in the folder that the cluster names in
``spark.checkpoint.dir`` (shared storage on a real cluster).  When that setting
is absent, the checkpoint folder set on the SparkContext is used, and then the
session's warehouse folder, unless that is a local disk of a cluster's driver.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession

# Runtime SQL settings applied to the caller's session.  All are safe to set on
# a live session; none of them changes a query's result.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
}


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the settings every job relies on and return the session."""
    for key, value in SESSION_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def shared_root(spark: SparkSession) -> str:
    """The shared folder for stored tables and checkpoints.

    ``spark.checkpoint.dir`` first, then the folder set with
    ``SparkContext.setCheckpointDir``, then the session's warehouse folder.  On a
    cluster, a warehouse on a local disk is refused, because each machine would see
    its own files only; a folder that was named on purpose is taken as it is.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        current = spark.sparkContext._jsc.sc().getCheckpointDir()
        if current.isDefined():
            root = current.get()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
        if root.startswith("file:") and not spark.sparkContext.master.startswith("local"):
            raise ValueError(f"{root} is local to one machine; name a shared folder in spark.checkpoint.dir")
    return root.rstrip("/")


def work_dir(spark: SparkSession, job: str, data_dir: str | None = None) -> str:
    """Folder for one job's outputs.

    The data folder is folded into the path as a short digest, so runs of the
    same job over different inputs never overwrite each other.
    """
    path = f"{shared_root(spark)}/quarry/{job}"
    if data_dir is not None:
        digest = hashlib.sha1(data_dir.rstrip("/").encode("utf-8")).hexdigest()[:10]
        path = f"{path}/{digest}"
    return path
