"""Session settings and the shared work folder.

Jobs that cut lineage or keep streaming state write under the folder the
cluster names in ``spark.checkpoint.dir``.  Where none is named, they use one
below the session's warehouse, which all executors share as well; the library
never picks a machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

#: Settings every job here relies on: UTC session time, adaptive execution with
#: skew-join splitting, and Arrow for the few Python kernels.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  checkpoint_dir: str | None = None, app: str = "leadloom") -> SparkSession:
    """Create or get a session with the recommended settings."""
    builder = SparkSession.builder.master(master).appName(app)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir and not checkpoint_root(spark, required=False):
        set_checkpoint_root(spark, checkpoint_dir)
    return spark


def set_checkpoint_root(spark: SparkSession, path: str) -> None:
    """Name the shared folder for checkpoints, state and written tables."""
    spark.conf.set("spark.checkpoint.dir", path)
    spark.sparkContext.setCheckpointDir(path)


def checkpoint_root(spark: SparkSession, required: bool = True) -> str | None:
    """The shared folder from ``spark.checkpoint.dir``.

    Read from the session configuration first, then from the SparkContext.
    If neither names one, it is ``_jobs`` below the warehouse, or None where
    the caller doesn't require a folder.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not path:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        if jdir.isDefined():
            path = jdir.get()
    if not path and required:
        path = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_jobs"
        set_checkpoint_root(spark, path)
    if path:
        # RDD checkpoints need the context-level setting too.
        if not spark.sparkContext._jsc.sc().getCheckpointDir().isDefined():
            spark.sparkContext.setCheckpointDir(path)
    return path


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder below the checkpoint root for one run of one job."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{name}/{uuid.uuid4().hex}"
