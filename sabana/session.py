"""Session settings shared by every job.

Jobs assume a UTC session, ANSI SQL semantics and adaptive execution.  Where
jobs need somewhere to cut lineage or keep their outputs they use the shared
folder the cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Wide projections of fitted-model expressions make constraint inference
    # grow very large while adding nothing these jobs can use.
    "spark.sql.constraintPropagation.enabled": "false",
    # Wide cleaning projections generate large methods; above this size the
    # JVM would not JIT-compile them, so Spark splits the stage instead.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings the jobs rely on to an existing session."""
    for key, value in SESSION_DEFAULTS.items():
        spark.conf.set(key, value)
    return spark


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints, stages and outputs.

    This is the folder named by ``spark.checkpoint.dir``.  A session without
    one uses a folder inside its warehouse, which all executors reach too.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        root = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_checkpoints"
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def job_folder(spark: SparkSession, job: str, run_id: str | None = None) -> str:
    """A folder for one run of ``job`` under the shared root.

    With ``run_id`` given, the same folder is returned on every call, which is
    what lets an interrupted run resume; without it a fresh one is made.
    """
    return f"{shared_root(spark)}/sabana/{job}/{run_id or uuid.uuid4().hex}"
