"""Session helpers: where jobs keep their tables and checkpoints.

Jobs never invent a machine-local folder. They use the shared checkpoint
directory that the cluster names in ``spark.checkpoint.dir``. Only when the
session has none (a bare local session) do they set one under the session's
warehouse directory, which is the cluster's table storage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Runtime SQL settings the jobs are designed for. They are applied by
# ``tune_session`` and never required: Catalyst gives the same results without them.
RECOMMENDED_SQL_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "static",
}


def tune_session(spark: SparkSession) -> None:
    """Apply the runtime settings in RECOMMENDED_SQL_CONF to the session."""
    for key, value in RECOMMENDED_SQL_CONF.items():
        spark.conf.set(key, value)


def work_dir(spark: SparkSession) -> str:
    """Return the session's shared checkpoint directory, setting one if it has none."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current is None:
        configured = sc.getConf().get("spark.checkpoint.dir", None)
        base = configured or spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
        sc.setCheckpointDir(base)
        current = sc.getCheckpointDir()
    return current.rstrip("/")


def scratch_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the shared work directory for one run of a job."""
    return f"{work_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"
