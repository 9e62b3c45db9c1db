"""Session settings and shared storage locations.

Every plan in this package assumes two session settings: the session time zone is
UTC (timestamps are wall-clock values without zone) and ANSI mode is on, so that a
bad numeric text fails a job instead of silently turning into NULL.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

#: Settings the plans rely on, plus adaptive execution for runtime re-planning.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Dynamic overwrite replaces only the partitions a batch writes.
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Partition values such as base_time=0200 must stay text.
    "spark.sql.sources.partitionColumnTypeInference.enabled": "false",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings every plan relies on to an existing session."""
    for key, value in REQUIRED_CONF.items():
        spark.conf.set(key, value)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written tables.

    It is read from ``spark.checkpoint.dir`` (or the context's checkpoint folder);
    a machine-local default would lose work when an executor host is lost, so none
    is invented here.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        try:
            value = spark.sparkContext.getCheckpointDir()
        except Exception:
            value = None
    if not value:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: point it at storage every executor can reach"
        )
    return value.rstrip("/")


def warehouse_dir(spark: SparkSession) -> str:
    """Where published tables have their fixed place, one folder for each name."""
    return f"{shared_dir(spark)}/pedalspark/warehouse"


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder below the shared folder for one run of a writing job."""
    return f"{shared_dir(spark)}/pedalspark/{name}/{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point ``DataFrame.checkpoint`` at the shared folder when the context has none."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    target = f"{shared_dir(spark)}/pedalspark/checkpoints"
    sc.setCheckpointDir(target)
    return target


def checkpointed(df):
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Used before a plan replaces partitions of a table it read, and for frames that
    several passes read; a lost executor costs a re-read, not a recomputation.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
