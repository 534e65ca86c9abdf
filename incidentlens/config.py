"""Session settings and the shared work folder.

Intermediate tables, saved models and report folders that a job makes for
itself live under the folder the cluster names in ``spark.checkpoint.dir``,
which must be shared storage visible to every executor.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

# Settings a session running these jobs should have.  Adaptive execution
# coalesces small shuffle partitions, splits skewed ones and turns a join
# into a broadcast only when runtime statistics show the side is small.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder configured for the cluster.

    Raises when none is configured: writing intermediate data to a folder
    local to one machine would break as soon as an executor is lost.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "(for example an HDFS or object-store folder)"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(configured)
    return configured


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder under the checkpoint folder."""
    return os.path.join(checkpoint_dir(spark), "incidentlens", f"{purpose}-{uuid.uuid4().hex}")


def materialize(df):
    """Saves ``df`` to the shared checkpoint folder and returns it with its
    lineage cut.

    The frame is persisted first, so the checkpoint write reads the cached
    result instead of computing the frame a second time.
    """
    checkpoint_dir(df.sparkSession)
    df.persist()
    try:
        return df.checkpoint(eager=True)
    finally:
        df.unpersist()


def saved_table(df, purpose: str):
    """Writes ``df`` as Parquet to a fresh work folder and reads it back.

    For tables as long as the input that are read many times: they take few
    bytes a row, and no executor has to hold them.
    """
    path = work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
