"""Intermediate tables in the cluster's shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incidentlens.config import work_dir

# A saved table of up to this many bytes of Parquet is broadcast; larger ones are joined by shuffle.
BROADCAST_BYTES = 16 << 20
# Bytes of the Arrow batches that go to Python: Spark's default, and what these jobs use instead.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
DEFAULT_BATCH, BATCH = "67108864b", "4m"


def bound_batches(spark: SparkSession) -> None:
    """Lets the session hand text to Python in smaller batches, unless it has a
    size of its own: an executor holds each batch several times."""
    if spark.conf.get(BATCH_SETTING) == DEFAULT_BATCH:
        spark.conf.set(BATCH_SETTING, BATCH)


def save(df: DataFrame, purpose: str) -> DataFrame:
    """Writes ``df`` as Parquet to a fresh shared folder and reads it back.

    Later steps then start from files that survive a lost executor, and
    Catalyst plans joins with their measured size.
    """
    bound_batches(df.sparkSession)
    path = work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def saved_bytes(df: DataFrame) -> int:
    """Size of a table that :func:`save` returned."""
    files = df.inputFiles()
    if not files:
        return 0
    spark = df.sparkSession.sparkContext
    folder = spark._jvm.org.apache.hadoop.fs.Path(files[0]).getParent()
    return folder.getFileSystem(spark._jsc.hadoopConfiguration()).getContentSummary(folder).getLength()


def match_ids(rows: DataFrame, ids: DataFrame, key: str | list[str], how: str) -> DataFrame:
    """``rows`` joined (``how``) with the saved table ``ids`` on ``key``; the
    table is broadcast only when measured to be small, so long texts move
    through a shuffle only when it is not."""
    return rows.join(F.broadcast(ids) if saved_bytes(ids) <= BROADCAST_BYTES else ids, key, how)
