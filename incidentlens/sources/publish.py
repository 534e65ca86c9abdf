"""Publishing output folders without deleting anything.

A job writes its output to a fresh staging folder beside the target
(``<parent>/_staging/<uuid>``; names starting with ``_`` are ignored by
Spark readers), then renames it to the target.  A target that already
exists is never overwritten or removed:

* ``publish`` reports ``False`` when the target exists, so a replayed step
  (a streaming batch, an interrupted delivery) keeps the output an earlier
  attempt published and stays exactly-once;
* ``publish_replacing`` keeps the previous folder under
  ``<parent>/_previous/<name>-<time>`` and puts the new one in its place.

Output of an interrupted attempt stays in ``_staging`` and never becomes
visible in the target.  Renames go through the Hadoop FileSystem API, so
the same code works on local disks, HDFS and object stores.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in ``path``."""
    fs, p = _fs(spark, path)
    return [entry.getPath().getName() for entry in fs.listStatus(p) if entry.isDirectory()]


def staging_path(spark: SparkSession, target: str) -> str:
    """A fresh staging folder beside ``target``."""
    fs, p = _fs(spark, target)
    parent = p.getParent()
    return parent.suffix(f"/_staging/{p.getName()}-{uuid.uuid4().hex}").toString()


def _rename(spark: SparkSession, source: str, target: str) -> bool:
    fs, src = _fs(spark, source)
    _, dst = _fs(spark, target)
    fs.mkdirs(dst.getParent())
    return bool(fs.rename(src, dst))


def move_into_place(spark: SparkSession, source: str, target: str) -> bool:
    """Renames ``source`` to ``target`` unless ``target`` exists (then ``False``)."""
    if exists(spark, target):
        return False
    return _rename(spark, source, target) or not exists(spark, source)


def publish(spark: SparkSession, target: str, write: Callable[[str], None]) -> bool:
    """Runs ``write(staging_folder)`` and renames the result to ``target``.

    Returns ``False`` (and publishes nothing) when ``target`` already exists.
    """
    if exists(spark, target):
        return False
    staging = staging_path(spark, target)
    write(staging)
    if _rename(spark, staging, target):
        return True
    if exists(spark, target):
        return False
    raise OSError(f"could not publish {staging} as {target}")


def publish_new(spark: SparkSession, target: str, write: Callable[[str], None]) -> None:
    """Like :func:`publish`, but an existing ``target`` is an error."""
    if not publish(spark, target, write):
        raise FileExistsError(f"{target} already exists")


def publish_replacing(spark: SparkSession, target: str, write: Callable[[str], None]) -> None:
    """Publishes ``target``, keeping any previous folder under ``_previous``."""
    staging = staging_path(spark, target)
    write(staging)
    if exists(spark, target):
        fs, p = _fs(spark, target)
        stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
        kept = p.getParent().suffix(f"/_previous/{p.getName()}-{stamp}").toString()
        if not _rename(spark, target, kept):
            raise OSError(f"could not keep the previous {target} as {kept}")
    if not _rename(spark, staging, target):
        raise OSError(f"could not publish {staging} as {target}")
