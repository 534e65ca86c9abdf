"""Publishing output folders: refuse, keep, replace-and-keep, never delete."""

from __future__ import annotations

import os
import tempfile

import pytest

from incidentlens.sources.publish import exists, publish, publish_new, publish_replacing


def _writer(spark, values):
    def write(folder):
        spark.createDataFrame([(v,) for v in values], "v int").write.parquet(folder)
    return write


def test_publish_keeps_the_first_output(spark):
    root = tempfile.mkdtemp(prefix="publish-")
    target = os.path.join(root, "batch_id=0")
    assert publish(spark, target, _writer(spark, [1, 2]))
    assert not publish(spark, target, _writer(spark, [9]))
    assert sorted(r[0] for r in spark.read.parquet(target).collect()) == [1, 2]
    # Staging folders beside the target are invisible to readers of the parent.
    assert sorted(r[0] for r in spark.read.parquet(root).select("v").collect()) == [1, 2]


def test_publish_new_refuses_an_existing_folder(spark):
    target = os.path.join(tempfile.mkdtemp(prefix="publish-"), "t")
    publish_new(spark, target, _writer(spark, [1]))
    with pytest.raises(FileExistsError):
        publish_new(spark, target, _writer(spark, [2]))


def test_replacing_keeps_the_previous_folder(spark):
    root = tempfile.mkdtemp(prefix="publish-")
    target = os.path.join(root, "report")
    publish_replacing(spark, target, _writer(spark, [1]))
    publish_replacing(spark, target, _writer(spark, [2]))
    assert [r[0] for r in spark.read.parquet(target).collect()] == [2]
    kept = os.listdir(os.path.join(root, "_previous"))
    assert len(kept) == 1 and exists(spark, os.path.join(root, "_previous", kept[0]))
    assert [r[0] for r in spark.read.parquet(os.path.join(root, "_previous", kept[0])).collect()] == [1]
